"""Shared steps of the store reports.

A report for a set of run dates is built in four steps:

1. *facts*: the market's source rows with a business date ``d``, pruned to
   the dates the run dates read (literal bounds, so scans skip row groups);
2. *daily measures*: per report group and day, both the day's own values and
   additive month-to-date increments (see :mod:`cuadre.operators.periods`);
3. *period rows*: values of each run date's ``day`` and ``mtd`` periods, and
   of their last-year twins when the report compares years;
4. *assembly*: labels, USD, ratios, section subtotals, totals, numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..operators.periods import day_values, mtd_values
from ..plans.fx import fx_rates, rate_as_of
from ..session import materialize

PERIODS = ("day", "mtd")

# Category names that are not merchandise: coupons, promotions, gift cards
# and bags (matched exactly), plus miscellaneous services (matched as text).
NONMERCH_EXACT = ["Cupones", "PROMOCION", "TARJETAS DE REGALO", "Bolsas"]
NONMERCH_CONTAINS = ["Cupones", "PROMOCION", "TARJETAS DE REGALO", "Bolsas", "Servicios"]

CHANNEL_LABEL = "CANAL MODERNO"


def nonmerch_exact(categ: Column) -> Column:
    """True for the exact non-merchandise names; NULL category is merchandise."""
    return F.coalesce(categ.isin(NONMERCH_EXACT), F.lit(False))


def nonmerch_contains(categ: Column) -> Column:
    """True when the name contains a non-merchandise word (case-sensitive)."""
    hit = F.lit(False)
    for word in NONMERCH_CONTAINS:
        hit = hit | categ.contains(word)
    return F.coalesce(hit, F.lit(False))


def expected_periods(runs: DataFrame, market: str) -> DataFrame:
    """(market, run_date, period) for every run date and both periods."""
    return (runs.select("run_date").withColumn("market", F.lit(market))
            .withColumn("period", F.explode(F.array(*[F.lit(p) for p in PERIODS]))))


def ticket_daily(per_ticket: DataFrame, keys: Sequence[str],
                 unit_round: int | None = 2, extra: Sequence[str] = ()) -> DataFrame:
    """Per (group, day) values from per-(group, ticket, day) rows, written once.

    ``per_ticket`` holds ``keys``, ``order_id``, ``d``, ``sales``, ``q`` and
    ``lines``. Units are the sum over tickets of the ticket's quantity rounded
    to ``unit_round`` decimals (no rounding when None); tickets are distinct
    order ids. The result holds ``sales``, ``lines`` and the ``extra``
    columns (additive), the day's own ``units_day`` and ``tickets_day``, and
    the month-to-date increments ``units_mtd`` and ``tickets_mtd``; see
    :func:`day_and_mtd` for the two views. It is materialized, so the facts
    behind it are processed once however often the periods read it.
    """
    def rnd(c):
        return F.round(c, unit_round) if unit_round is not None else c

    part = [*keys, "order_id", "_m"]
    w_run = Window.partitionBy(*part).orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w = Window.partitionBy(*part).orderBy("d")
    staged = (per_ticket.withColumn("_m", month_start("d"))
              .withColumn("_r", rnd(F.sum("q").over(w_run)))
              .withColumn("_inc", F.col("_r") - F.coalesce(F.lag("_r").over(w), F.lit(0)))
              .withColumn("_new", (F.row_number().over(w) == 1).cast("long")))
    daily = (staged.groupBy(*keys, "d")
             .agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"),
                  F.sum(rnd(F.col("q"))).alias("units_day"), F.count(F.lit(1)).alias("tickets_day"),
                  F.sum("_inc").alias("units_mtd"), F.sum("_new").alias("tickets_mtd"),
                  *[F.sum(c).alias(c) for c in extra]))
    return materialize(daily)


def day_and_mtd(daily: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The day view and the month-to-date increment view of :func:`ticket_daily`."""
    base = [*keys, "d", "sales", "lines", *extra]
    day = daily.select(*base, F.col("units_day").alias("units"), F.col("tickets_day").alias("tickets"))
    mtd = daily.select(*base, F.col("units_mtd").alias("units"), F.col("tickets_mtd").alias("tickets"))
    return day, mtd


def per_ticket_rows(facts: DataFrame, keys: Sequence[str], amount: str, units: str,
                    extra: Sequence[str] = ()) -> DataFrame:
    """Sums per ticket and day. A fact is one line, unless it says how many ``lines`` it holds."""
    lines = F.sum("lines") if "lines" in facts.columns else F.count(F.lit(1))
    return (facts.groupBy(*keys, "order_id", "d")
            .agg(F.sum(amount).alias("sales"), F.sum(units).alias("q"),
                 lines.alias("lines"), *[F.sum(c).alias(c) for c in extra]))


def period_rows(day_daily: DataFrame, mtd_daily: DataFrame, keys: Sequence[str],
                runs: DataFrame, measures: Sequence[str], last_year: bool = False,
                present: str = "lines", types: dict[str, str] | None = None) -> DataFrame:
    """Rows of each run date's ``day`` and ``mtd`` periods per group.

    With ``last_year`` each measure ``m`` gets ``m_ly`` for the twin period,
    a row exists when either year has input, and ``cur_rows``/``ly_rows``
    tell which side had it.
    """
    types = types or {}

    def cast(df):
        return df.select(*keys, "run_date", "period",
                         *[F.col(m).cast(types[m]).alias(m) if m in types else F.col(m) for m in measures])

    cur = cast(day_values(day_daily, keys, runs, measures).withColumn("period", F.lit("day"))).unionByName(
        cast(mtd_values(mtd_daily, keys, runs, measures, present=present).withColumn("period", F.lit("mtd"))))
    if not last_year:
        return cur
    ly = cast(day_values(day_daily, keys, runs, measures, at="y_ly").withColumn("period", F.lit("day"))).unionByName(
        cast(mtd_values(mtd_daily, keys, runs, measures, at="y_ly", present=present)
             .withColumn("period", F.lit("mtd"))))
    zero = {m: F.lit(0).cast(types.get(m, "decimal(18,2)")) for m in measures}
    a = cur.select(*keys, "run_date", "period", *measures,
                   *[zero[m].alias(f"{m}_ly") for m in measures], F.lit(1).alias("cur_rows"),
                   F.lit(0).alias("ly_rows"))
    b = ly.select(*keys, "run_date", "period", *[zero[m].alias(m) for m in measures],
                  *[F.col(m).alias(f"{m}_ly") for m in measures], F.lit(0).alias("cur_rows"),
                  F.lit(1).alias("ly_rows"))
    cols = [*measures, *[f"{m}_ly" for m in measures], "cur_rows", "ly_rows"]
    return (a.unionByName(b).groupBy(*keys, "run_date", "period")
            .agg(*[F.sum(c).alias(c) for c in cols])
            .select(*keys, "run_date", "period",
                    *[F.col(c).cast(types[c.removesuffix("_ly")]).alias(c)
                      if c.removesuffix("_ly") in types else F.col(c) for c in cols]))


def literal(per_run_date: DataFrame) -> DataFrame:
    """A table with a few rows per run date, computed now and kept in the plan like the
    run dates themselves."""
    return per_run_date.sparkSession.createDataFrame(per_run_date.collect(), per_run_date.schema)


def spot_rates(spark: SparkSession, root: str, runs: DataFrame, currency: str,
               at: str = "run_date") -> DataFrame:
    """``run_date, rate``: the latest feed rate of ``currency`` dated on or
    before ``runs[at]`` (local units per USD, exact decimal)."""
    req = runs.select("run_date", F.col(at).alias("as_of")).withColumn("currency", F.lit(currency))
    got = rate_as_of(req, fx_rates(spark, root))
    return literal(got.select("run_date", F.col("units_per_usd_exact").alias("rate")))


def to_usd(amount: Column, rate: Column) -> Column:
    """``round(amount / rate, 2)``; NULL without a rate."""
    return F.round(F.try_divide(amount, rate), 2).cast("decimal(18,2)")
