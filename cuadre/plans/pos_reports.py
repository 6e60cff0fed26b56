"""Daily and month-to-date POS store reports: El Salvador, Mexico, Honduras
and Bolivia, with their weekend, Monday and month-start variants.

Every function takes ``(spark, root, run_dates=None, tickets=None)``. ``run_dates``
is a list of dates, and None runs every date whose day period has data (the
whole-history backfill). ``tickets`` are ticket-days that reports share (see
:mod:`cuadre.plans.ticket_days`). The result is the report table of
:mod:`cuadre.plans.report_base`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..functions.numeric import whole_ratio
from ..functions.text import title_case
from ..operators.periods import date_in_windows, date_windows, run_dates_frame
from ..operators.report_rows import conform, number_rows, with_totals
from ..session import materialize
from ..sources import read_source
from .report_base import (CHANNEL_LABEL, day_and_mtd, expected_periods, per_ticket_rows, period_rows, spot_rates,
                          ticket_daily, to_usd)
from .ticket_days import ticket_days

REPORT_KEYS = ["market", "run_date", "period"]

SV_COLUMNS = [("market", "string"), ("run_date", "date"), ("period", "string"),
              ("section", "string"), ("row_type", "string"), ("row_no", "int"),
              ("store", "string"), ("sales", "decimal(18,2)"), ("units", "decimal(18,2)"),
              ("tickets", "bigint"), ("avg_ticket", "decimal(18,0)")]
USD_COLUMNS = SV_COLUMNS + [("sales_usd", "decimal(18,2)"), ("avg_ticket_usd", "decimal(18,0)")]
BO_COLUMNS = [*SV_COLUMNS[:8], ("units", "decimal(18,3)"), *SV_COLUMNS[9:],
              ("sales_usd", "decimal(18,2)"), ("avg_ticket_usd", "decimal(18,0)")]

TICKET_TYPES = {"sales": "decimal(18,2)", "units": "decimal(18,3)", "tickets": "bigint", "lines": "bigint"}

# Bolivia's reports convert at a fixed 11.30 BOB per USD.
BO_FIXED_RATE = "11.30"


def report_facts(spark: SparkSession, root: str, market: str, run_dates, states: list[str] | None = None,
                 last_year: bool = False, tickets: DataFrame | None = None) -> DataFrame:
    """Ticket-days of one market for the run dates, with their store's name.

    They are taken from ``tickets``, a table that several reports share, or computed
    from the sources for these dates and this market alone.
    """
    windows = date_windows(run_dates, last_year)
    if tickets is None:
        tickets = ticket_days(spark, root, windows, [market])
    rows = tickets.where((F.col("market") == market) & date_in_windows(F.col("d"), windows))
    if states:
        rows = rows.where(F.col("state").isin(states))
    stores = read_source(spark, root, "pos_config").select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    return rows.join(stores, "store_id", "left")


def _store_report(spark, root, market, run_dates, facts, keys, unit_col, currency=None,
                  zero_tickets_divisor_one=False, sections=None, order=None):
    daily = ticket_daily(per_ticket_rows(facts, keys, "sales", unit_col), keys)
    runs = run_dates_frame(spark, run_dates, span=daily.select("d"))
    day, mtd = day_and_mtd(daily, keys)
    rows = period_rows(day, mtd, keys, runs, ["sales", "units", "tickets", "lines"], types=TICKET_TYPES)
    details = rows.withColumn("market", F.lit(market))
    if "section" not in keys:
        details = details.withColumn("section", F.lit("stores"))
    part = [*REPORT_KEYS, "section"]
    details = number_rows(details, part, order or [F.col("store").asc_nulls_last()])
    out = with_totals(details, ["sales", "units", "tickets"], expected_periods(runs, market),
                      sections=bool(sections))
    den = F.col("tickets")
    if zero_tickets_divisor_one:
        den = F.when(F.col("tickets") == 0, F.lit(1)).otherwise(F.col("tickets"))
    out = out.withColumn("avg_ticket", F.coalesce(whole_ratio(F.col("sales"), den), F.lit(0)))
    if currency is not None:
        out = _with_usd(spark, root, out, runs, currency, den)
    return out


def _with_usd(spark, root, out, runs, currency, den):
    if isinstance(currency, str):
        rates = F.broadcast(spot_rates(spark, root, runs, currency))
    else:  # a fixed rate
        rates = F.broadcast(runs.select("run_date", F.lit(currency[0]).cast("decimal(24,10)").alias("rate")))
    out = out.join(rates, "run_date", "left")
    detail_usd = to_usd(F.col("sales"), F.col("rate"))
    w = Window.partitionBy(*REPORT_KEYS)
    wsec = Window.partitionBy(*REPORT_KEYS, "section")
    is_detail = F.col("row_type") == "detail"
    usd = F.when(is_detail, detail_usd)
    summed_all = F.sum(F.when(is_detail, detail_usd)).over(w)
    summed_sec = F.sum(F.when(is_detail, detail_usd)).over(wsec)
    zero = F.lit(0).cast("decimal(18,2)")
    usd = (F.when(F.col("rate").isNull(), F.lit(None))
           .when(is_detail, detail_usd)
           .when(F.col("row_type") == "subtotal", F.coalesce(summed_sec, zero))
           .otherwise(F.coalesce(summed_all, zero)))
    out = out.withColumn("sales_usd", usd.cast("decimal(18,2)"))
    return out.withColumn("avg_ticket_usd", whole_ratio(F.col("sales_usd"), den))


def report_sv(spark: SparkSession, root: str, run_dates=None, tickets: DataFrame | None = None) -> DataFrame:
    """El Salvador: POS sales, units, tickets and average ticket per store name
    (already USD), every state, by line business date."""
    facts = report_facts(spark, root, "SV", run_dates, tickets=tickets).withColumn("store", F.col("store_name"))
    out = _store_report(spark, root, "SV", run_dates, facts, ["store"], "units_all")
    return conform(out, SV_COLUMNS)


def _mx(spark, root, run_dates, units: str, tickets) -> DataFrame:
    facts = report_facts(spark, root, "MX", run_dates, tickets=tickets).withColumn("store", F.col("store_name"))
    out = _store_report(spark, root, "MX", run_dates, facts, ["store"], units, currency="MXN",
                        zero_tickets_divisor_one=True)
    return conform(out, USD_COLUMNS)


def report_mx(spark: SparkSession, root: str, run_dates=None, tickets: DataFrame | None = None) -> DataFrame:
    """Mexico: report_sv with merchandise-only units and USD at the spot rate."""
    return _mx(spark, root, run_dates, "units_exact", tickets)


def report_mx_all_units(spark: SparkSession, root: str, run_dates=None, tickets: DataFrame | None = None) -> DataFrame:
    """Mexico weekend and month-start copy: every product counts in units."""
    return _mx(spark, root, run_dates, "units_all", tickets)


def _branch_facts(spark, root, run_dates, tickets):
    """Invoiced HN ticket-days repeated for every branch their seller works in."""
    facts = report_facts(spark, root, "HN", run_dates, states=["invoiced"], tickets=tickets)
    users = read_source(spark, root, "app_user").select(
        F.col("id").alias("seller_id"), F.explode(F.array_distinct("branch_ids")).alias("branch_id"))
    branches = read_source(spark, root, "pos_config").select(
        F.col("id").alias("branch_id"), F.col("name").alias("branch_name"),
        F.col("kind").alias("branch_kind"))
    return facts.join(users, "seller_id").join(branches, "branch_id")


def report_hn(spark: SparkSession, root: str, run_dates=None, tickets: DataFrame | None = None) -> DataFrame:
    """Honduras: invoiced POS sales per branch of the seller (a seller in two
    branches counts in both), merchandise units by category words, the
    channel left out, USD at the spot rate."""
    facts = (_branch_facts(spark, root, run_dates, tickets).where(F.col("branch_kind") != "channel")
             .withColumn("store", title_case(F.col("branch_name"))))
    out = _store_report(spark, root, "HN", run_dates, facts, ["store"], "units_words", currency="HNL",
                        zero_tickets_divisor_one=True)
    return conform(out, USD_COLUMNS)


def report_hn_monday(spark: SparkSession, root: str, run_dates=None, tickets: DataFrame | None = None) -> DataFrame:
    """Honduras Monday copy: all products in units, the modern channel kept as
    its own section with section subtotals."""
    channel = F.col("branch_kind") == "channel"
    facts = (_branch_facts(spark, root, run_dates, tickets)
             .withColumn("section", F.when(channel, F.lit("channel")).otherwise(F.lit("stores")))
             .withColumn("store", F.when(channel, F.lit(CHANNEL_LABEL)).otherwise(title_case(F.col("branch_name")))))
    out = _store_report(spark, root, "HN", run_dates, facts, ["section", "store"], "units_all", currency="HNL",
                        zero_tickets_divisor_one=True, sections=["stores", "channel"])
    return conform(out, USD_COLUMNS)


def _seller_daily(facts: DataFrame, keys):
    """Day values and month-to-date increments of per-seller absolute net totals.

    A store's sales are the sum over its sellers of |net|, units of |qty|;
    tickets are distinct (seller, ticket) pairs.
    """
    per_st = (facts.groupBy(*keys, "seller_id", "order_id", "d")
              .agg(F.sum("sales").alias("net"), F.sum("units_all").alias("u"), F.sum("lines").alias("lines")))
    wt = Window.partitionBy(*keys, "seller_id", "order_id", "_m").orderBy("d")
    per_st = per_st.withColumn("_m", month_start("d")).withColumn("_new", (F.row_number().over(wt) == 1).cast("long"))
    per_s = (per_st.groupBy(*keys, "seller_id", "d")
             .agg(F.sum("net").alias("net"), F.sum("u").alias("u"), F.count(F.lit(1)).alias("k"),
                  F.sum("_new").alias("new_k"), F.sum("lines").alias("lines")))
    part = [*keys, "seller_id", "_m"]
    w_run = Window.partitionBy(*part).orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w = Window.partitionBy(*part).orderBy("d")
    staged = per_s.withColumn("_m", month_start("d"))
    for src, name in (("net", "sales"), ("u", "units")):
        staged = (staged.withColumn(f"_c_{name}", F.abs(F.sum(src).over(w_run)))
                  .withColumn(f"_i_{name}", F.col(f"_c_{name}") - F.coalesce(F.lag(f"_c_{name}").over(w), F.lit(0))))
    daily = materialize(staged.groupBy(*keys, "d")
                        .agg(F.sum(F.abs("net")).alias("sales"), F.sum(F.abs("u")).alias("units"),
                             F.sum("k").alias("tickets"), F.sum("lines").alias("lines"),
                             F.sum("_i_sales").alias("sales_mtd"), F.sum("_i_units").alias("units_mtd"),
                             F.sum("new_k").alias("tickets_mtd")))
    day = daily.select(*keys, "d", "sales", "units", "tickets", "lines")
    mtd = daily.select(*keys, "d", F.col("sales_mtd").alias("sales"), F.col("units_mtd").alias("units"),
                       F.col("tickets_mtd").alias("tickets"), "lines")
    return day, mtd


def _bo(spark, root, run_dates, facts, currency, all_stores: DataFrame | None):
    day, mtd = _seller_daily(facts, ["store"])
    runs = run_dates_frame(spark, run_dates, span=day.select("d"))
    rows = period_rows(day, mtd, ["store"], runs, ["sales", "units", "tickets", "lines"], types=TICKET_TYPES)
    details = rows.withColumn("market", F.lit("BO")).withColumn("section", F.lit("stores"))
    if all_stores is not None:
        grid = (all_stores.withColumn("market", F.lit("BO"))
                .join(F.broadcast(expected_periods(runs, "BO")), "market"))
        zero = {"sales": "decimal(18,2)", "units": "decimal(18,3)", "tickets": "bigint"}
        details = _fill_grid(grid, details, zero)
    details = number_rows(details, [*REPORT_KEYS, "section"], [F.col("store").asc_nulls_last()])
    out = with_totals(details, ["sales", "units", "tickets"], expected_periods(runs, "BO"))
    den = F.col("tickets")
    out = out.withColumn("avg_ticket", F.coalesce(whole_ratio(F.col("sales"), den), F.lit(0)))
    out = _with_usd(spark, root, out, runs, currency, den)
    out = out.withColumn("avg_ticket_usd",
                         F.when(F.col("sales_usd").isNotNull(),
                                F.coalesce(F.col("avg_ticket_usd"), F.lit(0))))
    return conform(out, BO_COLUMNS)


def _fill_grid(grid: DataFrame, details: DataFrame, zero: dict[str, str]) -> DataFrame:
    """Every grid row gets a detail row; measures 0 where it had no input.

    Store names may be NULL, so rows are combined by union and grouping
    rather than by an outer join on the name.
    """
    keys = [*REPORT_KEYS, "store"]
    filler = grid.select(*keys, *[F.lit(0).cast(t).alias(m) for m, t in zero.items()])
    both = details.select(*keys, *zero).unionByName(filler)
    return (both.groupBy(*keys).agg(*[F.sum(m).cast(t).alias(m) for m, t in zero.items()])
            .withColumn("section", F.lit("stores")))


def report_bo(spark: SparkSession, root: str, run_dates=None, tickets: DataFrame | None = None) -> DataFrame:
    """Bolivia: invoiced POS sales per upper-cased store name as the sum of
    each seller's absolute net total, at the fixed rate."""
    facts = (report_facts(spark, root, "BO", run_dates, states=["invoiced"], tickets=tickets)
             .withColumn("store", F.upper("store_name")))
    return _bo(spark, root, run_dates, facts, (BO_FIXED_RATE,), None)


def report_bo_month(spark: SparkSession, root: str, run_dates=None, tickets: DataFrame | None = None) -> DataFrame:
    """Bolivia month-start copy: each seller's lines go to the store of the
    seller's first branch, every store gets a row, USD at the spot rate."""
    users = read_source(spark, root, "app_user").select(
        F.col("id").alias("seller_id"), F.try_element_at("branch_ids", F.lit(1)).alias("first_branch"))
    config = read_source(spark, root, "pos_config")
    names = config.select(F.col("id").alias("first_branch"), F.upper("name").alias("store"))
    facts = (report_facts(spark, root, "BO", run_dates, states=["invoiced"], tickets=tickets)
             .join(users, "seller_id", "left").join(names, "first_branch", "left"))
    stores = (config.where((F.col("market") == "BO") & (F.col("kind") == "store"))
              .select(F.upper("name").alias("store")).distinct())
    return _bo(spark, root, run_dates, facts, "BOB", stores)
