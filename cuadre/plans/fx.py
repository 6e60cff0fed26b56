"""Exchange rates from the landed FX feed.

Rates are local units per USD. The as-of lookup (latest rate dated on or
before a date) is a union of rate rows and request rows ordered by date
inside a per-currency window, carrying the last rate forward. The rate
side is bounded by (currencies x feed days); request rows are made distinct
per (currency, date) before the lookup and joined back by equality, so the
lookup never grows with the fact tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import read_source
from ..sources.fx_feed import parse_fx_payloads, quarantined_fx_payloads

# Span of the business calendar the rate tables are laid out over.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)


def fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return parse_fx_payloads(read_source(spark, root, "fx_snapshot"))


def fx_spot_rates(spark: SparkSession, root: str) -> DataFrame:
    """One rate per valid snapshot and currency."""
    return fx_rates(spark, root).drop("units_per_usd_exact")


def fx_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose payload cannot be read, with the reason."""
    return quarantined_fx_payloads(read_source(spark, root, "fx_snapshot"))


def daily_rates(rates: DataFrame) -> DataFrame:
    """One rate per (currency, rate_date): the latest fetch of that date."""
    best = F.max_by(F.struct("units_per_usd", "units_per_usd_exact", "snapshot_id", "fetched_at"),
                    F.struct("fetched_at", "snapshot_id"))
    return (rates.groupBy("currency", "rate_date").agg(best.alias("_b"))
            .select("currency", "rate_date", "_b.*"))


def rate_as_of(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the latest rate on or before ``as_of`` to ``(currency, as_of)`` rows.

    Adds ``rate_date``, ``units_per_usd`` (double) and ``units_per_usd_exact``
    (decimal); all NULL when no rate is dated on or before ``as_of``.
    """
    keys = requests.select("currency", "as_of").distinct()
    day = daily_rates(rates)
    facts = day.select("currency", F.col("rate_date").alias("_d"), F.lit(0).alias("_req"),
                       "rate_date", "units_per_usd", "units_per_usd_exact")
    asks = keys.select("currency", F.col("as_of").alias("_d"), F.lit(1).alias("_req"),
                       F.lit(None).cast("date").alias("rate_date"),
                       F.lit(None).cast("double").alias("units_per_usd"),
                       F.lit(None).cast("decimal(24,10)").alias("units_per_usd_exact"))
    w = (Window.partitionBy("currency").orderBy("_d", "_req")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (facts.unionByName(asks)
               .select("currency", "_d", "_req",
                       *[F.last(c, ignorenulls=True).over(w).alias(c)
                         for c in ("rate_date", "units_per_usd", "units_per_usd_exact")])
               .where(F.col("_req") == 1)
               .select("currency", F.col("_d").alias("as_of"), "rate_date", "units_per_usd",
                       "units_per_usd_exact"))
    return requests.join(carried, ["currency", "as_of"], "left")


def calendar_dates(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("as_of"))


def with_calendar(df: DataFrame, start: dt.date = CALENDAR_START,
                  end: dt.date = CALENDAR_END) -> DataFrame:
    """Each row of ``df`` repeated for every calendar date, as ``as_of``."""
    return df.withColumn("as_of", F.explode(F.sequence(F.lit(start), F.lit(end))))


def fx_rate_as_of(spark: SparkSession, root: str, as_of_dates: list[dt.date] | None = None,
                  currencies: list[str] | None = None) -> DataFrame:
    """Rate of each currency as of each date (default: every calendar date and
    every currency in the feed)."""
    rates = fx_rates(spark, root)
    if currencies is None:
        cur = rates.select("currency").distinct()
    else:
        cur = spark.createDataFrame([(c,) for c in currencies], "currency string")
    if as_of_dates is None:
        requests = with_calendar(cur)
    else:
        requests = cur.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in as_of_dates])))
    out = rate_as_of(requests, rates)
    return out.select("currency", "as_of", "rate_date", "units_per_usd",
                      F.round(F.try_divide(F.lit(1).cast("decimal(38,18)"), out.units_per_usd_exact), 4)
                      .cast("decimal(18,4)").alias("usd_per_unit"))


def seller_rate_fallback(spark: SparkSession, root: str, as_of_dates: list[dt.date] | None = None,
                         account: int = 23) -> DataFrame:
    """GTQ rate of every Guatemala seller and date. ``source`` tells whether the
    seller posted to ``account`` that day or the global rate stands in; both take
    the latest rate dated on or before the day."""
    rates = fx_rate_as_of(spark, root, as_of_dates, ["GTQ"]).select("as_of", "usd_per_unit")
    sellers = read_source(spark, root, "app_user").where("market = 'GT'").select(F.col("id").alias("seller_id")).distinct()
    dates = with_calendar(sellers) if as_of_dates is None else sellers.withColumn(
        "as_of", F.explode(F.array(*[F.lit(d) for d in as_of_dates])))
    posted = (read_source(spark, root, "account_move_line").where(F.col("account_id") == account)
              .groupBy(F.col("create_uid").alias("seller_id"), F.col("date").alias("as_of"))
              .agg(F.count(F.lit(1)).alias("postings")))
    postings = F.coalesce("postings", F.lit(0))
    return (dates.join(posted, ["seller_id", "as_of"], "left").join(rates, "as_of", "left")
            .select("as_of", "seller_id", postings.alias("postings"),
                    F.when(postings > 0, "seller").otherwise("global").alias("source"), "usd_per_unit"))


def fx_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dates on which a currency has no feed rate, with the earlier
    date whose rate stands in and how many days old it is."""
    rates = fx_rates(spark, root)
    present = rates.select("currency", F.col("rate_date").alias("as_of")).distinct()
    cur = rates.select("currency").distinct()
    missing = with_calendar(cur).join(present, ["currency", "as_of"], "left_anti")
    # Only dates strictly before the missing date can stand in; a missing
    # date has no rate of its own, so "on or before" is the same thing.
    filled = rate_as_of(missing, rates)
    return filled.select("currency", F.col("as_of").alias("date"),
                         F.col("rate_date").alias("fallback_date"),
                         F.datediff("as_of", "rate_date").cast("int").alias("lag_days"))
