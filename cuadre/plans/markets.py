"""Cross-market views: one daily sales fact for every store label of the nine
markets, and the rollups built on it (activity spans, USD months, the
executive month summary).

Each market keeps its own source and rules (business-day cut-off, states,
labels); the union has one small row per (market, source, store, day), so
the USD conversion joins rates on (currency, date) pairs that are bounded by
the calendar, not by the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..functions.numeric import growth, money
from ..sources import read_source
from .flat_till import flat_invoices, till_sales
from .fx import fx_rates, rate_as_of
from .ledger import channel_label, journal_revenue, ledger_net_revenue, unit_names
from .orders import order_lines
from .pos import pos_lines

# Last day of the data span, against which recent silence is measured.
SPAN_END = dt.date(2024, 12, 31)
COMPARE_YEAR = 2024

DAILY_COLUMNS = ["market", "source", "store", "business_date", "amount"]


def _pos_daily(spark, root) -> DataFrame:
    lines = pos_lines(spark, root).where(F.col("market").isin("BO", "GT", "HN", "MX", "SV"))
    d = (F.when(F.col("market").isin("GT", "HN"), F.col("header_business_date"))
         .otherwise(F.col("line_business_date")))
    keep = F.col("market").isin("MX", "SV") | (F.col("state") == "invoiced")
    return lines.where(keep).select("market", F.lit("pos").alias("source"), F.col("store_name").alias("store"),
                                    d.alias("business_date"), F.col("price_subtotal").alias("amount"))


def _ledger_daily(spark, root, market, revenue, date_col, source) -> DataFrame:
    names = unit_names(spark, root).where(F.col("market") == market)
    rows = revenue.where(F.col("market") == market).join(names, ["market", "unit"], "left")
    label, _ = channel_label(F.col("market"), F.col("unit"), F.col("name"))
    return rows.select("market", F.lit(source).alias("source"), label.alias("store"),
                       F.col(date_col).alias("business_date"), "amount")


def daily_sales_all_markets(spark: SparkSession, root: str) -> DataFrame:
    """Daily local-currency sales per market, source and store label."""
    orders = (order_lines(spark, root).where(F.col("state").isin("sale", "done"))
              .select(F.lit("GT").alias("market"), F.lit("order").alias("source"),
                      F.col("business_unit").alias("store"), "business_date",
                      F.coalesce(F.col("amount_local"), F.lit(0)).alias("amount")))
    flat = flat_invoices(spark, root).select(
        F.lit("PE").alias("market"), F.lit("flat").alias("source"), F.col("store_name").alias("store"),
        F.to_date("document_date").alias("business_date"), F.col("total_price").alias("amount"))
    till = till_sales(spark, root).select(
        F.lit("VE").alias("market"), F.lit("till").alias("source"), F.col("c_localidad").alias("store"),
        F.col("d").alias("business_date"), F.col("total").alias("amount"))
    parts = [_pos_daily(spark, root), orders,
             _ledger_daily(spark, root, "CR", ledger_net_revenue(spark, root), "date", "ledger"),
             _ledger_daily(spark, root, "PA", journal_revenue(spark, root), "ref_date", "journal"),
             flat, till]
    facts = parts[0]
    for p in parts[1:]:
        facts = facts.unionByName(p)
    currency = (read_source(spark, root, "pos_config").groupBy("market")
                .agg(F.first("currency").alias("currency")))
    daily = (facts.groupBy("market", "source", "store", "business_date")
             .agg(money(F.sum("amount")).alias("sales")))
    return daily.join(F.broadcast(currency), "market", "left").select(
        "market", "source", "store", "business_date", "currency", "sales")


def store_activity_span(spark: SparkSession, root: str, span_end: dt.date = SPAN_END) -> DataFrame:
    """First and last sales day of every store label, active days and the
    days of silence up to the end of the span."""
    d = daily_sales_all_markets(spark, root)
    out = (d.groupBy("market", "source", "store")
           .agg(F.min("business_date").alias("first_date"), F.max("business_date").alias("last_date"),
                F.count_distinct("business_date").cast("int").alias("active_days"),
                F.count_distinct(F.when(F.col("sales") <= 0, F.col("business_date"))).cast("int")
                .alias("nonpositive_days")))
    silent = F.greatest(F.datediff(F.lit(span_end), F.col("last_date")), F.lit(0)).cast("int")
    return out.withColumn("silent_days", silent)


def _to_usd_daily(spark, root, daily: DataFrame) -> DataFrame:
    """Attach ``usd`` (NULL without a rate) to rows with currency and date."""
    req = daily.select("currency", F.col("business_date").alias("as_of")).where(F.col("currency") != "USD")
    rates = rate_as_of(req.distinct(), fx_rates(spark, root)).select(
        "currency", F.col("as_of").alias("business_date"), F.col("units_per_usd_exact").alias("rate"))
    out = daily.join(rates, ["currency", "business_date"], "left")
    rate = F.when(F.col("currency") == "USD", F.lit(1).cast("decimal(24,10)")).otherwise(F.col("rate"))
    return out.withColumn("usd", F.round(F.try_divide(F.col("sales"), rate), 2).cast("decimal(18,2)"))


def store_month_usd(spark: SparkSession, root: str) -> DataFrame:
    """Monthly store sales in local currency and in USD converted day by day."""
    from .pos import store_business_day_sales

    codes = read_source(spark, root, "pos_config").select(
        F.col("id").alias("store_id"), F.col("code").alias("store"), "currency")
    pos = (store_business_day_sales(spark, root).join(codes, "store_id", "left")
           .select("market", "store", "business_date", "currency", "sales"))
    pe = (flat_invoices(spark, root)
          .groupBy(F.upper(F.trim("store_name")).alias("store"), F.to_date("document_date").alias("business_date"))
          .agg(money(F.sum("total_price")).alias("sales")).withColumn("market", F.lit("PE")))
    ve = (till_sales(spark, root).groupBy(F.trim("c_localidad").alias("store"), F.col("d").alias("business_date"))
          .agg(money(F.sum("total")).alias("sales")).withColumn("market", F.lit("VE")))
    currency = (read_source(spark, root, "pos_config").groupBy("market")
                .agg(F.first("currency").alias("currency")))
    others = pe.unionByName(ve).join(F.broadcast(currency), "market", "left")
    daily = _to_usd_daily(spark, root, pos.unionByName(others.select(*pos.columns)))
    has_rate = F.col("usd").isNotNull()
    return (daily.groupBy("market", "store", month_start("business_date").alias("month"), "currency")
            .agg(money(F.sum("sales")).alias("sales_local"),
                 money(F.coalesce(F.sum(F.when(has_rate, F.col("usd"))), F.lit(0))).alias("sales_usd"),
                 F.count(F.lit(1)).cast("int").alias("days"),
                 F.count(F.when(~has_rate, 1)).cast("int").alias("missing_days")))


def market_month_summary(spark: SparkSession, root: str, year: int = COMPARE_YEAR) -> DataFrame:
    """Monthly local and USD sales of every market against the same month a
    year earlier, from each market's daily sales converted day by day."""
    d = daily_sales_all_markets(spark, root)
    per_day = (d.groupBy("market", "currency", "business_date").agg(money(F.sum("sales")).alias("sales")))
    usd = _to_usd_daily(spark, root, per_day).withColumn("month", month_start("business_date"))
    has_rate = F.col("usd").isNotNull()
    m = (usd.groupBy("market", "month")
         .agg(money(F.sum("sales")).alias("local"),
              money(F.coalesce(F.sum(F.when(has_rate, F.col("usd"))), F.lit(0))).alias("usd"),
              F.count(F.when(~has_rate, 1)).alias("missing")))
    zero = F.lit(0)
    cur = m.where(F.year("month") == year).select(
        "market", "month", F.col("local").alias("sales_local"), F.col("usd").alias("sales_usd"),
        zero.alias("sales_local_ly"), zero.alias("sales_usd_ly"), F.col("missing").alias("missing_days"))
    ly = m.where(F.year("month") == year - 1).select(
        "market", F.add_months("month", 12).alias("month"), zero.alias("sales_local"), zero.alias("sales_usd"),
        F.col("local").alias("sales_local_ly"), F.col("usd").alias("sales_usd_ly"), zero.alias("missing_days"))
    out = (cur.unionByName(ly).groupBy("market", "month")
           .agg(*[money(F.sum(c)).alias(c) for c in ("sales_local", "sales_usd", "sales_local_ly", "sales_usd_ly")],
                F.sum("missing_days").cast("int").alias("missing_days")))
    return out.select("market", "month", "sales_local", "sales_usd", "sales_local_ly", "sales_usd_ly",
                      growth(F.col("sales_usd"), F.col("sales_usd_ly"), "base_100").alias("growth_usd"),
                      "missing_days")
