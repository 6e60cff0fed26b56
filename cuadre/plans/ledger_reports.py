"""Costa Rica and Panama store reports from ledger revenue, against last year.

Business units are labelled before the years are compared, so a unit that
closed keeps its name and channel units merge into one ``CANAL MODERNO``
row. Day and month-to-date values of both years come from one pass over
the per-day revenue (see :mod:`cuadre.operators.periods`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import growth
from ..operators.periods import date_windows, run_dates_frame
from ..operators.report_rows import conform, number_rows, with_totals
from ..session import materialize
from .ledger import channel_label, journal_revenue, ledger_net_revenue, unit_names
from .report_base import expected_periods, period_rows, spot_rates, to_usd

REPORT_KEYS = ["market", "run_date", "period"]
LY_COLUMNS = [("market", "string"), ("run_date", "date"), ("period", "string"),
              ("section", "string"), ("row_type", "string"), ("row_no", "int"),
              ("store", "string"), ("sales", "decimal(18,2)"), ("units", "decimal(18,3)"),
              ("sales_ly", "decimal(18,2)"), ("units_ly", "decimal(18,3)"),
              ("sales_usd", "decimal(18,2)"), ("sales_ly_usd", "decimal(18,2)"),
              ("sales_growth", "decimal(18,2)"), ("units_growth", "decimal(18,2)")]
TYPES = {"sales": "decimal(18,2)", "units": "decimal(18,3)", "lines": "bigint"}


def _labelled_daily(spark, root, market, revenue: DataFrame, date_col: str) -> DataFrame:
    names = unit_names(spark, root).where(F.col("market") == market)
    rows = revenue.where(F.col("market") == market).join(names, ["market", "unit"], "left")
    label, section = channel_label(F.col("market"), F.col("unit"), F.col("name"))
    return materialize(rows.groupBy(section.alias("section"), label.alias("store"), F.col(date_col).alias("d"))
                       .agg(F.sum("amount").alias("sales"), F.sum("units").alias("units"),
                            F.count(F.lit(1)).alias("lines")))


def _ly_report(spark, root, market, run_dates, daily, currency, null_growth_without_current):
    runs = run_dates_frame(spark, run_dates, span=daily.select("d"))
    keys = ["section", "store"]
    rows = period_rows(daily, daily, keys, runs, ["sales", "units", "lines"], last_year=True, types=TYPES)
    details = rows.withColumn("market", F.lit(market))
    details = number_rows(details, [*REPORT_KEYS, "section"], [F.col("store").asc_nulls_last()])
    if currency:
        rate = F.broadcast(spot_rates(spark, root, runs, currency))
        details = details.join(rate, "run_date", "left")
        details = (details.withColumn("sales_usd", to_usd(F.col("sales"), F.col("rate")))
                   .withColumn("sales_ly_usd", to_usd(F.col("sales_ly"), F.col("rate"))))
    else:
        details = (details.withColumn("rate", F.lit(1).cast("decimal(24,10)"))
                   .withColumn("sales_usd", F.col("sales")).withColumn("sales_ly_usd", F.col("sales_ly")))
    sg = growth(F.col("sales"), F.col("sales_ly"), "base_100")
    ug = growth(F.col("units"), F.col("units_ly"), "base_100")
    if null_growth_without_current:
        sg = F.when(F.col("cur_rows") > 0, sg)
        ug = F.when(F.col("cur_rows") > 0, ug)
    details = details.withColumn("sales_growth", sg).withColumn("units_growth", ug)
    sums = ["sales", "units", "sales_ly", "units_ly", "sales_usd", "sales_ly_usd"]
    out = with_totals(details, sums, expected_periods(runs, market), sections=True)
    if currency:
        # Without a rate there is no USD figure, total or detail.
        rate_known = F.broadcast(spot_rates(spark, root, runs, currency)).withColumnRenamed("rate", "_rate")
        out = out.join(rate_known, "run_date", "left")
        for c in ("sales_usd", "sales_ly_usd"):
            out = out.withColumn(c, F.when(F.col("_rate").isNotNull(), F.col(c)))
    is_detail = F.col("row_type") == "detail"
    out = (out.withColumn("sales_growth", F.when(is_detail, F.col("sales_growth"))
                          .otherwise(growth(F.col("sales_usd"), F.col("sales_ly_usd"), "unit_base")))
           .withColumn("units_growth", F.when(is_detail, F.col("units_growth"))
                       .otherwise(growth(F.col("units"), F.col("units_ly"), "unit_base"))))
    return conform(out, LY_COLUMNS)


def report_cr(spark: SparkSession, root: str, run_dates=None) -> DataFrame:
    """Costa Rica: net ledger revenue per business unit against last year,
    channel split, USD at the spot rate of the run date for both years."""
    daily = _labelled_daily(spark, root, "CR", ledger_net_revenue(spark, root, date_windows(run_dates, True), ["CR"]), "date")
    return _ly_report(spark, root, "CR", run_dates, daily, "CRC", False)


def report_pa(spark: SparkSession, root: str, run_dates=None) -> DataFrame:
    """Panama: journal-driven revenue per business unit against last year,
    channel split; amounts are already USD."""
    daily = _labelled_daily(spark, root, "PA", journal_revenue(spark, root, date_windows(run_dates, True), ["PA"]), "ref_date")
    return _ly_report(spark, root, "PA", run_dates, daily, None, True)
