"""Peru flat-invoice and Venezuela till reports, and their companion jobs.

Peru exports one row per invoice, receipt or credit note (repeated exports
are copies); Venezuela's till exports one row per ticket line with the
ticket id repeated and no row identity, so identical rows all count.
Neither applies a business-day cut-off: the calendar date is the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import growth, money, whole_ratio
from ..operators.periods import date_windows, run_dates_frame, ts_in_windows
from ..operators.report_rows import conform, number_rows, with_totals
from ..sources import read_source
from .report_base import (day_and_mtd, expected_periods, per_ticket_rows, period_rows, spot_rates, ticket_daily,
                          to_usd)

REPORT_KEYS = ["market", "run_date", "period"]
# Venezuela's row ticket includes 12% VAT.
VE_TAX_FACTOR = "1.12"

PE_COLUMNS = [("market", "string"), ("run_date", "date"), ("period", "string"), ("section", "string"),
              ("row_type", "string"), ("row_no", "int"), ("store", "string"), ("department", "string"),
              ("sales", "decimal(18,2)"), ("units", "decimal(18,3)"), ("tickets", "bigint"),
              ("avg_ticket", "decimal(18,0)"), ("sales_ly", "decimal(18,2)"), ("units_ly", "decimal(18,3)"),
              ("tickets_ly", "bigint"), ("sales_usd", "decimal(18,2)"), ("sales_growth", "decimal(18,2)"),
              ("units_growth", "decimal(18,2)"), ("tickets_growth", "decimal(18,2)")]
VE_COLUMNS = [c for c in PE_COLUMNS if c[0] != "department"]
TYPES = {"sales": "decimal(18,2)", "units": "decimal(18,3)", "tickets": "bigint", "lines": "bigint",
         "taxed": "decimal(20,4)"}


def flat_invoices(spark: SparkSession, root: str, windows=None) -> DataFrame:
    """Distinct Peru documents (rows equal in number are copies) of some dates."""
    rows = read_source(spark, root, "flat_invoice")
    return rows.where(ts_in_windows(F.col("document_date"), windows, cutoff_hours=0)).dropDuplicates(["number"])


def till_sales(spark: SparkSession, root: str, windows=None) -> DataFrame:
    """Venezuela till sale rows (concept VEN) of some dates with their calendar date."""
    t = read_source(spark, root, "till_txn").where(
        (F.col("c_concepto") == "VEN") & ts_in_windows(F.col("f_fecha"), windows, cutoff_hours=0))
    return t.withColumn("d", F.to_date("f_fecha"))


def _with_usd_and_ratios(spark, root, market, runs, details, currency, ticket_ratio, policy, sums):
    rate = F.broadcast(spot_rates(spark, root, runs, currency))
    details = details.join(rate, "run_date", "left").withColumn("sales_usd", to_usd(F.col("sales"), F.col("rate")))
    out = with_totals(details, [*sums, "sales_usd"], expected_periods(runs, market))
    out = out.drop("rate").join(F.broadcast(spot_rates(spark, root, runs, currency)), "run_date", "left")
    out = out.withColumn("sales_usd", F.when(F.col("rate").isNotNull(), F.col("sales_usd")))
    out = out.withColumn("avg_ticket", ticket_ratio(F.col("row_type") == "detail"))
    for m in ("sales", "units", "tickets"):
        out = out.withColumn(f"{m}_growth", growth(F.col(m), F.col(f"{m}_ly"), policy))
    return out


def report_pe(spark: SparkSession, root: str, run_dates=None) -> DataFrame:
    """Peru: flat-invoice sales, units and documents per store spelling and
    department against last year; three growth rates; USD at the spot rate."""
    windows = date_windows(run_dates, last_year=True)
    docs = flat_invoices(spark, root, windows).withColumn("d", F.to_date("document_date"))
    facts = docs.select(F.col("store_name").alias("store"), F.col("store_departament").alias("department"),
                        F.col("number").alias("order_id"), "d", "total_price", "total_quantity")
    keys = ["store", "department"]
    daily = ticket_daily(per_ticket_rows(facts, keys, "total_price", "total_quantity"), keys, unit_round=None)
    runs = run_dates_frame(spark, run_dates, span=daily.select("d"))
    day, mtd = day_and_mtd(daily, keys)
    rows = period_rows(day, mtd, keys, runs, ["sales", "units", "tickets", "lines"], last_year=True, types=TYPES)
    details = rows.withColumn("market", F.lit("PE")).withColumn("section", F.lit("stores"))
    details = number_rows(details, REPORT_KEYS, [F.col("store").asc_nulls_last(),
                                                 F.col("department").asc_nulls_last()])
    out = _with_usd_and_ratios(
        spark, root, "PE", runs, details, "PEN",
        lambda _detail: whole_ratio(F.col("sales"), F.col("tickets")), "base_100",
        ["sales", "units", "tickets", "sales_ly", "units_ly", "tickets_ly"])
    return conform(out, PE_COLUMNS)


def report_ve(spark: SparkSession, root: str, run_dates=None) -> DataFrame:
    """Venezuela: till sales of stores with sales in the current period,
    against last year; tax-inclusive ticket per row; USD at the spot rate."""
    windows = date_windows(run_dates, last_year=True)
    stores = read_source(spark, root, "pos_config").where(F.col("market") == "VE").select(
        F.col("code").alias("c_localidad"), F.col("name").alias("store"))
    facts = (till_sales(spark, root, windows).join(stores, "c_localidad")
             .select("store", F.col("id").alias("order_id"), "d", "total", "cantidad",
                     (F.col("total") * F.lit(VE_TAX_FACTOR).cast("decimal(3,2)")).alias("taxed")))
    keys = ["store"]
    daily = ticket_daily(per_ticket_rows(facts, keys, "total", "cantidad", extra=["taxed"]), keys,
                         unit_round=None, extra=["taxed"])
    runs = run_dates_frame(spark, run_dates, span=daily.select("d"))
    day, mtd = day_and_mtd(daily, keys, extra=["taxed"])
    rows = period_rows(day, mtd, keys, runs, ["sales", "units", "tickets", "lines", "taxed"],
                       last_year=True, types=TYPES)
    details = (rows.where(F.col("cur_rows") > 0)
               .withColumn("market", F.lit("VE")).withColumn("section", F.lit("stores")))
    details = number_rows(details, REPORT_KEYS, [F.col("store").asc_nulls_last()])

    def ticket(is_detail):
        return F.when(is_detail, whole_ratio(F.col("taxed"), F.col("lines"))).otherwise(
            whole_ratio(F.col("sales"), F.col("tickets")))

    out = _with_usd_and_ratios(spark, root, "VE", runs, details, "VES", ticket, "either_100",
                               ["sales", "units", "tickets", "sales_ly", "units_ly", "tickets_ly"])
    return conform(out, VE_COLUMNS)


def till_ticket_tax_inclusive(spark: SparkSession, root: str) -> DataFrame:
    """Venezuela daily till ticket per store code: tax-inclusive amount per
    row beside the plain amount per ticket."""
    t = till_sales(spark, root)
    out = (t.groupBy(F.col("c_localidad").alias("store"), F.col("d").alias("date"))
           .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("tickets"),
                money(F.sum("total")).alias("sales"),
                F.sum(F.col("total") * F.lit(VE_TAX_FACTOR).cast("decimal(3,2)")).alias("_taxed")))
    return out.select("store", "date", "rows", "tickets", "sales",
                      whole_ratio(F.col("_taxed"), F.col("rows")).alias("row_ticket"),
                      whole_ratio(F.col("sales"), F.col("tickets")).alias("ticket_avg"))


def flat_invoice_store_match(spark: SparkSession, root: str) -> DataFrame:
    """Each Peru store-name spelling matched to a Peru store record, ignoring
    case and outer spaces."""
    docs = flat_invoices(spark, root)
    spellings = (docs.groupBy("store_name").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("key", F.upper(F.trim("store_name"))))
    stores = (read_source(spark, root, "pos_config").where(F.col("market") == "PE")
              .groupBy(F.upper(F.trim("name")).alias("key")).agg(F.min("id").alias("store_id")))
    from pyspark.sql import Window
    out = spellings.join(stores, "key", "left").withColumn(
        "spellings", F.count(F.lit(1)).over(Window.partitionBy("key")))
    return out.select("store_name", "key", "store_id", "rows", "spellings")
