"""Guatemala store reports: POS plus sales orders per store label, against
last year, USD at the as-of rate, channel split, sorted by sales.

The two legs are reduced to per-(label, day) values separately (POS keeps
its per-ticket unit rounding) and then added, so each label's row unites
both sources without joining facts to facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import business_date
from ..functions.numeric import growth
from ..operators.periods import date_windows, run_dates_frame, ts_in_windows
from ..operators.report_rows import conform, number_rows, with_totals
from ..session import materialize
from ..sources import read_source
from .fx import fx_rates, rate_as_of
from .orders import order_lines
from .pos_reports import report_facts
from .report_base import (CHANNEL_LABEL, day_and_mtd, expected_periods, literal, nonmerch_exact, per_ticket_rows, period_rows,
                          ticket_daily)

REPORT_KEYS = ["market", "run_date", "period"]
GT_COLUMNS = [("market", "string"), ("run_date", "date"), ("period", "string"), ("section", "string"),
              ("row_type", "string"), ("row_no", "int"), ("store", "string"), ("sales", "decimal(18,2)"),
              ("units", "decimal(18,2)"), ("sales_ly", "decimal(18,2)"), ("units_ly", "decimal(18,2)"),
              ("sales_usd", "decimal(18,2)"), ("sales_ly_usd", "decimal(18,2)"),
              ("sales_growth", "decimal(18,2)"), ("units_growth", "decimal(18,2)")]
TYPES = {"sales": "decimal(18,2)", "units": "decimal(18,3)", "lines": "bigint"}
CHANNEL_MARK = "Canal Moderno"


def label_section(label: Column) -> tuple[Column, Column]:
    """Labels naming the modern channel merge into one channel row; other
    labels are upper-cased store rows."""
    is_channel = F.coalesce(label.contains(CHANNEL_MARK), F.lit(False))
    return (F.when(is_channel, F.lit(CHANNEL_LABEL)).otherwise(F.upper(label)),
            F.when(is_channel, F.lit("channel")).otherwise(F.lit("stores")))


def _pos_leg(spark, root, run_dates, all_units: bool, tickets):
    facts = report_facts(spark, root, "GT", run_dates, states=["invoiced"], last_year=True, tickets=tickets)
    users = read_source(spark, root, "app_user").select(F.col("id").alias("seller_id"), "name_large")
    facts = facts.join(users, "seller_id", "left")
    store, section = label_section(F.col("name_large"))
    facts = facts.select(section.alias("section"), store.alias("store"), "order_id", "d", "sales",
                         F.col("units_all" if all_units else "units_exact").alias("u"), "lines")
    keys = ["section", "store"]
    return day_and_mtd(ticket_daily(per_ticket_rows(facts, keys, "sales", "u"), keys), keys)


def _daily(df: DataFrame) -> DataFrame:
    return (df.groupBy("section", "store", "d")
            .agg(F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("lines")))


def _order_leg_daily(spark, root, run_dates):
    """Confirmed orders by order business date, amounts in local currency."""
    lines = order_lines(spark, root, date_windows(run_dates, last_year=True)).where(F.col("state").isin("sale", "done"))
    lines = lines.withColumn("d", F.col("business_date"))
    store, section = label_section(F.col("business_unit"))
    return _daily(lines.select(section.alias("section"), store.alias("store"), "d",
                               F.coalesce(F.col("amount_local"), F.lit(0)).alias("sales"),
                               F.col("units_merch").alias("units")))


def _invoiced_line_leg_daily(spark, root, run_dates, all_units: bool):
    """Invoiced order lines by line business date, labelled by the line's creator."""
    windows = date_windows(run_dates, last_year=True)
    lines = (read_source(spark, root, "sale_order_line")
             .where((F.col("invoice_status") == "invoiced") & ts_in_windows(F.col("create_date"), windows))
             .withColumn("d", business_date(F.col("create_date"))))
    users = read_source(spark, root, "app_user").select(F.col("id").alias("create_uid"), "business_unit")
    product = read_source(spark, root, "product").select(F.col("id").alias("product_id"), "categ_name")
    lines = lines.join(users, "create_uid", "left").join(product, "product_id", "left")
    units = F.col("qty_invoiced") if all_units else (
        F.when(nonmerch_exact(F.col("categ_name")), F.lit(0)).otherwise(F.col("qty_invoiced")))
    store, section = label_section(F.col("business_unit"))
    return _daily(lines.select(section.alias("section"), store.alias("store"), "d",
                               F.col("price_subtotal").alias("sales"), units.alias("units")))


def _usd_rates(spark, root, runs):
    """GTQ usd_per_unit as of T (day) and as of the first of the next month (mtd)."""
    req = (runs.select("run_date", F.col("run_date").alias("as_of"), F.lit("day").alias("period"))
           .unionByName(runs.select("run_date", F.col("m1").alias("as_of"), F.lit("mtd").alias("period")))
           .withColumn("currency", F.lit("GTQ")))
    got = rate_as_of(req, fx_rates(spark, root))
    r = F.round(F.try_divide(F.lit(1).cast("decimal(38,18)"), F.col("units_per_usd_exact")), 4).cast("decimal(18,4)")
    return literal(got.select("run_date", "period", r.alias("r")))


def _gt(spark, root, run_dates, order_leg: DataFrame, pos_day: DataFrame, pos_mtd: DataFrame,
        mean_totals: bool) -> DataFrame:
    keys = ["section", "store"]
    cols = [*keys, "d", "sales", "units", "lines"]
    day = pos_day.select(*cols).unionByName(order_leg.select(*cols))
    mtd = pos_mtd.select(*cols).unionByName(order_leg.select(*cols))
    day, mtd = materialize(_daily(day)), materialize(_daily(mtd))
    runs = run_dates_frame(spark, run_dates, span=day.select("d"))
    rows = period_rows(day, mtd, keys, runs, ["sales", "units", "lines"], last_year=True, types=TYPES)
    rates = F.broadcast(_usd_rates(spark, root, runs))
    details = rows.withColumn("market", F.lit("GT")).join(rates, ["run_date", "period"], "left")
    def usd(c):
        return F.round(F.col(c) * F.col("r"), 2).cast("decimal(18,2)")

    details = (details.withColumn("sales_usd", usd("sales")).withColumn("sales_ly_usd", usd("sales_ly"))
               .withColumn("sales_growth", growth(F.col("sales_usd"), F.col("sales_ly_usd"), "closed_0"))
               .withColumn("units_growth", growth(F.col("units"), F.col("units_ly"), "closed_0")))
    details = number_rows(details, [*REPORT_KEYS, "section"],
                          [F.col("sales").desc(), F.col("store").asc_nulls_last()])
    sums = ["sales", "units", "sales_ly", "units_ly", "sales_usd", "sales_ly_usd"]
    out = with_totals(details, sums, expected_periods(runs, "GT"), sections=True)
    out = out.drop("r").join(rates, ["run_date", "period"], "left")
    for c in ("sales_usd", "sales_ly_usd"):
        out = out.withColumn(c, F.when(F.col("r").isNotNull(), F.col(c)))
    is_detail = F.col("row_type") == "detail"
    if mean_totals:
        def mean(c, part):
            return F.round(F.avg(F.when(is_detail, F.coalesce(F.col(c), F.lit(0)))).over(Window.partitionBy(*part)), 2)
        sec = [*REPORT_KEYS, "section"]
        for c in ("sales_growth", "units_growth"):
            out = out.withColumn(c, F.when(is_detail, F.col(c))
                                 .when(F.col("row_type") == "subtotal", mean(c, sec))
                                 .otherwise(mean(c, REPORT_KEYS)).cast("decimal(18,2)"))
    else:
        def of_sums(now, before):
            return F.when(F.col(now) == 0, F.lit(0)).otherwise(growth(F.col(now), F.col(before), "unit_base"))

        out = (out.withColumn("sales_growth", F.when(is_detail, F.col("sales_growth")).otherwise(of_sums("sales_usd", "sales_ly_usd")))
               .withColumn("units_growth", F.when(is_detail, F.col("units_growth")).otherwise(of_sums("units", "units_ly"))))
    return conform(out, GT_COLUMNS)


def report_gt(spark: SparkSession, root: str, run_dates=None, tickets: DataFrame | None = None) -> DataFrame:
    """Guatemala daily and MTD report: invoiced POS by seller label plus
    confirmed sales orders by business unit, against last year."""
    pos_day, pos_mtd = _pos_leg(spark, root, run_dates, all_units=False, tickets=tickets)
    return _gt(spark, root, run_dates, _order_leg_daily(spark, root, run_dates), pos_day, pos_mtd, False)


def report_gt_weekend(spark: SparkSession, root: str, run_dates=None, tickets: DataFrame | None = None) -> DataFrame:
    """Friday and Sunday copy: the order leg is invoiced lines by line date,
    totals show the mean of the rows' growth."""
    pos_day, pos_mtd = _pos_leg(spark, root, run_dates, all_units=False, tickets=tickets)
    leg = _invoiced_line_leg_daily(spark, root, run_dates, all_units=False)
    return _gt(spark, root, run_dates, leg, pos_day, pos_mtd, True)


def report_gt_month(spark: SparkSession, root: str, run_dates=None, tickets: DataFrame | None = None) -> DataFrame:
    """Month-start copy of the weekend report with every product in units."""
    pos_day, pos_mtd = _pos_leg(spark, root, run_dates, all_units=True, tickets=tickets)
    leg = _invoiced_line_leg_daily(spark, root, run_dates, all_units=True)
    return _gt(spark, root, run_dates, leg, pos_day, pos_mtd, True)
