"""When reports fall due, what their sections are called, and which must be sent again.

Everything starts from the calendar: one row per run date, cadence and report due. A report
for a run date covers the day before it and that day's month up to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..functions.text import section_title
from ..sources import read_source
from .orders import order_lines_local
from .pos import pos_lines
from .ticket_days import BY_HEADER

#: Run dates of all days with sales.
FIRST_RUN, LAST_RUN = dt.date(2023, 1, 2), dt.date(2025, 1, 1)

#: Which reports fall due: every day, on Fridays and Sundays, on Mondays and on the first of each month.
CADENCES = {
    "daily": ["report_bo", "report_cr", "report_gt", "report_hn", "report_mx", "report_pa", "report_pe",
              "report_sv", "report_ve"],
    "fri_sun": ["report_bo", "report_cr", "report_gt_weekend", "report_hn", "report_mx_all_units", "report_pa",
                "report_pe", "report_sv", "report_ve"],
    "monday": ["report_cr", "report_hn_monday", "report_ve"],
    "month_start": ["report_bo_month", "report_cr", "report_gt_month", "report_hn", "report_mx_all_units",
                    "report_pa", "report_sv", "report_ve"],
}
#: Reports that part the modern channel from the stores.
WITH_CHANNEL = ["report_cr", "report_gt", "report_gt_weekend", "report_gt_month", "report_pa", "report_hn_monday"]
POS_MARKETS = ["BO", "GT", "HN", "MX", "SV"]
#: Hour of the run date at which reports are sent.
SENT_AT = 7


def report_calendar(spark: SparkSession, root: str, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> DataFrame:
    """Every report due in ``[first, last]`` by cadence, with the day and the month it covers.

    A report due under two cadences on one date has two rows. Markets without stores
    or channels have no reports.
    """
    run_date = F.col("run_date")
    weekday = F.dayofweek(run_date)  # 1 is Sunday
    falls = {"daily": F.lit(True), "fri_sun": weekday.isin(6, 1), "monday": weekday == 2, "month_start": F.dayofmonth(run_date) == 1}
    due = F.array(*[F.struct(F.lit(c).alias("cadence"), falls[c].alias("due"), F.array(*map(F.lit, reports)).alias("reports"))
                    for c, reports in CADENCES.items()])
    markets = read_source(spark, root, "pos_config").select("market").distinct()
    day = F.date_sub(run_date, 1)
    return (spark.range(1).select(F.explode(F.expr(f"sequence(date'{first}', date'{last}')") if first <= last
                                            else F.expr("cast(array() as array<date>)")).alias("run_date"))
            .select("run_date", F.inline(due)).where("due").select("run_date", "cadence", F.explode("reports").alias("report"))
            .withColumn("market", F.upper(F.substring("report", len("report_") + 1, 2))).join(markets, "market", "left_semi")
            .select("run_date", "cadence", "report", "market", day.alias("day"), month_start(day).alias("month_first")))


def report_section_titles(spark: SparkSession, root: str, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> DataFrame:
    """The Spanish title of every section of every report due, in reading order: the day
    before the month to date, and in each stores, channel and total."""
    sections = F.when(F.col("report").isin(WITH_CHANNEL), F.array(*map(F.lit, ("stores", "channel", "all")))).otherwise(F.array(F.lit("stores")))
    per_period = F.size("sections")
    return (report_calendar(spark, root, first, last).select("run_date", "report").distinct().withColumn("sections", sections)
            .select("run_date", "report", per_period.alias("n"), "sections", F.posexplode(F.array(F.lit("day"), F.lit("mtd"))).alias("p", "period"))
            .select("run_date", "report", "n", "p", "period", F.posexplode("sections").alias("s", "section"))
            .select("run_date", "report", "period", "section", (F.col("p") * F.col("n") + F.col("s") + 1).cast("int").alias("position"),
                    section_title(F.col("section"), F.col("period"), F.col("run_date")).alias("title")))


def _stale(rows: DataFrame, sent_at: int) -> DataFrame:
    """For ``rows(d, changed, ...)``, those whose ``changed`` is later than the sending
    of a report that covers day ``d``, once for each such run date."""
    last = F.to_date(F.col("changed") - F.expr(f"interval {sent_at} hours") - F.expr("interval 1 microsecond"))
    next_month = F.add_months(month_start("d"), 1)
    return rows.where(last > F.col("d")).select("*", F.explode(F.sequence(F.date_add("d", 1), F.least(last, next_month))).alias("run_date"))


def report_restatements(spark: SparkSession, root: str, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN,
                        sent_at: int = SENT_AT) -> DataFrame:
    """Reports sent in ``[first, last]`` whose figures may have changed since, so that only
    these are run again.

    A ticket counts for a run date if it has lines in the month up to the day before, and its
    header or one of these lines was written after ``sent_at`` o'clock of the run date.
    For the daily Guatemala report, confirmed order lines written later count too.
    """
    lines = pos_lines(spark, root, header_cols=("create_date", "write_date")).where(F.col("market").isin(POS_MARKETS))
    d = F.when(F.col("market").isin(BY_HEADER), F.col("header_business_date")).otherwise(F.col("line_business_date"))
    days = (lines.withColumn("d", d).groupBy("market", "order_id", month_start("d").alias("month"), "d")
            .agg(F.max("h_write_date").alias("header"), F.max("create_date").alias("line"), F.sum("price_subtotal").alias("sales")))
    # A ticket's days of one month, few as they are, stay together: what a report covers of them depends on its date.
    tickets = (days.groupBy("market", "order_id", "month")
               .agg(F.min("d").alias("d"), F.greatest(F.max("header"), F.max("line")).alias("changed"), F.max("header").alias("header"),
                    F.collect_list(F.struct("d", "line", "sales")).alias("days")))
    covered = F.filter("days", lambda x: x["d"] < F.col("run_date"))
    written = F.greatest("header", F.array_max(F.transform(covered, lambda x: x["line"])))
    sent = F.col("run_date").cast("timestamp_ntz") + F.expr(f"interval {sent_at} hours")
    money = F.aggregate(covered, F.lit(0).cast("decimal(28,2)"), lambda s, x: (s + x["sales"]).cast("decimal(28,2)"))
    pos = (_stale(tickets, sent_at).select("market", "run_date", written.alias("changed"), money.alias("sales"))
           .where(F.col("changed") > sent).select("*", F.lit("pos").alias("kind")))
    order_times = read_source(spark, root, "sale_order_line").select(F.col("id").alias("line_id"), F.col("create_date").alias("changed"))
    ordered = (order_lines_local(spark, root).where(F.col("state").isin("sale", "done")).select("line_id", F.col("business_date").alias("d"))
               .join(order_times, "line_id"))
    orders = _stale(ordered, sent_at).select(F.lit("GT").alias("market"), "run_date", "changed",
                                                 F.lit(0).cast("decimal(28,2)").alias("sales"), F.lit("order").alias("kind"))
    found = (pos.unionByName(orders).groupBy("market", "run_date", "kind")
             .agg(F.count("*").alias("n"), F.sum("sales").alias("sales"), F.max("changed").alias("changed")))
    calendar = report_calendar(spark, root, first, last).select("run_date", "report", "market").distinct()
    due = calendar.join(found, ["run_date", "market"]).where((F.col("kind") == "pos") | (F.col("report") == "report_gt"))
    is_pos = F.col("kind") == "pos"
    return (due.groupBy("run_date", "report", "market")
            .agg(F.coalesce(F.sum(F.when(is_pos, F.col("n"))), F.lit(0)).alias("tickets"), F.sum("sales").cast("decimal(18,2)").alias("ticket_sales"),
                 F.coalesce(F.sum(F.when(~is_pos, F.col("n"))), F.lit(0)).alias("order_lines"), F.max("changed").alias("last_change")))
