"""Running the reports: backfill table, status, HTML, outbox, and the
canonical sales-line table.

The backfill runs each report once for all of its due dates in a range (the
scheduled daily run is a range of one date) and writes the rows into one
table partitioned by ``(report, run_date)``; rerunning a range replaces its
partitions, so a stop and restart leaves no partial or doubled partition
and late source rows are taken in by rerunning. The POS reports share one
table of ticket-days.

Each finished backfill is entered in a manifest in the shared folder, with a
digest of the source files it read. Status, rendering and the outbox take the
report table of a finished run over the same files; only where there is none do
they start one.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import percent_text, section_title, us_amount
from ..operators.periods import date_windows
from ..operators.report_rows import conform
from ..session import checkpoint_dir, materialize, scratch_path
from ..sources import SCHEMAS, read_source, source_path
from ..sources.files import exists
from ..sources.sinks import LARGE_FILE, write_partitions
from . import flat_till, gt_reports, ledger_reports, pos_reports
from .fx import fx_rates, rate_as_of
from .schedule import CADENCES, FIRST_RUN, LAST_RUN, POS_MARKETS, WITH_CHANNEL, report_calendar
from .ticket_days import ticket_days


@dataclass(frozen=True)
class Report:
    run: Callable
    market: str
    currency: str | None  # None: no conversion or a fixed rate
    tested: str  # periods whose emptiness fails the run: 'both', 'day' or 'none'
    columns: tuple[str, ...]


_POS = ("store", "sales", "units", "tickets", "avg_ticket")
_USD = _POS + ("sales_usd", "avg_ticket_usd")
_LY = ("store", "sales", "units", "sales_ly", "units_ly", "sales_usd", "sales_ly_usd", "sales_growth",
       "units_growth")
_PE = ("store", "department", "sales", "units", "tickets", "avg_ticket", "sales_ly", "units_ly", "tickets_ly",
       "sales_usd", "sales_growth", "units_growth", "tickets_growth")

REPORTS: dict[str, Report] = {
    "report_sv": Report(pos_reports.report_sv, "SV", None, "both", _POS),
    "report_mx": Report(pos_reports.report_mx, "MX", "MXN", "both", _USD),
    "report_mx_all_units": Report(pos_reports.report_mx_all_units, "MX", "MXN", "both", _USD),
    "report_hn": Report(pos_reports.report_hn, "HN", "HNL", "both", _USD),
    "report_hn_monday": Report(pos_reports.report_hn_monday, "HN", "HNL", "none", _USD),
    "report_bo": Report(pos_reports.report_bo, "BO", None, "day", _USD),
    "report_bo_month": Report(pos_reports.report_bo_month, "BO", "BOB", "day", _USD),
    "report_gt": Report(gt_reports.report_gt, "GT", "GTQ", "both", _LY),
    "report_gt_weekend": Report(gt_reports.report_gt_weekend, "GT", "GTQ", "both", _LY),
    "report_gt_month": Report(gt_reports.report_gt_month, "GT", "GTQ", "both", _LY),
    "report_cr": Report(ledger_reports.report_cr, "CR", "CRC", "both", _LY),
    "report_pa": Report(ledger_reports.report_pa, "PA", None, "both", _LY),
    "report_pe": Report(flat_till.report_pe, "PE", "PEN", "none", _PE),
    "report_ve": Report(flat_till.report_ve, "VE", "VES", "none", tuple(c for c in _PE if c != "department")),
}

# Reports run at the same time by a backfill.
CONCURRENT_REPORTS = 4

BACKFILL_COLUMNS = [
    ("report", "string"), ("market", "string"), ("run_date", "date"), ("period", "string"),
    ("section", "string"), ("row_type", "string"), ("row_no", "int"), ("store", "string"),
    ("department", "string"), ("sales", "decimal(18,2)"), ("units", "decimal(18,3)"), ("tickets", "bigint"),
    ("avg_ticket", "decimal(18,0)"), ("sales_ly", "decimal(18,2)"), ("units_ly", "decimal(18,3)"),
    ("tickets_ly", "bigint"), ("sales_usd", "decimal(18,2)"), ("sales_ly_usd", "decimal(18,2)"),
    ("avg_ticket_usd", "decimal(18,0)"), ("sales_growth", "decimal(18,2)"), ("units_growth", "decimal(18,2)"),
    ("tickets_growth", "decimal(18,2)")]


def _cadences_of(d: dt.date) -> list[str]:
    out = ["daily"]
    if d.isoweekday() in (5, 7):
        out.append("fri_sun")
    if d.isoweekday() == 1:
        out.append("monday")
    if d.day == 1:
        out.append("month_start")
    return out


def due_dates(first: dt.date, last: dt.date) -> dict[str, list[dt.date]]:
    """Run dates of each report due in ``[first, last]``."""
    due: dict[str, set[dt.date]] = {}
    d = first
    while d <= last:
        for cadence in _cadences_of(d):
            for r in CADENCES[cadence]:
                due.setdefault(r, set()).add(d)
        d += dt.timedelta(days=1)
    return {r: sorted(ds) for r, ds in due.items()}


def write_report(report: DataFrame, path: str) -> None:
    """Store one report's rows partitioned by market and run date; a rerun
    replaces the partitions of the run dates it covers."""
    write_partitions(report, path, ["market", "run_date"])


def run_backfill(spark: SparkSession, root: str, first: dt.date, last: dt.date, table_path: str,
                 status_path: str | None = None, outbox_path: str | None = None) -> DataFrame:
    """Run every report due in ``[first, last]`` and store its rows in the
    report table at ``table_path``, replacing the rerun partitions.

    Each report is written by its own job, so a stop loses at most the
    report being written and a rerun replaces exactly its partitions. When
    ``status_path`` or ``outbox_path`` is given, the run's status rows and
    outbox messages are written there too (also replaced per report and
    run date). At the end the run is entered in the manifest.
    """
    sources = sources_digest(spark, root)
    markets = {r.market for r in read_source(spark, root, "pos_config").select("market").distinct().collect()}
    due = {name: dates for name, dates in sorted(due_dates(first, last).items()) if REPORTS[name].market in markets}
    tickets = materialize(ticket_days(spark, root, date_windows([first, last], last_year=True)), "ticket_days")

    def run_one(item):
        name, dates = item
        shared = {"tickets": tickets} if REPORTS[name].market in POS_MARKETS else {}
        rows = conform(REPORTS[name].run(spark, root, run_dates=dates, **shared).withColumn("report", F.lit(name)),
                       BACKFILL_COLUMNS)
        write_partitions(rows.drop("report"), os.path.join(table_path, f"report={name}"), ["run_date"])

    # Reports are independent jobs of mostly small stages: running a few at
    # once keeps the executors busy. Each writes only its own report folder.
    with ThreadPoolExecutor(max_workers=CONCURRENT_REPORTS) as pool:
        list(pool.map(run_one, due.items()))
    table = read_report_table(spark, table_path, first, last)
    if status_path or outbox_path:
        status = status_of(spark, root, table, first, last)
        if status_path:
            write_partitions(status, status_path, ["report", "run_date"])
            status = spark.read.parquet(status_path).where(F.col("run_date").between(F.lit(first), F.lit(last)))
        if outbox_path:
            messages = outbox_messages(status, render_html(spark, table))
            write_partitions(messages, outbox_path, ["report", "run_date"])
    run = [(root, sources, first, last, table_path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(run, MANIFEST).coalesce(1).write.mode("append").parquet(manifest_path(spark))
    return table


MANIFEST = ("root string, sources string, first_run date, last_run date, table_path string, finished_at timestamp_ntz")


def manifest_path(spark: SparkSession) -> str:
    """The table of finished backfills, in the shared folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/report_runs"


def sources_digest(spark: SparkSession, root: str) -> str:
    """A digest of the names, sizes and times of all source files. No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([source_path(root, n) for n in SCHEMAS])
    return files.agg(F.concat_ws(" ", F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))).first()[0]


def finished_table(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Report rows of ``[first, last]`` from the last finished backfill that covers this
    range and read the present source files. Without one, a backfill is run."""
    path = manifest_path(spark)
    if exists(spark, path):
        run = (spark.read.schema(MANIFEST).parquet(path)
               .where((F.col("root") == root) & (F.col("sources") == sources_digest(spark, root))
                      & (F.col("first_run") <= F.lit(first)) & (F.col("last_run") >= F.lit(last)))
               .orderBy(F.desc("finished_at")).first())
        if run and exists(spark, run.table_path):
            return read_report_table(spark, run.table_path, first, last)
    return run_backfill(spark, root, first, last, scratch_path(spark, "report_table"))


def read_report_table(spark: SparkSession, table_path: str, first: dt.date, last: dt.date) -> DataFrame:
    table = spark.read.parquet(table_path).where(F.col("run_date").between(F.lit(first), F.lit(last)))
    return conform(table, BACKFILL_COLUMNS)


def report_backfill(spark: SparkSession, root: str, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN,
                    table_path: str | None = None) -> DataFrame:
    """Every report due over a range of run dates, stored in one report table,
    with the run's status rows and outbox messages written beside it."""
    table_path = table_path or scratch_path(spark, "report_table")
    return run_backfill(spark, root, first, last, table_path, status_path=table_path + "_status",
                        outbox_path=table_path + "_outbox")


def _report_rates(spark, root, calendar: DataFrame) -> DataFrame:
    """``report, run_date, has_rate`` for the reports that convert to USD."""
    cur = spark.createDataFrame([(n, r.currency) for n, r in REPORTS.items() if r.currency],
                                "report string, currency string")
    req = calendar.join(F.broadcast(cur), "report").select("report", "run_date", "currency",
                                                           F.col("run_date").alias("as_of"))
    got = rate_as_of(req, fx_rates(spark, root))
    return got.select("report", "run_date", F.col("units_per_usd_exact").isNotNull().alias("has_rate"))


def status_of(spark: SparkSession, root: str, table: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One status row per due (report, run_date) of the range."""
    calendar = report_calendar(spark, root, first, last).select("run_date", "report").distinct()
    counts = (table.where(F.col("row_type") == "detail").groupBy("report", "run_date")
              .agg(F.count(F.when(F.col("period") == "day", 1)).alias("day_rows"),
                   F.count(F.when(F.col("period") == "mtd", 1)).alias("mtd_rows")))
    meta = spark.createDataFrame([(n, r.market, r.tested) for n, r in REPORTS.items()],
                                 "report string, market string, tested string")
    rows = (calendar.join(F.broadcast(meta), "report").join(counts, ["report", "run_date"], "left")
            .join(_report_rates(spark, root, calendar), ["report", "run_date"], "left")
            .withColumn("day_rows", F.coalesce("day_rows", F.lit(0)).cast("long"))
            .withColumn("mtd_rows", F.coalesce("mtd_rows", F.lit(0)).cast("long")))
    tested = F.when((F.col("report") == "report_cr") & (F.dayofweek("run_date") == 2), F.lit("none")).otherwise(
        F.col("tested"))
    empty = (F.when(tested == "both", (F.col("day_rows") == 0) | (F.col("mtd_rows") == 0))
             .when(tested == "day", F.col("day_rows") == 0).otherwise(F.lit(False)))
    status = (F.when(F.col("has_rate") == F.lit(False), F.lit("no_rate"))
              .when(empty, F.lit("empty")).otherwise(F.lit("ok")))
    return rows.select("report", "run_date", "market", "day_rows", "mtd_rows", status.alias("status"))


def report_status(spark: SparkSession, root: str, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> DataFrame:
    """Flag each due report and run date as ok, empty or missing a rate."""
    return status_of(spark, root, finished_table(spark, root, first, last), first, last)


def _esc(c):
    out = c
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(a), F.lit(b))
    return out


def _cell(name: str):
    c = F.col(name)
    if name in ("store", "department"):
        text = _esc(c)
    elif name.endswith("growth"):
        text = F.when(c.isNotNull(), percent_text(c))
    elif name in ("tickets", "tickets_ly", "avg_ticket", "avg_ticket_usd"):
        text = us_amount(c, 0)
    elif name in ("units", "units_ly"):
        text = us_amount(c, 2)
    else:
        text = us_amount(c, 2)
    return F.concat(F.lit("<td>"), F.coalesce(text, F.lit("")), F.lit("</td>"))


def render_html(spark: SparkSession, table: DataFrame) -> DataFrame:
    """``report, run_date, market, html``: one document per report and run
    date, its sections ordered day then MTD, stores, channel, total, each under its
    title. Reports without a channel keep their total row with the stores.

    Rows are joined into a section within its (report, run date, period,
    section) group, which holds at most one row per store of one market.
    """
    parts = []
    for name, rep in REPORTS.items():
        cols = rep.columns
        rows = table.where(F.col("report") == name)
        if name not in WITH_CHANNEL:
            rows = rows.withColumn("section", F.lit("stores"))
        stripe = F.when(F.col("row_type") != "detail", F.lit("total")).when(
            F.col("row_no") % 2 == 1, F.lit("odd")).otherwise(F.lit("even"))
        row_html = F.concat(F.lit('<tr class="'), stripe, F.lit('"><td>'),
                            F.coalesce(F.col("row_no").cast("string"), F.lit("")), F.lit("</td>"),
                            *[_cell(c) for c in cols], F.lit("</tr>"))
        header = "<tr><th>#</th>" + "".join(f"<th>{c}</th>" for c in cols) + "</tr>"
        order = F.when(F.col("row_type") == "detail", F.lit(0)).when(F.col("row_type") == "subtotal", F.lit(1)).otherwise(F.lit(2))
        parts.append(rows.select("report", "run_date", "market", "period", "section",
                                 F.struct(order.alias("o"), F.coalesce("row_no", F.lit(0)).alias("n"),
                                          row_html.alias("h")).alias("r"), F.lit(header).alias("header")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    sections = (rows.groupBy("report", "run_date", "market", "period", "section", "header")
                .agg(F.array_join(F.transform(F.array_sort(F.collect_list("r")), lambda x: x["h"]), "").alias("body")))
    period_rank = F.when(F.col("period") == "day", F.lit(0)).otherwise(F.lit(1))
    section_rank = (F.when(F.col("section") == "stores", F.lit(0)).when(F.col("section") == "channel", F.lit(1))
                    .otherwise(F.lit(2)))
    title = section_title(F.col("section"), F.col("period"), F.col("run_date"))
    section_html = F.concat(F.lit("<h3>"), _esc(title), F.lit("</h3><table><thead>"), F.col("header"),
                            F.lit("</thead><tbody>"), F.col("body"), F.lit("</tbody></table>"))
    docs = (sections.select("report", "run_date", "market",
                            F.struct(period_rank.alias("p"), section_rank.alias("s"), section_html.alias("h")).alias("x"))
            .groupBy("report", "run_date", "market")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list("x")), lambda x: x["h"]), "").alias("body")))
    return docs.select("report", "run_date", "market",
                       F.concat(F.lit("<html><body>"), F.col("body"), F.lit("</body></html>")).alias("html"))


def report_render_html(spark: SparkSession, root: str, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> DataFrame:
    """HTML of every report due in the range."""
    return render_html(spark, finished_table(spark, root, first, last))


def outbox_messages(status: DataFrame, html: DataFrame) -> DataFrame:
    ok = F.col("status") == "ok"
    subject = F.concat_ws(" ", F.col("market"), F.date_format("run_date", "yyyy-MM-dd"))
    alert = F.concat(F.lit("Report "), F.col("report"), F.lit(" for "), F.date_format("run_date", "yyyy-MM-dd"),
                     F.lit(" was not sent: status "), F.col("status"), F.lit(" (day rows "),
                     F.col("day_rows").cast("string"), F.lit(", mtd rows "), F.col("mtd_rows").cast("string"),
                     F.lit(")."))
    body = F.when(ok & F.col("html").isNotNull() & (F.length("html") > 0), F.col("html")).otherwise(alert)
    return (status.join(html.drop("market"), ["report", "run_date"], "left")
            .select("report", "run_date", "status",
                    F.when(ok, F.lit("readers")).otherwise(F.lit("operators")).alias("audience"),
                    F.when(ok, F.lit("report")).otherwise(F.lit("alert")).alias("kind"),
                    subject.alias("subject"), body.alias("body")))


def report_outbox(spark: SparkSession, root: str, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN,
                  outbox_path: str | None = None) -> DataFrame:
    """One message per due report and run date, written to the outbox table
    (partitions of the same report and run date are replaced on rerun)."""
    table = finished_table(spark, root, first, last)
    messages = outbox_messages(status_of(spark, root, table, first, last), render_html(spark, table))
    path = outbox_path or scratch_path(spark, "report_outbox")
    write_partitions(messages, path, ["report", "run_date"])
    out = spark.read.parquet(path).where(F.col("run_date").between(F.lit(first), F.lit(last)))
    return out.select("report", "run_date", "status", "audience", "kind", "subject", "body")


def sales_line_ingest(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Read every market source with its declared schema and write one
    canonical signed sales-line table partitioned by market and business date."""
    from .sales_lines import canonical_sales_lines

    path = table_path or scratch_path(spark, "sales_line")
    write_partitions(canonical_sales_lines(spark, root), path, ["market", "business_date"], rows_per_file=LARGE_FILE)
    return spark.read.parquet(path)
