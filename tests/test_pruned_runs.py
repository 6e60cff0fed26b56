"""Runs of single dates read little and return what the full run returns."""

import datetime as dt
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from cuadre.plans import (flat_till, gt_reports, ledger, ledger_reports, operations, pos_merge, pos_reports, schedule,
                          ticket_days)
from cuadre.sources import SchemaMismatch, read_source
from cuadre.sources.sinks import write_partitions

DATES = ["2024-03-01", "2024-06-15"]
REPORTS = [pos_reports.report_sv, pos_reports.report_mx, pos_reports.report_hn, pos_reports.report_bo_month,
           gt_reports.report_gt, gt_reports.report_gt_weekend, ledger_reports.report_cr, ledger_reports.report_pa,
           flat_till.report_pe, flat_till.report_ve]


def _rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_single_dates_equal_the_full_run(spark, small, report):
    full = report(spark, small).where(F.col("run_date").isin(DATES))
    assert _rows(report(spark, small, run_dates=DATES)) == _rows(full)


def test_dates_bound_the_scans(spark, small):
    day = [(dt.date(2024, 6, 1), dt.date(2024, 6, 14))]
    plans = {"GreaterThanOrEqual(create_date,2024-06-01T05:00)": ticket_days.ticket_days(spark, small, day, ["HN"]),
             "GreaterThanOrEqual(ref_date,2024-06-01)": ledger.journal_revenue(spark, small, day, ["PA"]),
             "GreaterThanOrEqual(doc_date,2024-06-01)": ledger.ledger_net_revenue(spark, small, day, ["CR"]),
             "GreaterThanOrEqual(document_date,2024-06-01T00:00)": flat_till.flat_invoices(spark, small, day),
             "GreaterThanOrEqual(f_fecha,2024-06-01T00:00)": flat_till.till_sales(spark, small, day)}
    for bound, rows in plans.items():
        assert bound in _plan(rows), bound


def test_many_lines_meet_headers_in_tasks_of_bounded_size(spark, small, monkeypatch):
    want = _rows(ticket_days.ticket_days(spark, small))
    monkeypatch.setattr(ticket_days, "LINES_PER_TASK", 5)
    got = ticket_days.ticket_days(spark, small)
    tasks = -(-read_source(spark, small, "pos_order_line").count() // 5)
    assert len(re.findall(rf"hashpartitioning\(order_id#\d+L?, {tasks}\), REPARTITION_BY_NUM", _plan(got))) == 2
    assert _rows(got) == want


def test_ticket_days_take_in_late_rows(spark, small, tmp_path):
    """Everything written after a moment arrives later; only months with such tickets are rewritten."""
    moment = dt.datetime(2024, 11, 20)
    early = tmp_path / "early"
    early.mkdir()
    for name in ("pos_config", "product"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), early)
    for name, time in (("pos_order", "write_date"), ("pos_order_line", "create_date")):
        read_source(spark, small, name).where(F.col(time) <= F.lit(moment).cast("timestamp_ntz")).write.parquet(str(early / f"{name}.parquet"))
    table = tmp_path / "table"
    ticket_days.store_ticket_days(spark, str(early), str(table))
    before = {p: p.stat().st_mtime_ns for p in table.rglob("*.parquet")}
    got = ticket_days.refresh_ticket_days(spark, small, str(table), moment)
    assert _rows(got) == _rows(ticket_days.ticket_days(spark, small).select(*got.columns))
    kept = [p for p, t in before.items() if p.exists() and p.stat().st_mtime_ns == t]
    assert any("month=2024-03" in str(p) for p in kept) and not any("month=2024-12" in str(p) for p in kept)


def test_operations_reuse_a_finished_backfill(spark, small, monkeypatch, tmp_path):
    first = last = dt.date(2024, 6, 3)
    operations.report_backfill(spark, small, first, last, table_path=str(tmp_path / "reports"))
    monkeypatch.setattr(operations, "run_backfill", lambda *a, **k: pytest.fail("a report was computed"))
    html = {r.report: r.html for r in operations.report_render_html(spark, small, first, last).collect()}
    assert operations.report_status(spark, small, first, last).count() == operations.report_outbox(spark, small, first, last).count() == 10
    titles = schedule.report_section_titles(spark, small, first, last).orderBy("position").collect()
    for report, text in html.items():
        heads = re.findall("<h3>(.*?)</h3>", text)
        assert heads and heads == [t.title for t in titles if t.report == report and t.title in heads]
    assert html["report_sv"].count("<h3>") == 2


def test_merge_leaves_other_buckets_alone(spark, small, tmp_path):
    orders = read_source(spark, small, "pos_order")
    low, high = orders.agg(F.min("id"), F.max("id")).first()
    width = (high - low) // 4 + 1
    pos_merge.merge_pos_orders(spark, str(tmp_path), orders, width)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    late = orders.where(F.col("id") == high).withColumn("write_date", F.lit("2030-01-01").cast("timestamp_ntz"))
    merged = pos_merge.merge_pos_orders(spark, str(tmp_path), late, width)
    changed = {p.parent.name for p, t in before.items() if not p.exists() or p.stat().st_mtime_ns != t}
    assert changed == {f"bucket={high // width}"}
    assert merged.where(F.col("id") == high).first().write_date.year == 2030


def test_one_bad_file_in_a_folder_is_rejected(spark, small, tmp_path):
    till = read_source(spark, small, "till_txn")
    place = str(tmp_path / "till_txn.parquet")
    till.repartition(3).write.parquet(place)
    assert read_source(spark, str(tmp_path), "till_txn").count() == till.count()
    till.limit(5).drop("total").coalesce(1).write.mode("append").parquet(place)
    with pytest.raises(SchemaMismatch, match="total"):
        read_source(spark, str(tmp_path), "till_txn")


def test_files_follow_the_size_of_a_partition(spark, tmp_path):
    rows = spark.range(0, 40_000, 1, 16).selectExpr("if(id = 0, null, id % 400 = 0) as rare", "id")
    write_partitions(rows, str(tmp_path), ["rare"], rows_per_file=10_000)
    assert {f.name: len(list(f.glob("*.parquet"))) for f in tmp_path.glob("rare=*")} == {
        "rare=true": 1, "rare=false": 4, "rare=__HIVE_DEFAULT_PARTITION__": 1}
    assert spark.read.parquet(str(tmp_path)).distinct().count() == 40_000
    operations.write_report(spark.createDataFrame([("SV", dt.date(2024, 1, 1), 1)], "market string, run_date date, n int"), str(tmp_path / "r"))
    assert len(list((tmp_path / "r" / "market=SV" / "run_date=2024-01-01").glob("*.parquet"))) == 1
