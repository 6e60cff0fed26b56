"""Merging, streaming restarts, reruns, schema checks and approximate counts."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from cuadre.plans import operations, pos, pos_analytics, pos_merge, quality
from cuadre.sources import SchemaMismatch, read_source
from cuadre.streaming import jobs


def _copy_tables(src: str, dst: str, names) -> str:
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src, f"{n}.parquet"), os.path.join(dst, f"{n}.parquet"))
    return dst


def test_pos_order_merge_is_order_free_and_idempotent(spark, small, tmp_path):
    orders = read_source(spark, small, "pos_order")
    late = orders.where(F.col("id") % 3 == 0)
    early = orders.where(F.col("id") % 3 != 0)
    table = str(tmp_path / "current")
    pos_merge.merge_pos_orders(spark, table, late)
    pos_merge.merge_pos_orders(spark, table, early)
    merged = pos_merge.merge_pos_orders(spark, table, late)  # the same batch again
    once = pos.pos_order_current(spark, small)
    assert rows_of([tuple(r) for r in merged.collect()]) == rows_of([tuple(r) for r in once.collect()])


def test_till_stream_restart_counts_every_row_once(spark, small, tmp_path):
    src = tmp_path / "src"
    root = _copy_tables(small, str(src), ["pos_config"])
    landing = src / "till_txn.parquet"
    till = read_source(spark, small, "till_txn")
    halves = [till.where(F.col("id") % 2 == 0), till.where(F.col("id") % 2 == 1)]
    halves[0].coalesce(1).write.parquet(str(landing / "part=a"))
    state = str(tmp_path / "state")
    jobs.stream_till_day_sales(spark, root, state_dir=state)
    halves[1].coalesce(1).write.parquet(str(landing / "part=b"))
    resumed = jobs.stream_till_day_sales(spark, root, state_dir=state)
    full = jobs.stream_till_day_sales(spark, _copy_tables(small, str(tmp_path / "one"), ["pos_config", "till_txn"]),
                                      state_dir=str(tmp_path / "state_one"))
    assert rows_of([tuple(r) for r in resumed.collect()]) == rows_of([tuple(r) for r in full.collect()])


def test_pos_stream_matches_batch_with_repeats(spark, small, tmp_path):
    src = tmp_path / "src"
    root = _copy_tables(small, str(src), ["pos_config", "pos_order", "product"])
    landing = src / "pos_order_line.parquet"
    lines = read_source(spark, small, "pos_order_line")
    # The second file repeats part of the first: delivered twice, counted once.
    lines.where(F.col("id") % 2 == 0).coalesce(1).write.parquet(str(landing / "part=a"))
    lines.where((F.col("id") % 2 == 1) | (F.col("id") % 10 == 0)).coalesce(1).write.parquet(str(landing / "part=b"))
    got = jobs.stream_pos_day_totals(spark, root, state_dir=str(tmp_path / "state"), files_per_batch=1)
    want = pos.store_business_day_sales(spark, small)
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in want.collect()])


def test_backfill_rerun_replaces_partitions(spark, small, tmp_path):
    table = str(tmp_path / "reports")
    first, last = dt.date(2024, 6, 1), dt.date(2024, 6, 3)
    a = operations.report_backfill(spark, small, first, last, table_path=table).count()
    b = operations.report_backfill(spark, small, dt.date(2024, 6, 2), dt.date(2024, 6, 3), table_path=table)
    after = operations.read_report_table(spark, table, first, last)
    assert after.count() == a and b.count() < a
    reports = {r.report for r in after.select("report").distinct().collect()}
    assert {"report_bo_month", "report_gt_month", "report_mx_all_units", "report_sv", "report_cr"} <= reports
    status = operations.report_status(spark, small, first, last)
    assert status.count() == status.select("report", "run_date").distinct().count()
    outbox = spark.read.parquet(table + "_outbox")
    assert outbox.count() == outbox.select("report", "run_date").distinct().count() == status.count()
    assert {r.status for r in status.collect()} <= {"ok", "empty", "no_rate"}


def test_outbox_has_one_nonempty_message_per_report_and_date(spark, small, tmp_path):
    path = str(tmp_path / "outbox")
    first = last = dt.date(2024, 6, 1)
    operations.report_outbox(spark, small, first, last, outbox_path=path)
    out = operations.report_outbox(spark, small, first, last, outbox_path=path)  # rerun replaces
    rows = out.collect()
    assert len(rows) == len({(r.report, r.run_date) for r in rows}) == 12
    for r in rows:
        assert r.body and r.subject.endswith("2024-06-01")
        assert (r.audience, r.kind) == (("readers", "report") if r.status == "ok" else ("operators", "alert"))


def test_schema_mismatch_is_rejected(spark, small, tmp_path):
    bad = tmp_path / "bad"
    bad.mkdir()
    (read_source(spark, small, "till_txn").withColumn("total", F.col("total").cast("double"))
     .write.parquet(str(bad / "till_txn.parquet")))
    with pytest.raises(SchemaMismatch, match="total"):
        read_source(spark, str(bad), "till_txn")


def test_quality_audit_counts(spark, small, tmp_path):
    audit = {(r.table_name, r.check): (r.failed, r.total)
             for r in quality.write_quality_audit(spark, small, str(tmp_path / "audit"), "r1").collect()}
    lines = read_source(spark, small, "pos_order_line")
    assert audit[("pos_order_line", "null_product")] == (lines.where(F.col("product_id").isNull()).count(),
                                                          lines.count())
    assert audit[("pos_order_line", "exact_repeats")][0] == lines.count() - lines.distinct().count()
    assert len(audit) == 13


def test_approximate_counts_within_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    lines = pos.pos_sales_lines(spark, root)
    exact = {(r.market, r.d): r.n for r in lines.groupBy("market", F.col("line_business_date").alias("d"))
             .agg(F.count_distinct("order_id").alias("n")).collect()}
    for r in pos_analytics.approx_daily_tickets(spark, root).collect():
        assert abs(r.tickets - exact[(r.market, r.business_date)]) <= 0.03 * exact[(r.market, r.business_date)]
    heads = pos.current_headers(spark, root).join(lines.select(F.col("order_id").alias("id")).distinct(), "id")
    cust = {(r.store_id, r.month): r.n for r in heads.join(
        lines.select(F.col("order_id").alias("id"), "header_business_date").distinct(), "id")
        .groupBy(F.col("config_id").alias("store_id"), F.trunc("header_business_date", "MM").alias("month"))
        .agg(F.count_distinct("partner_id").alias("n")).collect()}
    for r in pos_analytics.approx_distinct_customers(spark, root).collect():
        n = cust[(r.store_id, r.month)]
        assert abs(r.customers - n) <= (2 if n < 40 else 0.05 * n)


def test_ticket_quantiles_are_amounts_within_rank_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    t = pos.ticket_summary(spark, root).where(F.col("state") == "invoiced")
    groups = {}
    for r in t.select("market", F.trunc("header_day", "MM").alias("m"), "amount").collect():
        groups.setdefault((r.market, r.m), []).append(r.amount)
    for r in pos_analytics.approx_ticket_quantiles(spark, root).collect():
        amounts = sorted(groups[(r.market, r.month)])
        assert r.tickets == len(amounts)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in amounts
            frac = sum(1 for a in amounts if a <= v) / len(amounts)
            assert abs(frac - q) <= 0.01 + 1 / len(amounts)
