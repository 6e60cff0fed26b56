"""Streams with URI roots, folder sources and batches without usable rows."""

import datetime as dt
import os
from decimal import Decimal

from cuadre.plans.quality import write_quality_audit
from cuadre.streaming import jobs
from tables import write_tables


def test_till_stream_by_uri(spark, tmp_path):
    day = dt.datetime(2024, 5, 1, 12)
    void = (1, "T1", "VE001", "ANU", day, Decimal("-1.000"), Decimal("-5.00"))
    root = write_tables(spark, str(tmp_path / "in"), {"till_txn": [void]})
    state = f"file://{tmp_path}/state"
    assert jobs.stream_till_day_sales(spark, f"file://{root}", state).isEmpty()
    more = [(2, "T2", "VE001", "VEN", day, Decimal("2.000"), Decimal("10.00"))]
    spark.createDataFrame(more, jobs.SCHEMAS["till_txn"]).write.mode("append").parquet(os.path.join(root, "till_txn.parquet"))
    got = jobs.stream_till_day_sales(spark, f"file://{root}", state).collect()
    assert [(r.store, r.sales, r.tickets) for r in got] == [("VE001", Decimal("10.00"), 1)]


def test_pos_stream_with_lines_of_unknown_orders(spark, tmp_path):
    line = (1, 99, None, "x", 1, dt.datetime(2024, 5, 1, 12), Decimal(1), Decimal(1), Decimal(0), Decimal(1))
    root = write_tables(spark, str(tmp_path / "in"), {"pos_order_line": [line]})
    assert jobs.stream_pos_day_totals(spark, f"file://{root}", f"file://{tmp_path}/state").isEmpty()


def test_audit_runs_stay_side_by_side(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "in"), {})
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        first = write_quality_audit(spark, root, str(tmp_path / "out"), "r1").count()
        write_quality_audit(spark, root, str(tmp_path / "out"), "r2")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    audit = spark.read.parquet(str(tmp_path / "out" / "audit"))
    assert audit.where("run_id = 'r1'").count() == first > 0
    assert audit.where("total is null or failed is null").isEmpty()
