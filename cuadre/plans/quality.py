"""Known-defect counts of the raw sources, checked before reports go out.

Each check is one aggregate over one table; all checks are combined into a
single small table ``(table_name, check, failed, total)``. The offending
rows of two checks (lines without a header, unreadable FX payloads) are
also written aside by :func:`write_quality_audit`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_source
from ..sources.fx_feed import quarantined_fx_payloads
from ..sources.sinks import write_partitions

AUDIT_COLUMNS = ["table_name", "check", "failed", "total"]


def _audit_row(table: str, check: str, counts: DataFrame) -> DataFrame:
    """``counts`` is a one-row frame with ``failed`` and ``total`` (NULL: 0)."""
    return counts.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                         *[F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c) for c in ("failed", "total")])


def _repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows minus distinct ``keys`` combinations, and all rows."""
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.sum(F.col("n") - 1).alias("failed"), F.sum("n").alias("total"))


def _count_where(df: DataFrame, pred) -> DataFrame:
    return df.agg(F.count(F.when(pred, 1)).alias("failed"), F.count(F.lit(1)).alias("total"))


def orphan_pos_lines(spark: SparkSession, root: str) -> DataFrame:
    """POS lines whose order has no header."""
    lines = read_source(spark, root, "pos_order_line")
    headers = read_source(spark, root, "pos_order").select(F.col("id").alias("order_id")).distinct()
    return lines.join(headers, "order_id", "left_anti")


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales-order lines whose order has no header."""
    lines = read_source(spark, root, "sale_order_line")
    headers = read_source(spark, root, "sale_order").select(F.col("id").alias("order_id"))
    return lines.join(headers, "order_id", "left_anti")


def _with_total(failed_rows: DataFrame, table: DataFrame) -> DataFrame:
    """Offending rows counted beside all rows of the table, in one aggregate."""
    tagged = failed_rows.select(F.lit(1).alias("_bad")).unionByName(table.select(F.lit(0).alias("_bad")))
    return tagged.agg(F.sum("_bad").alias("failed"), F.count(F.when(F.col("_bad") == 0, 1)).alias("total"))


def source_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the known defects of every raw source."""
    src = {n: read_source(spark, root, n) for n in
           ("pos_order", "pos_order_line", "sale_order_line", "ledger_line", "journal_line", "flat_invoice",
            "till_txn", "fx_snapshot", "pos_config")}
    rows = [_audit_row(n, "exact_repeats", _repeats(src[n], src[n].columns))
            for n in ("pos_order", "pos_order_line", "ledger_line", "flat_invoice", "till_txn")]
    rows.append(_audit_row("pos_order", "id_versions", _repeats(src["pos_order"], ["id"])))
    rows.append(_audit_row("pos_order_line", "orphan_lines",
                           _with_total(orphan_pos_lines(spark, root), src["pos_order_line"])))
    rows.append(_audit_row("sale_order_line", "orphan_lines",
                           _with_total(orphan_order_lines(spark, root), src["sale_order_line"])))
    rows.append(_audit_row("pos_order_line", "null_product",
                           _count_where(src["pos_order_line"], F.col("product_id").isNull())))
    late = (src["pos_order"].where(F.col("create_date") > F.col("date_order") + F.expr("INTERVAL 1 DAY"))
            .select("id").distinct())
    rows.append(_audit_row("pos_order", "late_sync", _with_total(late, src["pos_order"])))
    codes = src["pos_config"].select("market", F.col("code").alias("ocrcode")).withColumn("_known", F.lit(True))
    ledger = src["ledger_line"]
    distinct_lines = ledger.dropDuplicates(["market", "obj_type", "doc_entry", "vis_order"])
    unknown = (distinct_lines.join(codes, ["market", "ocrcode"], "left")
               .where(F.col("ocrcode").isNull() | (F.col("ocrcode") == "") | F.col("_known").isNull()))
    rows.append(_audit_row("ledger_line", "unknown_unit", _with_total(unknown, ledger)))
    ve_codes = (src["pos_config"].where(F.col("market") == "VE")
                .select(F.col("code").alias("c_localidad")).distinct())
    rows.append(_audit_row("till_txn", "unknown_store",
                           _with_total(src["till_txn"].join(ve_codes, "c_localidad", "left_anti"), src["till_txn"])))
    rows.append(_audit_row("fx_snapshot", "bad_payload",
                           _with_total(quarantined_fx_payloads(src["fx_snapshot"]), src["fx_snapshot"])))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def write_quality_audit(spark: SparkSession, root: str, out_dir: str, run_id: str) -> DataFrame:
    """Write this run's audit table and the quarantined rows under ``out_dir``.

    Each run writes its own ``run_id`` partition, replaced if the run is
    repeated; the quarantine tables hold the lines without a header and the
    unreadable FX payloads of the run.
    """
    audit = source_quality_audit(spark, root).withColumn("run_id", F.lit(run_id))
    write_partitions(audit, os.path.join(out_dir, "audit"), ["run_id"])
    quarantine = {
        "orphan_pos_lines": orphan_pos_lines(spark, root),
        "orphan_order_lines": orphan_order_lines(spark, root),
        "bad_fx_payloads": quarantined_fx_payloads(read_source(spark, root, "fx_snapshot")),
    }
    for name, df in quarantine.items():
        write_partitions(df.withColumn("run_id", F.lit(run_id)), os.path.join(out_dir, "quarantine", name), ["run_id"])
    return spark.read.parquet(os.path.join(out_dir, "audit")).where(F.col("run_id") == run_id)
