"""Current POS ticket headers kept by merging change-data-capture batches.

Two tables are kept: all distinct header versions seen so far (``versions/``) and the
current version of each ticket (``current/``). Both are divided into buckets by ticket id.
A batch touches the buckets of its ids: only these are read, merged and written again,
each by one partition overwrite, and the files of all others stay as they are.

A batch adds only versions not stored yet, and the current version is chosen from all of
a ticket's versions. So applying a batch twice changes nothing, an older version that
arrives late never replaces a newer one, and results are those of one run over all batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versions import latest_version, state_rank
from ..session import materialize
from ..sources.files import exists
from ..sources.sinks import LARGE_FILE, write_partitions
from .pos import POS_ORDER_COLUMNS

CURRENT_COLUMNS = [*POS_ORDER_COLUMNS, "versions"]
#: Tickets made one after another also change together, so a bucket is a run of this many ids.
BUCKET_IDS = 1_000_000


def current_from_versions(versions: DataFrame) -> DataFrame:
    """One row per id from distinct versions: the greatest version and the
    number of distinct versions."""
    best = latest_version(versions, "id", POS_ORDER_COLUMNS,
                          [F.col("write_date"), state_rank(F.col("state"))])
    counts = versions.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("versions"))
    return best.join(counts, "id").select(*CURRENT_COLUMNS)


def merge_pos_orders(spark: SparkSession, table_dir: str, batch: DataFrame, bucket_ids: int = BUCKET_IDS) -> DataFrame:
    """Fold a batch of ``pos_order`` rows into the tables under ``table_dir`` and return
    the current table. ``bucket_ids`` must stay the same for one table.

    If a merge stops between its two writes, running the batch again mends the table.
    """
    versions_path, current_path = os.path.join(table_dir, "versions"), os.path.join(table_dir, "current")
    fresh = batch.select(*POS_ORDER_COLUMNS, F.floor(F.col("id") / bucket_ids).alias("bucket"))
    if exists(spark, versions_path):
        touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
        stored = spark.read.parquet(versions_path).where(F.col("bucket").isin(touched))
        fresh = fresh.unionByName(stored.select(*fresh.columns))
    merged = materialize(fresh.distinct(), "versions")
    write_partitions(merged, versions_path, ["bucket"], rows_per_file=LARGE_FILE)
    current = current_from_versions(merged).withColumn("bucket", F.floor(F.col("id") / bucket_ids))
    write_partitions(current, current_path, ["bucket"], rows_per_file=LARGE_FILE)
    return spark.read.parquet(current_path).select(*CURRENT_COLUMNS)
