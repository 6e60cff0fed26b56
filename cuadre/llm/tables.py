"""Reading of the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them, by the
    checksum of the id. A document without an id is neither."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1
