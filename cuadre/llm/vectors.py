"""Vectors of an embedding table as rows and as numpy blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there, not empty, and all its components are finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """``vectors(id, vector)`` with one row for each id: of repeated ids the least
    vector counts. Rows without an id are left out."""
    return vectors.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Vectors of one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(column), -1)


def best_of(query: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each query: highest score, then least id."""
    order = np.lexsort((found, -score, query))
    own = query[order]
    place = np.arange(len(own)) - np.searchsorted(own, own)
    return order[place < k]


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``hits(query_id, vec_id, score)`` for each query."""
    from pyspark.sql import Window

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
