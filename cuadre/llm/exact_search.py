"""Exact search for the highest inner products, pruned by segment statistics.

Each vector is cut into segments, and the mean and deviation of each segment are
kept at several resolutions. For segments of length L, the distance of two vectors
is at least the sum of L * ((difference of means)^2 + (difference of deviations)^2).
With the known norms this bounds their inner product from above. For each query, a
block of rows is bounded coarse to fine; only rows whose bound reaches the query's
k-th best score so far are looked at in the next resolution, and only what survives
the finest is compared exactly.

Queries and rows meet on a grid: each block of queries with each block of rows, in
a cell of its own, so no key is shared by all blocks. Blocks have a fixed size, so
memory does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .tables import table
from .vectors import finite, matrix, one_per_id, ranked

BLOCK_ROWS = 8192
BLOCK_QUERIES = 4096
RESOLUTIONS = (8, 32)


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of a vector's segments, each times the root of the
    segment's length. Their inner product bounds that of the vectors."""
    width = -(-x.shape[1] // segments)
    padded = np.pad(x, ((0, 0), (0, -x.shape[1] % width))).reshape(len(x), -1, width)
    return np.concatenate([padded.mean(2), padded.std(2)], axis=1) * np.sqrt(width)


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query id, row ids, scores)`` of the ``k`` best rows for each query."""
    exact = np.float64 if np.abs(rows).max(initial=1) * float(np.abs(queries).max(initial=1)) * rows.shape[1] < 2 ** 52 \
        else np.int64
    rows, queries = rows.astype(exact), queries.astype(exact)
    levels = [segment_statistics(rows, s) for s in RESOLUTIONS]
    query_levels = [segment_statistics(queries, s) for s in RESOLUTIONS]
    norms = np.linalg.norm(rows, axis=1)
    for i, own in enumerate(query_ids):
        slack = 1e-9 * (1 + norms * np.linalg.norm(queries[i]))
        bound = levels[0] @ query_levels[0][i] + slack
        bound[row_ids == own] = -np.inf
        likely = np.argpartition(-bound, min(4 * k, len(bound) - 1))[:4 * k]
        likely = likely[row_ids[likely] != own]
        score = rows[likely] @ queries[i]
        least = np.partition(score, len(score) - k)[len(score) - k] if len(score) >= k else -np.inf
        left = np.flatnonzero((bound >= least) & (bound > -np.inf))
        for level, query in zip(levels[1:], query_levels[1:]):
            left = left[level[left] @ query[i] + slack[left] >= least]
        score = rows[left] @ queries[i]
        best = np.lexsort((row_ids[left], -score))[:k]
        yield int(own), row_ids[left][best], score[best].astype(np.int64)


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` integer vectors of one length, in the narrowest
    integers that hold them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for n in np.unique(lengths):
                own = batch.filter(pa.array(lengths == n))
                for a in range(0, len(own), size):
                    part = own.slice(a, size)
                    x = matrix(part.column("vector"), np.int64)
                    kind = next(t for t in ("<i2", "<i4", "<i8")
                                if np.iinfo(t).min <= x.min() and x.max() <= np.iinfo(t).max)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(n)]), pa.array([part.column("id").to_numpy().astype("<i8").tobytes()]),
                         pa.array([x.astype(kind).tobytes()])],
                        ["width", "ids", "vectors"])

    return vectors.mapInArrow(pack, "width long, ids binary, vectors binary")


def _unpacked(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's vectors and their ids."""
    number = np.frombuffer(ids, "<i8")
    return np.frombuffer(vectors, f"<i{len(vectors) // (len(number) * width)}").reshape(-1, width), number


def top_inner_products(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """For each of ``vectors(id, vector)`` that ``is_query`` selects, its ``k``
    highest inner products with other vectors of its length: ``query_id``,
    ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id; fewer than
    ``k`` others give all of them. Vectors are arrays of long."""
    vectors = materialize(vectors, "vectors")
    total, asked = vectors.agg(F.count(F.lit(1)), F.count_if(F.expr(is_query))).first()
    bands, columns = -(-total // BLOCK_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    band, column = (F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int") for n in (bands, columns))
    rows = _packed(vectors, BLOCK_ROWS).select("width", band.alias("band"), every(columns).alias("column"), "ids", "vectors")
    queries = (_packed(vectors.where(is_query).repartition(columns, "id"), BLOCK_QUERIES)
               .select("width", every(bands).alias("band"), column.alias("column"),
                       F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = list(search_block(*_unpacked(row["query_ids"], row["queries"], row["width"]),
                                          *_unpacked(row["ids"], row["vectors"], row["width"]), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                     pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                    ["query_id", "vec_id", "score"])

    pairs = rows.join(queries.hint("shuffle_hash"), ["width", "band", "column"])
    return ranked(pairs.mapInArrow(search, "query_id long, vec_id long, score long"), k)


def nearest_quantised(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding, with all
    components as whole 256ths. Vectors that are NULL, empty or hold a NULL or
    non-finite component take no part, nor do rows without an id; of repeated ids
    the least vector counts."""
    rows = table(spark, root, "embeddings").where(finite("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    return top_inner_products(one_per_id(rows.select(F.col("vec_id").alias("id"), whole.alias("vector"))),
                              "id % 50 = 0", 5)
