"""Approximate nearest vectors by cross-polytope hashing.

Each table turns unit vectors by fast pseudo-rotations (random signs and a Hadamard
transform, three times) and assigns them to the nearest signed axis. A query looks
into the buckets of its ``PROBES`` nearest axes in each table, and all vectors there
are compared exactly.

To search by inner product, vectors get one more component that brings them to a
common norm; the angle to a query then orders them by inner product. So that a few
long vectors do not make all others alike, norms are split into ranges, each at most
half of the one before, with buckets of their own. A query looks into all ranges. If
it finds fewer than wanted, it is compared with all vectors. Of equal
vectors only those with the smallest ids can be among the nearest, so the others
are not posted. Large buckets are cut into chunks, and each is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .tables import table
from .vectors import best_of, finite, matrix, one_per_id, ranked

TABLES = 20
PROBES = 12
CHUNK_ROWS = 4096
TURNS = 3
#: More than there are powers of two among floating-point numbers.
RANGES = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the length is a power of 2."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(x: np.ndarray, number: int, axes: int) -> np.ndarray:
    """For table ``number``, the ``axes`` nearest signed axes of each row."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng([number, width]).choice([-1.0, 1.0], (TURNS, width))
    for row in signs:
        x = hadamard(x * row)
    both = np.concatenate([x, -x], axis=1)
    axes = min(axes, both.shape[1])
    return np.argpartition(-both, axes - 1, axis=1)[:, :axes] if axes > 1 else both.argmax(1)[:, None]


def _posted(vectors: DataFrame, probes: int) -> DataFrame:
    """``(bucket, id, vector)``: each of ``vectors(id, vector, scale, range)`` under
    its nearest axes in each table. Queries (``probes`` over 1) have no additional
    component."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for n in np.unique(lengths):
                own = batch.filter(pa.array(lengths == n))
                x = matrix(own.column("vector"), np.float64)
                x /= own.column("scale").to_numpy()[:, None]
                rest = np.sqrt(np.maximum(0, 1 - (x ** 2).sum(1))) if probes == 1 else np.zeros(len(x))
                x = np.concatenate([x, rest[:, None]], axis=1)
                for t in range(TABLES):
                    axes = nearest_axes(x, t, probes)
                    at = pa.array(np.repeat(np.arange(len(x)), axes.shape[1]))
                    bucket = ((int(n) * TABLES + t) * (1 << 20) + axes.reshape(-1).astype(np.int64)) * RANGES
                    bucket += np.repeat(own.column("range").to_numpy(), axes.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket), own.column("id").take(at), own.column("vector").take(at)],
                        ["bucket", "id", "vector"])

    return vectors.select("id", "vector", "scale", "range").mapInArrow(post, f"bucket long, id long, vector {vectors.schema['vector'].dataType.simpleString()}")


def approximate_nearest(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """For each of ``vectors(id, vector)`` that ``is_query`` selects, the ``k``
    nearest found by inner product among the others of its length: ``query_id``,
    ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id. Zero
    vectors take no part."""
    squares = F.aggregate("vector", F.lit(0.0), lambda n, x: n + x.cast("double") * x)
    vectors = materialize(vectors.withColumn("norm", F.sqrt(squares)).where("norm > 0"), "vectors")
    width = F.size("vector").alias("width")
    top = vectors.groupBy(width).agg(F.max("norm").alias("top"))
    copies = Window.partitionBy("vector").orderBy("id")
    rows = materialize(
        vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).withColumn("width", width)
        .join(F.broadcast(top), "width").withColumn("range", F.floor(F.log2(F.col("top") / F.col("norm"))))
        .withColumn("scale", F.col("top") / F.pow(F.lit(2.0), "range")), "distinct")
    ranges = rows.groupBy("width").agg(F.collect_set("range").alias("ranges"))
    asking = vectors.where(is_query)
    probes = (_posted(asking.select("id", "vector", F.col("norm").alias("scale"), F.lit(0).cast("long").alias("range")), PROBES)
              .withColumn("width", width).join(F.broadcast(ranges), "width")
              .select("id", "vector", "bucket", F.explode("ranges").alias("range"))
              .select((F.col("bucket") + F.col("range")).alias("bucket"), "id", "vector"))
    found = materialize(_best_in_buckets(materialize(_posted(rows, 1), "posted"), materialize(probes, "probes"), k), "found")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = materialize(asking.join(full, "id", "left_anti").select(width.cast("long").alias("bucket"), "id", "vector"), "short")
    if short.isEmpty():
        return found
    everything = rows.select(F.col("width").cast("long").alias("bucket"), "id", "vector")
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(
        _best_in_buckets(everything, short, k))


def _best_in_buckets(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each query among those that share a bucket with it.
    Both are tables ``(bucket, id, vector)``."""
    chunks = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("chunks"))
    asked = queries.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("parts"))
    cut = chunks.join(asked, "bucket")

    def part(column: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(column))

    def every(column: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(column) - 1))

    rows = rows.join(cut, "bucket").select("bucket", part("chunks").alias("i"), every("parts").alias("j"), "id", "vector")
    queries = (queries.join(cut, "bucket")
               .select("bucket", every("chunks").alias("i"), part("parts").alias("j"), "id", "vector"))

    def search(asking: pa.Table, there: pa.Table) -> pa.Table:
        ids, others = asking["id"].to_numpy(), there["id"].to_numpy()
        if not len(ids) or not len(others):
            return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})
        x, y = matrix(asking["vector"], np.float64), matrix(there["vector"], np.float64)
        found = []
        for a in range(0, len(ids), 256):
            score = x[a:a + 256] @ y.T
            score[ids[a:a + 256, None] == others] = -np.inf
            # All ties of the last place stay in, so that the smaller id wins.
            least = np.partition(score, len(others) - k, axis=1)[:, len(others) - k] if len(others) > k \
                else np.full(len(score), -np.inf)
            at, to = np.nonzero((score >= least[:, None]) & (score > -np.inf))
            best = best_of(ids[a:a + 256][at], others[to], score[at, to], k)
            found.append((ids[a:a + 256][at][best], others[to][best], np.einsum("ij,ij->i", x[a + at[best]], y[to[best]])))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    keys = ["bucket", "i", "j"]
    hits = (queries.groupBy(*keys).cogroup(rows.groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score double"))
    return ranked(hits.dropDuplicates(["query_id", "vec_id"]), k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest found for every twentieth embedding. Vectors that are NULL,
    empty, zero or hold a NULL or non-finite component take no part, nor do rows
    without an id; of repeated ids the least vector counts."""
    rows = table(spark, root, "embeddings").where(finite("embedding"))
    return approximate_nearest(
        one_per_id(rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))),
        "id % 20 = 0", 20)
