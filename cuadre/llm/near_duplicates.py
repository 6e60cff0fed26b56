"""Near-duplicate documents by MinHash signatures and an inverted join.

A document is the set of its five-word shingles. Two documents are linked when
their sets share at least 75 % of their union.

1. One pass over the texts gives each document a fingerprint of its set and 32
   MinHash coordinates. Equal sets become one node from here on, so a
   group of exact copies costs no more than one document.
2. Each node is posted under its coordinate values. Values that no
   other node has are dropped. A pair worth comparing has at least
   ``POSTED_MATCHES`` of them in common, so each node needs its rarest values
   only: such a pair meets under one of these.
3. Under each value all nodes are compared with a central one. What is then in
   one component needs no further comparison. The other nodes are compared with
   the next central one, ``CENTRES`` times in all.
4. Nodes under one value that are still in different components are compared
   pair by pair, in blocks, so no link between components is missed. A block also
   holds the least ``SAMPLE`` shingle hashes of each set, which for most texts is all of
   them. Many edits of one text are nearly similar enough to each other; the
   sample settles those pairs inside the block.

Posted nodes get a longer signature. Compared nodes with at least ``MATCHES`` of
its 512 coordinates in common are confirmed on their full sets. A pair at exactly 75 % is missed with odds of one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize
from .tables import table
from .words import mixed, text_slices, words_of

SHINGLE_WORDS = 5
COORDINATES = 512
MATCHES = 335
POSTED = 32
POSTED_MATCHES = 11
SIMILAR_PERCENT = 75
CENTRES = 2
BLOCK_NODES = 1000
SAMPLE = 2048
SAMPLED_PERCENT = 70

_STEPS = mixed(np.arange(101, 101 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_COORDINATE = mixed(np.arange(1001, 1001 + COORDINATES, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. Fewer than five words
    make one shingle, no words make none."""
    words = words_of(raw, offsets)
    h, n = words.hashes, len(words.hashes)
    full = np.zeros(max(0, n - SHINGLE_WORDS + 1), np.uint64)
    for k, step in enumerate(_STEPS):
        full += h[k:k + len(full)] * step
    full = mixed(full)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(full[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            sets.append(mixed((h[a:b] * _STEPS[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(full[:0])
    return sets


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """MinHash coordinates of non-empty sets, one row for each."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((len(sets), coordinates), np.uint64)
    for k, factor in enumerate(_COORDINATE[:coordinates]):
        found[:, k] = np.minimum.reduceat(flat * factor, starts)
    return found


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return mixed(np.array([mixed(s).sum() for s in sets], np.uint64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, raw, offsets in text_slices(batch.column(1)):
            sets = shingle_sets(raw, offsets)
            size = np.array([len(s) for s in sets], np.int64)
            full = [s for s in sets if len(s)]
            posted = _signatures(full, POSTED).reshape(-1) if full else np.zeros(0, np.uint64)
            ends = np.concatenate([[0], np.cumsum(size > 0) * POSTED]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), batch.column(2).slice(row, len(sets)), pa.array(size),
                 _longs(_set_ids(sets)), pa.ListArray.from_arrays(pa.array(ends), _longs(posted))],
                ["doc_id", "text_id", "n_shingles", "set_id", "posted"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, raw, offsets in text_slices(batch.column(0)):
            sets = [s for s in shingle_sets(raw, offsets) if len(s)]
            if sets:
                codes = (_signatures(sets, COORDINATES) >> np.uint64(20)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [_longs(_set_ids(sets)), pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array([(s[:SAMPLE] >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets], pa.binary()),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["set_id", "signature", "sample", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= SIMILAR_PERCENT * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COORDINATES)
                for c in ("sa", "sb"))
        yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(1) >= MATCHES))


def _may_be_similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets can be similar enough, by their samples. Sets within
    ``SAMPLE`` are compared whole. Of longer ones the hashes up to the end of the shorter
    range are compared, at least ``SAMPLE`` of the union; ``SAMPLED_PERCENT`` is
    five standard deviations below the wanted similarity. Hashes cut to 32 bits
    can only make sets look more alike."""
    ends = [s[-1] for s in (x, y) if len(s) == SAMPLE]
    if ends:
        x, y = (s[:np.searchsorted(s, min(ends), "right")] for s in (x, y))
    both = np.sort(np.concatenate([x, y]))
    common = np.count_nonzero(both[1:] == both[:-1])
    return 100 * common >= (SAMPLED_PERCENT if ends else SIMILAR_PERCENT) * (len(both) - common)


def _compare_block(block: pa.Table) -> pa.Table:
    """Pairs in different components with enough equal coordinates. A block of
    two chunks pairs one with the other, a block of one chunk with itself. A pair
    that meets under several values is found under the least of them."""
    i, j = block["i"][0].as_py(), block["j"][0].as_py()
    chunk = block["chunk"].to_numpy()
    ids, group, n = (block[c].to_numpy() for c in ("set_id", "group", "n"))
    codes = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
    samples = [np.frombuffer(s, np.uint32) for s in block["sample"].to_pylist()]
    value, values = block["value"][0].as_py(), [set(v) for v in block["values"].to_pylist()]
    right = np.flatnonzero(chunk == j)
    found = [(ids[:0], ids[:0])]
    for x in np.flatnonzero(chunk == i):
        y = right[(group[right] != group[x]) & (100 * np.minimum(n[right], n[x])
                                                >= SIMILAR_PERCENT * np.maximum(n[right], n[x]))]
        y = y[ids[y] > ids[x]] if i == j else y
        y = y[(codes[y] == codes[x]).sum(1) >= MATCHES]
        y = np.array([other for other in y if min(values[x] & values[other]) == value
                      and _may_be_similar(samples[x], samples[other])], np.int64)
        found.append((np.minimum(ids[y], ids[x]), np.maximum(ids[y], ids[x])))
    a, b = (np.concatenate(side) for side in zip(*found))
    return pa.table({"a": a, "b": b})


def _comparable(n: str, m: str):
    """Whether two set sizes allow the wanted similarity at all."""
    return F.expr(f"100 * least({n}, {m}) >= {SIMILAR_PERCENT} * greatest({n}, {m})")


def _likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` with enough equal coordinates."""
    a = sets.select(F.col("set_id").alias("a"), F.col("signature").alias("sa"))
    b = sets.select(F.col("set_id").alias("b"), F.col("signature").alias("sb"))
    return materialize(pairs.join(a, "a").join(b, "b").mapInArrow(_matching, "a long, b long"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return materialize(pairs.join(right, "b").join(left, "a").mapInArrow(_confirm, "a long, b long"))


def _posted(nodes: DataFrame) -> DataFrame:
    """``(value, set_id, n, weight)``: each node under its rarest shared
    coordinate values, as many as any partner with enough matches must meet.
    ``weight`` counts the nodes it shares values with: near copies of one text
    give that text the most."""
    all_posted = nodes.select("set_id", "n", F.explode("posted").alias("value"))
    shared = all_posted.groupBy("value").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    own = Window.partitionBy("set_id")
    return (all_posted.join(shared, "value")
            .withColumns({"place": F.row_number().over(own.orderBy("nodes", "value")),
                          "shared": F.count(F.lit(1)).over(own), "weight": F.sum("nodes").over(own)})
            .where(F.col("place") <= F.col("shared") - POSTED_MATCHES + 1)
            .select("value", "set_id", "n", "weight"))


def _unsettled(posted: DataFrame, component: DataFrame) -> DataFrame:
    """The rows of values whose nodes are in several components (``group``)."""
    rows = (posted.drop("group").join(component.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("group", F.coalesce("component", "set_id")).drop("component"))
    several = rows.groupBy("value").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo != hi")
    return materialize(rows.join(several.select("value"), "value"))


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _across(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of nodes under one value that are in different components and have
    enough equal coordinates. Long lists are cut into chunks of about
    ``BLOCK_NODES`` nodes, and each pair of chunks is one group."""
    chunks = rows.groupBy("value").agg(F.ceil(F.count(F.lit(1)) / BLOCK_NODES).cast("int").alias("chunks"))
    values = rows.groupBy("set_id").agg(F.collect_set("value").alias("values"))
    return (rows.join(chunks, "value").join(values, "set_id").join(sets.select("set_id", "signature", "sample"), "set_id")
            .withColumn("chunk", F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("value", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"),
                    "chunk", "set_id", "group", "n", "signature", "sample", "values")
            .groupBy("value", "i", "j").applyInArrow(_compare_block, "a long, b long"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups(node, component)`` after more links. A group needs no more than the links
    of its nodes to its least one, and without new links it stays as it is."""
    if links.isEmpty():
        return groups
    return connected_components(links.union(groups.select("node", "component")))


def _components(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """``(node, component)`` of all nodes that have links."""
    groups = None
    for _ in range(CENTRES):
        centre = (rows.groupBy("value").agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("centre"))
                  .join(rows.select("value", F.col("set_id").alias("centre"), F.col("n").alias("nc"),
                                    *([F.col("group").alias("gc")] if groups else [])), ["value", "centre"]))
        around = materialize(rows.join(centre, "value"))
        others = around.where("group != gc") if groups else around.where("set_id != centre")
        pairs = others.where(_comparable("n", "nc")).select(*_ordered("set_id", "centre")).distinct()
        found = _confirmed(_likely(pairs, sets), sets)
        groups = _joined(groups, found) if groups else connected_components(found)
        rows = _unsettled(around.where("set_id != centre").drop("centre", "nc", "gc"), groups)
    return _joined(groups, _confirmed(_across(rows, sets), sets))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: ``doc_id``, ``n_shingles``
    (size of its shingle set), ``component_id`` (smallest ``doc_id`` that links
    reach, itself included) and ``kept`` (whether that is the document itself).

    A NULL or blank text has no shingles and no links. Rows that repeat a
    ``doc_id`` are judged one by one, and only one text of a group is kept. A row
    without a ``doc_id`` is kept and stands outside all groups.
    """
    return _judged(docs).drop("text_id")


def _judged(docs: DataFrame) -> DataFrame:
    """The groups with a hash of each row's text (``text_id``), which tells rows
    of one ``doc_id`` apart."""
    sketches = materialize(docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")).mapInArrow(
        _sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_id long, n_shingles long, "
                 "set_id long, posted array<long>"), "sketches")
    nodes = materialize(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
                   .agg(F.min(F.struct("doc_id", "text_id")).alias("first"), F.first("n_shingles").alias("n"),
                        F.first("posted").alias("posted")), "nodes")
    posted = materialize(_posted(nodes), "posted")
    likely = nodes.join(posted.select("set_id").distinct(), "set_id", "left_semi").select("first.doc_id")
    sets = materialize(docs.select("doc_id", "text").join(likely, "doc_id", "left_semi").select("text")
                  .mapInArrow(_full_sets, "set_id long, signature binary, sample binary, shingles binary").dropDuplicates(["set_id"]), "sets")
    groups = _components(posted, sets)

    linked = nodes.select("set_id", "first").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    least = linked.where("component is not null").groupBy("component").agg(F.min("first").alias("least"))
    label = linked.join(least, "component", "left").select("set_id", F.coalesce("least", "first").alias("kept_row"))
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return (sketches.select("doc_id", "text_id", "n_shingles", "set_id").join(label, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("kept_row.doc_id")).alias("component_id"),
                    (alone | (F.struct("doc_id", "text_id") == F.col("kept_row"))).alias("kept"), "text_id"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(table(spark, root, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, and one of each
    set of rows alike in ``doc_id`` and ``text``."""
    dropped = (_judged(docs).where("not kept")
               .select(F.col("doc_id").alias("dropped_doc"), F.col("text_id").alias("dropped_text")).distinct())
    same = (docs["doc_id"] == dropped["dropped_doc"]) & (F.xxhash64(docs["text"]) == dropped["dropped_text"])
    return docs.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text"])
