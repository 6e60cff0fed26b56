"""The tree of common openings of conversations.

Conversations that start with the same turns share the nodes of those turns, so the
tree shows how much of a corpus is repeated openings, and what a cache of prefixes would
save. A node is named by the digest of its turns from the first on. Digests of longer
openings follow from those of shorter ones, so long conversations can be cut into bands
of ``BAND`` turns and handled apart.

Sums over subtrees are taken in shards. A shard holds some conversations' paths; its
nodes get slots in flat arrays by a minimal perfect hash of their digests, each slot
checked against the digest itself. Counts are scattered into the arrays and passed on to
parent slots from the deepest nodes up. Each node counts in one shard, that of its smallest
conversation, and what the shards found is added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .ordering import placed
from .words import mixed

BAND = 4096
SHARD_ROWS = 200_000
_SUMS = ["n_children", "n_leaves", "saved_tokens"]


class SlotTable:
    """A minimal perfect hash: each of some distinct keys (pairs of numbers) has a slot
    of its own, and there are as many slots as keys. Keys that meet in one level's
    table move on to the next level."""

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        left, used = np.arange(len(a)), 0
        while len(left):
            at = self._place(a[left], b[left], len(self.levels), 2 * len(left))
            taken = np.bincount(at, minlength=2 * len(left)) == 1
            slots = used + np.cumsum(taken) - 1
            alone = taken[at]
            self.a[slots[at[alone]]], self.b[slots[at[alone]]] = a[left[alone]], b[left[alone]]
            self.levels.append((taken, slots))
            used += int(alone.sum())
            left = left[~alone]

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(a.view(np.uint64) + mixed(b.view(np.uint64) + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 where the slot holds another key."""
        found, left = np.full(len(a), -1), np.arange(len(a))
        for level, (taken, slots) in enumerate(self.levels):
            at = self._place(a[left], b[left], level, len(taken))
            hit = left[taken[at]]
            slot = slots[at[taken[at]]]
            found[hit] = np.where((self.a[slot] == a[hit]) & (self.b[slot] == b[hit]), slot, -1)
            left = left[~taken[at]]
        return found


def _shard_sums(shard: pa.Table, band: int) -> pa.Table:
    """What a shard adds to ``_SUMS`` of each of its nodes and of their parents."""
    a, b, up_a, up_b, depth, child, leaf, saved = (
        shard.column(c).to_numpy() for c in ("a", "b", "up_a", "up_b", "depth", "child", "leaf", "saved"))
    keys = np.unique(np.concatenate([np.column_stack([a, b]), np.column_stack([up_a, up_b])]), axis=0)
    nodes = SlotTable(keys[:, 0].copy(), keys[:, 1].copy())
    own, above = nodes.find(a, b), nodes.find(up_a, up_b)
    parent, level = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
    parent[own], level[own] = above, depth
    sums = np.zeros((3, len(keys)), np.int64)
    np.add.at(sums[0], above, child)
    np.add.at(sums[1], own, leaf)
    np.add.at(sums[2], own, saved)
    known = np.unique(own)
    known = known[np.argsort(-level[known], kind="stable")]
    for same in np.split(known, np.flatnonzero(np.diff(level[known])) + 1):
        # What comes from deeper bands is already in the band above.
        if len(same) and level[same[0]] % band:
            np.add.at(sums[1], parent[same], sums[1][same])
            np.add.at(sums[2], parent[same], sums[2][same])
    some = sums.any(0)
    return pa.table([nodes.a[some], nodes.b[some], *sums[:, some]], ["a", "b", *_SUMS])


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node of every conversation at every depth: its digest ``(a, b)``, its parent's,
    the bytes of its last text, and whether the conversation ends there."""
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    said = said.withColumns({"x": F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"),
                             "y": F.conv(F.substring(digest, 16, 15), 16, 10).cast("long"),
                             "bytes": F.octet_length("text").cast("long")})
    said = placed(said, ["conv_id"], ["turn", "role", "text"], ["conv_id", "x", "y", "bytes"])
    depth = F.col("place") + 1
    said = said.select("conv_id", "size", "bytes", depth.alias("depth"), F.floor(depth / BAND).alias("band"),
                       F.xxhash64("x", "y", "place").alias("x"), F.xxhash64("place", "y", "x").alias("y"))
    whole = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    earlier = said.groupBy("conv_id", "band").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).select(
        "conv_id", "band", *[F.coalesce(F.bit_xor(c).over(whole), F.lit(0)).alias(f"before_{c}") for c in "xy"])
    band = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    node = {n: F.bit_xor(c).over(band).bitwiseXOR(F.col(f"before_{c}")) for n, c in (("a", "x"), ("b", "y"))}
    deep = (said.join(earlier, ["conv_id", "band"]).withColumns(node)
            .select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"), F.col("b").bitwiseXOR(F.col("y")).alias("up_b"),
                    "bytes", (F.col("depth") == F.col("size")).alias("ends")))
    deep = materialize(deep, "paths")
    talking = deep.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(talking, "conv_id", "left_anti")
    nought = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "up_a", "up_b", "bytes")]
    return deep.unionByName(talking.unionByName(silent.withColumn("ends", F.lit(True))).select("conv_id", *nought, "ends"))


def _subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``_SUMS`` of each node."""
    own = nodes.select(F.col("first").alias("conv_id"), "depth", (F.col("depth") > 0).cast("long").alias("child"),
                       (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    # A band passes its sums to the last turn of each band before it.
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (own.groupBy("conv_id", F.floor(F.col("depth") / BAND).alias("band")).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
               .unionByName(paths.where((F.col("depth") > 0) & (F.col("depth") % BAND == 0)).select(
                   "conv_id", (F.col("depth") / BAND - 1).cast("long").alias("band"), F.lit(0).alias("leaf"), F.lit(0).alias("saved")))
               .groupBy("conv_id", "band").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
               .select("conv_id", ((F.col("band") + 1) * BAND - 1).alias("depth"), F.lit(0).cast("long").alias("child"),
                       F.sum("leaf").over(deeper).alias("leaf"), F.sum("saved").over(deeper).alias("saved"))
               .where("leaf > 0 or saved > 0"))
    shards = max(1, -(-paths.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("conv_id", F.floor(F.col("depth") / BAND)), F.lit(shards)).alias("shard")
    rows = paths.join(own.unionByName(carried), ["conv_id", "depth"], "left").select(
        shard, "a", "b", "up_a", "up_b", "depth", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("child", "leaf", "saved")])
    band = BAND

    def sums(group: pa.Table) -> pa.Table:
        return _shard_sums(group, band)

    found = rows.groupBy("shard").applyInArrow(sums, "a long, b long, " + ", ".join(f"{c} long" for c in _SUMS))
    return found.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in _SUMS])


def _ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at a node, joined by
    commas. Ids are joined in blocks first, and the hash then runs over the blocks."""
    ends = placed(paths.where("ends").select("a", "b", "conv_id"), ["a", "b"], ["conv_id"])
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = (ends.groupBy("a", "b", F.floor(F.col("place") / BAND).alias("block")).agg(ids.alias("ids"))
              .repartition("a", "b").sortWithinPartitions("a", "b", "block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            done = []
            for a, b, text in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if node == (a, b):
                    total.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, total.hexdigest()))
                node, total = (a, b), hashlib.sha256(text.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, total.hexdigest())])

    return blocks.mapInArrow(run, "a long, b long, ends_sha256 string")


def _rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, text = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())],
                                      ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of ``turns(conv_id, turn, role, text)``.

    Columns: ``conv_id`` (the smallest conversation with that opening), ``depth`` (its
    number of turns; 0 is the root), ``parent_conv_id`` (that of the opening without its last
    turn), ``n_convs``, ``n_children``, ``n_leaves`` (openings below it or itself that no
    conversation continues), ``saved_tokens`` (bytes of last texts that come up again, summed
    over the subtree) and ``ends_sha256`` (a digest of the ids of conversations that end there).

    Turns are taken by ``turn``, NULL first, then by role and text; NULL roles and texts are
    empty, and repeated rows are turns of their own. Rows without ``conv_id`` are left out.
    ``conversations(conv_id)`` may name conversations that have no turns. Other columns are
    ignored. Without conversations there are no rows.
    """
    paths = materialize(_paths(turns, turns if conversations is None else conversations), "paths")
    nodes = materialize(paths.groupBy("a", "b").agg(
        F.min("conv_id").alias("first"), F.min("depth").alias("depth"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"),
        F.min("bytes").alias("bytes"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends")), "nodes")
    above = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("first").alias("above"))
    out = (nodes.join(_subtree_sums(paths, nodes), ["a", "b"], "left").join(_ends(paths), ["a", "b"], "left")
           .join(above, ["up_a", "up_b"], "left"))
    return out.select(
        F.col("first").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.col("above")).alias("parent_conv_id"), "n_convs",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in _SUMS],
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
