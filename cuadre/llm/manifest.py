"""A Merkle tree over a dataset: one digest that vouches for every row.

Rows are leaves. Within a group (a source), each run of ``FANOUT`` neighbours is
hashed into a parent until one node is left, and the groups' tops are hashed in the
same way into the root. With a row's siblings on the way up, anyone can recompute the
root from that row alone and so tell whether it was altered.

A node lives on the row of its first leaf. Siblings of one level therefore stand a
fixed number of rows apart, and lag and lead columns fetch them; the slot in the run
and the run's length say which of them exist. ``LEVELS`` levels are computed inside a
block of rows, then the tops of the blocks go on as rows of the next pass. A large
group is many blocks, so no task sees a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .ordering import placed

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT ** LEVELS


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of some values as lower-case hex. Each is written as its length in
    bytes, a colon and its text, and NULL as ``-``, so no two rows look alike."""
    def written(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def _levels(nodes: DataFrame) -> DataFrame:
    """Hash the nodes of each block ``LEVELS`` levels up. Adds ``steps``, a row's
    siblings before and after it on each level, and ``top``, its block's top node."""
    block = Window.partitionBy("group", "block").orderBy("place")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = nodes.withColumn("_node", F.col("digest"))
    place, size = F.col("place"), F.col("size")
    steps = []
    for level in range(LEVELS):
        span = FANOUT ** level
        number = F.floor(place / span)
        slot = number % FANOUT
        length = F.least(F.lit(FANOUT), F.ceil(size / span) - number + slot)
        present = (size > span) & (place % span == 0)
        before = [F.when(slot >= k, F.lag("_node", k * span).over(block)) for k in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot + k < length, F.lead("_node", k * span).over(block)) for k in range(1, FANOUT)]
        out = out.withColumn("_sides", F.when(present, F.struct(F.concat_ws("", *before).alias("before"),
                                                                F.concat_ws("", *after).alias("after"))))
        parent = F.when(size <= span, F.col("_node")).when(
            present & (slot == 0), F.sha2(F.concat("_node", "_sides.after"), 256))
        steps.append(f"_step{level}")
        out = out.withColumn(steps[-1], F.last("_sides", ignorenulls=True).over(so_far)).withColumn("_node", parent)
    top = F.first("_node").over(block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (out.withColumn("top", top).withColumn("steps", F.filter(F.array(*steps), lambda s: s.isNotNull()))
            .drop("_node", "_sides", *steps))


def _climb(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes(group, place, size, digest, ...)`` with ``subroot`` (the top of the group),
    ``root`` and ``steps`` up to it. ``above`` finds the last two for the tops of groups."""
    nodes = materialize(nodes.withColumn("block", F.floor(F.col("place") / BLOCK)), "nodes")
    hashed = _levels(nodes)
    tops = hashed.where(F.col("place") % BLOCK == 0).select(
        "group", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"))
    if nodes.where(F.col("size") > BLOCK).isEmpty():
        upper = above(tops.select("group", "digest"))
    else:
        upper = _climb(tops, above)
    upper = upper.select("group", F.col("place").alias("block"), "subroot", "root", F.col("steps").alias("_above"))
    return hashed.join(upper, ["group", "block"]).withColumn("steps", F.concat("steps", "_above")).drop("_above", "block", "top")


def _over_groups(tops: DataFrame) -> DataFrame:
    """Hash the tops of all groups, in the order of their names, into the root."""
    names = tops.select(F.lit("").alias("group"), F.col("group").alias("_name"), "digest")
    done = _climb(placed(names, ["group"], ["_name"]), lambda root: root.select(
        "group", F.lit(0).alias("place"), F.col("digest").alias("subroot"), F.col("digest").alias("root"),
        F.expr("array()").cast("array<struct<before:string,after:string>>").alias("steps")))
    return done.select(F.col("_name").alias("group"), F.lit(0).alias("place"), F.col("digest").alias("subroot"), "root", "steps")


def manifest(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """``leaves`` (which have a ``digest``) with ``subroot``, ``root`` and ``steps``.

    Leaves of a group ascend by ``key``, NULL first, and those with equal keys by
    digest. Groups follow each other by the bytes of their names, and rows whose
    group is NULL form the first. ``steps`` has the concatenated digests of the siblings
    ``before`` and ``after`` a row on each level; a node without siblings has two empty
    texts. Repeated rows are leaves of their own. An empty table gives no rows. Other columns
    stay as they are, whatever their names.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("_row")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = leaves.select(name.alias("group"), F.col(key).alias("_key"), "digest", carried)
    done = _climb(placed(nodes, ["group"], ["_key", "digest"], ["group", "digest", "_row"]), _over_groups)
    return done.select("_row.*", "subroot", "root", "steps")


def root_from(digest: Column, steps: Column) -> Column:
    """The root that a row's digest leads to with the siblings in ``steps``."""
    return F.aggregate(steps, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings in ``steps``, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)
