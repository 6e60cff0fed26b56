"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` to the end of each path, doubling the step each time,
    so the number of joins grows with the logarithm of the longest path."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = materialize(parents.join(above, "parent")
                             .select("node", F.col("above").alias("parent"),
                                     (F.col("above") != F.col("parent")).alias("moved")))
        parents = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, where the
    component is the least node that links reach.

    Each pass points every node at its least neighbour, follows those pointers
    to their ends, and merges what they join. At least half of the groups that
    still have links merge in a pass, and passes go on until no link joins two
    groups. Links to itself and rows with a NULL end are ignored; an empty
    table gives an empty result.
    """
    pair = links.where("a != b")
    pair = materialize(pair.select("a", "b").union(pair.select("b", "a")).distinct())
    result = None
    while not pair.isEmpty():
        parents = _roots(pair.groupBy(F.col("a").alias("node"))
                         .agg(F.min("b").alias("least"))
                         .select("node", F.least("node", "least").alias("parent")))
        if result is None:
            result = parents.select("node", F.col("parent").alias("component"))
        else:
            step = parents.select(F.col("node").alias("component"), "parent")
            result = materialize(result.join(step, "component", "left")
                                 .select("node", F.coalesce("parent", "component").alias("component")))
        a = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        b = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        pair = materialize(pair.join(a, "a").join(b, "b").where("pa != pb")
                           .select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct())
    return result if result is not None else pair.select(F.col("a").alias("node"), F.col("b").alias("component"))
