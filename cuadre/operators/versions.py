"""Pick the current version of each key from a change-data-capture export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Life cycle of a POS ticket; on equal write times the later state wins.
POS_STATES = ["draft", "paid", "done", "invoiced", "cancel"]


def state_rank(state: Column, order: Sequence[str] = POS_STATES) -> Column:
    expr = F.lit(-1)
    for i, s in enumerate(order):
        expr = F.when(state == s, F.lit(i)).otherwise(expr)
    return expr


def latest_version(df: DataFrame, key: str, keep: Sequence[str],
                   order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the ``keep`` columns of its greatest version.

    ``order`` ranks versions (greatest wins). The kept columns are appended
    to the ordering, so ties between rows that are not copies still resolve
    the same way on every run. ``max_by`` is a plain aggregate, so each
    partition keeps only its best candidate before the shuffle.
    """
    cols = [c for c in keep if c != key]
    rank = F.struct(*order, *[F.col(c) for c in cols])
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_v")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])
