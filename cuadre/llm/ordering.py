"""Places of rows in their groups, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def placed(rows: DataFrame, group: Sequence[str], order: Sequence[Column | str],
           keep: Sequence[str] | None = None) -> DataFrame:
    """``rows`` with ``place``, a row's position from 0 in its group, and ``size``,
    the number of rows of the group.

    Rows are sorted in ranges of group and order, so a large group lies in many
    ranges; what comes before each range is then added. ``group`` columns may not
    be NULL. Equal rows get any order. With ``keep``, only those columns stay.
    """
    keys = [*group, *order]
    ranges = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .select(*(keep or rows.columns), F.monotonically_increasing_id().alias("_at")), "ranges")
    ranges = ranges.withColumn("_range", F.shiftright("_at", 33))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy(*group, "_range").agg(F.min("_at").alias("_start"), F.count("*").alias("_rows"))
              .select(*group, "_range", "_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                      F.sum("_rows").over(whole).alias("size")))
    return (ranges.join(starts, [*group, "_range"])
            .withColumn("place", F.col("_at") - F.col("_start") + F.col("_before"))
            .drop("_at", "_range", "_start", "_before"))
