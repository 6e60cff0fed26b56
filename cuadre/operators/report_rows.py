"""Assembly of report rows: numbering, section subtotals and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_KEYS = ["market", "run_date", "period"]


def conform(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` (name, type) in order, NULL where ``df`` lacks one."""
    have = set(df.columns)
    return df.select(*[(F.col(n) if n in have else F.lit(None)).cast(t).alias(n) for n, t in columns])


def number_rows(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str = "row_no") -> DataFrame:
    """1-based row numbers in report order within each partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def sum_rows(details: DataFrame, keys: Sequence[str], sums: Sequence[str],
             expected: DataFrame | None = None) -> DataFrame:
    """Sums of ``sums`` per ``keys``; keys in ``expected`` without details get 0."""
    types = {f.name: f.dataType for f in details.schema.fields}
    agg = details.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    if expected is not None:
        agg = expected.select(*keys).distinct().join(agg, list(keys), "left")
        agg = agg.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in sums])
    return agg.select(*keys, *[F.col(c).cast(_sum_type(types[c])).alias(c) for c in sums])


def _sum_type(t: T.DataType) -> T.DataType:
    if isinstance(t, T.DecimalType):
        return T.DecimalType(18, t.scale)
    if isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return T.LongType()
    return t


def with_totals(details: DataFrame, sums: Sequence[str], expected: DataFrame | None,
                sections: bool = False, expected_sections: DataFrame | None = None,
                keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Append a total row per report period and, with ``sections``, a subtotal
    per section. Totals carry ``section = 'all'`` and ``row_type = 'total'``;
    subtotals keep their section with ``row_type = 'subtotal'``. Both have a
    NULL store and NULL ``row_no``. Ratios are left to the caller, computed
    from the summed columns of each row.
    """
    total = (sum_rows(details, keys, sums, expected)
             .withColumn("section", F.lit("all")).withColumn("row_type", F.lit("total")))
    parts = [details.withColumn("row_type", F.lit("detail")), total]
    if sections:
        sub = (sum_rows(details, [*keys, "section"], sums, expected_sections)
               .withColumn("row_type", F.lit("subtotal")))
        parts.insert(1, sub)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
