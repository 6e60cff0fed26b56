"""Writing job results: partitioned Parquet tables whose rerun partitions are
replaced, never appended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Rows of one file in tables of single sales or tickets: some hundred megabytes.
LARGE_FILE = 10_000_000


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                     rows_per_file: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing exactly the
    partitions present in ``df`` (dynamic partition overwrite). A stop and a
    rerun of the same partitions leaves no partial or doubled partition.

    Each partition has one file. Where partitions can be larger than a task should be,
    give ``rows_per_file``: rows are then counted first, and a partition gets as many files,
    and tasks, as its rows need.
    """
    most = 0  # no limit
    if rows_per_file is None:
        sized = df.repartition(*partition_by)
    else:
        df = materialize(df, "to_write")
        counts = df.groupBy(*[F.col(c).alias(f"_{c}") for c in partition_by]).agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
        same = F.lit(True)
        for c in partition_by:
            same = same & df[c].eqNullSafe(counts[f"_{c}"])
        numbered = df.withColumn("_row", F.monotonically_increasing_id()).join(counts, same)
        sized = (numbered.withColumn("_file", F.pmod(F.xxhash64("_row"), "_files"))
                 .repartition(*partition_by, "_file").select(*df.columns))
        most = rows_per_file * 5 // 4  # several files may fall to one task, and need not be even
    (sized.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", most).partitionBy(*partition_by).format(fmt).save(path))
