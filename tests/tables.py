"""Small hand-made source tables for tests, written with the declared schemas."""

from __future__ import annotations

import os

from cuadre.sources import SCHEMAS


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write every declared source under ``folder`` (empty unless given rows)."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
