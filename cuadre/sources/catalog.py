"""Checked reads of the raw sources.

Every source is read from ``<root>/<name>.parquet`` (a file or a folder of
files). Before any job uses it, the schema in the footer of each of its files is
compared with the declared one, so a file with renamed, missing or retyped columns
is rejected instead of silently producing NULLs. The footers of a folder are read
by a Spark job.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from .schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source file does not carry the declared columns and types."""


def source_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_schema(name: str, actual, declared) -> None:
    want = {f.name: f.dataType for f in declared.fields}
    got = {f.name: f.dataType for f in actual.fields}
    missing = sorted(set(want) - set(got))
    retyped = sorted(n for n in want if n in got and got[n] != want[n])
    if missing or retyped:
        detail = []
        if missing:
            detail.append(f"missing {missing}")
        for n in retyped:
            detail.append(f"{n}: {got[n].simpleString()} instead of {want[n].simpleString()}")
        raise SchemaMismatch(f"{name}: " + "; ".join(detail))


def _faults(name: str, declared) -> object:
    """A function from paths of files to what is wrong with their footers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as fs
        import pyarrow.parquet as pq

        for batch in batches:
            faults = []
            for path in batch.column("path").to_pylist():
                system, place = fs.FileSystem.from_uri(path.replace("file:///", "/").replace("file:/", "/"))
                with system.open_input_file(place) as file:
                    schema = from_arrow_schema(pq.read_schema(file), prefer_timestamp_ntz=True)
                try:
                    check_schema(name, schema, declared)
                except SchemaMismatch as fault:
                    faults.append(f"{fault} ({path})")
            yield pa.RecordBatch.from_arrays([pa.array(faults, pa.string())], ["fault"])

    return check


def check_files(spark: SparkSession, name: str, path: str) -> None:
    """Raise :class:`SchemaMismatch` if a file under ``path`` does not carry the columns
    and types of the source ``name``. On file systems that Arrow cannot open, Spark compares
    the types of all files, but cannot see that one lacks a column."""
    declared = SCHEMAS[name]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(path).select("path"))
    known = path.split("://")[0] in ("file", "s3", "gs", "hdfs") or "://" not in path
    if not known or len(files.take(2)) < 2:
        check_schema(name, spark.read.option("mergeSchema", str(not known).lower()).parquet(path).schema, declared)
        return
    fault = files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(_faults(name, declared), "fault string").first()
    if fault:
        raise SchemaMismatch(fault.fault)


# Footer schemas already checked, by path and the files' sizes and times.
_CHECKED: dict[tuple, bool] = {}


def _fingerprint(path: str) -> tuple:
    if os.path.isdir(path):
        entries = sorted(os.scandir(path), key=lambda e: e.name)
        return tuple((e.name, e.stat().st_size, e.stat().st_mtime_ns) for e in entries if e.is_file())
    if os.path.exists(path):
        st = os.stat(path)
        return (st.st_size, st.st_mtime_ns)
    return ()


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a declared source, rejecting files whose schema does not match.

    The footer check runs once per set of files; a changed file is checked
    again.
    """
    declared = SCHEMAS[name]
    path = source_path(root, name)
    key = (path, _fingerprint(path)) if "://" not in path else None
    if key is None or key not in _CHECKED:
        check_files(spark, name, path)
        if key is not None:
            _CHECKED[key] = True
    return spark.read.schema(declared).parquet(path)


def read_sources(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, root, n) for n in names]
