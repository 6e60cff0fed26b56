"""WARC archives of web pages: written by Spark, and read back record by record.

Writing: payloads with the same digest are stored once, in the response of the page
with the largest id; the others become revisit records that refer to it.

Reading: tasks look for the record magic in slices of an archive. Each place where a
header can be read is a candidate, and its length gives the offset of its successor.
The magic may also stand inside a payload, so a candidate only counts if a chain of
successors leads to it from the start of the file. Chains are first followed inside
each slice; pointer jumping over the slices, with steps that double, then finds what
the file start reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, scratch_path
from .tables import table

END = "\r\n\r\n"
FILE_BYTES = 16 << 20
SLICE_BYTES = 4 << 20
MIN_REVISIT_BYTES = 0
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)[ \t]*\r$")


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record for each row of ``pages(page_id, url, html)``. NULL html has
    an empty payload. Line breaks in a URL become spaces, and pages without an id
    are always responses."""
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": base32_sha1(F.encode("html", "utf-8")), "size": F.octet_length("html")})
    # As tables these have known sizes, so Spark need not move payloads to join them.
    shared = materialize(rows.where((F.col("size") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull())
                         .groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("digest", "response"))
    rows = rows.join(shared, "digest", "left")
    revisit = F.coalesce((F.col("response") != F.col("page_id")) & (F.col("size") >= MIN_REVISIT_BYTES), F.lit(False))

    def name(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    fields = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
              F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
              F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
              F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
              F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("response"))),
              F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")).cast("string")), F.lit("")]
    record = F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    mean = rows.agg(F.avg(F.col("size") + 400)).first()[0] or 1
    # Every record ends with two line breaks, which are this writer's line end.
    (rows.select(record.alias("value")).write.option("lineSep", END)
     .option("maxRecordsPerFile", int(FILE_BYTES // mean) + 1).text(path))


def _header(data: bytes, at: int) -> tuple[int, int] | None:
    """Start of the payload and offset of the next record, if a header is here."""
    end = data.find(END.encode(), at)
    length = _LENGTH.search(data, at, end + 2) if end >= 0 else None
    return (end + 4, end + 8 + int(length[1])) if length else None


def candidates(data: bytes, start: int, stop: int) -> list[tuple[int, int]]:
    """``(offset, successor)`` of each possible record that starts in a slice."""
    found = []
    for match in _MAGIC.finditer(data, start, min(stop + 10, len(data))):
        header = _header(data, match.start()) if match.start() < stop else None
        if header and header[1] <= len(data):
            found.append((match.start(), header[1]))
    return found


def slice_exits(found: list[tuple[int, int]], stop: int) -> dict[int, int]:
    """Where the chain from each candidate leaves the slice: the first offset at
    ``stop`` or later, or one in the slice that is no candidate."""
    exits: dict[int, int] = {}
    for at, after in reversed(found):
        exits[at] = exits.get(after, after) if after < stop else after
    return exits


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def record_entries(spark: SparkSession, path: str) -> DataFrame:
    """``(path, offset)``: for each slice of each archive, the first real record."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                data = content.as_py()
                for start in range(0, len(data), SLICE_BYTES):
                    stop = min(start + SLICE_BYTES, len(data))
                    exits = slice_exits(candidates(data, start, stop), stop)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(exits), pa.string()), pa.array(list(exits), pa.int64()),
                         pa.array(list(exits.values()), pa.int64())], ["path", "offset", "next"])

    jumps = materialize(_archives(spark, path).mapInArrow(scan, "path string, offset long, next long"), "jumps")
    reached = materialize(jumps.where("offset = 0").select("path", "offset"))
    while True:
        step = reached.join(jumps, ["path", "offset"]).select("path", F.col("next").alias("offset"))
        new = step.join(jumps.select("path", "offset"), ["path", "offset"], "left_semi")
        more = materialize(reached.union(new).distinct())
        if more.count() == reached.count():
            return reached
        reached = more
        onward = jumps.select("path", F.col("offset").alias("next"), F.col("next").alias("far"))
        jumps = materialize(jumps.join(onward, ["path", "next"], "left")
                            .select("path", "offset", F.coalesce("far", "next").alias("next")))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``: ``record_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and, if
    wanted, ``payload``. Archives are read whole and may have up to 2 GB each."""
    entries = materialize(record_entries(spark, path).groupBy("path")
                          .agg(F.sort_array(F.collect_list("offset")).alias("entries")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data, rows = batch.column("content")[row].as_py(), []
                for at in batch.column("entries")[row].as_py():
                    stop = (at // SLICE_BYTES + 1) * SLICE_BYTES
                    while at < min(stop, len(data)) and (header := _header(data, at)):
                        fields = dict(x.split(": ", 1) for x in data[at:header[0] - 4].decode().split("\r\n")[1:])
                        payload = data[header[0]:header[1] - 4]
                        rows.append({
                            "record_id": fields.get("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
                            "record_type": fields.get("WARC-Type"), "refers_to": fields.get("WARC-Refers-To"),
                            "payload_bytes": len(payload), "payload": payload if payloads else None,
                            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()})
                        at = header[1]
                for a in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_pylist(rows[a:a + 1000], schema=kinds)

    kinds = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("payload", pa.binary())])
    return _archives(spark, path).join(entries, "path").mapInArrow(
        read, "record_id string, url string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read the archives back. A revisit has the size and
    digest of the payload it refers to."""
    path = scratch_path(spark, "warc")
    pages = table(spark, root, "pages")
    write_archives(pages, path)
    records = materialize(read_archives(spark, path, payloads=False).drop("payload"), "records")
    full = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"),
        F.col("payload_digest").alias("digest"))
    full = full.join(records.select("refers_to").distinct(), "refers_to", "left_semi").dropDuplicates(["refers_to"])

    def number(column: str) -> Column:
        return F.try_to_number(F.regexp_extract(column, r"^<urn:page:(.+)>$", 1), F.lit("S" + "9" * 19)).cast("long")

    return records.join(full, "refers_to", "left").select(
        number("record_id").alias("page_id"), F.coalesce("bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("digest", "payload_digest").alias("payload_digest"), "record_type",
        number("refers_to").alias("refers_to"))
