"""Token ids of documents in files that give direct access to any token.

Ids are cut into bytes. Level 0 holds the low byte of every id. A bit for each
entry says whether the id goes on; its next byte is then in the following level,
at the place given by the number of such bits before it. A directory of these
counts for every ``RANK_BITS`` bits makes that number cheap, so one token is read
without decoding its neighbours (:func:`token_at`).

A table of segments holds the documents in ascending order of ``doc_id``. Each
write task makes one shard of segments, and only the token count of a shard
leaves the executors.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .tables import table

RANK_BITS = 512
SEGMENT_TOKENS = 1 << 20
END_ID = 2
MOST_UNITS = 1_000_000
UNITS_A_CALL = 500
#: A space before other than white space always starts a token of its own.
_CUT = re.compile(r" (?=\S)")
_NOT_PLAIN = re.compile(r" (?:\s|$)")


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of some ids: ``bytes``, ``more`` (bits) and ``ranks``."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more.astype(np.uint32), np.arange(0, len(rest), RANK_BITS))
        levels.append({"bytes": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": (np.cumsum(ones) - ones).astype(np.uint32).tobytes()})
        rest = rest[more] >> np.uint32(8)
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        low = np.frombuffer(level["bytes"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(low), bitorder="little").view(bool)
        low[more] |= ids << np.uint32(8)
        ids = low
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at ``place``, from one byte, bit and count of each level."""
    found = 0
    for depth, level in enumerate(levels):
        found |= level["bytes"][place] << (8 * depth)
        if not level["more"][place >> 3] >> (place & 7) & 1:
            break
        block = place // RANK_BITS
        before = int.from_bytes(level["more"][block * RANK_BITS // 8:place // 8 + 1], "little")
        before &= (1 << (place - block * RANK_BITS)) - 1
        place = int(np.frombuffer(level["ranks"], np.uint32)[block]) + before.bit_count()
    return found


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class UnitEncoder:
    """Byte-level BPE of texts, where a unit between spaces that was met before
    is not encoded again. Texts that hold an added token, such as an end mark, are
    encoded whole, for it can span or end units."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # In a byte-level vocabulary each character of a token stands for a byte.
        self.width = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self._forget()

    def _forget(self):
        self.numbers = _Numbers()
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, units: list[str | tuple[str]]) -> None:
        """Encode new units. Those after a space are joined in runs, for a call
        costs more than a unit; token widths then tell where each one ends."""
        runs, i = [], 0
        while i < len(units):
            j = i + 1
            while j < len(units) and j - i < UNITS_A_CALL and not isinstance(units[j], tuple):
                j += 1
            first = units[i][0] if isinstance(units[i], tuple) else " " + units[i]
            runs.append(" ".join([first, *units[i + 1:j]]))
            i = j
        found = [e.ids for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32, sum(map(len, found)))
        width = np.array([len(u[0].encode()) if isinstance(u, tuple) else len(u.encode()) + 1 for u in units], np.int64)
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(width), "left") + 1
        ends[np.cumsum(width) == 0] = 0
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        whole = [i for i, text in enumerate(texts) if any(token in text for token in self.added)]
        if not whole:
            return self._encode_units(texts)
        found = self.tokenizer.encode_batch_fast([texts[i] for i in whole], add_special_tokens=False)
        texts = texts.copy()
        for i in whole:
            texts[i] = ""
        ids, sizes = self._encode_units(texts)
        rows = np.split(ids, np.cumsum(sizes)[:-1])
        for i, own in zip(whole, found):
            rows[i] = np.array(own.ids, np.uint32)
        return np.concatenate(rows), np.array([len(r) for r in rows])

    def _encode_units(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.numbers) > MOST_UNITS:
            self._forget()
        known, units, sizes = len(self.numbers), [], []
        number = self.numbers.__getitem__
        for text in texts:
            parts = _CUT.split(text) if _NOT_PLAIN.search(text) else text.split(" ")
            units.append(number((parts[0],)))
            units.extend(map(number, parts[1:]))
            sizes.append(len(parts))
        self._learn(list(islice(self.numbers, known, None)))
        unit = np.array(units, np.int64)
        start, size = self.ends[unit], np.diff(self.ends)[unit]
        total = np.cumsum(size)
        ids = self.ids[np.arange(total[-1] if len(total) else 0) - np.repeat(total - size - start, size)]
        first = np.cumsum(sizes) - sizes
        return ids, np.add.reduceat(size, first) if len(first) else size


@lru_cache(maxsize=1)
def _encoder(model: str) -> UnitEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return UnitEncoder(model)


_LEVELS = "array<struct<bytes: binary, more: binary, ranks: binary>>"


def write_token_files(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write the segment table in the shared
    folder. A NULL text has only the end id. Documents without an id come first,
    and those with the same id in the order of their texts."""
    with open(tokenizer_path, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema["doc_id"].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, encoder = TaskContext.get().partitionId(), 0, _encoder(model.value)
        for batch in batches:
            row = 0
            while row < len(batch):
                part = batch.slice(row, 1000)
                texts = ["" if t is None else t for t in part.column("text").to_pylist()]
                ids, sizes = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(sizes), END_ID)
                ends = np.cumsum(sizes + 1)
                done = 0
                while done < len(part):
                    start = int(ends[done - 1]) if done else 0
                    stop = max(done + 1, int(np.searchsorted(ends, start + SEGMENT_TOKENS, "right")))
                    own = part.column("doc_id").slice(done, stop - done)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard]), pa.array([before]), pa.ListArray.from_arrays([0, len(own)], own),
                         pa.array([np.diff(ends[done:stop], prepend=ends[done] - sizes[done] - 1)]),
                         pa.array([pack(ids[start:ends[stop - 1]])])],
                        ["shard", "before", "doc_ids", "sizes", "levels"])
                    before += int(ends[stop - 1]) - start
                    done = stop
                row += len(part)

    return materialize(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        encode, f"shard long, before long, doc_ids array<{kind.simpleString()}>, sizes array<long>, "
                f"levels {_LEVELS}"), "token_files")


def read_token_files(segments: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32``, all from the files."""
    totals = (segments.select("shard", F.aggregate("sizes", F.lit(0).cast("long"), lambda n, x: n + x).alias("n"))
              .groupBy("shard").agg(F.sum("n").alias("n")).orderBy("shard").collect())
    starts, total = {}, 0
    for row in totals:
        starts[row.shard] = total
        total += row.n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                ids = unpack(one.column("levels")[0].as_py()).astype("<u4")
                sizes = one.column("sizes").flatten().to_numpy()
                ends = np.cumsum(sizes)
                base = starts[one.column("shard")[0].as_py()] + one.column("before")[0].as_py()
                checks = [zlib.crc32(ids[b - n:b]) for b, n in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [one.column("doc_ids").flatten(), pa.array(base + ends - sizes), pa.array(sizes),
                     pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    return segments.mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into token files and read the files back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(table(spark, root, "documents"), model))
