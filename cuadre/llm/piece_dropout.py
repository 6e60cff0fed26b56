"""SentencePiece BPE with seeded merge-dropout.

Merges are taken from the agenda best first, and from left to right among equals.
Each one taken is skipped with odds of ``dropout``, so a word has many
segmentations, each of which decodes to the same text. The draws follow from a seed,
the document and the word's place in it: results repeat exactly, while each
occurrence of a word is cut on its own. Without dropout the result is the model's own.

A text is cut where no piece can span: before a run of spaces, and around
characters that the model only has as bytes. Equal units of a slice with the same
skips are segmented once, many at a time. Characters are never normalised, and a literal "▁" is
written as bytes, so decoding gives back every text exactly.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import table
from .words import hash_spans, mixed

DROPOUT = 0.1
SLICE_CHARS = (1 << 21) - 1
LONG_UNIT = 32
SPACE = "▁"
_SLOTS = 1 << 20
_NEVER = np.int32(1 << 30)


class PieceModel:
    """Pieces and merges of a SentencePiece BPE model."""

    def __init__(self, proto: bytes, dropout: float, seed: int):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        size = model.get_piece_size()
        self.dropout = dropout
        self.seed = np.uint64(seed)
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): i for i in plain}
        rank = {i: r for r, i in enumerate(sorted(plain, key=lambda i: (-model.get_score(i), i)))}
        self.rank = np.full(size, _NEVER, np.int32)
        self.rank[list(rank)] = list(rank.values())
        self.char = np.full(0x110000, -1, np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1 and piece != SPACE:
                self.char[ord(piece)] = i
        self.char[32] = pieces[SPACE]
        self.text = [b""] * size
        for piece, i in pieces.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        merges = {(pieces[p[:k]], pieces[p[k:]]): i for p, i in pieces.items() for k in range(1, len(p))
                  if p[:k] in pieces and p[k:] in pieces}
        self.pairs = {a << 32 | b: i for (a, b), i in merges.items()}
        self.ranks = self.rank.tolist()
        self._index(np.array([a << 32 | b for a, b in merges], np.int64), np.array(list(merges.values()), np.int32))

    def _index(self, keys: np.ndarray, values: np.ndarray):
        """Merges by hash; keys that share a slot lie in further layers."""
        slot = self._slot(keys)
        order = np.argsort(slot, kind="stable")
        layer = np.arange(len(keys)) - np.searchsorted(slot[order], slot[order])
        self.keys = np.full((int(layer.max(initial=0)) + 1, _SLOTS), -1, np.int64)
        self.values = np.full(self.keys.shape, -1, np.int32)
        self.keys[layer, slot[order]], self.values[layer, slot[order]] = keys[order], values[order]

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbours make, or -1."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        found = np.full(keys.shape, -1, np.int32)
        for own, value in zip(self.keys, self.values):
            found = np.where(own[slot] == keys, value[slot], found)
        return found

    def skips(self, key: np.ndarray, number: int | np.ndarray) -> np.ndarray:
        """How many merges are taken between skip ``number`` and the one before it."""
        if self.dropout >= 1:
            return np.zeros(len(key), np.int64)
        draw = (mixed(key + np.asarray(number, np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) + np.uint64(1)
        return (np.log(draw / 2.0 ** 53) / np.log1p(-self.dropout)).astype(np.int64)

    def segment_many(self, symbols: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment units of one length (rows of ``symbols``) side by side. Row by
        row, ``skips`` has the numbers of the merges to skip, in the order in which merges
        come up. Gives rows of pieces, filled up with -1, the number of pieces of
        each, and how many merges came up."""
        rows, n = symbols.shape
        pieces, count, turns = symbols.copy(), np.full(rows, n), np.zeros(rows, np.int64)
        left, own = np.arange(rows), symbols
        made = self.merged(own[:, :-1], own[:, 1:])
        turn = 0
        while len(left) and n > 1:
            rank = np.where(made >= 0, self.rank[made], _NEVER)
            best = rank.argmin(1)
            going = rank[np.arange(len(left)), best] < _NEVER
            if not going.all():
                done = left[~going]
                pieces[done], turns[done] = own[~going], turn
                left, own, made, best = left[going], own[going], made[going], best[going]
            skip = (skips[left] == turn).any(1)
            made[skip, best[skip]] = -1
            at = np.flatnonzero(~skip)
            place = best[at]
            new = made[at, place]
            later = np.arange(n - 1) > place[:, None]
            kept = np.full((len(at), n), -1, np.int32)
            kept[:, :-1] = np.where(later, own[at, 1:], own[at, :-1])
            kept[np.arange(len(at)), place] = new
            pairs = np.full((len(at), n - 1), -1, np.int32)
            pairs[:, :-1] = np.where(later[:, :-1], made[at, 1:], made[at, :-1])
            for side in (-1, 0):
                some = np.flatnonzero((place + side >= 0) & (place + side < n - 1))
                a = place[some] + side
                x, y = kept[some, a], kept[some, a + 1]
                pairs[some, a] = np.where(y < 0, -1, self.merged(x, y))
            own[at], made[at] = kept, pairs
            count[left[at]] -= 1
            turn += 1
        return pieces, count, turns

    def segment_long(self, symbols: np.ndarray, key: np.ndarray) -> list[int]:
        """The same for one long unit, with a heap as agenda."""
        n = len(symbols)
        piece, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[int, int, int, int, int]] = []
        # Each merge adds two pairs at most, so no more than 3 n merges come up.
        skip = set(np.cumsum(self.skips(np.repeat(key, 3 * n), np.arange(3 * n)) + 1).tolist()) if self.dropout else ()

        def offer(a: int) -> None:
            if a >= 0 and after[a] < n:
                made = self.pairs.get(piece[a] << 32 | piece[after[a]])
                if made is not None:
                    heapq.heappush(agenda, (self.ranks[made], a, after[a], after[after[a]], made))

        for a in range(n - 1):
            if (made := self.pairs.get(piece[a] << 32 | piece[a + 1])) is not None:
                agenda.append((self.ranks[made], a, a + 1, a + 2, made))
        heapq.heapify(agenda)
        turn = 0
        while agenda:
            _, a, b, end, made = heapq.heappop(agenda)
            if piece[a] is None or after[a] != b or (after[b] if b < n else n) != end:
                continue
            turn += 1
            if turn in skip:
                continue
            piece[a], piece[b], after[a] = made, None, end
            if end < n:
                before[end] = a
            offer(before[a])
            offer(a)
        return [p for p in piece if p is not None]

    def encode(self, texts: list[str], variants: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text. The draws of a
        text follow from its number in ``variants``."""
        chars = np.frombuffer("".join([" " + t if t else "" for t in texts]).encode("utf-32-le"), np.uint32)
        first = np.cumsum([0, *(len(t) + 1 if t else 0 for t in texts)])
        symbols = self.char[chars]
        cut = symbols < 0
        cut[1:] |= cut[:-1] | ((chars[1:] == 32) & (chars[:-1] != 32))
        cut[first[:-1][first[:-1] < len(chars)]] = True
        start = np.flatnonzero(cut)
        size = np.append(start[1:], len(chars)) - start
        owner = np.searchsorted(start, first)
        key = np.repeat(mixed(variants.astype(np.int64).view(np.uint64) + self.seed), np.diff(owner))
        key = mixed(key + (np.arange(len(start)) - np.repeat(owner[:-1], np.diff(owner))).astype(np.uint64))
        begin, count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        found: list[np.ndarray] = []
        total = 0

        def add(units: np.ndarray, flat: np.ndarray, sizes: np.ndarray, number: np.ndarray) -> None:
            nonlocal total
            begin[units], count[units] = (total + np.cumsum(sizes) - sizes)[number], sizes[number]
            total += len(flat)
            found.append(flat)

        long = np.flatnonzero(size > LONG_UNIT)
        short = np.flatnonzero(size <= LONG_UNIT)
        names = hash_spans(mixed(chars.astype(np.uint64) + np.uint64(1)), start, start + size)
        if len(long):
            _, at, number = np.unique(names[long] if not self.dropout else key[long], return_index=True, return_inverse=True)
            rows = [self.segment_long(symbols[start[i]:start[i] + size[i]], key[i:i + 1]) for i in long[at]]
            add(long, np.array([x for r in rows for x in r], np.int32), np.array([len(r) for r in rows]), number)
        _, at, number = np.unique(names[short], return_index=True, return_inverse=True)
        sample, skips = short[at], np.zeros((len(at), 0), np.int64)
        last, level = np.full(len(short), -1), 0
        while len(short):
            # One entry of ``sample`` for each unit and set of skips that occurs.
            turns, sizes = np.zeros(len(sample), np.int64), np.zeros(len(sample), np.int64)
            parts, order = [], []
            for n in np.unique(size[sample]):
                same = np.flatnonzero(size[sample] == n)
                own = symbols[start[sample[same]][:, None] + np.arange(n)]
                if n == 1 and (own < 0).any():
                    rows = [[int(s)] if s >= 0 else [self.bytes[b] for b in chr(chars[start[i]]).encode()]
                            for s, i in zip(own[:, 0], sample[same])]
                    sizes[same] = [len(r) for r in rows]
                    parts.append(np.array([x for r in rows for x in r], np.int32))
                else:
                    pieces, sizes[same], turns[same] = self.segment_many(own, skips[same])
                    parts.append(pieces[np.arange(n) < sizes[same][:, None]])
                order.append(same)
            order = np.concatenate(order)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            add(short, np.concatenate(parts), sizes[order], place[number])
            if not self.dropout:
                break
            # Where a further merge is skipped, the unit is segmented again.
            last = last + 1 + self.skips(key[short], level)
            again = last < turns[number]
            short, last, number = short[again], last[again], number[again]
            _, at, new = np.unique(number << 8 | last, return_index=True, return_inverse=True)
            sample, skips = short[at], np.concatenate([skips[number[at]], last[at][:, None]], axis=1)
            number, level = new, level + 1
        pool = np.concatenate(found) if found else np.zeros(0, np.int32)
        ends = np.cumsum(count)
        ids = pool[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count - begin, count)]
        return ids, np.diff(np.append(0, ends)[owner])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=2)
def _model(proto: bytes, dropout: float, seed: int) -> PieceModel:
    return PieceModel(proto, dropout, seed)


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and chars + len(text) > SLICE_CHARS:
            yield start, i
            start, chars = i, 0
        chars += len(text)
    if texts:
        yield start, len(texts)


def encode_pieces(docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = 0,
                  check: bool = False) -> DataFrame:
    """``doc_id``, ``variant`` and ``ids`` (piece ids) of each row of ``docs``.

    NULL counts as an empty text, which has no pieces. ``variant`` is a hash of the
    row from which its draws follow. With ``check``, the ids are decoded
    again, and ``n_tokens``, ``ids_crc32`` and ``lossless`` replace them.
    """
    with open(model_path, "rb") as f:
        proto = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(proto.value, dropout, seed)
        for batch in batches:
            texts = ["" if t is None else t for t in batch.column("text").to_pylist()]
            variants = batch.column("variant").to_numpy(zero_copy_only=False)
            for a, b in _slices(texts):
                ids, sizes = model.encode(texts[a:b], variants[a:b])
                ends = np.cumsum(sizes)
                own = [batch.column("doc_id").slice(a, b - a), batch.column("variant").slice(a, b - a)]
                if check:
                    rows = [ids[e - n:e] for e, n in zip(ends, sizes)]
                    yield pa.RecordBatch.from_arrays(
                        [*own, pa.array(sizes, pa.int64()), pa.array([zlib.crc32(r.astype("<u4")) for r in rows], pa.int64()),
                         pa.array([model.decode(r) == t for r, t in zip(rows, texts[a:b])])],
                        ["doc_id", "variant", "n_tokens", "ids_crc32", "lossless"])
                else:
                    yield pa.RecordBatch.from_arrays(
                        [*own, pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))],
                        ["doc_id", "variant", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    variant = F.xxhash64("doc_id", "text").alias("variant")
    result = "n_tokens long, ids_crc32 long, lossless boolean" if check else "ids array<int>"
    return docs.select("doc_id", variant, "text").mapInArrow(encode, f"doc_id {kind}, variant long, {result}")


def _path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents: size and checksum of the ids of each, and
    whether decoding gave back its text."""
    return encode_pieces(table(spark, root, "documents"), _path(), check=True)


def tokenize_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of each document."""
    return encode_pieces(docs, _path())
