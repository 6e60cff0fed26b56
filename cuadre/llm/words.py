"""Words of whole Arrow text columns as numpy arrays.

A word is a span of bytes between white space; its hash is 64 bits wide and
depends on nothing but its bytes. Columns are taken in slices of about a
megabyte, so memory stays bounded however long a batch or a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = (1 << 20) - 1
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every input bit spread over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit code for each byte, alike for A-Z and a-z.
_FOLDED = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_FOLDED[65:91] = _FOLDED[97:123]

#: White space: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
#: ASCII letters and all bytes of longer characters.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return up(_MULTIPLIER), up(_INVERSE)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows of about ``limit``
    bytes; a longer text is a run of its own. NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, raw[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


@dataclass
class Words:
    """Words of some texts in order: byte spans, hashes, and for each text the
    number of the first word (``first[i]:first[i + 1]``)."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def hash_spans(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span of ``codes`` (64-bit codes of bytes or characters)."""
    if not len(start):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(1 << max(20, int(len(codes)).bit_length()))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[:len(codes)], out=total[1:])
    return mixed((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each byte span, alike for A-Z and a-z."""
    return hash_spans(_FOLDED[raw], start, end)


def words_of(raw: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> Words:
    """The longest runs of ``inside`` bytes within each text."""
    if not len(raw):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    word = inside[raw]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edge = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edge] = word[edge]
    ends[edge - 1] = word[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, span_hashes(raw, start, end), np.searchsorted(start, offsets))
