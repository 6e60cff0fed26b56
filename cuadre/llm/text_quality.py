"""Quality of documents by a small byte-level convolutional network.

Learned filters slide over all bytes of a text. Their largest responses are kept for
every ``STEP`` bytes, and two neighbouring steps make a chunk, so chunks overlap by
half and cover the whole document. A hidden layer turns what a chunk responded to into
log-odds of good quality; it also sees what is missing, as in text that repeats itself.
The mean over all chunks gives the document's probability.

The network is trained here in numpy, on at most ``PER_LABEL`` documents of each label
and ``PIECES`` chunks from each, drawn from all over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import held_out, table
from .words import text_slices

STEP = 128
CHUNK = 2 * STEP
WIDTHS = (2, 4)
FILTERS = 16
HIDDEN = 16
PER_LABEL = 2000
PIECES = 4
BATCHES = 1200
GOOD_FROM = 0.5
#: Stands for the bytes beyond the end of a text; no filter responds to it.
END = 256


@dataclass
class Network:
    filters: list[np.ndarray]   # for each width: offset x symbol x filter
    layers: list[np.ndarray]    # hidden weights and bias, output weights and bias
    prior: float                # log-odds added for the share of good texts

    def responses(self, symbols: np.ndarray, places: int) -> list[np.ndarray]:
        """For each width: row x place x filter, for ``places`` places of each row."""
        found = []
        for one in self.filters:
            n = min(places, symbols.shape[1] - len(one) + 1)
            total = one[0][symbols[:, :n]]
            for k in range(1, len(one)):
                total += one[k][symbols[:, k:k + n]]
            found.append(total)
        return found

    def log_odds(self, pooled: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Log-odds of chunks from their largest responses and how full they are."""
        weight, bias, out, shift = self.layers
        x = np.column_stack([np.maximum(pooled, 0), filled])
        return np.maximum(x @ weight + bias, 0) @ out + shift[0] + self.prior

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality of each text."""
        total = np.zeros(len(texts))
        for row, raw, offsets in text_slices(texts):
            size = np.diff(offsets)
            steps = np.maximum(-(-size // STEP), 1)
            owner = np.repeat(np.arange(len(size)), steps)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)
            # The last step ends with the text, so that it is as full as the others.
            start = offsets[owner] + np.minimum(place * STEP, np.maximum(size[owner] - STEP, 0))
            pooled = np.empty((len(owner), FILTERS * len(WIDTHS)), np.float32)
            for a in range(0, len(owner), 512):
                at = start[a:a + 512, None] + np.arange(STEP + max(WIDTHS) - 1)
                inside = at < offsets[owner[a:a + 512] + 1][:, None]
                symbols = np.where(inside, raw[np.where(inside, at, 0)] if len(raw) else 0, END)
                pooled[a:a + 512] = np.concatenate([r.max(1) for r in self.responses(symbols, STEP)], axis=1)
            first = np.flatnonzero((place < steps[owner] - 1) | (steps[owner] == 1))
            chunk = np.maximum(pooled[first], pooled[np.where(steps[owner[first]] == 1, first, first + 1)])
            odds = self.log_odds(chunk, np.minimum(size[owner[first]] / CHUNK, 1))
            total[row:row + len(size)] = np.bincount(owner[first], odds, len(size)) / np.maximum(steps - 1, 1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(pieces: list[bytes], good: np.ndarray, prior: float) -> Network:
    """Fit the network to chunks and their labels by gradient steps (Adam). Both labels
    weigh alike in each step; ``prior`` adds their true odds."""
    rng = np.random.default_rng(11)
    n = FILTERS * len(WIDTHS)
    filters = [rng.normal(0, 0.3, (w, END + 1, FILTERS)).astype(np.float32) for w in WIDTHS]
    for one in filters:
        one[:, END] = -100
    net = Network(filters, [rng.normal(0, 0.2, (n + 1, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)], prior)
    if not 0 < good.sum() < len(good):
        return net
    size = np.array([len(p) for p in pieces])
    x = np.full((len(pieces), CHUNK), END, np.int16)
    x[np.arange(CHUNK) < size[:, None]] = np.frombuffer(b"".join(pieces), np.uint8)
    weight, _, out, shift = net.layers
    parts = [*net.filters, *net.layers]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    bad_rows, good_rows = np.flatnonzero(good == 0), np.flatnonzero(good)
    for time in range(1, BATCHES + 1):
        rows = np.concatenate([rng.choice(bad_rows, 32), rng.choice(good_rows, 32)])
        symbols = x[rows]
        found = net.responses(symbols, CHUNK)
        best = [r.argmax(1) for r in found]
        pooled = np.concatenate([np.take_along_axis(r, b[:, None], 1)[:, 0] for r, b in zip(found, best)], 1)
        seen = np.column_stack([np.maximum(pooled, 0), size[rows] / CHUNK])
        hidden = np.maximum(seen @ weight + net.layers[1], 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ out + shift[0], -30, 30))) - good[rows]) / len(rows)
        inner = error[:, None] * out * (hidden > 0)
        back = (inner @ weight[:n].T) * (pooled > 0)
        slopes = []
        for i, one in enumerate(net.filters):
            slope = np.zeros_like(one)
            for k in range(len(one)):
                symbol = np.take_along_axis(symbols, best[i] + k, 1)
                np.add.at(slope[k], (symbol, np.arange(FILTERS)), back[:, i * FILTERS:(i + 1) * FILTERS])
            slope[:, END] = 0
            slopes.append(slope)
        slopes += [seen.T @ inner, inner.sum(0), hidden.T @ error, error.sum(keepdims=True)]
        for p, g, m, v in zip(parts, slopes, means, squares):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9 ** time)) / (np.sqrt(v / (1 - 0.999 ** time)) + 1e-8)
    return net


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> Network:
    """Train on labelled documents that are not held out: of each label those first in
    the order of a hash. Of several labels of one document, the highest counts."""
    known = (labels.where("quality is not null and doc_id is not null").where(~held_out()).groupBy("doc_id")
             .agg((F.max("quality") > 0).cast("int").alias("good")))
    count = dict(known.groupBy("good").count().collect())
    chosen = [known.where(F.col("good") == g).orderBy(F.xxhash64("doc_id"), "doc_id").limit(PER_LABEL) for g in (0, 1)]
    spot = f"substring(text, 1 + pmod(xxhash64(doc_id, i), greatest(1, length(text) - {CHUNK} + 1))::int, {CHUNK})"
    rows = (docs.select("doc_id", "text").where("length(text) > 0")
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .select("doc_id", "good", F.expr(f"array_sort(array_distinct(transform(sequence(1, {PIECES}), i -> {spot})))").alias("pieces"))
            .collect())
    rows.sort(key=lambda r: (r.doc_id, r.pieces))
    pieces = [(p.encode()[:CHUNK], r.good) for r in rows for p in r.pieces]
    prior = np.log((count.get(1, 0) + 1) / (count.get(0, 0) + 1))
    return train([p for p, _ in pieces], np.array([g for _, g in pieces], np.float64), float(prior))


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted``
    of each row of ``docs``. NULL is scored as an empty text. Repeated rows each have a result."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.fill_null(batch.column("held_out"), False), pa.array(found),
                 pa.array((found >= GOOD_FROM).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents."""
    docs = table(spark, root, "documents")
    return score_quality(docs, learn(spark, docs, table(spark, root, "labels")))
