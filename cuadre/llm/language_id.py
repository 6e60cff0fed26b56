"""Language of documents by a small byte convolutional network.

A text is cut into windows of ``WINDOW`` bytes, the last one padded. Filters of
several widths slide over the bytes of a window, the largest response of each
filter is kept, and a softmax layer turns them into language odds. A document's
language is that of the mean log-odds of all its windows, so every byte counts.

Everything is trained here in numpy, on at most ``PER_LANGUAGE`` labelled
documents of each language and one piece of text from each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import held_out, table
from .words import text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Up to this many, Spark drops the rest of a language before it brings the language together.
PER_LANGUAGE = 1000
EPOCHS = 6
UNKNOWN = "und"
SURE_FROM = 0.4
_LETTER = r"\p{L}"
#: Capital ASCII letters count as small ones.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass
class Network:
    languages: list[str]
    filters: list[np.ndarray]   # for each width: offset x byte x filter
    weight: np.ndarray          # filters x languages
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """For each width: windows x positions x filters."""
        found = []
        for table_ in self.filters:
            places = windows.shape[1] - len(table_) + 1
            total = table_[0][windows[:, :places]]
            for k in range(1, len(table_)):
                total += table_[k][windows[:, k:k + places]]
            found.append(total)
        return found

    def log_odds(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([r.max(1) for r in self.responses(windows)], axis=1)
        x = np.maximum(pooled, 0) @ self.weight + self.bias
        x -= x.max(1, keepdims=True)
        return x - np.log(np.exp(x).sum(1, keepdims=True))


def windows_of(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts (windows x bytes), and the text of each."""
    size = np.diff(offsets)
    count = -(-size // WINDOW)
    owner = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[owner] + place * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    inside = at < offsets[owner + 1][:, None]
    return np.where(inside, _FOLD[raw[np.where(inside, at, 0)]], 0), owner


def train(texts: list[str], languages: list[str]) -> Network:
    """Fit the network by stochastic gradient steps (Adam) with fixed seeds."""
    names = sorted(set(languages))
    rng = np.random.default_rng(7)
    n = FILTERS * len(WIDTHS)
    net = Network(names, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  rng.normal(0, 0.1, (n, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    if len(names) < 2:
        return net
    data = [t.encode()[:WINDOW].ljust(WINDOW, b"\0") for t in texts]
    x = _FOLD[np.frombuffer(b"".join(data), np.uint8).reshape(-1, WINDOW)]
    y = np.array([names.index(g) for g in languages])
    parts = [*net.filters, net.weight, net.bias]
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            found = net.responses(x[rows])
            best = [r.argmax(1) for r in found]
            pooled = np.concatenate([np.take_along_axis(r, b[:, None], 1)[:, 0] for r, b in zip(found, best)], 1)
            active = np.maximum(pooled, 0)
            odds = active @ net.weight + net.bias
            odds = np.exp(odds - odds.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weight.T) * (pooled > 0)
            slopes = []
            for i, table_ in enumerate(net.filters):
                slope = np.zeros_like(table_)
                for k in range(len(table_)):
                    byte = np.take_along_axis(x[rows], best[i] + k, 1)
                    np.add.at(slope[k], (byte, np.arange(FILTERS)), back[:, i * FILTERS:(i + 1) * FILTERS])
                slopes.append(slope)
            slopes += [active.T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(parts, slopes, mean, spread):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def learn(docs: DataFrame) -> Network:
    """Train on labelled documents that are not held out: for each language those
    first in the order of a hash, and from each a piece at a hashed place."""
    rows = docs.select("doc_id", "text", "lang").where(
        ~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    order = F.xxhash64("doc_id")
    first = (rows.select("doc_id", "lang", F.expr(
        f"substring(text, 1 + pmod(xxhash64(doc_id, 1), greatest(1, length(text) - {WINDOW}))::int, {WINDOW})")
        .alias("piece"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id", "piece")))
        .where(F.col("place") <= PER_LANGUAGE).orderBy("lang", "place").collect())
    return train([r.piece for r in first], [r.lang for r in first])


def predict(net: Network, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    names = np.array([*net.languages, UNKNOWN], object)
    letters = pc.fill_null(pc.match_substring_regex(texts, _LETTER), False).to_numpy(zero_copy_only=False)
    best, score = np.full(len(texts), len(net.languages)), np.zeros(len(texts))
    for row, raw, offsets in text_slices(texts) if net.languages else ():
        windows, owner = windows_of(raw, offsets)
        total = np.zeros((len(offsets) - 1, len(net.languages)))
        for a in range(0, len(windows), 512):
            np.add.at(total, owner[a:a + 512], net.log_odds(windows[a:a + 512]))
        total /= np.maximum(np.bincount(owner, minlength=len(total)), 1)[:, None]
        odds = np.exp(total - total.max(1, keepdims=True))
        best[row:row + len(total)] = odds.argmax(1)
        score[row:row + len(total)] = odds.max(1) / odds.sum(1)
    return names[np.where(letters, best, len(net.languages))], np.where(letters, score, 0.0)


def detect_language(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1) of each row
    of ``docs``. A NULL text or one without a letter is ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = predict(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.fill_null(batch.column("held_out"), False), pa.array(names, pa.string()),
                 pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        detect, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents."""
    docs = table(spark, root, "documents")
    return detect_language(docs, learn(docs))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without texts that have no letter or no language with a score of
    ``SURE_FROM`` or more."""
    shared = spark.sparkContext.broadcast(learn(docs))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = predict(shared.value, batch.column("text"))
            yield batch.filter(pa.array((names != UNKNOWN) & (score >= SURE_FROM)))

    return docs.mapInArrow(keep, docs.schema)
