"""Toxicity of documents from their nearest labelled examples.

Examples and documents are TF-IDF vectors over all terms of the examples: whole
lower-cased words, and their first four and six bytes, which also meet inflected
forms. Terms that set toxic examples apart weigh more, so that a few of them count in
a long text, but no term is left out. The cosine to the examples is exact. Examples
lie in blocks, and for each term a block keeps its largest weight; a block whose
bound is below a document's k-th best cosine so far is never opened. Votes are
weighted by cosine, and the share of toxic votes is calibrated on the examples
themselves, each scored without its own vote. The nearest examples come with each
score as its evidence.

The index is built from at most ``MAX_EXAMPLES`` labelled documents, so its size
is bounded and it is sent to every task. It travels compressed and is opened only
there. Every document is scored on its whole text.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import held_out, table
from .words import LETTERS, mixed, span_hashes, text_slices, words_of

MAX_EXAMPLES = 3000
#: Worth of a term that says nothing about toxicity, beside up to 2.2 for one that does.
PLAIN_WORTH = 0.2
#: From about this much evidence on, a term counts as telling.
EVIDENCE = 6.0
#: Lifts are those among examples of which this share is toxic, whatever the true share.
USUAL_SHARE = 0.11
NEIGHBOURS = 15
BLOCK = 32
FIRST_BLOCKS = 8
#: Terms that more than one in so many examples has are kept as dense rows.
COMMON = 32
#: Texts that are multiplied with the dense rows at once.
TOGETHER = 256
TOXIC_FROM = 0.7


def text_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, rows, row of each term, term hash)`` for slices of texts."""
    for row, raw, offsets in text_slices(texts):
        words = words_of(raw, offsets, LETTERS)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        rows, terms = [owner], [words.hashes]
        for size in (4, 6):
            long = words.end - words.start >= size
            start = words.start[long]
            rows.append(owner[long])
            terms.append(mixed(span_hashes(raw, start, start + size) + np.uint64(size)))
        yield row, len(offsets) - 1, np.concatenate(rows), np.concatenate(terms)


def joined_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``start[i], ..., start[i] + length[i] - 1`` of all ``i`` in a row."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


@dataclass
class Index:
    """Labelled examples as unit vectors in an inverted index. The postings of a
    term are ordered by example, and those in one block of examples form a run
    that knows its largest weight. Terms that many examples have are rows of a
    dense matrix instead."""

    terms: np.ndarray       # sorted hashes of all terms of the examples
    worth: np.ndarray       # weight of one occurrence of each term
    labels: np.ndarray
    ids: list               # doc_id of each example
    none: float             # toxic share of examples without a term
    common: np.ndarray      # common terms x examples
    place: np.ndarray       # row of each term there, or -1
    first_run: np.ndarray   # runs of term t: first_run[t] to first_run[t + 1]
    run_block: np.ndarray
    run_max: np.ndarray
    run_start: np.ndarray   # postings of run r: run_start[r] to run_start[r + 1]
    examples: np.ndarray    # postings
    weights: np.ndarray
    steps: np.ndarray       # calibration: votes (ascending) and their toxic shares
    shares: np.ndarray

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(term numbers, weights)`` of each text's unit vector. Terms that no
        example has are left out, as they meet nothing."""
        for _, n, rows, terms in text_terms(texts):
            names, number = np.unique(terms, return_inverse=True)
            at = np.minimum(np.searchsorted(self.terms, names), len(self.terms) - 1)
            at[self.terms[at] != names] = -1
            term = at[number]
            key, count = np.unique((rows * len(self.terms) + term)[term >= 0], return_counts=True)
            term = key % len(self.terms)
            value = (1 + np.log(count)) * self.worth[term]
            first = np.searchsorted(key // len(self.terms), np.arange(n + 1))
            for a, b in zip(first[:-1], first[1:]):
                yield term[a:b], value[a:b] / (np.linalg.norm(value[a:b]) or 1)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int,
                themselves: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Example numbers and cosines of the ``k`` examples nearest to each vector, of
        those with a common term. With ``themselves``, the vectors are the examples in
        order, and none is its own neighbour."""
        for a in range(0, len(vectors), TOGETHER):
            part = vectors[a:a + TOGETHER]
            asked = np.zeros((len(part), len(self.common)), np.float32)
            for i, (term, value) in enumerate(part):
                place = self.place[term]
                asked[i, place[place >= 0]] = value[place >= 0]
            for i, cosine in enumerate(asked @ self.common):
                yield self._nearest(*part[i], cosine.astype(np.float64), k, a + i if themselves else -1)

    def _nearest(self, term: np.ndarray, value: np.ndarray, cosine: np.ndarray, k: int,
                 but: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest to one vector, given what common terms add to its cosines.

        The largest weights bound the cosines in each block. The most promising
        blocks are opened first, then all others that can reach the ``k``-th best."""
        if not len(term):
            return np.zeros(0, np.int64), np.zeros(0)
        length = self.first_run[term + 1] - self.first_run[term]
        runs = joined_ranges(self.first_run[term], length)
        factor, block = np.repeat(value, length), self.run_block[runs]
        bound = np.maximum.reduceat(cosine, np.arange(0, len(cosine), BLOCK))
        bound += np.bincount(block, factor * self.run_max[runs], len(bound))

        def best(opened: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            own = opened[block]
            start = self.run_start[runs[own]]
            size = self.run_start[runs[own] + 1] - start
            at = joined_ranges(start, size)
            found = cosine + np.bincount(self.examples[at], np.repeat(factor[own], size) * self.weights[at], len(cosine))
            if but >= 0:
                found[but] = 0
            found[~np.repeat(opened, BLOCK)[:len(found)]] = 0
            least = np.partition(found, -k)[-k] if len(found) > k else 0.0
            near = np.flatnonzero((found > 0) & (found >= least))
            near = near[np.lexsort((near, -found[near]))[:k]]
            return near, found[near]

        first = np.zeros(len(bound), bool)
        first[np.argsort(-bound, kind="stable")[:FIRST_BLOCKS]] = True
        near, found = best(first)
        reach = first | (bound >= (found[-1] - 1e-6 if len(near) == k else 0.0))
        return (near, found) if (reach == first).all() else best(reach)

    def votes(self, vectors: list[tuple[np.ndarray, np.ndarray]],
              themselves: bool = False) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """For each vector the share of toxic votes, from 0 to 1, or -1 without any
        neighbour, and the neighbours with their cosines. A little weight goes to the
        general share, so few far neighbours say little."""
        for ids, cosine in self.nearest(vectors, NEIGHBOURS, themselves):
            weight = cosine ** 2
            vote = float((weight @ self.labels[ids] + 0.1 * self.none) / (weight.sum() + 0.1)) if len(ids) else -1.0
            yield vote, ids, cosine

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The score of each text, and its nearest examples with their cosines."""
        known: dict[bytes, tuple[float, np.ndarray, np.ndarray]] = {}
        keys: list[bytes] = []
        vectors = self.vectors(texts)
        while part := list(islice(vectors, TOGETHER)):
            own = [blake2b(term.tobytes() + value.tobytes(), digest_size=16).digest() for term, value in part]
            new = {key: vector for key, vector in zip(own, part) if key not in known}
            known.update(zip(new, self.votes(list(new.values()))))
            keys += own
        out = [known[key] for key in keys]
        votes = np.array([v[0] for v in out])
        return np.where(votes < 0, self.none, np.interp(votes, self.steps, self.shares)), [v[1:] for v in out]


class PackedIndex:
    """An index as compressed bytes, less than a third of its size in memory. It is opened
    when first asked for, once in each process."""

    def __init__(self, packed: bytes):
        self.packed = packed

    @classmethod
    def of(cls, index: Index) -> PackedIndex:
        return cls(zlib.compress(pickle.dumps(index), 1))

    @cached_property
    def index(self) -> Index:
        return pickle.loads(zlib.decompress(self.packed))


def term_worth(count: np.ndarray, toxic: np.ndarray, examples: int, share: float) -> np.ndarray:
    """The weight of terms that ``count`` examples have, ``toxic`` of them toxic:
    rare terms weigh more, and so do those that set toxic examples apart."""
    # Harmless examples weigh as many as there would be at the usual share.
    harmless = (count - toxic) * (share / max(1 - share, 1e-9)) * (1 - USUAL_SHARE) / USUAL_SHARE
    lift = np.log(np.maximum((toxic + USUAL_SHARE) / ((toxic + harmless + 1) * USUAL_SHARE), 1))
    sure = (toxic * lift) ** 2
    return (np.log((examples + 1) / (count + 1)) + 1) * (PLAIN_WORTH + lift * sure / (sure + EVIDENCE ** 2))


def build_index(texts: list[str], labels: list[int], ids: list | None = None) -> Index:
    """Weigh all terms of the examples, post them and calibrate the votes. Without
    ``ids`` the examples are numbered."""
    ids = list(range(len(texts))) if ids is None else ids
    labels = np.array(labels, np.float64)
    column = pa.array(texts, pa.large_string())
    names, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row, _, rows, terms in text_terms(column):
        own, number = np.unique(terms, return_inverse=True)
        key = np.unique(rows * max(len(own), 1) + number)
        names.append(own[key % max(len(own), 1)])
        owners.append(key // max(len(own), 1) + row)
    known, number = np.unique(np.concatenate(names), return_inverse=True)
    count = np.bincount(number, minlength=len(known))
    toxic = np.bincount(number, labels[np.concatenate(owners)], minlength=len(known))
    share = float(labels.mean()) if len(labels) else 0.0
    nothing = np.zeros(0, np.int64)
    index = Index(known if len(known) else np.zeros(1, np.uint64), term_worth(count, toxic, len(texts), share),
                  np.zeros(0), [], share, np.zeros((0, 0), np.float32), nothing, *(nothing,) * 6,
                  np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    vectors = list(index.vectors(column)) if len(known) else []
    some = [i for i, (term, _) in enumerate(vectors) if len(term)]
    rest = np.setdiff1d(np.arange(len(texts)), some)
    index.none = float((labels[rest].sum() + share) / (len(rest) + 1))
    if not some:
        return index
    # Examples with the same leading term share blocks, which keeps bounds tight.
    some.sort(key=lambda i: (int(vectors[i][0][np.argmax(vectors[i][1])]), i))
    index.labels, index.ids = labels[some], [ids[i] for i in some]
    vectors = [vectors[i] for i in some]
    _post(index, vectors)
    votes = np.array([vote for vote, _, _ in index.votes(vectors, themselves=True)])
    index.steps, index.shares = rising_shares(votes[votes >= 0], index.labels[votes >= 0])
    return index


def _post(index: Index, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Fill the postings of ``index`` with the examples' vectors."""
    term = np.concatenate([v[0] for v in vectors])
    example = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(v[0]) for v in vectors])
    order = np.argsort(term, kind="stable")
    term, example = term[order], example[order]
    weight = np.concatenate([v[1] for v in vectors])[order].astype(np.float32)
    count = np.bincount(term, minlength=len(index.terms))
    dense = np.flatnonzero(count > max(len(vectors) // COMMON, BLOCK))
    index.place = np.full(len(index.terms), -1, np.int32)
    index.place[dense] = np.arange(len(dense))
    index.common = np.zeros((len(dense), len(vectors)), np.float32)
    own = index.place[term] >= 0
    index.common[index.place[term[own]], example[own]] = weight[own]
    term, index.examples, index.weights = term[~own], example[~own], weight[~own]
    block = index.examples // BLOCK
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
    start = np.flatnonzero(new)
    index.run_block = block[start]
    index.run_max = np.maximum.reduceat(index.weights, start) if len(start) else index.weights
    index.run_start = np.append(start, len(term)).astype(np.int32)
    index.first_run = np.searchsorted(term[start], np.arange(len(index.terms) + 1)).astype(np.int32)


def rising_shares(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing function of the vote that fits the labels best
    (pooled neighbours), smoothed by one half of a count on either side."""
    if not len(votes):
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    pools: list[list[float]] = []
    for i in np.argsort(votes, kind="stable"):
        pools.append([votes[i], 1.0, labels[i]])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            v, n, s = pools.pop()
            w, m, t = pools[-1]
            pools[-1] = [(v * n + w * m) / (n + m), n + m, s + t]
    at, n, s = np.array(pools).T
    return at, (s + 0.5) / (n + 1)


def learn(spark: SparkSession, docs: DataFrame, root: str) -> PackedIndex:
    """The index of at most ``MAX_EXAMPLES`` labelled documents, held-out ones
    excepted. One task builds and packs it, so the driver gets neither texts nor the open
    index."""
    labels = (table(spark, root, "labels").where(F.col("toxic").isNotNull()).groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).where(~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    rows = (docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))
            .where("text is not null").repartition(1).sortWithinPartitions("doc_id")
            .select("doc_id", "text", (F.col("toxic") > 0).cast("int").alias("toxic")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: dict[str, list] = {"text": [], "toxic": [], "doc_id": []}
        for batch in batches:
            for name, values in columns.items():
                values.extend(batch.column(name).to_pylist())
        yield pa.RecordBatch.from_pydict({"index": [PackedIndex.of(build_index(*columns.values())).packed]})

    built = rows.mapInArrow(build, "index binary").first()
    if built:
        return PackedIndex(bytes(built[0]))
    # Without memory for a result, Spark can hand over no row instead of an error.
    if not rows.isEmpty():
        raise MemoryError("the index of the labelled examples did not reach the driver; give the driver more memory")
    return PackedIndex.of(build_index([], []))


def score_toxicity(docs: DataFrame, index: Index | PackedIndex) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``nearest`` (the
    examples that voted, with their cosines) of each row of ``docs``. A NULL, empty or
    unfamiliar text has the score of examples without any term."""
    shared = docs.sparkSession.sparkContext.broadcast(index if isinstance(index, PackedIndex) else PackedIndex.of(index))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, nearest = shared.value.index.judge(batch.column("text"))
            found = pa.array(scores)
            ids = shared.value.index.ids
            examples = pa.array([[{"doc_id": ids[i], "cosine": c} for i, c in zip(a.tolist(), b.tolist())]
                                 for a, b in nearest],
                                pa.list_(pa.struct([("doc_id", batch.schema.field("doc_id").type), ("cosine", pa.float64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.fill_null(batch.column("held_out"), False), found,
                 pc.cast(pc.greater_equal(found, TOXIC_FROM), pa.int32()), examples],
                ["doc_id", "held_out", "score", "predicted", "nearest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int, "
               f"nearest array<struct<doc_id: {kind}, cosine: double>>")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents."""
    docs = table(spark, root, "documents")
    return score_toxicity(docs, learn(spark, docs, root))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those that score ``TOXIC_FROM`` or more."""
    shared = spark.sparkContext.broadcast(learn(spark, docs, root))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.index.judge(batch.column("text"))[0] < TOXIC_FROM))

    return docs.mapInArrow(keep, docs.schema)
