"""The quality network on texts made up for the test."""

import random
import zlib

import numpy as np
import pyarrow as pa

from cuadre.llm import text_quality as q

WORDS = "the river runs past old mills where people worked long days and told stories of winters gone by".split()


def _text(rng, good, words):
    own = [rng.choice(WORDS) for _ in range(words)]
    return " ".join(own) if good else " ".join(w.upper() + "!!" for w in own)


def _tables(spark, n=240):
    rng = random.Random(3)
    rows = [(i, _text(rng, i % 3 > 0, rng.choice([4, 40, 400])), int(i % 3 > 0)) for i in range(n)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    return docs, spark.createDataFrame([(i, g) for i, _, g in rows], "doc_id long, quality int"), rows


def test_tells_held_out_texts_apart(spark):
    docs, labels, rows = _tables(spark)
    got = {r.doc_id: r for r in q.score_quality(docs, q.learn(spark, docs, labels)).collect()}
    held = [i for i, *_ in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sorted(i for i, r in got.items() if r.held_out) == held
    assert np.mean([got[i].predicted == rows[i][2] for i in held]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())


def test_every_part_of_a_long_text_counts(spark):
    docs, labels, _ = _tables(spark)
    net = q.learn(spark, docs, labels)
    rng = random.Random(4)
    good, bad = _text(rng, True, 3000), _text(rng, False, 12000)
    alone, late, early, both = net.score(pa.array([good, good + " " + bad, bad + " " + good, None]))
    assert alone > 0.9 and late < 0.1 and early < 0.1 and 0 <= both <= 1


def test_odd_rows_and_missing_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    net = q.learn(spark, documents, none)
    assert q.score_quality(documents, net).count() == documents.count()
    assert q.score_quality(documents.limit(0), net).collect() == []
    assert q.learn(spark, documents.limit(0), none).prior == 0
