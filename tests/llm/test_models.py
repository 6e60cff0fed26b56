"""Language, toxicity and mixture on small and on held-out rows."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadre.llm import language_id, toxicity
from cuadre.llm.tables import table


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_language_of_held_out_documents(spark, root):
    got = language_id.languages(spark, root).join(table(spark, root, "documents"), "doc_id").where("held_out")
    right = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.97


def test_toxicity_of_held_out_documents(spark, root):
    got = toxicity.toxicity(spark, root).join(table(spark, root, "labels"), "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    assert counts.get((0, 1), 0) <= 0.02 * counts[0, 0]
    assert counts[1, 1] >= 2 * counts.get((1, 0), 0)


def test_nearest_examples_equal_a_full_scan():
    """All terms count, also those that say nothing about toxicity."""
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(3)
    words = ["".join(w) for w in rng.choice(list("abcdefgh"), (500, 5))]
    texts = [" ".join([words[n % 500] for n in rng.zipf(1.4, 30)] + ["idiot"] * (i % 4 == 0)) for i in range(900)]
    index = toxicity.build_index(texts, [int(i % 4 == 0) for i in range(900)])
    assert len(index.common) and len(index.examples)
    dense = np.zeros((len(texts), len(index.terms)))
    for row, (term, value) in zip(dense, index.vectors(pa.array(texts))):
        row[term] = value
    asked = list(index.vectors(pa.array([f"idiot {words[1]} {words[77]}", " ".join(words[:9]), "idiot", words[450], "nothing", ""])))
    for (term, value), (ids, found) in zip(asked, index.nearest(asked, 7), strict=True):
        cosine = dense[:, term] @ value
        want = np.sort(cosine[cosine > 0])[::-1][:7]
        assert np.allclose(found, want, atol=1e-6)
        assert np.allclose(cosine[[index.ids[i] for i in ids]], want, atol=1e-6)


def test_toxicity_with_half_of_the_examples_toxic(spark):
    texts = [f"{'idiot' if i % 2 else 'friend'} calm{i % 7} word{i % 11}" for i in range(400)]
    index = toxicity.build_index(texts, [i % 2 for i in range(400)], [1000 + i for i in range(400)])
    docs = spark.createDataFrame([(1, "what an idiot"), (2, "what a friend"), (3, "calm1 word2")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, index).collect()}
    assert [got[i].predicted for i in (1, 2, 3)] == [1, 0, 0]
    assert len(got[1].nearest) == toxicity.NEIGHBOURS
    assert all(e.doc_id > 1000 and e.doc_id % 2 and 0 < e.cosine <= 1 + 1e-9 for e in got[1].nearest)


def test_toxicity_index_travels_packed(spark, tmp_path):
    """The driver holds only a fraction of the opened index."""
    import pickle

    import numpy as np

    # Made up for the test: numbered words, every fifth text marked by one more.
    numbers = np.random.default_rng(5).zipf(1.2, (600, 80)) % 5000
    texts = [" ".join(f"w{chr(97 + n % 26)}{chr(97 + n // 26 % 26)}{chr(97 + n // 676)}" for n in row) + " idiot" * (i % 5 == 0)
             for i, row in enumerate(numbers.tolist())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    learned = toxicity.learn(spark, docs, str(tmp_path))
    assert len(pickle.dumps(learned)) * 2 < len(pickle.dumps(learned.index))
    packed, opened = (toxicity.score_toxicity(docs, index).collect() for index in (learned, learned.index))
    assert sorted(packed) == sorted(opened)


def test_toxicity_does_not_go_on_without_its_index(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, f"word{i}") for i in range(9)], "doc_id long, text string")
    docs.selectExpr("doc_id", "0 toxic").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(type(docs), "first", lambda self: None)
    with pytest.raises(MemoryError):
        toxicity.learn(spark, docs, str(tmp_path))


def test_models_take_odd_and_empty_tables(spark, documents, root):
    net = language_id.train(["ein der die das", "the and of is"], ["de", "en"])
    got = {r.doc_id: r.lang_pred for r in language_id.detect_language(documents, net).collect()}
    assert got[5] == got[6] == got[10] == "und" and got[4] in ("de", "en")
    index = toxicity.build_index([], [])
    assert toxicity.score_toxicity(documents, index).where("score between 0 and 1").count() == documents.count()
    assert language_id.detect_language(documents.limit(0), net).count() == 0


def test_toxicity_without_labels_or_rows(spark, documents, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert toxicity.drop_toxic(spark, documents, str(tmp_path)).count() == documents.count()
    assert toxicity.drop_toxic(spark, documents.limit(0), str(tmp_path)).count() == 0
