"""All stages of the corpus pipeline, one after another."""

import os
import shutil
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_stages_work_on_what_the_one_before_kept(spark, small, tmp_path):
    import corpus_pipeline

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    shutil.copy(os.path.join(small, "labels.parquet"), tmp_path)
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    # Made up for the test: one document once more under another id, one without any letter, and one without text.
    copy = docs.where("length(text) > 500").orderBy("doc_id").limit(1)
    first = copy.first().doc_id
    more = copy.selectExpr("1000001L as doc_id", "text", "lang", "source", "n_chars").union(
        spark.createDataFrame([(1000002, "12 34 !!", None, None, 8), (1000003, None, None, None, None)], docs.schema))
    docs.union(more).write.parquet(str(tmp_path / "documents.parquet"))
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert ids and ids <= {r.doc_id for r in docs.collect()} | {1000001}
    assert not {1000002, 1000003} & ids and not {first, 1000001} <= ids
