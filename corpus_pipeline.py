"""Corpus preparation in stages: documents in, token ids out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.llm.language_id import drop_unknown_language
from cuadre.llm.mixture import keep_mixture
from cuadre.llm.near_duplicates import keep_one_of_each
from cuadre.llm.piece_dropout import tokenize_documents
from cuadre.llm.tables import table
from cuadre.llm.toxicity import drop_toxic
from cuadre.session import materialize

#: Each stage takes (spark, documents, root) and works on what the one before kept.
STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", keep_one_of_each),
    ("mixture", keep_mixture),
    ("tokens", tokenize_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``. Each result is written
    to the shared folder and read from there by the next stage."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
