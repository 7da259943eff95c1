"""Cleans ``documents`` for language-model training, stage by stage.

Each stage reads what its predecessor kept and its result is stored before
the next one starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, language, minhash, pieces, toxicity
from tidemark.llm.queries import read_text_table, training_rows
from tidemark.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a main language, and those that do not read like any language of the corpus."""
    return language.keep_known_language(docs, language.fit_languages(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones calls toxic."""
    labels = training_rows(read_text_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels, "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles."""
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, read_text_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's subword ids."""
    return pieces.encode(docs, pieces.read_vocabulary(spark))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("piece_ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; the result holds the kept documents with their piece ids."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
