"""The corpus pipeline drops what each stage is for and keeps the rest."""

from __future__ import annotations

import corpus_pipeline
from tidemark.llm.queries import read_text_table


def test_all_stages_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = read_text_table(spark, folder, "documents")
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns == [*docs.columns, "piece_ids"]
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    total = docs.count()
    assert 0.5 * total < len(ids) == kept.count() < total
    assert kept.join(docs, docs.columns).count() == len(ids)


def test_stages_accept_odd_and_empty_tables(spark, data_dir):
    docs = read_text_table(spark, f"{data_dir}/odd", "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/odd").count() > 0
        assert stage(spark, docs.limit(0), f"{data_dir}/odd").count() == 0
