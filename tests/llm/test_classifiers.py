"""Language, toxicity and quality models: held-out accuracy and odd input."""

from __future__ import annotations

import pytest

from tidemark.llm import language, quality, queries, toxicity
from tidemark.llm.staging import even_sample

ODD = [(1, None), (2, ""), (3, "12 !?"), (4, "Ωμέγα"), (5, "word " * 50_000), (6, "word"), (6, "word"), (None, "word")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, "x", 0.0) for row in ODD], "doc_id long, text string, doc string, score double")


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.01"


def held_out(spark, source, found, column):
    known = queries.read_text_table(spark, source, "labels").select("doc_id", column)
    return found.where("held_out").join(known, "doc_id").where(f"{column} is not null").toPandas()


def test_language_of_unseen_texts(spark, source):
    found = queries.document_languages(spark, source)
    docs = queries.read_text_table(spark, source, "documents").select("doc_id", "lang")
    rows = found.where("held_out").join(docs, "doc_id").where("lang is not null").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97


def test_only_texts_in_a_learned_language_stay(spark, source):
    docs = queries.read_text_table(spark, source, "documents")
    held_out = queries.fold("doc_id", 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    unseen = docs.where(held_out).where("lang is not null")
    assert language.keep_known_language(unseen, model).count() == unseen.count()
    # Made-up gibberish, and sentences in languages that the documents do not hold.
    foreign = [
        "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι",
        "人人生而自由在尊严和权利上一律平等",
        "wszyscy ludzie rodzą się wolni i równi pod względem swej godności",
        "asdkjh qwpoei zxmnbv qlwkej rtyvbn fghjkl",
        "the end Όλοι οι άνθρωποι γεννιούνται ελεύθεροι",
    ]
    rows = spark.createDataFrame([(text,) for text in foreign], "text string")
    assert language.keep_known_language(rows, model).count() == 0
    found = {r.text: r.f for r in rows.select("text", language.language_of(rows.text, model).alias("f")).collect()}
    assert [found[text].lang for text in (foreign[0], foreign[1], foreign[4])] == ["und"] * 3
    assert [s.lang for s in found[foreign[4]].spans][-1] == "und"
    assert all(found[text].nearest in model.languages and found[text].share == 0 for text in (foreign[0], foreign[1], foreign[4]))


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    rows = [(i, "the cat and the dog went home", "en") for i in range(20_000)]
    rows += [(20_000 + i, "der hund und die katze gehen heim", "de") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs, sample_rows=100)
    assert model.languages == ["de", "en"]
    drawn = even_sample(docs, docs.lang, docs.doc_id, 100).groupBy("lang").count().collect()
    sizes = {r["lang"]: r["count"] for r in drawn}
    assert sizes["de"] == 5 and 50 < sizes["en"] < 150


def test_toxicity_of_unseen_texts(spark, source):
    rows = held_out(spark, source, queries.document_toxicity(spark, source), "toxic")
    assert (rows.toxic == rows.predicted).mean() > 0.9


def test_quality_of_unseen_texts(spark, source):
    rows = held_out(spark, source, queries.document_quality(spark, source), "quality")
    assert (rows.quality == rows.predicted).mean() > 0.9


def test_mixed_text_is_cut_into_spans(spark):
    one, other = "the cat and the dog went home", "der hund und die katze gehen heim"
    docs = spark.createDataFrame([(1, one, "en"), (2, other, "de")] * 20, "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    mixed = spark.createDataFrame([(f"{one} {other}",)], "text string")
    spans = mixed.select(language.language_of(mixed.text, model, penalty=5.0).alias("f")).first().f.spans
    assert [s.lang for s in spans] == ["en", "de"] and abs(spans[0].last - len(one)) < 8


def test_odd_rows_are_kept_or_dropped_as_stated(spark, odd):
    train = spark.createDataFrame([(i, "a word or two " * 5, "en") for i in range(9)], "doc_id long, text string, lang string")
    model = language.fit_languages(train)
    rows = odd.select("text", language.language_of(odd.text, model).alias("f")).collect()
    assert {r.text: r.f.lang for r in rows if not r.text or "12" in r.text} == {None: "und", "": "und", "12 !?": "und"}
    kept = [r.text for r in language.keep_known_language(odd, model).collect()]
    assert len(kept) == 4 and all(text.startswith("word") for text in kept)
    nothing = language.fit_languages(train.limit(0))
    assert language.keep_known_language(odd, nothing).count() == 0


def test_models_without_labels_give_one_score(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(odd, toxicity.fit_toxicity(odd, labels, "toxic")).count() == len(ODD)
    model = quality.fit_quality(odd, labels, "toxic")
    assert {r.score for r in quality.with_quality(odd, model).collect()} == {0.5}
    assert quality.keep_good(odd, model).columns == odd.columns


def test_tree_paths_become_rules():
    text = "  If (feature 0 <= 1.5)\n   If (feature 1 > 2.0)\n    Predict: 1\n   Else (feature 1 <= 2.0)\n  Else (feature 0 > 1.5)\n"
    inf = float("inf")
    assert quality.tree_rules(text, ["a", "b"]) == {
        (("a", -inf, 1.5),),
        (("a", -inf, 1.5), ("b", 2.0, inf)),
        (("a", -inf, 1.5), ("b", -inf, 2.0)),
        (("a", 1.5, inf),),
    }
