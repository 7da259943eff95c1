"""Toxic text by a linear model over character n-grams.

Features are hashed n-grams of the lower-cased letters. Each is scaled by its
naive Bayes log-count ratio between toxic and other texts before a logistic
regression weighs them, so rare but telling n-grams count from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import grams
from tidemark.llm.staging import hashed_sample, staged
from tidemark.llm.training import fit_weights

BITS = 20
SIZES = (4, 5, 6)


@dataclass
class ToxicityModel:
    """Slot of each n-gram bucket (-1: unused), weight of each slot, intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def _buckets(text: str | None) -> np.ndarray:
    packed, _ = grams.squeezed(grams.letters(text or ""))
    return np.concatenate(grams.gram_buckets(packed, SIZES, BITS))


def _counts(text: str | None, slots: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots found in ``text`` and log(1 + occurrences) of each."""
    found = slots[_buckets(text)]
    times = np.bincount(found[found >= 0], minlength=size)
    at = np.flatnonzero(times)
    return at, np.log1p(times[at])


def _count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of either label that hold each n-gram bucket."""
    seen = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            seen[int(label), np.unique(_buckets(text))] += 1
    at = np.flatnonzero(seen.sum(0))
    yield pd.DataFrame({"bucket": at, "other": seen[0, at], "toxic": seen[1, at]})


def _constant(score: float) -> ToxicityModel:
    score = min(max(score, 1e-6), 1 - 1e-6)
    return ToxicityModel(
        np.full(1 << BITS, -1, np.int16), np.zeros(1), float(np.log(score / (1 - score)))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    text: str = "text",
    key: str = "doc_id",
    sample_rows: int = 16_000,
    features: int = 4096,
    min_texts: int = 3,
) -> ToxicityModel:
    """Fit on about ``sample_rows`` labelled documents, chosen by a hash of ``key``.

    Labels other than 0 and 1 are left out. The ``features`` n-grams whose
    counts differ most between the classes (likelihood ratio) are kept, of
    those found in at least ``min_texts`` texts. With only one class, or
    none, the score is the share of toxic labels, for any text.
    """
    marks = labels.where(F.col(label).isin(0, 1)).select(
        F.col(key).alias("_id"), F.col(label).cast("int").alias("label")
    )
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("text"))
    chosen = hashed_sample(marks, F.col("_id"), sample_rows)
    sample = staged(texts.join(chosen, "_id").repartition(8, "_id"), "toxicity-sample")
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return _constant(toxic / max(1, toxic + other))

    share = toxic / (toxic + other)
    texts_with = F.col("toxic") + F.col("other")

    def gain(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    kept = (
        sample.select("text", "label")
        .mapInPandas(_count_texts, "bucket int, other long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
        .where(texts_with >= min_texts)
        .withColumn(
            "gain",
            gain(F.col("toxic"), texts_with * share)
            + gain(F.col("other"), texts_with * (1 - share)),
        )
        .where("gain > 5")
        .orderBy(F.desc("gain"), "bucket")
        .limit(features)
        .toPandas()
    )
    if kept.empty:
        return _constant(share)
    ratio = np.log((kept["toxic"] + 0.5) / (toxic + 1)) - np.log((kept["other"] + 0.5) / (other + 1))
    ratio = ratio.to_numpy()
    slots = np.full(1 << BITS, -1, np.int16)
    slots[kept["bucket"]] = np.arange(len(kept))

    @F.udf(VectorUDT())
    def scaled(value: str):
        at, times = _counts(value, slots, len(ratio))
        return Vectors.sparse(len(ratio), at.tolist(), (times * ratio[at]).tolist())

    rows = staged(
        sample.select(F.col("label").cast("double").alias("label"), scaled("text").alias("features")),
        "toxicity-features",
    )
    fitted = fit_weights(LogisticRegression(regParam=1e-3, standardization=False), rows)
    return ToxicityModel(slots, fitted.coefficients.toArray() * ratio, float(fitted.intercept))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Chance, from 0 to 1, that the text is toxic; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = np.empty(len(texts))
        for i, value in enumerate(texts):
            at, times = _counts(value, model.slots, len(model.weights))
            out[i] = model.intercept + times @ model.weights[at]
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -50, 50))))

    return score(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", limit: float = 0.5
) -> DataFrame:
    """Documents whose toxicity is below ``limit``."""
    return docs.where(toxicity_of(F.col(text), model) < limit)
