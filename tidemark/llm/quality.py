"""Text quality by a sparse ensemble of rules over statistics of the text.

Small decision trees learn which statistics tell good text from bad. Each path
from a root is a rule, a conjunction of a few bounds. A logistic regression
with an L1 penalty keeps the rules that carry weight, and the kept ones become
one Spark column expression, so scoring runs no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import hashed_sample, staged
from tidemark.llm.training import fit_weights

# Lower and upper bound (exclusive, inclusive) of each statistic that a rule looks at.
Rule = tuple[tuple[str, float, float], ...]

_BRANCH = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


@dataclass
class QualityModel:
    """Weighted rules and the intercept of their sum, in log-odds."""

    rules: list[tuple[Rule, float]]
    intercept: float


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, a null one counting as empty. All are shares, but for the lengths."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))
    lines = F.split(text, "\n")

    def among(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    return {
        "log_chars": F.log1p(F.length(text)),
        "word_length": chars / words,
        "capitals": among(r"\p{Lu}"),
        "digits": among("[0-9]"),
        "sentence_marks": among("[.,;:?!]"),
        "symbols": among(r"[^\p{L}\p{N}\s.,;:?!'\"()-]"),
        "line_breaks": (F.size(lines) - 1) / chars,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """Every path from a root in the text form of a fitted tree or forest, as a rule.

    Bounds on one statistic are merged, so different paths may give one rule.
    """
    rules = set()
    path: list[tuple[int, str, float, float]] = []
    for indent, feature, side, bound in _BRANCH.findall(description):
        path = [step for step in path if step[0] < len(indent)]
        low, high = (-math.inf, float(bound)) if side == "<=" else (float(bound), math.inf)
        path.append((len(indent), names[int(feature)], low, high))
        merged: dict[str, tuple[float, float]] = {}
        for _, name, low, high in path:
            before = merged.get(name, (-math.inf, math.inf))
            merged[name] = (max(low, before[0]), min(high, before[1]))
        rules.add(tuple(sorted((name, *bounds) for name, bounds in merged.items())))
    return rules


def rule_holds(rule: Rule) -> Column:
    """1.0 if the statistics, given as columns of their names, fit the rule, else 0.0."""
    fits = F.lit(True)
    for name, low, high in rule:
        if low > -math.inf:
            fits = fits & (F.col(name) > low)
        if high < math.inf:
            fits = fits & (F.col(name) <= high)
    return fits.cast("double")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    text: str = "text",
    key: str = "doc_id",
    sample_rows: int = 20_000,
    trees: int = 20,
    depth: int = 3,
    penalty: float = 1e-3,
) -> QualityModel:
    """Fit on about ``sample_rows`` labelled documents, chosen by a hash of ``key``.

    Labels other than 0 and 1 are left out. With only one class, or none, the
    score is the share of good labels (one half if there are none), for any text.
    """
    marks = labels.where(F.col(label).isin(0, 1)).select(
        F.col(key).alias("_id"), F.col(label).cast("double").alias("label")
    )
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("text"))
    names = list(text_statistics(F.col("text")))
    sample = staged(
        texts.join(hashed_sample(marks, F.col("_id"), sample_rows), "_id").select(
            "_id", "label", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()]
        ),
        "quality-statistics",
    )
    rows, good = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, rows):
        share = (good + 1) / (rows + 2)
        return QualityModel([], math.log(share / (1 - share)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=7).fit(
        sample.orderBy("_id").select("label", array_to_vector(F.array(*names)).alias("features"))
    )
    rules = sorted(tree_rules(forest.toDebugString, names))
    if not rules:
        return QualityModel([], math.log(good / (rows - good)))
    held = staged(
        sample.select("label", array_to_vector(F.array(*[rule_holds(r) for r in rules])).alias("features")),
        "quality-rules",
    )
    fitted = fit_weights(LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False), held)
    weights = fitted.coefficients.toArray().tolist()
    return QualityModel([(r, w) for r, w in zip(rules, weights) if w], float(fitted.intercept))


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``doc`` (the row's columns as a struct) and ``score``, the chance from 0 to 1 that its text is good.

    A null text is scored as an empty one. The documents may have columns of any name.
    """
    used = {name for rule, _ in model.rules for name, _, _ in rule}
    statistics = [c.alias(n) for n, c in text_statistics(F.col(text)).items() if n in used]
    total = F.lit(model.intercept)
    for rule, weight in model.rules:
        total = total + weight * rule_holds(rule)
    return docs.select(F.struct("*").alias("doc"), *statistics).select("doc", (1 / (1 + F.exp(-total))).alias("score"))


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", limit: float = 0.3) -> DataFrame:
    """Documents whose quality is at least ``limit``, with their own columns."""
    return with_quality(docs, model, text).where(F.col("score") >= limit).select("doc.*")
