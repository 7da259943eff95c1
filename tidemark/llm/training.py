"""Fitting of the text classifiers' weights."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame


def fit_weights(classifier: LogisticRegression, rows: DataFrame, rounds: int = 2000) -> LogisticRegressionModel:
    """``classifier`` fitted on ``rows`` until its weights no longer change; an error if ``rounds`` do not suffice."""
    fitted = classifier.setMaxIter(rounds).fit(rows)
    if fitted.summary.totalIterations >= rounds:
        raise RuntimeError(f"the classifier has not converged after {rounds} rounds")
    return fitted
