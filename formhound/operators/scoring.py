"""Scoring documents with a saved linear text classifier.

A saved classifier is a table of per-bucket IDF weights and logistic
regression coefficients (bucket -1 holds the intercept). Its size is fixed by
the feature width, so it is read once, checked, and shipped to every task as
two constant arrays. Scoring is then a per-row expression: no join, no
shuffle, and the same code runs on batch and streaming frames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formhound.config import NUM_FEATURES, THRESHOLD
from formhound.functions.hashing import double_array_literal, weighted_sum
from formhound.operators.features import term_counts


@dataclass(frozen=True)
class SavedClassifier:
    """Weights of one saved model version: intercept, coefficients and IDF, both indexed by bucket."""

    version: str
    intercept: float
    coefficients: tuple[float, ...]
    idf: tuple[float, ...]

    @property
    def num_features(self) -> int:
        return len(self.coefficients)

    def with_idf(self, idf: Sequence[float]) -> "SavedClassifier":
        """Same coefficients, other IDF weights (for example refitted on the batch being scored)."""
        if len(idf) != self.num_features:
            raise ValueError("IDF width differs from the classifier width")
        return SavedClassifier(self.version, self.intercept, self.coefficients, tuple(float(v) for v in idf))


def load_saved_classifier(weights: DataFrame, version: str, num_features: int = NUM_FEATURES) -> SavedClassifier:
    """Read one version from a weights table (model_version, bucket, idf, coefficient).

    Rows repeated for a bucket are copies; one is taken. The read is bounded:
    more than ``num_features + 1`` buckets is an error, not a larger broadcast.
    """
    rows = (weights.where(F.col("model_version") == version)
                   .groupBy("bucket")
                   .agg(F.first("idf", ignorenulls=True).alias("idf"), F.first("coefficient").alias("coefficient"))
                   .limit(num_features + 2)
                   .collect())
    if not rows:
        raise ValueError(f"no weights for model version {version!r}")
    if len(rows) > num_features + 1:
        raise ValueError(f"model version {version!r} has more buckets than the feature width")
    coefficients = [0.0] * num_features
    idf = [0.0] * num_features
    intercept = 0.0
    for bucket, w_idf, coef in rows:
        if bucket == -1:
            intercept = float(coef or 0.0)
        elif 0 <= bucket < num_features:
            coefficients[bucket] = float(coef or 0.0)
            idf[bucket] = float(w_idf) if w_idf is not None and not math.isnan(w_idf) else 0.0
        else:
            raise ValueError(f"bucket {bucket} lies outside 0..{num_features - 1}")
    return SavedClassifier(version, intercept, tuple(coefficients), tuple(idf))


def margin(counts_col: str, model: SavedClassifier):
    """z = intercept + sum_b coefficient_b * (count_b * idf_b)."""
    coef = double_array_literal(model.coefficients)
    idf = double_array_literal(model.idf)
    return F.lit(model.intercept) + weighted_sum(F.col(counts_col), idf, coef)


def apply_classifier(counted: DataFrame, model: SavedClassifier, counts_col: str = "term_counts",
                     threshold: float = THRESHOLD) -> DataFrame:
    """Add ``raw`` (margin), ``prob`` (class-1 probability) and ``prediction`` to term-counted rows."""
    scored = counted.withColumn("raw", margin(counts_col, model))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("raw")))
    return (scored.withColumn("prob", prob)
                  .withColumn("prediction", F.when(F.col("prob") > threshold, 1.0).otherwise(0.0)))


def score_documents(docs: DataFrame, model: SavedClassifier, stop_words: Sequence[str],
                    text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Tokenise, hash, weight and score ``docs``; all input columns are kept."""
    counted = term_counts(docs, stop_words, text_col, "_term_counts", model.num_features)
    return apply_classifier(counted, model, "_term_counts", threshold).drop("_term_counts")


def positive_probability(scored: DataFrame, prob_col: str = "prob") -> DataFrame:
    """Class-1 probability as ``prob`` and its complement as ``prob_negative``."""
    return scored.withColumn("prob_negative", F.lit(1.0) - F.col(prob_col))
