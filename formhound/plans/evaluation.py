"""Quality of the saved model's scores against the fillable label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.config import TRAIN_MIN_LENGTH
from formhound.operators import clean, evaluate, features, resampling, scoring
from formhound.plans.context import classifier, stop_words, text_documents
from formhound.plans.scoring import scored_documents
from formhound.session import stored


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-length documents with their label and saved-model score rounded to 12 decimals."""
    scored = scored_documents(spark, data_dir, TRAIN_MIN_LENGTH)
    return scored.select("pdf_id", clean.label_expr(F.col("is_fillable")).alias("label"),
                         F.round("prob", evaluate.SCORE_DECIMALS).alias("prob"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.threshold_counts(labelled_scores(spark, data_dir))


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.area_under_roc(_counts(spark, data_dir))


def roc_area_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.area_under_roc_binned(labelled_scores(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_curve(_counts(spark, data_dir))


def pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.pr_curve(_counts(spark, data_dir))


def f_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """F-measure of the saved model's scores at every threshold, highest threshold first."""
    counts = _counts(spark, data_dir)
    measure = 2.0 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("total_pos"))
    return counts.select(F.col("seq").cast("long").alias("seq"), "threshold", measure.alias("f_measure"))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.best_f_threshold(_counts(spark, data_dir))


def split_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and ROC area of the saved model on the training and held-out splits."""
    scored = labelled_scores(spark, data_dir).withColumn("split", clean.split_name(F.col("pdf_id")))
    return evaluate.area_under_roc_by_group(scored, "split", decimals=None)


def roc_area_intervals(spark: SparkSession, data_dir: str, versions: tuple[str, ...] = ("v1", "v2"), draws: int = 1000) -> DataFrame:
    """ROC area of each saved model version with its 95% interval, and that of its gain over the first version.

    Fillable files are few, so a difference between two versions may be chance. Addresses are drawn with all their rows.
    """
    docs = clean.filter_min_length(text_documents(spark, data_dir), TRAIN_MIN_LENGTH)
    scored = features.term_counts(docs, stop_words(spark, data_dir), "text", "_terms").select(
        "pdf_url", clean.label_expr(F.col("is_fillable")).alias("label"), "_terms")
    for version in versions:
        scored = (scoring.apply_classifier(scored, classifier(spark, data_dir, version), "_terms").drop("raw", "prediction")
                         .withColumn(version, F.round("prob", evaluate.SCORE_DECIMALS)).drop("prob"))
    intervals = resampling.area_intervals(stored(scored.drop("_terms"), "version-scores"), versions, "pdf_url", draws)
    return intervals.withColumnRenamed("model", "model_version")
