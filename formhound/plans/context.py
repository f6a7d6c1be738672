"""Shared loading for jobs: document table, stop list and saved classifiers.

The stop list and saved classifiers are small, fixed-size tables, read anew by every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formhound.operators.features import load_stop_words
from formhound.operators.merge import latest_by_key
from formhound.operators.partitioning import spread_for_cpu
from formhound.operators.scoring import SavedClassifier, load_saved_classifier
from formhound.sources.tables import load_documents, read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(spark, data_dir)


def text_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table spread over all cores, for jobs that tokenise or score text."""
    return spread_for_cpu(load_documents(spark, data_dir))


def newest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pdf_url: its latest extraction, then the largest pdf_id, then the last text."""
    return latest_by_key(text_documents(spark, data_dir), ["pdf_url"], ["scraped_at", "pdf_id", "text"])


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return load_stop_words(read_table(spark, data_dir, "stop_words"))


def classifier(spark: SparkSession, data_dir: str, version: str = "v1") -> SavedClassifier:
    return load_saved_classifier(read_table(spark, data_dir, "model_weights"), version)
