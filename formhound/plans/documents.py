"""Jobs over the raw document table: cleaning, labelling, splitting and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.config import SCORE_MIN_LENGTH, TRAIN_MIN_LENGTH
from formhound.operators import clean, profile
from formhound.plans.context import documents


def documents_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose download and extraction succeeded."""
    return clean.drop_null_text(documents(spark, data_dir)).select("pdf_id", "pdf_url", "text")


def training_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents long enough to train on (more than 10 characters, untrimmed)."""
    return clean.filter_min_length(documents(spark, data_dir), TRAIN_MIN_LENGTH).select("pdf_id", "pdf_url", "text")


def scoring_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents long enough to score (more than 20 characters, untrimmed)."""
    return clean.filter_min_length(documents(spark, data_dir), SCORE_MIN_LENGTH).select("pdf_id", "pdf_url", "text")


def short_text_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` short texts (at most 10 characters), trimmed, to confirm they are blank."""
    return clean.short_texts(documents(spark, data_dir)).orderBy("pdf_id", "trimmed").limit(n)


def document_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0/1 training label of every document row."""
    return clean.derive_label(documents(spark, data_dir)).select("pdf_id", "is_fillable", "label")


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_documents(documents(spark, data_dir))


def failed_document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_null_text(documents(spark, data_dir))


def trimmed_length_histogram(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return profile.length_histogram(documents(spark, data_dir), n)


def training_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_balance(clean.clean_for_training(documents(spark, data_dir)))


def text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.text_length_quantiles(documents(spark, data_dir))


def document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_documents(documents(spark, data_dir))


def reindexed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table keyed by pdf_id with the stored index dropped; nothing written."""
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/doc_records.parquet")
    return clean.reindex(raw)


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned training rows with their label and a reproducible train/test assignment."""
    cleaned = clean.clean_for_training(documents(spark, data_dir))
    return cleaned.select("pdf_id", clean.label_expr(F.col("is_fillable")).alias("label"),
                          clean.split_name(F.col("pdf_id")).alias("split"))


# Expected-result SQL (DuckDB dialect, tables as views under their own names) stating
# what the jobs above return; the tests compare each job with its statement.

DOCUMENTS_WITH_TEXT_SQL = "SELECT pdf_id, pdf_url, text FROM doc_records WHERE text IS NOT NULL"

TRAINING_DOCUMENTS_SQL = "SELECT pdf_id, pdf_url, text FROM doc_records WHERE text IS NOT NULL AND length(text) > 10"

SCORING_DOCUMENTS_SQL = "SELECT pdf_id, pdf_url, text FROM doc_records WHERE text IS NOT NULL AND length(text) > 20"

SHORT_TEXT_PREVIEW_SQL = """
SELECT pdf_id, trim(text, ' ') AS trimmed FROM doc_records
WHERE text IS NOT NULL AND length(text) <= 10
ORDER BY pdf_id, trimmed LIMIT 20"""

DOCUMENT_LABELS_SQL = """
SELECT pdf_id, is_fillable, CAST(CASE WHEN is_fillable = 'Fillable PDF.' THEN 1 ELSE 0 END AS INTEGER) AS label
FROM doc_records"""

DOCUMENT_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM doc_records"

FAILED_DOCUMENT_COUNT_SQL = "SELECT CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) AS n_null_text FROM doc_records"

TRIMMED_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(trim(text, ' ')) AS INTEGER) AS len, CAST(count(*) AS BIGINT) AS num_pdfs
FROM doc_records GROUP BY 1 ORDER BY len ASC NULLS FIRST LIMIT 15"""

TRAINING_CLASS_BALANCE_SQL = """
SELECT is_fillable, CAST(count(*) AS BIGINT) AS n FROM doc_records
WHERE text IS NOT NULL AND length(text) > 10 GROUP BY is_fillable"""

DOCUMENT_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) AS n_null_text,
       CAST(count(*) FILTER (WHERE text IS NOT NULL AND length(text) <= 10) AS BIGINT) AS n_short,
       CAST(count(*) FILTER (WHERE length(text) > 10 AND length(trim(text, ' ')) = 0) AS BIGINT) AS n_blank_kept,
       CAST(count(*) FILTER (WHERE length(text) > 10) AS BIGINT) AS n_kept,
       CAST(count(*) FILTER (WHERE length(text) > 10 AND is_fillable = 'Fillable PDF.') AS BIGINT) AS n_positive
FROM doc_records"""

REINDEXED_DOCUMENTS_SQL = """
SELECT pdf_id, from_page, pdf_url, num_pages, num_pages_scraped, is_fillable, text, scraped_at, shard
FROM doc_records"""

LABELLED_SPLIT_SQL = """
SELECT pdf_id, CAST(CASE WHEN is_fillable = 'Fillable PDF.' THEN 1 ELSE 0 END AS INTEGER) AS label,
       CASE WHEN substr(md5(CAST(pdf_id AS VARCHAR) || ':100'), 1, 4) >= 'b333' THEN 'test' ELSE 'train' END AS split
FROM doc_records WHERE text IS NOT NULL AND length(text) > 10"""
