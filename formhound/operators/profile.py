"""Profiles of the raw document table, run before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formhound.config import FILLABLE, TRAIN_MIN_LENGTH
from formhound.functions.text import trimmed


def count_documents(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def count_null_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    return df.agg(F.count_if(F.col(text_col).isNull()).alias("n_null_text"))


def length_histogram(df: DataFrame, n: int | None = 15, text_col: str = "text") -> DataFrame:
    """Documents per trimmed text length, shortest first with NULL leading; first ``n`` groups."""
    hist = (df.groupBy(F.length(trimmed(F.col(text_col))).cast("int").alias("len"))
              .agg(F.count(F.lit(1)).alias("num_pdfs")))
    ordered = hist.orderBy(F.asc_nulls_first("len"))
    return ordered.limit(n) if n is not None else ordered


def class_balance(cleaned: DataFrame, flag_col: str = "is_fillable") -> DataFrame:
    """Rows per fillable value (NULL is its own group) of an already cleaned frame."""
    return cleaned.groupBy(flag_col).agg(F.count(F.lit(1)).alias("n"))


def text_length_quantiles(df: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000,
                          text_col: str = "text") -> DataFrame:
    """Approximate quantiles of untrimmed text length, one row per quantile.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them,
    so the rank error is at most 1/accuracy of the row count at any scale.
    """
    qs = [float(q) for q in quantiles]
    lengths = df.where(F.col(text_col).isNotNull()).select(F.length(text_col).alias("length"))
    est = lengths.agg(F.percentile_approx("length", qs, accuracy).alias("values"))
    return est.select(F.posexplode("values").alias("i", "length_q")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("length_q").cast("bigint").alias("length_q"),
    )


def profile_documents(df: DataFrame, min_length: int = TRAIN_MIN_LENGTH, positive: str = FILLABLE,
                      text_col: str = "text", flag_col: str = "is_fillable") -> DataFrame:
    """One row of totals: rows, failures, short texts, blank-but-long texts, kept rows, positives."""
    text = F.col(text_col)
    kept = text.isNotNull() & (F.length(text) > min_length)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(text.isNull()).alias("n_null_text"),
        F.count_if(text.isNotNull() & (F.length(text) <= min_length)).alias("n_short"),
        F.count_if(kept & (F.length(trimmed(text)) == 0)).alias("n_blank_kept"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(kept & (F.col(flag_col) == F.lit(positive))).alias("n_positive"),
    )
