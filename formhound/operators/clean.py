"""Cleaning, labelling and splitting the document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formhound.config import FILLABLE, SCORE_MIN_LENGTH, SPLIT_CUTOFF, SPLIT_SALT, TRAIN_MIN_LENGTH
from formhound.functions.text import longer_than, trimmed
from formhound.sources.tables import drop_stored_index


def drop_null_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Documents whose download or extraction succeeded; blank text is kept."""
    return df.where(F.col(text_col).isNotNull())


def filter_min_length(df: DataFrame, n: int, text_col: str = "text") -> DataFrame:
    """Text present and longer than ``n`` characters, untrimmed (21 spaces pass n=20)."""
    return df.where(longer_than(F.col(text_col), n))


def clean_for_training(df: DataFrame, text_col: str = "text") -> DataFrame:
    return filter_min_length(df, TRAIN_MIN_LENGTH, text_col)


def clean_for_scoring(df: DataFrame, text_col: str = "text") -> DataFrame:
    return filter_min_length(df, SCORE_MIN_LENGTH, text_col)


def short_texts(df: DataFrame, max_len: int = TRAIN_MIN_LENGTH, text_col: str = "text") -> DataFrame:
    """Documents with text of at most ``max_len`` characters, with the text trimmed of spaces."""
    return (df.where(F.col(text_col).isNotNull() & (F.length(text_col) <= max_len))
              .select("pdf_id", trimmed(F.col(text_col)).alias("trimmed")))


def label_expr(flag: Column, positive: str = FILLABLE) -> Column:
    """1 on an exact match with the positive flag value, otherwise 0 (NULL included)."""
    return F.when(flag == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def derive_label(df: DataFrame, flag_col: str = "is_fillable", label_col: str = "label",
                 positive: str = FILLABLE) -> DataFrame:
    return df.withColumn(label_col, label_expr(F.col(flag_col), positive))


def reindex(df: DataFrame, key: str = "pdf_id") -> DataFrame:
    """Key rows by ``key``: stored index columns dropped, key first, no sort, no dedup, no side file."""
    df = drop_stored_index(df)
    return df.select(key, *[c for c in df.columns if c != key])


def held_out_expr(key: Column, salt: str = SPLIT_SALT, cutoff: str = SPLIT_CUTOFF) -> Column:
    """True for held-out rows: the first four hex digits of md5(key || salt) are >= cutoff.

    A pure function of the key, so repeats share a split and the split does not
    depend on partitioning, unlike ``randomSplit``.
    """
    digest = F.md5(F.concat(key.cast("string"), F.lit(salt)))
    return F.substring(digest, 1, 4) >= F.lit(cutoff)


def split_name(key: Column) -> Column:
    return F.when(held_out_expr(key), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: str = "pdf_id") -> tuple[DataFrame, DataFrame]:
    """About 70% training and 30% held-out rows, reproducibly and unstratified."""
    held = held_out_expr(F.col(key))
    return df.where(~held), df.where(held)


def random_train_test_split(df: DataFrame, weights=(0.7, 0.3), seed: int = 100) -> tuple[DataFrame, DataFrame]:
    """``randomSplit`` variant; its result depends on how the input is partitioned."""
    train, test = df.randomSplit(list(weights), seed)
    return train, test
