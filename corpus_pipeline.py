"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is stored before the next one reads it.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.llm import exact_dedup, near_dedup, packing, personal_data, quality
from formhound.llm.batches import tokenizer_file
from formhound.session import scratch_path

GOOD = 0.7  # least quality score of a document that stays


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects; it learns from the labels of these documents."""
    net = quality.fit_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score(docs, net, score_col="_quality").where(F.col("_quality") >= GOOD).drop("_quality")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the least id."""
    return near_dedup.drop_near_copies(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, in every text."""
    hidden = personal_data.sanitise(docs)
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048; each piece comes with its token ids, ready to train from."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), 0, 2048)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table of ``data_dir``."""
    folder, docs = scratch_path(spark, "corpus"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
