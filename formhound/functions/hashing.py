"""Hashed term counts.

Buckets come from Spark ML's ``HashingTF`` (MurmurHash3 x86 32-bit, seed 42,
non-negative modulo the width), which is what saved classifiers were trained
on. The SQL ``hash()`` function uses a different byte loop and must not be
substituted. The sparse vector is exposed as two plain arrays so later steps
can join, explode or weight buckets with ordinary expressions.
"""

from __future__ import annotations

import uuid

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formhound.config import NUM_FEATURES

def with_term_counts(df: DataFrame, tokens_col: str, out_col: str = "term_counts",
                     num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``out_col`` = struct(buckets array<int>, counts array<double>), buckets ascending.

    Colliding tokens add up in one bucket. Works on batch and streaming frames.
    """
    tmp = f"_tf_{uuid.uuid4().hex[:8]}"
    hashed = HashingTF(inputCol=tokens_col, outputCol=tmp, numFeatures=num_features).transform(df)
    sparse = F.unwrap_udt(tmp)
    entries = F.struct(sparse.getField("indices").alias("buckets"), sparse.getField("values").alias("counts"))
    return hashed.withColumn(out_col, entries).drop(tmp)


def bucket_entries(term_counts: Column) -> Column:
    """Array of struct(bucket, count) from a term-count struct, ready to explode."""
    return F.arrays_zip(term_counts.getField("buckets").alias("bucket"),
                        term_counts.getField("counts").alias("count"))


def weighted_sum(term_counts: Column, idf: Column, coefficients: Column) -> Column:
    """Sum over buckets of coefficient_b * (count_b * idf_b).

    ``idf`` and ``coefficients`` are array columns (usually literals) indexed by bucket.
    """
    return F.aggregate(
        bucket_entries(term_counts),
        F.lit(0.0).cast("double"),
        lambda acc, e: acc + F.element_at(coefficients, e["bucket"] + 1)
        * (e["count"] * F.element_at(idf, e["bucket"] + 1)),
    )


def double_array_literal(values) -> Column:
    """A constant array<double> built from one JSON literal, folded once by the optimizer."""
    import json

    return F.from_json(F.lit(json.dumps([float(v) for v in values])), "array<double>")
