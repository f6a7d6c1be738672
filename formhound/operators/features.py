"""Text features: tokens, stop-word removal, hashed term counts and IDF.

Everything up to the term counts is a per-row expression, so featurising
never shuffles. Fitting IDF is one aggregation over at most ``num_features``
keys with map-side combining.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from formhound.config import MIN_DOC_FREQ, NUM_FEATURES
from formhound.functions.hashing import bucket_entries, with_term_counts


def load_stop_words(stop_words: DataFrame, word_col: str = "word", max_words: int = 100_000) -> list[str]:
    """The stop list as Python strings, which every task receives.

    A table of more than ``max_words`` words is taken for a wrong table and refused.
    """
    words = stop_words.where(F.col(word_col).isNotNull()).select(word_col).distinct().limit(max_words + 1)
    values = [r[0] for r in words.collect()]
    if len(values) > max_words:
        raise ValueError(f"stop list has more than {max_words} words")
    return sorted(values)


def tokenize(df: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Lower-case word tokens: split at every character that is not an ASCII letter, digit or underscore.

    Spark ML's ``RegexTokenizer`` runs as compiled JVM code, faster than the
    same rule written as array expressions (``functions.text.tokens``).
    """
    return RegexTokenizer(inputCol=text_col, outputCol=out_col, pattern="\\W", toLowercase=True,
                          minTokenLength=1).transform(df)


def remove_stop_words(df: DataFrame, words: Sequence[str], tokens_col: str = "tokens",
                      out_col: str = "filtered") -> DataFrame:
    """Drop tokens equal to a stop word (a hash-set lookup per token); order and repeats are kept."""
    return StopWordsRemover(inputCol=tokens_col, outputCol=out_col, stopWords=list(words),
                            caseSensitive=True).transform(df)


def term_counts(df: DataFrame, words: Sequence[str], text_col: str = "text", out_col: str = "term_counts",
                num_features: int = NUM_FEATURES) -> DataFrame:
    """Tokenise, drop stop words and hash ``text`` into bucket counts in one narrow pass."""
    tok, kept = "_tokens", "_filtered_tokens"
    filtered = remove_stop_words(tokenize(df, text_col, tok), words, tok, kept)
    return with_term_counts(filtered, kept, out_col, num_features).drop(tok, kept)


def explode_term_counts(df: DataFrame, keep: Sequence[str], counts_col: str = "term_counts") -> DataFrame:
    """One row per (kept columns, bucket) with ``tf`` = count of tokens in that bucket."""
    entry = F.explode(bucket_entries(F.col(counts_col))).alias("e")
    return df.select(*keep, entry).select(*keep, F.col("e.bucket").alias("bucket"),
                                          F.col("e.count").alias("tf"))


def _bucket_counts(counted: DataFrame, counts_col: str) -> DataFrame:
    """(bucket, doc_freq) for buckets present, plus bucket -1 whose count is the number of documents.

    Buckets within one vector are distinct, so counting exploded rows counts
    documents. Partial aggregation keeps the shuffle to one row per bucket and task.
    """
    with_total = F.concat(F.array(F.lit(-1)), F.col(counts_col).getField("buckets"))
    return (counted.select(F.explode(with_total).alias("bucket"))
                   .groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq")))


def document_frequencies(counted: DataFrame, counts_col: str = "term_counts",
                         num_features: int = NUM_FEATURES) -> DataFrame:
    """(bucket, doc_freq, num_docs) for every bucket 0..num_features-1, zero included."""
    counts = _bucket_counts(counted, counts_col)
    spark = counted.sparkSession
    all_buckets = spark.range(-1, num_features).select(F.col("id").cast("int").alias("bucket"))
    # At most num_features + 1 rows, so one window over all of them is cheap.
    whole = Window.partitionBy()
    return (all_buckets.join(counts, "bucket", "left")
                       .select("bucket", F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"))
                       .withColumn("num_docs", F.max(F.when(F.col("bucket") == -1, F.col("doc_freq"))).over(whole))
                       .where(F.col("bucket") >= 0))


def idf_expr(num_docs, doc_freq, min_doc_freq: int = MIN_DOC_FREQ):
    """ln((m + 1) / (df + 1)) when df reaches the minimum, else 0."""
    return (F.when(doc_freq >= min_doc_freq, F.log((num_docs + 1.0) / (doc_freq + 1.0)))
             .otherwise(F.lit(0.0)))


def fit_idf(counted: DataFrame, counts_col: str = "term_counts", min_doc_freq: int = MIN_DOC_FREQ,
            num_features: int = NUM_FEATURES) -> DataFrame:
    """(bucket, doc_freq, idf) over the rows of ``counted``, every bucket listed."""
    freqs = document_frequencies(counted, counts_col, num_features)
    return freqs.select("bucket", "doc_freq",
                        idf_expr(F.col("num_docs"), F.col("doc_freq"), min_doc_freq).alias("idf"))


def idf_vector(idf_table: DataFrame, num_features: int = NUM_FEATURES) -> list[float]:
    """Collect a fitted IDF table into a dense list; its size is fixed by the feature width."""
    rows = idf_table.select("bucket", "idf").collect()
    if len(rows) > num_features:
        raise ValueError("IDF table is wider than the feature space")
    vec = [0.0] * num_features
    for bucket, idf in rows:
        if 0 <= bucket < num_features and idf is not None and not math.isnan(idf):
            vec[bucket] = float(idf)
    return vec


def tf_idf_rows(counted: DataFrame, idf_table: DataFrame, keep: Sequence[str],
                counts_col: str = "term_counts") -> DataFrame:
    """(kept columns, bucket, value = tf * idf) for every bucket present in a document.

    The IDF side has exactly one row per bucket, so it is broadcast.
    """
    rows = explode_term_counts(counted, keep, counts_col)
    return (rows.join(F.broadcast(idf_table.select("bucket", "idf")), "bucket", "left")
                .select(*keep, "bucket", (F.col("tf") * F.coalesce("idf", F.lit(0.0))).alias("value")))

