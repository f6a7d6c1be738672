"""Exact duplicates found by merging sorted runs of text digests level by level.

Every partition of the input gives a run: its distinct digests in order, each with the best identifier and
the number of rows. In each round, groups of ``fan_in`` partitions exchange their runs, cut by digest range
so that no task holds a whole run; a task merges the sorted pieces it gets and keeps one entry per digest.
After log(partitions) rounds one entry per text is left, however many copies there are, since copies
melt together before they travel on.

Two texts are the same when SHA-256, length in bytes and a second hash all agree, which is checked at
every level. The texts themselves never move.

Rows and columns: a NULL text equals the empty text. Rows that repeat both id and text are copies of
each other; one stays. A row whose id is NULL stays only if all its copies have none. Only the two named
columns are read. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formhound.llm.skew import join_groups, keeps_columns, split_by_partner
from formhound.session import stored

DIGEST = ["text_sha256", "n_bytes", "check"]


def _digests(text) -> list:
    whole = F.coalesce(text, F.lit(""))
    return [F.sha2(whole, 256).alias("text_sha256"), F.octet_length(whole).alias("n_bytes"), F.xxhash64(whole).alias("check")]


def merge_runs(runs: DataFrame, count: int, fan_in: int = 16) -> DataFrame:
    """Merge ``count`` runs (columns run, digest, best, n) into one entry per digest."""
    partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while count > 1:
        count = -(-count // fan_in)
        same = Window.partitionBy("run", "range", *DIGEST).orderBy(F.desc("best"))
        every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in))
                .withColumn("range", F.substring("text_sha256", 1, 4))
                .repartition(partitions, "run", "range")
                .withColumns({"place": F.row_number().over(same), "n": F.sum("n").over(every)})
                .where("place = 1").drop("place", "range"))
    return runs.drop("run")


def find_copies(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest",
                fan_in: int = 16) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep`` says whether the row with the largest or the smallest id of equal texts stays.
    """
    doc_id = F.col(id_col).cast("long")
    rows = stored(documents.select(doc_id.alias("doc_id"), *_digests(F.col(text_col)))
                  .withColumns({"run": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "text-digests")
    order = F.col("doc_id") if keep == "largest" else -F.col("doc_id")
    runs = rows.groupBy("run", *DIGEST).agg(F.max(F.struct(order.alias("by"), "row", "doc_id")).alias("best"), F.count("*").alias("n"))
    count = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = stored(merge_runs(runs, count + (count == 1), fan_in), "merged-digests")
    return join_groups(rows, merged, DIGEST, "n").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


@keeps_columns
def drop_copies(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """The input without copies: of equal texts, the row that ``find_copies`` keeps, with all its columns."""
    copies = stored(find_copies(documents, id_col=id_col, text_col=text_col, keep=keep)
                    .groupBy(F.xxhash64("doc_id", "text_sha256").alias("_key")).agg(F.max("kept").alias("_stays"), F.count("*").alias("_n"))
                    .where("not _stays or _n > 1"), "copies")
    key = F.xxhash64(F.col(id_col).cast("long"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    near, rest = split_by_partner(documents.withColumn("_key", key), copies, "_key")
    one = Window.partitionBy("_key").orderBy("_key")
    kept = near.join(copies, "_key", "left").where("_stays is null or _stays").withColumn("_place", F.row_number().over(one))
    return kept.where("_stays is null or _place = 1").drop("_stays", "_n", "_place").unionByName(rest).drop("_key")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's whole text, and which of them stays."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
