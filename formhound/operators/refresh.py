"""Keeping a stored table of scored documents up to date as files are downloaded again.

The table holds one row per address: which download it stands for, the fillable flag, a digest of the text and the
score. A repeat scrape brings only its new downloads: each address's newest one is decoded and compared with the stored
row, texts that are new or have changed are scored, and only the parts of the table that these addresses fall into are
written anew. Files of earlier runs are not read again. The order in which downloads arrive, and bringing the same ones
twice, make no difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formhound.config import SCORE_MIN_LENGTH
from formhound.functions.text import longer_than
from formhound.operators import extract, merge
from formhound.operators.scoring import SavedClassifier, score_documents
from formhound.session import stored

KEY, VERSION = ["pdf_url"], ["fetched_at", "file_id"]
COLUMNS = [*KEY, *VERSION, "is_fillable", "text_digest", "prob"]


def changed_downloads(arrivals: DataFrame, known: DataFrame | None) -> DataFrame:
    """The newest arrival of each address that is newer than what ``known`` holds, decoded.

    ``changed`` is false where text and fillable flag are as before; the stored score then still holds.
    """
    newest = extract.flag_fillable(extract.assemble_text(extract.decode(extract.latest_downloads(arrivals))))
    newest = newest.select(*KEY, *VERSION, "is_fillable", "text", F.sha2("text", 256).alias("text_digest"))
    if known is None:
        return newest.withColumns({"changed": F.lit(True), "known_prob": F.lit(None).cast("double")})
    before = known.select(*KEY, F.struct(*VERSION).alias("known_version"), F.struct("is_fillable", "text_digest").alias("known_content"),
                          F.col("prob").alias("known_prob"))
    joined = newest.join(before, KEY, "left")
    same = F.struct("is_fillable", "text_digest").eqNullSafe(F.col("known_content"))
    return (joined.where(F.col("known_version").isNull() | (F.struct(*VERSION) > F.col("known_version")))
                  .withColumn("changed", ~same).drop("known_version", "known_content"))


def refresh_scores(path: str, arrivals: DataFrame, model: SavedClassifier, stop_words: Sequence[str]) -> DataFrame:
    """Take newly downloaded files into the scored table at ``path``; returns the addresses whose text was scored.

    Files that don't decode, and texts too short to score, get a NULL ``prob``.
    """
    spark = arrivals.sparkSession
    fresh = stored(changed_downloads(arrivals, merge.read_table(spark, path)), "new-downloads")
    kept = F.col("changed") & longer_than(F.col("text"), SCORE_MIN_LENGTH)
    scored = stored(score_documents(fresh.where(kept), model, stop_words).select(*COLUMNS), "new-scores")
    unscored = fresh.where(~F.coalesce(kept, F.lit(False))).withColumn("prob", F.when(~F.col("changed"), F.col("known_prob")))
    merge.upsert(spark, path, scored.unionByName(unscored.select(*COLUMNS)), KEY, VERSION)
    return scored.select(*KEY)


def changes_between(before: DataFrame | None, now: DataFrame) -> DataFrame:
    """(pdf_url, change, is_fillable, prob_before, prob) for every address of ``now``; change is new, changed or same."""
    earlier = (now.where(F.lit(False)) if before is None else before).select(
        *KEY, F.struct("is_fillable", "text_digest").alias("content"), F.col("prob").alias("prob_before"))
    same = F.struct("is_fillable", "text_digest").eqNullSafe(F.col("content"))
    return now.join(earlier, KEY, "left").select(
        "pdf_url", F.when(F.col("content").isNull(), "new").when(same, "same").otherwise("changed").alias("change"), "is_fillable", "prob_before", "prob")
