"""Choosing the classifier's ridge penalty by cross-validation.

Texts are hashed once. IDF is fitted anew on the rows of every fold's fit, so scored rows never shape the features. The
scores of all penalties and folds go into one table, from which their ROC areas are read in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formhound.config import REG_PARAM
from formhound.operators import evaluate
from formhound.operators.model import form_pipeline
from formhound.session import scratch_path, stored

FOLDS = 3


def fold_of(key: Column, folds: int = FOLDS) -> Column:
    """The fold of a row, from its key alone, so that rows sharing a key share a fold."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit("fold")), F.lit(folds)).cast("int")


def penalty_areas(rows: DataFrame, stop_words: Sequence[str], penalties: Sequence[float], folds: int = FOLDS, key: str = "pdf_id") -> DataFrame:
    """(penalty, mean_auc): mean ROC area over the folds where fitted and scored rows both hold both labels; else NULL."""
    spark = rows.sparkSession
    *text_steps, idf, classifier = form_pipeline(stop_words).getStages()
    labelled = rows.select(fold_of(F.col(key), folds).alias("fold"), "text", F.col("label").cast("double").alias("label"))
    hashed = stored(Pipeline(stages=text_steps).fit(labelled).transform(labelled).select("fold", "label", "rawFeatures"), "hashed-rows")
    counts = {(r["fold"], r["label"]): r["count"] for r in hashed.groupBy("fold", "label").count().collect()}
    both = lambda chosen: all(any(counts.get((f, label)) for f in chosen) for label in (0.0, 1.0))
    scores = scratch_path(spark, "fold-scores")
    spark.createDataFrame([], "run int, label double, prob double").write.parquet(scores)
    for fold in range(folds):
        if not both({fold}) or not both(set(range(folds)) - {fold}):
            continue
        fitted_idf = idf.fit(hashed.where(F.col("fold") != fold))
        weighted = stored(fitted_idf.transform(hashed).select("fold", "label", "features"), "weighted-rows")
        for place, penalty in enumerate(penalties):
            fitted = classifier.copy({classifier.regParam: penalty}).fit(weighted.where(F.col("fold") != fold))
            scored = fitted.transform(weighted.where(F.col("fold") == fold))
            scored.select(F.lit(place * folds + fold).alias("run"), "label", vector_to_array("probability")[1].alias("prob")).write.mode("append").parquet(scores)
    areas = evaluate.area_under_roc_by_group(spark.read.parquet(scores), "run", decimals=None)
    means = areas.groupBy(F.floor(F.col("run") / folds).cast("int").alias("place")).agg(F.avg("auc").alias("mean_auc"))
    listed = spark.createDataFrame(list(enumerate(map(float, penalties))), "place int, penalty double")
    return listed.join(F.broadcast(means), "place", "left").select("penalty", "mean_auc")


def choose_penalty(areas: list[tuple[float, float | None]], default: float = REG_PARAM) -> float:
    """The penalty with the largest mean area, ties to the larger one; ``default`` if no area is known."""
    known = [(area, penalty) for penalty, area in areas if area is not None]
    return max(known)[1] if known else default
