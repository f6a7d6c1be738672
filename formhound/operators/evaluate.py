"""Ranking quality of scored documents: ROC and precision-recall curves, F-measure and AUC.

Every metric starts from one row per distinct score with its positive and
negative counts, an aggregation that combines map-side. Running counts in
descending score order then give tp and fp at each threshold, computed with
a range-partitioned prefix sum rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formhound.operators.ordering import with_running_sums
from formhound.session import stored

SCORE_DECIMALS = 12


def threshold_counts(scored: DataFrame, prob_col: str = "prob", label_col: str = "label",
                     decimals: int | None = SCORE_DECIMALS) -> DataFrame:
    """(threshold, pos, neg, tp, fp, seq, total_pos, total_neg, n_thresholds) per distinct score.

    Highest score first (seq 1); tp and fp count positives and negatives
    scoring at or above the threshold.
    """
    prob = F.round(F.col(prob_col), decimals) if decimals is not None else F.col(prob_col)
    per_score = stored(scored.select(prob.alias("threshold"), F.col(label_col).alias("_label"))
                       .groupBy("threshold")
                       .agg(F.count_if(F.col("_label") == 1).alias("pos"),
                            F.count_if(F.col("_label") != 1).alias("neg")), "scores")
    # Class totals and the number of thresholds: one row, read once.
    stats = per_score.agg(F.sum("pos").alias("total_pos"), F.sum("neg").alias("total_neg"),
                          F.count(F.lit(1)).alias("n")).first()
    total_pos, total_neg, n = int(stats["total_pos"] or 0), int(stats["total_neg"] or 0), int(stats["n"])
    running = with_running_sums(per_score.withColumn("one", F.lit(1)), [F.desc("threshold")], ["pos", "neg", "one"])
    return running.select("threshold", "pos", "neg", F.col("pos_cum").alias("tp"), F.col("neg_cum").alias("fp"),
                          F.col("one_cum").cast("int").alias("seq"),
                          F.lit(total_pos).cast("bigint").alias("total_pos"),
                          F.lit(total_neg).cast("bigint").alias("total_neg"),
                          F.lit(n).cast("int").alias("n_thresholds"))


def _ratio(num, den):
    return F.when(den != 0, num / den)


def roc_curve(counts: DataFrame) -> DataFrame:
    """(seq, FPR, TPR): (0, 0) first, one point per threshold, then (1, 1)."""
    points = counts.select("seq", _ratio(F.col("fp"), F.col("total_neg")).alias("FPR"),
                           _ratio(F.col("tp"), F.col("total_pos")).alias("TPR"))
    first = counts.select("n_thresholds").first()
    n = first[0] if first else 0
    ends = counts.sparkSession.createDataFrame([(0, 0.0, 0.0), (n + 1, 1.0, 1.0)], "seq int, FPR double, TPR double")
    return ends.unionByName(points)


def pr_curve(counts: DataFrame) -> DataFrame:
    """(seq, recall, precision): seq 0 has recall 0 and the precision of seq 1."""
    points = counts.select("seq", _ratio(F.col("tp"), F.col("total_pos")).alias("recall"),
                           _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))
    first = points.where(F.col("seq") == 1).select(F.lit(0).alias("seq"), F.lit(0.0).alias("recall"), "precision")
    return first.unionByName(points)


def f_measure(counts: DataFrame) -> DataFrame:
    """(threshold, f_measure, precision, recall) per threshold; F = 2 tp / (tp + fp + P)."""
    return counts.select(
        "threshold",
        _ratio(2.0 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("total_pos")).alias("f_measure"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("total_pos")).alias("recall"),
    )


def best_f_threshold(counts: DataFrame) -> DataFrame:
    """The threshold with the largest F-measure, ties to the larger threshold."""
    return f_measure(counts).orderBy(F.desc_nulls_last("f_measure"), F.desc("threshold")).limit(1)


def area_under_roc(counts: DataFrame) -> DataFrame:
    """Trapezoidal area under the ROC curve; tied scores count half; NULL with one class.

    Each threshold adds n/N * (tp - p/2)/P: the step from the previous point.
    """
    area = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)) / (F.first("total_pos").cast("double") * F.first("total_neg"))
    agg = counts.agg(area.alias("auc"), F.first("total_pos").alias("total_pos"), F.first("total_neg").alias("total_neg"))
    return agg.select(F.when((F.col("total_pos") > 0) & (F.col("total_neg") > 0), F.col("auc")).alias("auc"))


def area_under_roc_by_group(scored: DataFrame, group_col: str, prob_col: str = "prob",
                            label_col: str = "label", decimals: int | None = SCORE_DECIMALS) -> DataFrame:
    """(group, n_rows, n_positive, auc) for a small number of groups (such as train and test)."""
    prob = F.round(F.col(prob_col), decimals) if decimals is not None else F.col(prob_col)
    per_score = (scored.select(F.col(group_col), prob.alias("threshold"), F.col(label_col).alias("_label"))
                       .groupBy(group_col, "threshold")
                       .agg(F.count_if(F.col("_label") == 1).alias("pos"), F.count_if(F.col("_label") != 1).alias("neg")))
    running = with_running_sums(per_score, [F.asc(group_col), F.desc("threshold")], ["pos"])
    starts = running.groupBy(group_col).agg(F.min(F.col("pos_cum") - F.col("pos")).alias("_base"))
    tp = running.join(starts, group_col).withColumn("tp", F.col("pos_cum") - F.col("_base"))
    agg = tp.groupBy(group_col).agg(
        (F.sum("pos") + F.sum("neg")).alias("n_rows"), F.sum("pos").alias("n_positive"), F.sum("neg").alias("_total_neg"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_area"))
    auc = F.when((F.col("n_positive") > 0) & (F.col("_total_neg") > 0), F.col("_area") / (F.col("n_positive").cast("double") * F.col("_total_neg")))
    return agg.select(group_col, F.col("n_rows").cast("bigint"), F.col("n_positive").cast("bigint"), auc.alias("auc"))


def area_under_roc_binned(scored: DataFrame, prob_col: str = "prob", label_col: str = "label",
                          bins_per_unit: int = 2000) -> DataFrame:
    """Approximate AUC from score bins on the log-odds scale; the bin table has a fixed size.

    Scores are rounded to 12 decimals, so log-odds lie within +-28 and there
    are at most about 56 * ``bins_per_unit`` bins. Pairs inside one bin count
    half, which is the only approximation.
    """
    p = F.least(F.greatest(F.round(F.col(prob_col), SCORE_DECIMALS), F.lit(1e-12)), F.lit(1 - 1e-12))
    logit = F.log(p / (F.lit(1.0) - p))
    binned = scored.select(F.floor(logit * bins_per_unit).alias("threshold"), F.col(label_col).alias("label"))
    counts = binned.groupBy("threshold").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                             F.count_if(F.col("label") != 1).alias("neg"))
    # The bin table is bounded by the bin count, so one window over it is cheap.
    ordered = Window.orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    cum = counts.select("pos", "neg", F.sum("pos").over(ordered).alias("tp"),
                        F.sum("pos").over(whole).alias("total_pos"), F.sum("neg").over(whole).alias("total_neg"))
    agg = cum.agg((F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)) / (F.first("total_pos").cast("double") * F.first("total_neg"))).alias("a"),
                  F.first("total_pos").alias("total_pos"), F.first("total_neg").alias("total_neg"))
    return agg.select(F.when((F.col("total_pos") > 0) & (F.col("total_neg") > 0), F.col("a")).alias("auc_approx"))
