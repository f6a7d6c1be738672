"""How far a ROC area could be off: the areas of many random draws of the scored rows.

Every draw takes each unit (such as a document address, with all its rows) a random number of times. All draws run in one
pass over the rows in score order. A unit's count in a draw follows from a hash of both, so it is the same in every task,
for every model and after a lost executor. Counts are Poisson with mean 1, which is what drawing as many units as there
are, with replacement, comes to unless units are very few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formhound.session import stored

ROWS_AT_ONCE = 1000
_COUNT_LIMITS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_SUMS_SCHEMA = "draw int, score double, tied boolean, pos double, neg double, area double"


def times_drawn(units: np.ndarray, draws: int) -> np.ndarray:
    """(unit, draw) counts for 64-bit unit hashes. Draw 0 takes every unit once: the rows as they are."""
    # The usual finishing steps of a 64-bit hash turn unit and draw into an even random number.
    x = units.astype(np.int64).view(np.uint64)[:, None] + np.arange(draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    even = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53
    counts = np.searchsorted(_COUNT_LIMITS, even, side="right").astype(np.float64)
    counts[:, 0] = 1.0
    return counts


class _Stretch:
    """Positives, negatives and area of the distinct scores in a row, per draw."""

    def __init__(self, draws: int):
        self.score, (self.pos, self.neg, self.area) = None, np.zeros((3, draws + 1))

    def add(self, scores: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> None:
        if len(scores):
            self.score = scores[0] if self.score is None else self.score
            above = self.pos + np.cumsum(pos, axis=0) - pos
            self.area += (neg * (above + pos / 2)).sum(axis=0)
            self.pos, self.neg = self.pos + pos.sum(axis=0), self.neg + neg.sum(axis=0)

    def rows(self, tied: bool) -> Iterator[pd.DataFrame]:
        if self.score is not None:
            yield pd.DataFrame({"draw": np.arange(len(self.pos), dtype=np.int32), "score": self.score, "tied": tied,
                                "pos": self.pos, "neg": self.neg, "area": self.area})


def _sum_ranges(draws: int):
    """Sum up one range of rows, highest score first.

    Its first and last score may go on in the neighbouring ranges, so they are passed on apart from those between.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, between, last = _Stretch(draws), _Stretch(draws), _Stretch(draws)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start:start + ROWS_AT_ONCE]
                scores, drawn = part["score"].to_numpy(), times_drawn(part["unit"].to_numpy(), draws)
                starts = np.flatnonzero(np.r_[True, scores[1:] != scores[:-1]])
                pos, neg = (np.add.reduceat(drawn * part[c].to_numpy()[:, None], starts, axis=0) for c in ("pos", "neg"))
                scores = scores[starts]
                if last.score == scores[0]:
                    pos[0], neg[0] = pos[0] + last.pos, neg[0] + last.neg
                elif last.score is not None:
                    scores, pos, neg = np.r_[last.score, scores], np.vstack([last.pos, pos]), np.vstack([last.neg, neg])
                closed = len(scores) - 1
                if closed and first.score is None:
                    first.add(scores[:1], pos[:1], neg[:1])
                    scores, pos, neg, closed = scores[1:], pos[1:], neg[1:], closed - 1
                between.add(scores[:closed], pos[:closed], neg[:closed])
                last = _Stretch(draws)
                last.add(scores[closed:], pos[closed:], neg[closed:])
        yield from first.rows(True)
        yield from between.rows(False)
        yield from last.rows(True)
    return run


def drawn_areas(scored: DataFrame, score_col: str, unit_col: str, draws: int, label_col: str = "label") -> DataFrame:
    """(draw, auc) for every draw; draw 0 is the exact area of all rows. NULL where a draw lacks a label."""
    rows = (scored.groupBy(F.col(score_col).alias("score"), F.xxhash64(unit_col).alias("unit"))
                  .agg(F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) != 1).alias("neg")))
    order = [F.desc("score"), F.asc("unit")]
    ranges = stored(rows, "drawn-rows").repartitionByRange(int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order)
    sums = ranges.sortWithinPartitions(*order).mapInPandas(_sum_ranges(draws), _SUMS_SCHEMA)
    # From here on there are at most three rows per range and draw.
    per_score = sums.groupBy("draw", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum("area").alias("area"), F.first("tied").alias("tied"))
    higher = Window.partitionBy("draw").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    area = F.when(F.col("tied"), F.col("pos") * F.col("neg") / 2).otherwise(F.col("area"))
    placed = per_score.withColumn("area", area + F.col("neg") * F.coalesce(F.sum("pos").over(higher), F.lit(0.0)))
    totals = placed.groupBy("draw").agg(F.sum("area").alias("area"), (F.sum("pos") * F.sum("neg")).alias("pairs"))
    return totals.select("draw", F.when(F.col("pairs") > 0, F.col("area") / F.col("pairs")).alias("auc"))


def area_intervals(scored: DataFrame, score_cols: Sequence[str], unit_col: str, draws: int = 1000, confidence: float = 0.95) -> DataFrame:
    """(model, auc, auc_low, auc_high, gain_low, gain_high), a row per score column.

    The bounds hold the middle ``confidence`` of the draws. A gain is a model's area less that of the first score column in
    the same draw, so chance that touches both models alike cancels out.
    """
    spark = scored.sparkSession
    areas = [drawn_areas(scored, c, unit_col, draws).withColumn("model", F.lit(c)) for c in score_cols]
    all_areas = areas[0]
    for more in areas[1:]:
        all_areas = all_areas.unionByName(more)
    all_areas = stored(all_areas, "drawn-areas")
    first = all_areas.where(F.col("model") == score_cols[0]).select("draw", F.col("auc").alias("first_auc"))
    compared = all_areas.join(first, "draw").withColumn("gain", F.col("auc") - F.col("first_auc"))
    low, high = (1 - confidence) / 2, (1 + confidence) / 2
    bound = lambda c, share: F.expr(f"percentile_disc({share:.6f}) WITHIN GROUP (ORDER BY IF(draw > 0, {c}, NULL))")
    bounds = compared.groupBy("model").agg(F.max(F.when(F.col("draw") == 0, F.col("auc"))).alias("auc"), *[
        bound(c, share).alias(f"{c}_{side}") for c in ("auc", "gain") for side, share in (("low", low), ("high", high))])
    models = spark.createDataFrame([(c,) for c in score_cols], "model string")
    known = F.col("auc").isNotNull()
    return models.join(bounds, "model", "left").select("model", "auc", *[F.when(known, F.col(c)).alias(c) for c in ("auc_low", "auc_high", "gain_low", "gain_high")])
