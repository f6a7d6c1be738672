"""Intervals of ROC areas against areas counted pair by pair, and how often they hold the true area. All scores are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from formhound.operators import resampling
from formhound.plans import evaluation
from tests.conftest import data_dir


def area(scores, labels, weights):
    won = (scores[:, None] > scores[None, :]) + (scores[:, None] == scores[None, :]) / 2
    pairs = (weights * (labels == 1))[:, None] * (weights * (labels == 0))[None, :]
    return (won * pairs).sum() / pairs.sum() if pairs.sum() else None


def table(spark, rng, n, distinct):
    labels = (rng.random(n) < 0.2).astype(int)
    scores = np.floor(rng.random(n) * distinct + labels * distinct / 4) / distinct
    units = [f"u{u}" for u in rng.integers(0, n // 2 + 1, n)]
    return spark.createDataFrame([(u, int(y), float(s)) for u, y, s in zip(units, labels, scores)], "unit string, label int, score double")


@pytest.mark.parametrize("n, distinct", [(400, 1), (400, 3), (400, 40), (2500, 2000), (2, 5)])
def test_every_draw_equals_the_area_counted_pair_by_pair(spark, n, distinct):
    df = table(spark, np.random.default_rng(n + distinct), n, distinct)
    rows = df.select("label", "score", F.xxhash64("unit").alias("unit")).toPandas()
    drawn = resampling.times_drawn(rows["unit"].to_numpy(), 12)
    got = {r.draw: r.auc for r in resampling.drawn_areas(df, "score", "unit", 12).collect()}
    for draw in range(13):
        want = area(rows["score"].to_numpy(), rows["label"].to_numpy(), drawn[:, draw])
        assert got[draw] == want if want is None else math.isclose(got[draw], want, rel_tol=1e-12)


def test_counts_are_those_of_random_draws():
    counts = resampling.times_drawn(np.random.default_rng(1).integers(-2**63, 2**63 - 1, 3000), 300)[:, 1:]
    for k in range(5):
        assert abs((counts == k).mean() - math.exp(-1) / math.factorial(k)) < 0.003
    assert abs(np.corrcoef(counts[:, 0], counts[:, 1])[0, 1]) < 0.08 and abs(np.corrcoef(counts[0], counts[1])[0, 1]) < 0.25


def test_interval_holds_the_true_area_in_most_tables():
    # Normal scores one apart: the true area is the normal distribution at 1/sqrt(2).
    rng, true, held = np.random.default_rng(7), 0.5 * (1 + math.erf(0.5)), 0
    for _ in range(200):
        labels = np.r_[np.ones(60), np.zeros(140)]
        scores = rng.normal(size=200) + labels
        drawn = resampling.times_drawn(rng.integers(-2**63, 2**63 - 1, 200), 300)[:, 1:]
        won = (scores[:60, None] > scores[None, 60:]).astype(float)
        areas = np.einsum("id,ij,jd->d", drawn[:60], won, drawn[60:], optimize=True) / (drawn[:60].sum(0) * drawn[60:].sum(0))
        held += np.quantile(areas, 0.025) <= true <= np.quantile(areas, 0.975)
    assert 0.88 <= held / 200 <= 0.99


def test_saved_versions(spark):
    got = {r.model_version: r for r in evaluation.roc_area_intervals(spark, data_dir("sf0.01"), draws=400).collect()}
    assert math.isclose(got["v1"].auc, evaluation.roc_area(spark, data_dir("sf0.01")).first().auc, rel_tol=1e-12)
    assert all(r.auc_low < r.auc < r.auc_high and r.gain_low <= r.auc - got["v1"].auc <= r.gain_high for r in got.values())
    assert got["v1"].gain_low == got["v1"].gain_high == 0 and got["v2"].gain_low < got["v2"].gain_high


def test_one_label_or_no_rows(spark):
    df = table(spark, np.random.default_rng(3), 20, 5).withColumn("other", F.col("score"))
    for rows in (df.where("label = 0"), df.where("false")):
        got = resampling.area_intervals(rows, ["score", "other"], "unit", 10).collect()
        assert sorted(map(tuple, got)) == [("other",) + (None,) * 5, ("score",) + (None,) * 5]
