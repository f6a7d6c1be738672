"""Curves and areas against pairwise counting; global positions against a sort."""

import random

from pyspark.sql import functions as F

from formhound.operators import evaluate, ordering


def _pairs_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def _scores(n=400, seed=3):
    rng = random.Random(seed)
    # made-up scores with many ties and overlapping classes
    return [(round(rng.random() * 0.6 + 0.35 * (y := int(rng.random() < 0.2)), 2), y) for _ in range(n)]


def test_auc_matches_pair_counting(spark):
    rows = _scores()
    df = spark.createDataFrame(rows, "prob double, label int")
    counts = evaluate.threshold_counts(df)
    auc = evaluate.area_under_roc(counts).first().auc
    assert abs(auc - _pairs_auc(rows)) < 1e-12
    approx = evaluate.area_under_roc_binned(df).first().auc_approx
    assert abs(approx - auc) < 0.005


def test_area_of_billions_of_rows(spark):
    n = 4_000_000_000
    counts = spark.createDataFrame([(0.9, n, 0, n, 0, n, n), (0.1, 0, n, n, n, n, n)],
                                   "threshold double, pos long, neg long, tp long, fp long, total_pos long, total_neg long")
    assert evaluate.area_under_roc(counts).first().auc == 1.0


def test_one_class_gives_null_auc(spark):
    df = spark.createDataFrame([(0.3, 0), (0.7, 0)], "prob double, label int")
    assert evaluate.area_under_roc(evaluate.threshold_counts(df)).first().auc is None
    assert evaluate.area_under_roc_binned(df).first().auc_approx is None


def test_curves_follow_thresholds(spark):
    rows = _scores(200, 5)
    df = spark.createDataFrame(rows, "prob double, label int")
    counts = evaluate.threshold_counts(df)
    thresholds = sorted({p for p, _ in rows}, reverse=True)
    P = sum(y for _, y in rows)
    N = len(rows) - P
    roc = {r.seq: (r.FPR, r.TPR) for r in evaluate.roc_curve(counts).collect()}
    assert roc[0] == (0.0, 0.0) and roc[len(thresholds) + 1] == (1.0, 1.0)
    for i, t in enumerate(thresholds, start=1):
        tp = sum(1 for p, y in rows if p >= t and y == 1)
        fp = sum(1 for p, y in rows if p >= t and y != 1)
        assert abs(roc[i][0] - fp / N) < 1e-12 and abs(roc[i][1] - tp / P) < 1e-12
    pr = {r.seq: (r.recall, r.precision) for r in evaluate.pr_curve(counts).collect()}
    assert pr[0][0] == 0.0 and pr[0][1] == pr[1][1]
    best = evaluate.best_f_threshold(counts).first()
    f_all = []
    for t in thresholds:
        tp = sum(1 for p, y in rows if p >= t and y == 1)
        fp = sum(1 for p, y in rows if p >= t and y != 1)
        f_all.append((2 * tp / (tp + fp + P), t))
    top = max(f_all)
    assert abs(best.f_measure - top[0]) < 1e-12 and best.threshold == top[1]


def test_auc_by_group(spark):
    rows = _scores(300, 7)
    data = [(p, y, "a" if i % 3 else "b") for i, (p, y) in enumerate(rows)]
    df = spark.createDataFrame(data, "prob double, label int, g string")
    got = {r.g: r for r in evaluate.area_under_roc_by_group(df, "g").collect()}
    for g in ("a", "b"):
        sub = [(p, y) for p, y, gg in data if gg == g]
        assert got[g].n_rows == len(sub)
        assert got[g].n_positive == sum(y for _, y in sub)
        assert abs(got[g].auc - _pairs_auc(sub)) < 1e-12


def test_global_position_matches_sort(spark):
    rng = random.Random(11)
    # one hot group holding a third of the rows, plus ties
    rows = [(0 if i % 3 == 0 else rng.randint(1, 40), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    order = [F.asc("g"), F.desc("v"), F.asc("id")]
    got = {r.id: r.pos for r in ordering.with_global_position(df, order, "pos", num_partitions=7).collect()}
    expected = sorted(rows, key=lambda r: (r[0], -r[1], r[2]))
    assert [got[r[2]] for r in expected] == list(range(1, 3001))
    grouped = {r.id: r.pos for r in ordering.with_global_position(df, order, "pos", ["g"], 5).collect()}
    seen = {}
    for g, _, i in expected:
        seen[g] = seen.get(g, 0) + 1
        assert grouped[i] == seen[g]


def test_running_sums(spark):
    rows = [(i, i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r.k: r.v_cum for r in ordering.with_running_sums(df, [F.desc("k")], ["v"], 6).collect()}
    total = 0
    for k, v in sorted(rows, reverse=True):
        total += v
        assert got[k] == total
