"""Tokens, hashed counts, IDF and fixed-weight scoring against plain-Python versions."""

import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from formhound.functions.text import tokens, without_words
from formhound.operators import features, scoring
from formhound.plans import scoring as score_jobs
from formhound.plans import training
from tests import brute
from tests.conftest import data_dir


def _model_and_stop(folder):
    con = duckdb.connect()
    stop = {r[0] for r in con.execute(f"select word from '{data_dir(folder)}/stop_words.parquet'").fetchall()}
    coef, idf, b0 = [0.0] * 10000, [0.0] * 10000, 0.0
    for b, i, c in con.execute(
            f"select bucket, any_value(idf), any_value(coefficient) from '{data_dir(folder)}/model_weights.parquet' "
            "where model_version = 'v1' group by bucket").fetchall():
        if b == -1:
            b0 = c
        else:
            coef[b], idf[b] = c, (i or 0.0)
    docs = con.execute(f"select pdf_id, text, is_fillable from '{data_dir(folder)}/doc_records.parquet'").fetchall()
    return stop, coef, idf, b0, docs


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([("Name: ____ Don't für W-9",), ("form the form",), ("   ",)], "text string")
    out = df.select(tokens(F.col("text")).alias("t"), without_words(tokens(F.col("text")), ["the"]).alias("f"))
    rows = out.collect()
    assert rows[0].t == ["name", "____", "don", "t", "f", "r", "w", "9"]
    assert rows[1].f == ["form", "form"]
    assert rows[2].t == []


def test_buckets_match_murmur3(spark):
    words = ["name", "date", "form", "signature", "application"]
    df = spark.createDataFrame([(w,) for w in words], "text string")
    counted = features.term_counts(df, [])
    got = {r.text: r.term_counts.buckets[0] for r in counted.collect()}
    assert got == {"name": 15, "date": 6712, "form": 5621, "signature": 9330, "application": 8382}
    assert all(brute.bucket(w) == got[w] for w in words)


def test_idf_rule(spark):
    # bucket of 'name' in all ten documents, 'date' in five, 'form' in four
    texts = []
    for i in range(10):
        t = ["name"] + (["date"] if i < 5 else []) + (["form"] if i < 4 else [])
        texts.append((" ".join(t),))
    counted = features.term_counts(spark.createDataFrame(texts, "text string"), [])
    idf = {r.bucket: (r.doc_freq, r.idf) for r in features.fit_idf(counted).where("doc_freq > 0").collect()}
    assert idf[15] == (10, 0.0)
    assert idf[6712][0] == 5 and abs(idf[6712][1] - 0.606136) < 1e-6
    assert idf[5621] == (4, 0.0)
    assert len(features.fit_idf(counted).collect()) == 10000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_saved_model_scores_match_brute_force(spark, folder):
    stop, coef, idf, b0, docs = _model_and_stop(folder)
    expected = {}
    for pid, text, _ in docs:
        if text is not None and len(text) > 20:
            expected.setdefault(pid, set()).add(round(brute.score(text, stop, b0, coef, idf), 9))
    got = score_jobs.scored_documents(spark, data_dir(folder)).select("pdf_id", "prob", "prediction").collect()
    assert len(got) == sum(1 for _, t, _ in docs if t is not None and len(t) > 20)
    for r in got:
        assert round(r.prob, 9) in expected[r.pdf_id]
        assert r.prediction == (1.0 if r.prob > 0.5 else 0.0)


def test_blank_text_scores_from_intercept(spark):
    weights = spark.createDataFrame([("v", -1, None, -1.0), ("v", 5, 1.0, 2.0)],
                                    "model_version string, bucket int, idf double, coefficient double")
    model = scoring.load_saved_classifier(weights, "v")
    df = spark.createDataFrame([(1, " " * 21)], "pdf_id long, text string")
    prob = scoring.score_documents(df, model, []).first().prob
    assert abs(prob - 1 / (1 + math.e)) < 1e-12


def test_refit_idf_matches_brute_force(spark):
    folder = "sf0.001"
    stop, coef, _, b0, docs = _model_and_stop(folder)
    kept = [(pid, t) for pid, t, _ in docs if t is not None and len(t) > 20]
    df = {}
    for _, t in kept:
        for b in brute.counts(t, stop):
            df[b] = df.get(b, 0) + 1
    m = len(kept)
    idf = [0.0] * 10000
    for b, d in df.items():
        idf[b] = math.log((m + 1) / (d + 1)) if d >= 5 else 0.0
    expected = {}
    for pid, t in kept:
        expected.setdefault(pid, set()).add(round(brute.score(t, stop, b0, coef, idf), 9))
    got = score_jobs.refit_idf_scores(spark, data_dir(folder)).collect()
    assert len(got) == m
    for r in got:
        assert round(r.prob_refit, 9) in expected[r.pdf_id]
        assert abs(r.shift - (r.prob_refit - r.prob_saved)) < 1e-12


def test_report_ranks_every_row_in_order(spark):
    report = score_jobs.score_report(spark, data_dir("odd")).collect()
    ranks = sorted(r["rank"] for r in report)
    assert ranks == list(range(1, len(report) + 1))
    ordered = sorted(report, key=lambda r: r["rank"])
    for a, b in zip(ordered, ordered[1:]):
        assert (a.prob, -a.pdf_id) >= (b.prob, -b.pdf_id)


def test_hashing_rows_match_brute_force(spark):
    folder = "odd"
    stop, *_, docs = _model_and_stop(folder)
    expected = Counter()
    for pid, t in {(pid, t) for pid, t, _ in docs if t is not None}:
        for b, c in brute.counts(t, stop).items():
            expected[(pid, b, c)] += 1
    got = Counter(tuple(r) for r in training.hashed_term_frequencies(spark, data_dir(folder)).collect())
    assert got == expected
