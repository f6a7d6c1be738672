"""Reasons for scores, the choice of the penalty and groups of forms, against plain Python and their own laws."""

import math
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from formhound.operators import explain, model, tuning
from formhound.plans import scoring, training
from tests import brute
from tests.conftest import data_dir


def _weights(folder):
    con, d = duckdb.connect(), data_dir(folder)
    con.execute("SET TimeZone = 'UTC'")
    stop = {r[0] for r in con.execute(f"select word from '{d}/stop_words.parquet'").fetchall()}
    coef, idf, intercept = np.zeros(10000), np.zeros(10000), 0.0
    for b, i, c in con.execute(f"select distinct bucket, idf, coefficient from '{d}/model_weights.parquet' where model_version='v1'").fetchall():
        if b == -1:
            intercept = c
        else:
            coef[b], idf[b] = c, i or 0.0
    newest = {}
    for url, at, pdf_id, text in con.execute(f"select pdf_url, scraped_at, pdf_id, text from '{d}/doc_records.parquet'").fetchall():
        newest[url] = max(newest.get(url, (at, pdf_id, False, "")), (at, pdf_id, text is not None, text or ""))
    return {u: v[3] for u, v in newest.items() if v[2] and len(v[3]) > 20}, stop, intercept, coef, idf


def test_buckets_equal_plain_hashing():
    rng = random.Random(1)
    terms = ["".join(rng.choices("ab1_é日", k=rng.randint(1, 20))) for _ in range(3000)] + ["x" * 5000]
    assert explain.term_buckets(terms, 10000).tolist() == [brute.bucket(t) for t in terms]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_score_reasons(spark, folder):
    docs, stop, intercept, coef, idf = _weights(folder)
    got = defaultdict(list)
    for r in scoring.score_reasons(spark, data_dir(folder)).collect():
        got[r.pdf_url].append((r.term_rank, r.term, r.push, r.prob))
    for url, text in docs.items():
        counts = Counter(t for t in brute.tokens(text) if t not in stop)
        pushes = {t: n * (idf[b := brute.bucket(t)] * coef[b]) for t, n in counts.items()}
        want = sorted(((-p, t) for t, p in pushes.items() if p > 0))[:5]
        own = sorted(got.pop(url, []))
        assert [t for _, t, *_ in own] == [t for _, t in want] and [r for r, *_ in own] == list(range(1, len(want) + 1))
        prob = 1 / (1 + math.exp(-intercept - sum(pushes.values())))
        assert all(abs(p + w) < 1e-9 and abs(q - prob) < 1e-9 for (_, _, p, q), (w, _) in zip(own, want))
    assert not got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_form_terms_by_host(spark, folder):
    _, stop, _, coef, idf = _weights(folder)
    terms = defaultdict(lambda: defaultdict(set))
    for url, text in duckdb.sql(f"select pdf_url, text from '{data_dir(folder)}/doc_records.parquet' where length(text) > 20").fetchall():
        terms[brute.host(url)][url].update(set(brute.tokens(text)) - stop)
    want = []
    for host, docs in terms.items():
        counts = Counter(t for found in docs.values() for t in found if idf[brute.bucket(t)] * coef[brute.bucket(t)] > 0)
        for rank, (n, t) in enumerate(sorted((-n, t) for t, n in counts.items()), 1):
            want.append((host, rank, t, -n, round(-n / len(docs), 12), round(idf[brute.bucket(t)] * coef[brute.bucket(t)], 12)))
    got = [(*r[:4], round(r[4], 12), round(r[5], 12)) for r in map(tuple, scoring.form_terms_by_host(spark, data_dir(folder)).collect())]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forms_by_process(spark, folder):
    docs, stop, intercept, coef, idf = _weights(folder)
    rows = scoring.forms_by_process(spark, data_dir(folder)).collect()
    terms = {u: Counter(t for t in brute.tokens(text) if t not in stop) for u, text in docs.items()}
    vectors = {}
    for url, counts in terms.items():
        x = np.zeros(10000)
        for t, n in counts.items():
            x[brute.bucket(t)] += n
        if intercept + x * idf @ coef > 0:
            vectors[url] = x * idf / (np.linalg.norm(x * idf) or 1)
    assert {r.pdf_url for r in rows} == set(vectors) and len(rows) == len(vectors)
    groups = defaultdict(list)
    for r in rows:
        groups[r.group_id].append(r)
    assert len(groups) <= 10
    if len({v.tobytes() for v in vectors.values()}) >= 10:
        assert len(groups) >= 5
    means = {g: np.mean([vectors[r.pdf_url] for r in own], axis=0) for g, own in groups.items()}
    near = [np.linalg.norm(vectors[r.pdf_url] - means[r.group_id]) <= min(np.linalg.norm(vectors[r.pdf_url] - m) for m in means.values()) + 1e-9 for r in rows]
    assert not rows or np.mean(near) >= 0.95
    overall = Counter(t for u in vectors for t in terms[u])
    for own in groups.values():
        counts = Counter(t for r in own for t in terms[r.pdf_url])
        qualify = {t for t, n in counts.items() if n * len(vectors) > overall[t] * len(own)}
        for r in own:
            assert r.group_terms == own[0].group_terms and set(r.group_terms) <= qualify
            assert len(set(r.group_terms)) == len(r.group_terms) == min(5, len(qualify))


def test_tuned_penalty(spark, scratch):
    rows = training.tuned_penalty(spark, data_dir("sf0.01"), f"{scratch}/model").collect()
    assert [r.penalty for r in rows] == [0.01, 0.1, 0.3, 1.0] and all(0 <= r.mean_auc <= 1 for r in rows)
    assert [r.penalty for r in rows if r.chosen] == [max((r.mean_auc, r.penalty) for r in rows)[1]]
    assert model.load(f"{scratch}/model").stages[-1].getRegParam() == [r.penalty for r in rows if r.chosen][0]
    assert 0 <= spark.read.parquet(f"{scratch}/model-held-out-area").first().auc <= 1


def test_folds_without_both_labels_are_left_out(spark):
    rows = spark.range(40).select(F.col("id").alias("pdf_id"), F.lit("some text here").alias("text"), F.lit(0).alias("label"))
    areas = [tuple(r) for r in tuning.penalty_areas(rows, ["a"], [0.1, 0.3]).collect()]
    assert sorted(areas) == [(0.1, None), (0.3, None)] and tuning.choose_penalty(areas) == 0.3
    assert tuning.choose_penalty([(0.1, 0.9), (1.0, 0.9), (0.3, None)]) == 1.0
