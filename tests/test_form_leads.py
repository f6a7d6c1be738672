"""Leads of pages against a direct solution of their equations, on small graphs made up here and on the stored tables."""

import random

import numpy as np
from pyspark.sql import functions as F

from formhound.operators import extract, form_leads, link_graph
from formhound.plans import discovery
from formhound.sources.tables import read_table
from tests import brute
from tests.conftest import data_dir


def solved(pages, links, own):
    place = {p: i for i, p in enumerate(sorted(pages))}
    ahead = {p: set() for p in pages}
    for site, source, target in links:
        if source != target and (site, target) in place:
            ahead[site, source].add((site, target))
    matrix, right = np.eye(len(place)), np.array([own.get(p, 0.0) for p in sorted(pages)])
    for page, targets in ahead.items():
        for t in targets:
            matrix[place[page], place[t]] -= 0.5 / len(targets)
    return dict(zip(sorted(pages), np.linalg.solve(matrix, right)))


def check(got, want, own):
    assert {(r.site_id, r.url) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        lead = want[r.site_id, r.url]
        assert abs(r.own - own.get((r.site_id, r.url), 0.0)) < 1e-9 and abs(r.lead - lead) <= 1e-4 * lead + 1e-15
        assert r.own <= r.lead <= 2


def test_small_graphs(spark):
    rng, links, own = random.Random(2), [], {}
    scores = {"a.pdf": 0.9, "b.pdf": 0.2, "c.pdf": 1e-7}
    for site in range(12):
        names = [f"p{i}" for i in range(rng.randint(1, 9))]
        for name in names:
            found = {*rng.choices([*names, "p0", "gone"], k=rng.randint(0, 4)), *rng.choices([*scores, "never.pdf", None], k=1)}
            links += [(site, name, url) for url in found]
            if files := found & scores.keys():
                own[site, name] = max(scores[f] for f in files)
    # A chain of 30 clicks to the only form, a ring without any, and a page alone.
    links += [(50, f"p{i}", f"p{i + 1}") for i in range(30)] + [(50, "p30", "a.pdf"), (51, "x", "y"), (51, "y", "x"), (52, "x", None)]
    own[50, "p30"] = 0.9
    df = spark.createDataFrame(links, "site_id long, address string, url string").withColumn("in_scope", ~F.coalesce(F.col("url").endswith(".pdf"), F.lit(True)))
    files = spark.createDataFrame(list(scores.items()), "pdf_url string, prob double")
    got = form_leads.page_leads(df, link_graph.page_edges(df), files).collect()
    check(got, solved({r[:2] for r in links}, links, own), own)


def test_no_pages_and_no_forms(spark):
    df = spark.createDataFrame([(1, "a", "b", True), (1, "b", "a", True)], "site_id long, address string, url string, in_scope boolean")
    files = spark.createDataFrame([], "pdf_url string, prob double")
    assert {(r.url, r.own, r.lead) for r in form_leads.page_leads(df, link_graph.page_edges(df), files).collect()} == {("a", 0.0, 0.0), ("b", 0.0, 0.0)}
    none = df.where("false")
    assert form_leads.page_leads(none, link_graph.page_edges(none), files).collect() == []


def test_stored_tables(spark):
    folder = data_dir("sf0.001")
    weights = {r.bucket: r for r in read_table(spark, folder, "model_weights").where("model_version = 'v1'").collect()}
    stop = {r.word for r in read_table(spark, folder, "stop_words").collect()}
    model = weights[-1].coefficient, [weights[b].coefficient for b in range(10000)], [weights[b].idf or 0.0 for b in range(10000)]
    probs = {}
    for f in extract.latest_downloads(extract.by_link_address(read_table(spark, folder, "pdf_files"))).collect():
        try:
            text = " ".join(brute.formdoc_pages(f.content)[0][:10])
        except ValueError:
            continue
        if len(text) > 20:
            probs[f.pdf_url] = brute.score(text, stop, *model)
    rows = link_graph.site_links(read_table(spark, folder, "sites"), read_table(spark, folder, "crawled_pages")).collect()
    own = {}
    for r in rows:
        if r.url in probs:
            own[r.site_id, r.address] = max(own.get((r.site_id, r.address), 0.0), probs[r.url])
    want = solved({(r.site_id, r.address) for r in rows}, [(r.site_id, r.address, r.url) for r in rows if r.in_scope], own)
    check(discovery.pages_leading_to_forms(spark, folder).collect(), want, own)
