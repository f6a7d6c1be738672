"""Whole jobs against plain-Python versions over the small and the odd tables."""

from collections import Counter, defaultdict

import duckdb
import pytest

from formhound.plans import crawling, extraction, scoring, storage, training
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con, data_dir(folder)


def _scored(folder, min_len=20):
    con, d = _con(folder)
    stop = {r[0] for r in con.execute(f"select word from '{d}/stop_words.parquet'").fetchall()}
    coef, idf, b0 = [0.0] * 10000, [0.0] * 10000, 0.0
    for b, i, c in con.execute(f"select bucket, any_value(idf), any_value(coefficient) from "
                               f"'{d}/model_weights.parquet' where model_version='v1' group by bucket").fetchall():
        if b == -1:
            b0 = c
        else:
            coef[b], idf[b] = c, (i or 0.0)
    rows = con.execute(f"select pdf_id, from_page, pdf_url, is_fillable, text from '{d}/doc_records.parquet'"
                       ).fetchall()
    out = []
    for pid, page, url, flag, text in rows:
        if text is not None and len(text) > min_len:
            out.append((pid, page, url, flag, brute.score(text, stop, b0, coef, idf)))
    return out, rows, stop, coef


@pytest.mark.parametrize("folder", FOLDERS)
def test_rank_pages(spark, folder):
    scored, *_ = _scored(folder)
    pages = defaultdict(lambda: [set(), set(), -1.0])
    for _, page, url, _, p in scored:
        pages[page][0].add(url)
        if p > 0.5:
            pages[page][1].add(url)
        pages[page][2] = max(pages[page][2], p)
    order = sorted(pages, key=lambda k: (-pages[k][2], k))
    got = {r.from_page: r for r in scoring.page_ranking(spark, data_dir(folder)).collect()}
    assert set(got) == set(pages)
    for rank, page in enumerate(order, start=1):
        r = got[page]
        assert (r.n_pdfs, r.n_forms) == (len(pages[page][0]), len(pages[page][1]))
        assert abs(r.max_prob - pages[page][2]) < 1e-9 and r.page_rank == rank


@pytest.mark.parametrize("folder", FOLDERS)
def test_site_summary(spark, folder):
    scored, rows, *_ = _scored(folder)
    prob_of = defaultdict(list)
    for pid, _, url, _, p in scored:
        prob_of[brute.host(url)].append(p)
    expected = {}
    for pid, page, url, flag, text in rows:
        h = brute.host(url)
        e = expected.setdefault(h, [0, 0, 0, 0])
        e[0] += 1
        e[1] += text is None
        e[2] += text is not None and len(text) > 20
        e[3] += flag == "Fillable PDF."
    got = {r.host: r for r in scoring.site_summary(spark, data_dir(folder)).collect()}
    assert set(got) == set(expected)
    for h, (n, failed, kept, fillable) in expected.items():
        r = got[h]
        assert (r.n_docs, r.n_failed, r.n_kept, r.n_fillable) == (n, failed, kept, fillable)
        ps = prob_of.get(h, [])
        assert r.n_predicted == sum(p > 0.5 for p in ps)
        assert (r.mean_prob is None) if not ps else abs(r.mean_prob - sum(ps) / len(ps)) < 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_paper_form_candidates(spark, folder):
    scored, *_ = _scored(folder)
    best = {}
    for pid, _, _, flag, p in scored:
        if flag != "Fillable PDF.":
            best[pid] = max(best.get(pid, -1.0), p)
    order = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = sorted(scoring.paper_form_candidates(spark, data_dir(folder)).collect(), key=lambda r: r["rank"])
    assert [(r.pdf_id, round(r.prob, 9)) for r in got] == [(k, round(v, 9)) for k, v in order]


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_form_terms(spark, folder):
    con, d = _con(folder)
    _, rows, stop, coef = _scored(folder)
    freq = Counter()
    for *_, text in rows:
        if text is not None and len(text) > 20:
            freq.update({t for t in brute.tokens(text) if t not in stop})
    terms = [(t, brute.bucket(t)) for t, n in freq.items() if n >= 5]
    order = sorted(terms, key=lambda tb: (-coef[tb[1]], tb[0].encode()))[:50]
    got = training.strongest_form_terms(spark, d).collect()
    assert [(r.term, r.bucket, r.doc_freq) for r in got] == [(t, b, freq[t]) for t, b in order]


@pytest.mark.parametrize("folder", FOLDERS)
def test_limit_documents(spark, folder):
    con, d = _con(folder)
    sites = con.execute(f"select site_id, lower(host), pdf_budget from '{d}/sites.parquet'").fetchall()
    firsts = dict(con.execute(f"select pdf_url, min(fetched_at) from '{d}/pdf_files.parquet' group by 1").fetchall())
    expected = set()
    for sid, host, budget in sites:
        mine = sorted((ts, u) for u, ts in firsts.items() if brute.host(u) == host)
        if budget is not None:
            mine = mine[:budget]
        expected |= {(sid, u) for _, u in mine}
    got = {(r.site_id, r.pdf_url) for r in extraction.budgeted_downloads(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_next_frontier_and_depth_profile(spark, folder):
    con, d = _con(folder)
    sites = [dict(zip(["site_id", "host", "seed_url", "skip_words", "page_budget", "pdf_budget"], r))
             for r in con.execute(f"select site_id, host, seed_url, skip_words, page_budget, pdf_budget "
                                  f"from '{d}/sites.parquet'").fetchall()]
    pages = con.execute(f"select page_id, site_id, url, fetched_at, status, html from '{d}/crawled_pages.parquet'"
                        ).fetchall()
    free, plinks, latest = brute.crawl(sites, pages, use_budget=False)
    budgeted, _, _ = brute.crawl(sites, pages)
    hosts = {s["site_id"]: s["host"].lower() for s in sites}

    def in_scope(sid, words, u):
        return not brute.is_pdf(u) and brute.host(u) == hosts[sid] and not any(w in u.lower() for w in words)

    expected_next = set()
    for sid, (reached, words) in free.items():
        for page, dep in reached.items():
            if dep == 1:
                for u in plinks[page]:
                    if in_scope(sid, words, u) and not (u in reached and reached[u] <= 1):
                        expected_next.add((sid, u))
    got_next = {(r.site_id, r.url) for r in crawling.first_unvisited_level(spark, d).collect()}
    assert got_next == expected_next

    expected_profile = {}
    for sid, (reached, words) in budgeted.items():
        per = defaultdict(lambda: [0, set(), set()])
        for page, dep in reached.items():
            per[dep][0] += 1
            for u in plinks[page]:
                if brute.is_pdf(u):
                    per[dep][1].add(u)
                elif in_scope(sid, words, u) and u not in latest:
                    per[dep][2].add(u)
        for dep, (n, pdfs, dead) in per.items():
            expected_profile[(sid, dep)] = (n, len(pdfs), len(dead))
    got_profile = {(r.site_id, r.depth): (r.n_pages, r.n_pdf_links, r.n_dead)
                   for r in crawling.crawl_profile(spark, d).collect()}
    assert got_profile == expected_profile


@pytest.mark.parametrize("folder", FOLDERS)
def test_referrers_and_approximate_counts(spark, folder):
    con, d = _con(folder)
    pages = con.execute(f"select page_id, site_id, url, status, html from '{d}/crawled_pages.parquet'").fetchall()
    refs = defaultdict(set)
    per_site = defaultdict(set)
    for pid, sid, url, status, html in pages:
        per_site[sid]
        if status == 200 and html is not None:
            for u in brute.page_links(html, url):
                if brute.is_pdf(u):
                    refs[(sid, u)].add(url)
                    per_site[sid].add(u)
    got = {(r.site_id, r.pdf_url): (r.from_page, r.n_referrers)
           for r in crawling.site_pdf_link_referrers(spark, d).collect()}
    assert got == {k: (min(v), len(v)) for k, v in refs.items()}
    approx = {r.site_id: r.est_pdf_links for r in crawling.approx_pdf_links_per_site(spark, d).collect()}
    assert set(approx) == set(per_site)
    for sid, links in per_site.items():
        exact = len(links)
        assert approx[sid] == 0 if exact == 0 else abs(approx[sid] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_page_fetches_and_attach(spark, folder):
    con, d = _con(folder)
    pages = con.execute(f"select page_id, site_id, url, fetched_at, status, html "
                        f"from '{d}/crawled_pages.parquet'").fetchall()
    best = {}
    for pid, sid, url, ts, status, html in pages:
        if status == 200 and html is not None:
            key = (sid, brute.normalize(url, web_only=False))
            if key not in best or (ts, pid) > best[key]:
                best[key] = (ts, pid)
    got = {(r.site_id, r.address): r.page_id for r in storage.newest_page_fetches(spark, d).collect()}
    assert got == {k: v[1] for k, v in best.items()}

    files = con.execute(f"select file_id, pdf_url, fetched_at from '{d}/pdf_files.parquet'").fetchall()
    latest = {}
    for fid, url, ts in files:
        if url not in latest or (ts, fid) > latest[url]:
            latest[url] = (ts, fid)
    links = set()
    for pid, sid, url, ts, status, html in pages:
        if status == 200 and html is not None:
            links |= {u for u in brute.page_links(html, url) if brute.is_pdf(u)}
    attached = {r.pdf_url: r.file_id for r in extraction.linked_content(spark, d).collect()}
    assert attached == {u: (latest[u][1] if u in latest else None) for u in links}


def test_compare_model_versions(spark):
    con, d = _con("odd")
    stop = {r[0] for r in con.execute(f"select word from '{d}/stop_words.parquet'").fetchall()}
    weights = {}
    for v in ("v1", "v2"):
        coef, idf, b0 = [0.0] * 10000, [0.0] * 10000, 0.0
        for b, i, c in con.execute(f"select bucket, any_value(idf), any_value(coefficient) from "
                                   f"'{d}/model_weights.parquet' where model_version='{v}' group by bucket").fetchall():
            if b == -1:
                b0 = c
            else:
                coef[b], idf[b] = c, (i or 0.0)
        weights[v] = (b0, coef, idf)
    rows = con.execute(f"select pdf_id, text from '{d}/doc_records.parquet' where length(text) > 20").fetchall()
    expected = Counter()
    for pid, text in rows:
        a = brute.score(text, stop, weights["v1"][0], weights["v1"][1], weights["v1"][2])
        b = brute.score(text, stop, weights["v2"][0], weights["v2"][1], weights["v2"][2])
        expected[(pid, round(a, 9), round(b, 9))] += 1
    got = scoring.version_comparison(spark, d).collect()
    assert Counter((r.pdf_id, round(r.prob_current, 9), round(r.prob_candidate, 9)) for r in got) == expected
    assert all(abs(r.delta - (r.prob_candidate - r.prob_current)) < 1e-12 for r in got)
