"""Link extraction, scope filters and the crawl against a plain-Python crawl."""

from collections import Counter
from urllib.parse import urljoin

import duckdb
import pytest
from pyspark.sql import functions as F

from formhound.functions import urls
from formhound.operators import crawl, levels, links
from formhound.plans import crawling
from formhound.sources.tables import read_table
from tests import brute
from tests.conftest import data_dir


def _tables(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    d = data_dir(folder)
    sites = [dict(zip(["site_id", "host", "seed_url", "skip_words", "page_budget", "pdf_budget"], r))
             for r in con.execute(f"select site_id, host, seed_url, skip_words, page_budget, pdf_budget "
                                  f"from '{d}/sites.parquet'").fetchall()]
    pages = con.execute(f"select page_id, site_id, url, fetched_at, status, html from '{d}/crawled_pages.parquet'"
                        ).fetchall()
    return sites, pages


def test_resolution_matches_urljoin(spark):
    base = "https://WWW.City.example/a/b/c.html?q=1#x"
    hrefs = ["/p/1", "../files/0.pdf", "//www.city.example/f/2.pdf", "https://WWW.city.example/f/3.pdf#page=2",
             "mailto:a@b", "javascript:void(0)", "d.html", "./e/../f.html", "../../../g", "?z=2", "#top", "",
             "/x/./y/../z/", "/my form.pdf", "https://h.example", "a/..", "http://H.Example:8080/P?Q#F"]
    df = spark.createDataFrame([(h,) for h in hrefs], "href string")
    got = [r.u for r in df.select(urls.normalize(urls.resolve(F.col("href"), F.lit(base))).alias("u")).collect()]
    assert got == [brute.normalize(urljoin(base, h)) for h in hrefs]
    direct = df.select(urls.resolve_normalized(F.col("href"), urls.base_parts(F.lit(base))).alias("u")).collect()
    assert [r.u for r in direct] == got


def test_anchor_rules(spark):
    html = ("<a href=\"/one\">x</a><!-- <a href=\"/hidden\"> --><script>var u='<a href=\"/js\">';</script>"
            "<A class='c' HREF='/two?a=1&amp;b=2'>y</A><abbr href=\"/no\"><a data-x=\"1\" href = \"/three\">"
            "<a href=\"/one\">again</a>")
    pages = spark.createDataFrame([(1, 7, "https://s.example/p", 200, html)],
                                  "page_id long, site_id long, url string, status int, html string")
    got = sorted(r.url for r in links.extract_links(pages).collect())
    assert got == ["https://s.example/one", "https://s.example/three", "https://s.example/two?a=1&b=2"]


def test_quotes_open_values_only_behind_an_equals_sign(spark):
    html = ("<a href=\"/1\" title=it's><a title=it's href='/2'>x</a><a \"odd\" href = '/3' x=\"a>b\"><a href=/no><a b=c/d' href=\"/4\">"
            "<a data-href=\"/no\" class=><a x=\"y=\" href=\"/5?a='b'\">")
    pages = spark.createDataFrame([(1, 7, "https://s.example/p", 200, html)],
                                  "page_id long, site_id long, url string, status int, html string")
    assert sorted(r.url for r in links.extract_links(pages).collect()) == [f"https://s.example/{x}" for x in ("1", "2", "3", "4", "5?a='b'")]


def test_scope_rules(spark):
    sites = spark.createDataFrame([(7, "www.city.example", None), (8, "www.city.example", ["  Forms", ""])],
                                  "site_id long, host string, skip_words array<string>")
    found = spark.createDataFrame(
        [(1, 7, "https://www.city.example/inspections"), (1, 7, "https://www.city.example/a.pdf"),
         (2, 7, "https://www.city.example.evil.example/"), (3, 8, "https://www.city.example/FORMS/x"),
         (3, 8, "https://www.city.example/news/x"), (4, 7, "https://www.city.example/news/spec.PDF")],
        "page_id long, site_id long, url string")
    kept = sorted((r.page_id, r.url) for r in links.filter_skip_words(found, sites).collect())
    assert kept == [(1, "https://www.city.example/a.pdf"), (2, "https://www.city.example.evil.example/"),
                    (3, "https://www.city.example/news/x"), (4, "https://www.city.example/news/spec.PDF")]
    on_site = sorted(r.page_id for r in links.filter_domain(found, sites).collect())
    assert 2 not in on_site and len(on_site) == 5
    routed = {r.url: r.kind for r in links.with_kind(
        spark.createDataFrame([("https://a.example/A.PDF?x=1",), ("https://a.example/my%20form.pdf",),
                               ("https://a.example/pdf",)], "url string")).collect()}
    assert list(routed.values()) == ["pdf", "pdf", "page"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extract_links_match_python(spark, folder):
    _, pages = _tables(folder)
    expected = Counter()
    for pid, sid, url, _, status, html in pages:
        if status == 200 and html is not None:
            for u in brute.page_links(html, url):
                expected[(pid, sid, url, u)] += 1
    got = Counter(tuple(r) for r in crawling.page_links(spark, data_dir(folder)).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crawl_matches_python(spark, folder, scratch):
    sites, pages = _tables(folder)
    plain, plinks, latest = brute.crawl(sites, pages)
    unbudgeted, _, _ = brute.crawl(sites, pages, use_budget=False)
    result = crawling.site_crawl(spark, data_dir(folder), state_dir=scratch + "/crawl")
    got = {(r.site_id, r.url): r.depth for r in result.within_page_budget().collect()}
    expected = {(sid, u): d for sid, (reached, _) in plain.items() for u, d in reached.items()}
    assert got == expected

    # PDF links with referrer and budgets
    expected_pdf = {}
    for s in sites:
        reached, _ = plain[s["site_id"]]
        best = {}
        for page, d in reached.items():
            for u in plinks[page]:
                if brute.is_pdf(u) and (u not in best or (d, page) < best[u]):
                    best[u] = (d, page)
        chosen = sorted(best.items(), key=lambda kv: (kv[1][0], kv[0]))
        if s["pdf_budget"] is not None:
            chosen = chosen[: s["pdf_budget"]]
        for u, (d, page) in chosen:
            expected_pdf[(s["site_id"], u)] = (page, d)
    got_pdf = {(r.site_id, r.pdf_url): (r.from_page, r.depth) for r in crawl.site_pdf_links(result).collect()}
    assert got_pdf == expected_pdf
    written = crawling.crawled_pdf_links(spark, data_dir(folder), scratch + "/tables")
    assert {(r.site_id, r.pdf_url): (r.from_page, r.depth) for r in written.collect()} == expected_pdf
    reached_pages = spark.read.parquet(scratch + "/tables/pages")
    dead = spark.read.parquet(scratch + "/tables/dead_links")
    assert {(r.site_id, r.url) for r in reached_pages.collect()} == set(expected)
    assert Counter(tuple(r) for r in dead.collect()) == Counter(tuple(r) for r in crawl.dead_links(result, reached_pages).collect())

    # dead links of the unbudgeted crawl
    free = crawling.site_crawl(spark, data_dir(folder), state_dir=scratch + "/free", stop_at_budget=False)
    expected_dead = Counter()
    for s in sites:
        reached, words = unbudgeted[s["site_id"]]
        refs = {}
        for page in reached:
            for u in plinks[page]:
                if brute.is_pdf(u) or brute.host(u) != s["host"].lower() or any(w in u.lower() for w in words):
                    continue
                if u not in latest:
                    refs.setdefault(u, set()).add(page)
        for u, r in refs.items():
            expected_dead[(s["site_id"], u, len(r))] += 1
    got_dead = Counter(tuple(r) for r in crawl.dead_links(free).collect())
    assert got_dead == expected_dead


def test_crawl_cycles_missing_seed_and_resume(spark, scratch):
    # made-up pages: a cycle a -> b -> a, a dead link, and a site whose seed was never fetched
    rows = [
        (1, 1, "https://s.example/", 200, '<a href="/b">b</a><a href="/gone">x</a>'),
        (2, 1, "https://s.example/b", 200, '<a href="/">home</a><a href="/c">c</a>'),
        (3, 1, "https://s.example/c", 200, '<a href="/b">b</a><a href="/f.pdf">f</a>'),
        (4, 2, "https://t.example/other", 200, '<a href="/">home</a>'),
    ]
    pages = spark.createDataFrame(rows, "page_id long, site_id long, url string, status int, html string") \
        .withColumn("fetched_at", F.current_timestamp())
    sites = spark.createDataFrame(
        [(1, "s.example", "HTTPS://S.EXAMPLE", None, None, None), (2, "t.example", "https://t.example/", None, None,
                                                                     None)],
        "site_id long, host string, seed_url string, skip_words array<string>, page_budget int, pdf_budget int")
    state = scratch + "/state"
    first = crawl.crawl(sites, pages, state, max_depth=1)
    assert sorted((r.url, r.depth) for r in first.reached.collect()) == [("https://s.example/", 0),
                                                                         ("https://s.example/b", 1)]
    resumed = crawl.crawl(sites, pages, state)
    assert sorted((r.site_id, r.url, r.depth) for r in resumed.reached.collect()) == [
        (1, "https://s.example/", 0), (1, "https://s.example/b", 1), (1, "https://s.example/c", 2)]
    assert [(r.url, r.n_referrers) for r in crawl.dead_links(resumed).collect()] == [("https://s.example/gone", 1)]
    assert [(r.pdf_url, r.depth) for r in crawl.site_pdf_links(resumed).collect()] == [("https://s.example/f.pdf", 2)]


def test_anchors_agree_with_an_html_parser(spark):
    from html.parser import HTMLParser

    from pyspark.sql import functions as F

    from formhound.functions.urls import anchor_hrefs

    pages = ['<a title="a > b" href="/x">', '<a title="x"href="/x">', """<a title=" href='/fake' " href="/real">""",
             '<script>var a = "<!--";</script><a href="/after">', '<!-- <a href="/no"> <script> --><A\nHREF=\'/yes\' data-href="/other">',
             '<a data-href="/no" rel=nofollow href = "/y?a=1&amp;b=2"><abbr href="/no">', '<a name="n">x</a><a href="">', "<a " + 'x="1" ' * 3000 + 'href="/many">']

    class Links(HTMLParser):
        def __init__(self):
            super().__init__()
            self.found = []

        def handle_starttag(self, tag, attrs):
            self.found += [v for k, v in attrs[:] if tag == "a" and k == "href"][:1]

    expected = []
    for page in pages:
        parser = Links()
        parser.feed(page)
        expected.append(parser.found)
    df = spark.createDataFrame(list(enumerate(pages)), "i int, html string")
    assert [r.found for r in df.orderBy("i").select(anchor_hrefs(F.col("html")).alias("found")).collect()] == expected


def test_a_crawl_level_shuffles_neither_links_nor_visited_pages(spark, scratch):
    keys, threshold = ["site_id", "url"], "spark.sql.autoBroadcastJoinThreshold"
    rows = spark.range(1000).selectExpr("id % 7 as site_id", "concat('https://s.example/', id) as url", "0 as depth")
    store = levels.StateFolder(spark, scratch + "/plan")
    visited = levels.Levels(store, ["site_id", "url"], crawl._LEVEL_SCHEMA)
    frontier = visited.add(0, lambda: rows)
    links = rows.selectExpr("site_id", "url as from_page", "concat(url, '/x') as url")
    edges = store.bucketed("edges", lambda: links, ["site_id", "from_page"], crawl._EDGE_SCHEMA)
    targets = store.bucketed("targets", lambda: links.selectExpr("site_id", "url", "true as fetched"), keys, crawl._TARGET_SCHEMA)
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        following = crawl.next_level(frontier, edges, targets, visited.pages())
        plan = following._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1, plan  # the addresses just found
        assert following.count() == 1000
    finally:
        spark.conf.set(threshold, before)
        store.drop_tables()


def test_a_crawl_level_broadcasts_no_table(spark, scratch):
    pages = spark.range(200).selectExpr("id % 7 as site_id", "concat('https://s.example/', id) as url", "0 as depth")
    store = levels.StateFolder(spark, scratch + "/plan")
    visited = levels.Levels(store, ["site_id", "url"], crawl._LEVEL_SCHEMA)
    frontier = visited.add(0, lambda: pages)
    links = pages.selectExpr("site_id", "url as from_page", "concat(url, '/x') as url")
    edges = store.bucketed("edges", lambda: links, ["site_id", "from_page"], crawl._EDGE_SCHEMA)
    targets = store.bucketed("targets", lambda: links.selectExpr("site_id", "url", "true as fetched"), ["site_id", "url"], crawl._TARGET_SCHEMA)
    following = crawl.next_level(frontier, edges, targets, visited.pages())
    assert following.count() == 200
    assert "Broadcast" not in following._jdf.queryExecution().executedPlan().toString()
    store.drop_tables()
