"""Link graph figures against plain Python, on the stored tables and on small graphs made up here."""

import random
from datetime import datetime

import pytest

from formhound.operators import link_graph
from formhound.plans import crawling
from formhound.sources.tables import read_table
from tests import brute
from tests.conftest import data_dir
from tests.test_links_crawl import _tables


def expected(sites, pages):
    latest = {}
    for page_id, site_id, url, fetched_at, status, html in pages:
        if status == 200 and html is not None and (address := brute.normalize(url, web_only=False)):
            key = (site_id, address)
            if key not in latest or (fetched_at, page_id) > latest[key][0]:
                latest[key] = (fetched_at, page_id), url, html
    links = {k: set(brute.page_links(html, url)) for k, (_, url, html) in latest.items()}
    out = []
    for s in sites:
        words = s["skip_words"] if s["skip_words"] is not None else brute.DEFAULT_SKIP
        words = [w.strip(" ").lower() for w in words if w and w.strip(" ")]
        own = {a: found for (i, a), found in links.items() if i == s["site_id"]}
        scoped = {a: {u for u in found if not brute.is_pdf(u) and brute.host(u) == s["host"].lower() and not any(w in u.lower() for w in words)}
                  for a, found in own.items()}
        seed = brute.normalize(s["seed_url"], web_only=False)

        def walk(edges):
            seen, waiting = set(), [seed]
            while waiting:
                new = edges.get(waiting.pop(), set()) - seen
                seen |= new
                waiting += new
            return seen

        ahead = {a: {u for u in found if u in own} for a, found in scoped.items()}
        back = {a: {b for b, found in ahead.items() if a in found} for a in own} if seed in own and len(own) < 3000 else {}
        n, n_scoped = sum(map(len, own.values())), sum(map(len, scoped.values()))
        out.append((s["site_id"], len(own), n, n_scoped, round(n_scoped / n, 9) if n else None, sum(seed in f for f in scoped.values()),
                    len(walk(ahead) & walk(back)) if seed in own else 0))
    return sorted(out)


def rounded(rows):
    return sorted((*r[:4], None if r[4] is None else round(r[4], 9), *r[5:]) for r in map(tuple, rows))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tables(spark, folder):
    assert rounded(crawling.link_graph_stats(spark, data_dir(folder)).collect()) == expected(*_tables(folder))


def test_small_graphs(spark):
    rng = random.Random(4)
    sites, pages = [], []
    for site in range(30):
        host, names = f"s{site}.example", ["/", *(f"/{i}" for i in range(rng.randint(0, 7)))]
        sites.append((site, host, f"HTTP://{host.upper()}" if rng.random() < .8 else f"http://{host}/gone", [] if site % 3 else None))
        for name in names:
            targets = rng.choices([*names, "/x.pdf", "/news", "http://other.example/", "/absent"], k=rng.randint(0, 5))
            html = "".join(f'<a href="{t}">' for t in targets)
            pages.append((len(pages), site, f"http://{host}{name}", datetime(2026, 1, 1 + rng.randrange(9)), 200, html))
        pages.append((len(pages), site, f"http://{host}/", datetime(2026, 2, 1), 500 if site % 2 else 200, '<a href="/0"><a href="/">'))
    columns = ["site_id", "host", "seed_url", "skip_words"]
    got = link_graph.link_graph_stats(spark.createDataFrame(sites, "site_id long, host string, seed_url string, skip_words array<string>"),
                                      spark.createDataFrame(pages, "page_id long, site_id long, url string, fetched_at timestamp, status int, html string"))
    want = expected([dict(zip(columns, s)) for s in sites], pages)
    assert rounded(got.collect()) == want and sum(r[-1] > 1 for r in want) > 5


def test_no_pages(spark):
    sites, pages = (read_table(spark, data_dir("odd"), name) for name in ("sites", "crawled_pages"))
    got = link_graph.link_graph_stats(sites, pages.where("false")).collect()
    assert len(got) == sites.count() and all(tuple(r)[1:] == (0, 0, 0, None, 0, 0) for r in got)
