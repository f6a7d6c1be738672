"""Cost of skip words against plain crawls, one per word taken off the list."""

import random
from datetime import datetime

from formhound.operators import crawl, levels, skip_cost
from formhound.sources.tables import read_table
from tests import brute
from tests.conftest import data_dir
from tests.test_links_crawl import _tables


def expected(sites, pages, forms):
    first, links, _ = brute.crawl(sites, pages, use_budget=False)
    out = {}
    for site in sites:
        reached, words = first[site["site_id"]]
        pdfs_of = lambda found: {u for page in found for u in links[page] if brute.is_pdf(u)}
        for word in {*words, ""}:
            left = [w for w in words if word and w != word]
            new = set(brute.crawl([site | {"skip_words": left}], pages, use_budget=False)[0][site["site_id"]][0]) - set(reached)
            pdfs = pdfs_of(new) - pdfs_of(reached)
            out[site["site_id"], word] = (len(new), len(pdfs), len(pdfs & forms))
    return out


def check(sites_df, pages_df, sites, pages):
    result = crawl.crawl(sites_df, pages_df, stop_at_budget=False)
    # Which files are forms does not matter here: those whose address has an even length stand in for them.
    forms = result.pdf_links.select("pdf_url").distinct().where("length(pdf_url) % 2 = 0")
    got = {(r.site_id, r.skip_word): tuple(r)[2:] for r in skip_cost.skip_word_cost(result, forms).collect()}
    assert got == expected(sites, pages, {r.pdf_url for r in forms.collect()})
    assert all(n <= m for (site, _), counts in got.items() for n, m in zip(counts, got[site, ""]))
    return got


def test_stored_tables(spark):
    check(*[read_table(spark, data_dir("odd"), name) for name in ("sites", "crawled_pages")], *_tables("odd"))


def test_small_sites(spark):
    # Made-up sites whose page names hold up to three skip words, so that some pages need several words off the list.
    rng, sites, pages = random.Random(8), [], []
    for site in range(25):
        host, names = f"s{site}.example", ["/", *{"/" + "-".join(rng.choices(["news", "Press", "jobs", "a", "b", "c"], k=rng.randint(1, 3))) for _ in range(14)}]
        words = rng.choice([["news", " PRESS", "jobs"], ["news", "news", "", None], [], None])
        sites.append({"site_id": site, "host": host, "seed_url": f"http://{host}/" if site else "http://gone.example/", "skip_words": words, "page_budget": 1, "pdf_budget": 1})
        for name in names:
            links = rng.choices(names, k=rng.randint(1, 3)) + [f"/{rng.randrange(12)}{'x' * rng.randrange(2)}.pdf"]
            pages.append((len(pages), site, f"http://{host}{name}", datetime(2026, 1, 1), 200, "".join(f'<a href="{u}">' for u in links)))
    site_schema = "site_id long, host string, seed_url string, skip_words array<string>, page_budget int, pdf_budget int"
    got = check(spark.createDataFrame([tuple(s.values()) for s in sites], site_schema),
                spark.createDataFrame(pages, "page_id long, site_id long, url string, fetched_at timestamp, status int, html string"), sites, pages)
    assert sum(counts[0] > 0 for (_, word), counts in got.items() if word) > 10 and any(counts[2] for counts in got.values())


def test_the_walk_beyond_the_first_crawl_broadcasts_no_table(spark, monkeypatch):
    plans, write = [], levels.StateFolder.write_bucketed

    def planned(self, name, make, keys):
        if name.startswith("level-"):
            plans.append(make()._jdf.queryExecution().executedPlan().toString())
        write(self, name, make, keys)

    result = crawl.crawl(*[read_table(spark, data_dir("odd"), name) for name in ("sites", "crawled_pages")], stop_at_budget=False)
    monkeypatch.setattr(levels.StateFolder, "write_bucketed", planned)
    assert skip_cost.pages_kept_out(result).count() > 0
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans[1:])
