"""Breadth-first crawl of every site over a table of stored pages.

The crawl runs all sites at once, one level per iteration. Everything a level
reads is stored bucketed below ``state_dir``: the links of each page on
(site_id, from_page), and link targets and visited pages on (site_id, url). A
level therefore shuffles only the addresses it has just found. Each finished
level is a folder of its own (never overwritten) and one partition of the table
of visited pages; a stopped crawl resumes from the last level whose write committed.

Links are extracted and scope rules (host, skip words) applied once, before the
loop, so a resumed crawl does not parse HTML again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formhound.functions import urls
from formhound.operators.levels import Levels, StateFolder
from formhound.operators.links import explode_links, fetched_ok, site_scope, skipped
from formhound.operators.ordering import with_global_position
from formhound.session import scratch_path


def fetched_links(pages: DataFrame, keys: Sequence[str] = ("address",)) -> DataFrame:
    """(keys, version, link) of every successful fetch; a page without links keeps a NULL link.

    The largest version (fetched_at, then page_id) of a page, told apart by ``keys``, is its newest fetch.
    """
    ok = (pages.where(fetched_ok(pages)).withColumn("address", urls.normalize(F.col("url"), web_only=False))
               .where(F.col("address").isNotNull())
               .withColumn("version", F.struct("fetched_at", "page_id", F.xxhash64("html").alias("content"))))
    return explode_links(ok, [*keys, "version"], out_col="link", outer=True)


def address_links(found: DataFrame, keys: Sequence[str] = ("address",)) -> DataFrame:
    """(keys, url, is_pdf, url_host) for the newest fetch of each page; a page without links keeps a NULL url."""
    newest = found.groupBy(*keys).agg(F.max("version").alias("version"))
    current = found.join(newest, [*keys, "version"], "left_semi").select(*keys, "link").distinct()
    return current.select(*keys, F.col("link").alias("url"),
                          urls.is_pdf(F.col("link")).alias("is_pdf"), urls.host(F.col("link")).alias("url_host"))


_EDGE_SCHEMA = "site_id BIGINT, from_page STRING, url STRING"
_TARGET_SCHEMA = "site_id BIGINT, url STRING, fetched BOOLEAN"
_LEVEL_SCHEMA = "site_id BIGINT, url STRING, depth INT"


def seed_address(seed_url):
    return urls.normalize(seed_url, web_only=False)


@dataclass
class Crawl:
    """Outcome of a crawl: reached pages by depth plus the link tables later steps reuse."""

    reached: DataFrame   # (site_id, url, depth): pages with a successful fetch
    edges: DataFrame     # (site_id, from_page, url): in-scope page links per crawling site
    targets: DataFrame   # (site_id, url, fetched): linked addresses and whether they have a successful fetch
    pdf_links: DataFrame  # (from_page, pdf_url): PDF links of every fetched address
    scope: DataFrame     # per-site host, effective skip list and budgets
    links: DataFrame     # (address, url, is_pdf, url_host): all links of every fetched address, in scope or not

    def page_links_from(self, pages: DataFrame) -> DataFrame:
        """In-scope page links of ``pages`` (site_id, url, depth): (site_id, from_page, depth, url)."""
        sources = pages.select("site_id", F.col("url").alias("from_page"), "depth")
        return sources.join(self.edges, ["site_id", "from_page"])

    def pdf_links_from(self, pages: DataFrame) -> DataFrame:
        """PDF links of ``pages``: (site_id, from_page, depth, pdf_url)."""
        sources = pages.select("site_id", F.col("url").alias("from_page"), "depth")
        return sources.join(self.pdf_links, "from_page").select("site_id", "from_page", "depth", "pdf_url")

    def within_page_budget(self) -> DataFrame:
        """Reached pages cut to each site's page budget, first by (depth, url)."""
        budgets = self.scope.select("site_id", "page_budget")
        limited = self.reached.join(budgets.where(F.col("page_budget").isNotNull()), "site_id", "left_semi")
        unlimited = self.reached.join(budgets.where(F.col("page_budget").isNotNull()), "site_id", "left_anti")
        order = [F.asc("site_id"), F.asc("depth"), F.asc("url")]
        positioned = with_global_position(limited, order, "_pos", group_cols=["site_id"])
        cut = (positioned.join(budgets, "site_id").where(F.col("_pos") <= F.col("page_budget"))
                         .select("site_id", "url", "depth"))
        return unlimited.select("site_id", "url", "depth").unionByName(cut)


def scoped_edges(links: DataFrame, scope: DataFrame) -> DataFrame:
    """Page links each site may follow: same host as the site, no skip word, not a PDF.

    Joining on the host pairs every link with the sites it is in scope for, so
    the crawl loop never re-applies scope rules.
    """
    page_links = links.where(F.col("url").isNotNull() & ~F.col("is_pdf"))
    sites = scope.select("site_id", F.col("scope_host").alias("url_host"), "skip_list")
    return (page_links.join(sites, "url_host")
                      .where(~skipped(F.col("url"), F.col("skip_list")))
                      .select("site_id", F.col("address").alias("from_page"), "url"))


def link_targets(edges: DataFrame, links: DataFrame) -> DataFrame:
    """(site_id, url, fetched) per linked address.

    Links are reduced to distinct addresses first, so a page that every other
    page links to is one row when fetched addresses are joined.
    """
    fetched = links.select(F.col("address").alias("url")).distinct().withColumn("fetched", F.lit(True))
    return (edges.select("site_id", "url").distinct().join(fetched, "url", "left")
                 .select("site_id", "url", F.coalesce("fetched", F.lit(False)).alias("fetched")))


def next_level(frontier: DataFrame, edges: DataFrame, targets: DataFrame, visited: DataFrame) -> DataFrame:
    """(site_id, url): fetched pages that ``frontier`` links to and that no earlier level has.

    ``targets`` has each address of a site once. All joins run bucket by bucket: broadcasting a table would send it
    through the driver again at every level.
    """
    keys = ["site_id", "url"]
    sources = frontier.select("site_id", F.col("url").alias("from_page"))
    candidates = edges.join(sources.hint("shuffle_hash"), ["site_id", "from_page"], "left_semi").select(*keys).distinct()
    return (targets.where("fetched").select(*keys).join(candidates.hint("shuffle_hash"), keys, "left_semi")
                   .join(visited.select(*keys).hint("merge"), keys, "left_anti"))


def crawl(sites: DataFrame, pages: DataFrame, state_dir: str | None = None, max_depth: int | None = None,
          stop_at_budget: bool = True) -> Crawl:
    """Walk every site breadth-first from its seed; returns all reached pages with their depth.

    ``state_dir`` holds the link tables and one folder per finished level;
    pass the same folder again to resume. With ``stop_at_budget`` a site stops
    expanding once it has reached ``page_budget`` pages, since deeper pages
    could not be kept. ``max_depth`` stops every site after that level.
    """
    spark = sites.sparkSession
    state = (state_dir or scratch_path(spark, "crawl")).rstrip("/")
    scope = site_scope(sites)
    store = StateFolder(spark, state)
    links = store.read_or_write("links", lambda: address_links(
        store.read_or_write("found", lambda: fetched_links(pages))))
    edges = store.bucketed("edges", lambda: scoped_edges(links, scope)
                           .repartition(store.buckets, "site_id", "from_page").distinct(),
                           ["site_id", "from_page"], _EDGE_SCHEMA)
    targets = store.bucketed("targets", lambda: link_targets(edges, links).repartition(store.buckets, "site_id", "url"),
                             ["site_id", "url"], _TARGET_SCHEMA)
    pdf_links = links.where(F.col("is_pdf")).select(F.col("address").alias("from_page"), F.col("url").alias("pdf_url"))

    def seeds() -> DataFrame:
        starts = sites.select("site_id", seed_address(F.col("seed_url")).alias("url")).distinct()
        fetched = links.select(F.col("address").alias("url"))
        return starts.join(fetched, "url", "left_semi").select("site_id", "url", F.lit(0).alias("depth"))

    budgets = scope.where(F.col("page_budget").isNotNull()).select("site_id", "page_budget")
    any_budget = stop_at_budget and not budgets.isEmpty()

    def reached_so_far(level: int, pages_of_level: DataFrame) -> DataFrame:
        """Pages of each site down to ``level``: the stored counts of the level above plus this level's."""
        def add() -> DataFrame:
            counts = pages_of_level.groupBy("site_id").agg(F.count("*").alias("n"))
            if level:
                counts = counts.unionByName(store.read_or_write(f"count-{level - 1}", None))
            return counts.groupBy("site_id").agg(F.sum("n").alias("n"))
        return store.read_or_write(f"count-{level}", add)

    visited, depth = Levels(store, ["site_id", "url"], _LEVEL_SCHEMA), 0
    frontier = visited.add(0, seeds)
    while True:
        if any_budget:
            full = (reached_so_far(depth, frontier).join(budgets, "site_id")
                    .where(F.col("n") >= F.col("page_budget")).select("site_id"))
        if not store.committed(f"level-{depth + 1}"):
            if (max_depth is not None and depth >= max_depth) or frontier.isEmpty():
                break
            if any_budget:
                frontier = frontier.join(full, "site_id", "left_anti")
        reached = next_level(frontier, edges, targets, visited.pages()).withColumn("depth", F.lit(depth + 1))
        depth += 1
        frontier = visited.add(depth, lambda: reached)
    store.drop_tables()
    levels = spark.read.schema(_LEVEL_SCHEMA).parquet(*[store.path_of(f"level-{d}") for d in range(depth + 1)])
    return Crawl(levels, edges, targets, pdf_links, scope, links)


def dead_links(result: Crawl, pages: DataFrame | None = None) -> DataFrame:
    """In-scope page addresses linked from reached pages that have no successful fetch.

    (site_id, url, n_referrers) with n_referrers = distinct reached pages linking the address.
    """
    reached = result.reached if pages is None else pages
    # Page and link occur once together, so counting rows counts referrers, and counts add up within each task.
    linked = result.page_links_from(reached).groupBy("site_id", "url").agg(F.count("*").alias("n_referrers"))
    return linked.join(result.targets.where(~F.col("fetched")), ["site_id", "url"], "left_semi")


def next_frontier(result: Crawl, level: int) -> DataFrame:
    """Addresses first seen one level below ``level``: linked from it, not visited, fetched or not."""
    visited = result.reached.where(F.col("depth") <= level)
    current = visited.where(F.col("depth") == level)
    linked = result.page_links_from(current).select("site_id", "url").distinct()
    return linked.join(visited.select("site_id", "url"), ["site_id", "url"], "left_anti")


def depth_profile(result: Crawl) -> DataFrame:
    """Per (site, depth) of the budgeted crawl: pages, distinct PDF links and distinct dead links."""
    kept = result.within_page_budget()
    pages_n = kept.groupBy("site_id", "depth").agg(F.count(F.lit(1)).alias("n_pages"))
    pdfs = (result.pdf_links_from(kept).groupBy("site_id", "depth")
                  .agg(F.count_distinct("pdf_url").alias("n_pdf_links")))
    dead = (result.page_links_from(kept).select("site_id", "depth", "url").distinct()
                  .join(result.targets.where(~F.col("fetched")), ["site_id", "url"], "left_semi")
                  .groupBy("site_id", "depth").agg(F.count("*").alias("n_dead")))
    return (pages_n.join(pdfs, ["site_id", "depth"], "left").join(dead, ["site_id", "depth"], "left")
                   .select("site_id", F.col("depth").cast("int").alias("depth"), "n_pages",
                           F.coalesce("n_pdf_links", F.lit(0)).cast("bigint").alias("n_pdf_links"),
                           F.coalesce("n_dead", F.lit(0)).cast("bigint").alias("n_dead")))


def site_pdf_links(result: Crawl, kept: DataFrame | None = None) -> DataFrame:
    """PDF links of each site's budgeted crawl: one referrer each, cut to the site's PDF budget.

    The referrer is the smallest (depth, from_page); PDFs are kept first by (depth, pdf_url).
    ``kept`` gives the pages within budget where they are stored already.
    """
    kept = result.within_page_budget() if kept is None else kept
    links = result.pdf_links_from(kept)
    best = (links.groupBy("site_id", "pdf_url")
                 .agg(F.min(F.struct("depth", "from_page")).alias("r"))
                 .select("site_id", "pdf_url", F.col("r.from_page").alias("from_page"),
                         F.col("r.depth").cast("int").alias("depth")))
    budgets = result.scope.select("site_id", "pdf_budget")
    limited = best.join(budgets.where(F.col("pdf_budget").isNotNull()), "site_id", "left_semi")
    unlimited = best.join(budgets.where(F.col("pdf_budget").isNotNull()), "site_id", "left_anti")
    order = [F.asc("site_id"), F.asc("depth"), F.asc("pdf_url")]
    positioned = with_global_position(limited, order, "_pos", group_cols=["site_id"])
    cut = (positioned.join(budgets, "site_id").where(F.col("_pos") <= F.col("pdf_budget"))
                     .select("site_id", "pdf_url", "from_page", "depth"))
    return unlimited.unionByName(cut)
