"""Jobs over stored pages: link extraction, scope filters and the site crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.operators import crawl, link_graph, links
from formhound.operators.partitioning import spread_for_cpu
from formhound.session import scratch_path
from formhound.sources.tables import read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, data_dir, "crawled_pages"))


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct absolute link of every successful page fetch."""
    return links.extract_links(_pages(spark, data_dir))


def on_site_links(spark: SparkSession, data_dir: str) -> DataFrame:
    found = links.extract_links(_pages(spark, data_dir))
    return links.filter_domain(found, _sites(spark, data_dir)).select("page_id", "site_id", "url")


def unskipped_links(spark: SparkSession, data_dir: str) -> DataFrame:
    found = links.extract_links(_pages(spark, data_dir))
    return links.filter_skip_words(found, _sites(spark, data_dir)).select("page_id", "site_id", "url")


def routed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.with_kind(links.extract_links(_pages(spark, data_dir))).select("page_id", "url", "kind")


def site_pdf_link_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.dedup_pdf_links(links.extract_links(_pages(spark, data_dir)))


def approx_pdf_links_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.pdf_link_counts(_pages(spark, data_dir), approximate=True)


def site_crawl(spark: SparkSession, data_dir: str, state_dir: str | None = None, max_depth: int | None = None,
               stop_at_budget: bool = True) -> crawl.Crawl:
    return crawl.crawl(_sites(spark, data_dir), _pages(spark, data_dir), state_dir, max_depth, stop_at_budget)


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages each site's crawl reaches within its page budget, with their depth."""
    return site_crawl(spark, data_dir).within_page_budget().select(
        "site_id", "url", F.col("depth").cast("int").alias("depth"))


def first_unvisited_level(spark: SparkSession, data_dir: str, level: int = 1) -> DataFrame:
    """Addresses the crawl would queue next after finishing ``level``."""
    result = site_crawl(spark, data_dir, max_depth=level + 1, stop_at_budget=False)
    return crawl.next_frontier(result, level)


def unreachable_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope addresses found by the unbudgeted crawl that have no successful fetch."""
    return crawl.dead_links(site_crawl(spark, data_dir, stop_at_budget=False))


def crawl_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.depth_profile(site_crawl(spark, data_dir))


def crawled_pdf_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """PDF links of every site's budgeted crawl, with referrer and depth, cut to the PDF budget.

    Writes three tables below ``out_dir``: the kept ``pages``, their ``pdf_links`` (returned) and their ``dead_links``.
    """
    out = (out_dir or scratch_path(spark, "crawl-tables")).rstrip("/")
    result = site_crawl(spark, data_dir)
    result.within_page_budget().write.parquet(f"{out}/pages")
    kept = spark.read.parquet(f"{out}/pages")
    crawl.site_pdf_links(result, kept).write.parquet(f"{out}/pdf_links")
    crawl.dead_links(result, kept).write.parquet(f"{out}/dead_links")
    return spark.read.parquet(f"{out}/pdf_links")


def link_graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and connectedness of each site's link graph, to judge a crawl before running it."""
    return link_graph.link_graph_stats(_sites(spark, data_dir), _pages(spark, data_dir))
