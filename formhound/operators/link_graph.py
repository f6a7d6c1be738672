"""Figures on each site's link graph, to size a crawl before it runs.

A page lies on a cycle through the seed when the seed reaches it and it reaches the seed. Both are walks from the seed,
one along the links and one against them. They run together over all sites, level by level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formhound.operators.crawl import address_links, fetched_links, seed_address
from formhound.operators.levels import Levels, StateFolder
from formhound.operators.links import site_scope, skipped
from formhound.session import scratch_path, stored

PAGE = ["site_id", "address"]


def site_links(sites: DataFrame, pages: DataFrame) -> DataFrame:
    """(site_id, address, url, in_scope): distinct links of the newest fetch of each site's pages.

    A page without links keeps one row with a NULL url. Pages of sites that ``sites`` lacks are left out.
    """
    found = stored(fetched_links(pages, PAGE), "found-links")
    scope = site_scope(sites).select("site_id", "scope_host", "skip_list")
    follows = ~F.col("is_pdf") & (F.col("url_host") == F.col("scope_host")) & ~skipped(F.col("url"), F.col("skip_list"))
    return address_links(found, PAGE).join(scope, "site_id").select(*PAGE, "url", F.coalesce(follows, F.lit(False)).alias("in_scope"))


def page_edges(links: DataFrame) -> DataFrame:
    """(site_id, address, url): the in-scope links that lead to a page of the same site."""
    targets = links.select("site_id", F.col("address").alias("url")).distinct()
    return links.where("in_scope").join(targets, ["site_id", "url"], "left_semi").select(*PAGE, "url")


def seed_cycles(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(site_id, url): pages that the site's seed (site_id, url) leads to and that lead back to it, by one edge or more."""
    spark = edges.sparkSession
    store = StateFolder(spark, scratch_path(spark, "link-graph"))
    along = edges.select(F.lit(True).alias("along"), "site_id", F.col("address").alias("source"), "url")
    against = edges.select(F.lit(False).alias("along"), "site_id", F.col("url").alias("source"), F.col("address").alias("url"))
    schema = "along BOOLEAN, site_id BIGINT, url STRING"
    source, node = ["along", "site_id", "source"], ["along", "site_id", "url"]
    steps = store.bucketed("steps", lambda: along.unionByName(against).repartition(store.buckets, *source), source,
                           "along BOOLEAN, site_id BIGINT, source STRING, url STRING")
    visited, level = Levels(store, node, schema), 0
    frontier = seeds.select(F.explode(F.array(F.lit(True), F.lit(False))).alias("along"), "site_id", "url")
    while True:
        # Joined bucket by bucket: a broadcast would send each level through the driver.
        sources = frontier.withColumnRenamed("url", "source").hint("shuffle_hash")
        found = steps.join(sources, source, "left_semi").select(*node).distinct().join(visited.pages().select(*node).hint("merge"), node, "left_anti")
        frontier = visited.add(level, lambda: found)
        if frontier.isEmpty():
            break
        level += 1
    reached = spark.read.schema(schema).parquet(*[store.path_of(f"level-{i}") for i in range(level + 1)])
    store.drop_tables()
    return reached.groupBy("site_id", "url").agg(F.count("*").alias("ways")).where("ways = 2").drop("ways")


def link_graph_stats(sites: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per site: pages, links, links in scope and their share, links to the seed, pages on cycles through it."""
    links = stored(site_links(sites, pages), "site-links")
    seeds = sites.select("site_id", seed_address(F.col("seed_url")).alias("seed"))
    # Counted per page first, so that a large site's links are summed where they lie.
    to_seed = F.count_if(F.col("in_scope") & (F.col("url") == F.col("seed")))
    per_page = links.join(seeds, "site_id").groupBy(*PAGE).agg(
        F.count("url").alias("edges"), F.count_if("in_scope").alias("in_scope"), to_seed.alias("to_seed"))
    counts = per_page.groupBy("site_id").agg(F.count("*").alias("n_pages"), F.sum("edges").alias("n_edges"), F.sum("in_scope").alias("n_in_scope"),
                                             F.sum("to_seed").alias("n_seed_links"))
    cycles = seed_cycles(page_edges(links), seeds.withColumnRenamed("seed", "url")).groupBy("site_id").agg(F.count("*").alias("n_cycle_pages"))
    filled = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return sites.select("site_id").join(counts, "site_id", "left").join(cycles, "site_id", "left").select(
        "site_id", filled("n_pages"), filled("n_edges"), filled("n_in_scope"),
        F.when(F.col("n_edges") > 0, F.col("n_in_scope") / F.col("n_edges")).alias("in_scope_share"), filled("n_seed_links"), filled("n_cycle_pages"))
