"""How well each page leads to forms, on the page itself or some clicks further.

A page's lead is its own form score plus half the mean lead of the pages it links to. Scores are passed back along the
links, one click a round, until they settle. Pages that lead to no form never get a row on the way, so a round handles only
pages whose lead is above zero, and shuffles each page's share once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formhound.operators.levels import StateFolder
from formhound.operators.link_graph import PAGE
from formhound.session import scratch_path, stored

PASSED_ON = 0.5
POPULAR_SHARE = 1000  # a page is popular if it gets more than one in so many links, so there are fewer popular pages than this


def leads(own: DataFrame, edges: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """(site_id, address, lead) of every page with a lead above zero.

    ``own`` is (site_id, address, own) with a row per scored page; ``edges`` (site_id, address, url) holds each link between
    two different pages once. Leads are within ``tolerance`` of the exact solution, relative to each page's own lead.
    """
    spark, target = edges.sparkSession, ["site_id", "url"]
    store = StateFolder(spark, scratch_path(spark, "form-leads"))
    edges = stored(edges, "page-edges")
    shares = edges.join(edges.groupBy(*PAGE).agg((PASSED_ON / F.count("*")).alias("share")), PAGE)
    # Nearly every page of a site links to its start page. Such links stay spread out, and the few leads they need are broadcast.
    popular = stored(edges.groupBy(*target).agg(F.count("*").alias("n")).where(F.col("n") > edges.count() / POPULAR_SHARE).select(*target), "popular-pages")
    to_popular = stored(shares.join(F.broadcast(popular), target, "left_semi").select(*target, "address", "share"), "links-to-popular")
    to_others = store.bucketed("links", lambda: shares.join(F.broadcast(popular), target, "left_anti").select(*target, "address", "share")
                               .repartition(store.buckets, *target), target, "site_id BIGINT, url STRING, address STRING, share DOUBLE")

    own = stored(own.where("own > 0").select(*PAGE, F.col("own").alias("lead")), "own-scores")
    now, rounds, nothing = own, 0, F.lit(0.0)
    while True:
        rounds += 1
        known = now.select("site_id", F.col("address").alias("url"), "lead")
        few = F.broadcast(known.join(F.broadcast(popular), target, "left_semi"))
        passed = to_others.join(known, target).unionByName(to_popular.join(few, target)).select(*PAGE, (F.col("share") * F.col("lead")).alias("lead"))
        parts = own.unionByName(passed).withColumn("before", nothing).unionByName(now.select(*PAGE, nothing.alias("lead"), F.col("lead").alias("before")))
        summed = stored(parts.groupBy(*PAGE).agg(F.sum("lead").alias("lead"), F.sum("before").alias("before")), f"leads-{rounds}")
        change = summed.agg(F.max(F.try_divide(F.col("lead") - F.col("before"), F.col("lead")))).first()[0]
        now = summed.drop("before")
        # No later round changes a lead by a larger part than this one, and what is passed on halves with every click. A form
        # that is many clicks away needs as many rounds to show up, hence the factor.
        if change is None or change * rounds <= tolerance:
            store.drop_tables()
            return now


def page_leads(links: DataFrame, edges: DataFrame, scored_files: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """(site_id, url, own, lead) for every page of ``links``.

    ``links`` (site_id, address, url) are all links of all pages, ``edges`` those that lead to a page of the same site, and
    ``scored_files`` (pdf_url, prob) the form scores of linked files. ``own`` is the best score among a page's files.
    """
    own = stored(links.join(scored_files.select(F.col("pdf_url").alias("url"), "prob"), "url").groupBy(*PAGE).agg(F.max("prob").alias("own")), "best-files")
    found = leads(own, edges.where("address <> url").select(*PAGE, "url").distinct(), tolerance)
    zero = lambda c: F.coalesce(c, F.lit(0.0)).alias(c)
    return (links.select(*PAGE).distinct().join(own, PAGE, "left").join(found, PAGE, "left")
                 .select("site_id", F.col("address").alias("url"), zero("own"), zero("lead")))
