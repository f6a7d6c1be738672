"""PDF links emitted once each as crawled pages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formhound.functions import urls
from formhound.operators.links import explode_links, fetched_ok


def pdf_links(page_stream: DataFrame, dedup_within: str | None = None, event_time: str = "fetched_at") -> DataFrame:
    """(pdf_url, site_id, from_page) for each PDF link the first time any page links it.

    The set of links seen so far lives in the query's checkpointed state, so a
    restarted query neither repeats nor loses links. That state grows with
    the number of distinct links, which suits a finite crawl; for an endless
    feed pass ``dedup_within`` (such as ``"7 days"``) to forget links after
    that much event time, accepting a repeat after expiry.
    """
    ok = page_stream.where(fetched_ok(page_stream)).withColumn("from_page", F.col("url"))
    keep = ["site_id", "from_page"] + ([event_time] if dedup_within else [])
    found = explode_links(ok, keep, out_col="pdf_url").where(urls.is_pdf(F.col("pdf_url")))
    if dedup_within:
        found = found.withWatermark(event_time, dedup_within).dropDuplicatesWithinWatermark(["pdf_url"])
        return found.select("pdf_url", "site_id", "from_page")
    return found.select("pdf_url", "site_id", "from_page").dropDuplicates(["pdf_url"])
