"""Link discovery over stored pages: extraction, scope filters, routing and deduplication.

Anchors are exploded first and resolved as ordinary row expressions, so the
URL arithmetic runs in generated code with shared subexpressions. The
per-page deduplication that follows combines map-side: a page's links sit
in one partition, so only distinct links cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formhound.config import DEFAULT_SKIP_WORDS
from formhound.functions import urls


def fetched_ok(pages: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def explode_links(pages: DataFrame, keep: list[str], base_col: str = "url", html_col: str = "html",
                  out_col: str = "link", outer: bool = False) -> DataFrame:
    """One row per anchor: ``keep`` columns plus the absolute, normalised http(s) ``out_col``.

    Anchors that do not resolve to http(s) are dropped. With ``outer`` a page
    without any such link keeps one row with a NULL link. Repeats are kept.
    """
    explode = F.explode_outer if outer else F.explode
    hrefs = pages.select(*keep, urls.base_parts(F.col(base_col)).alias("_base"),
                         explode(urls.anchor_hrefs(F.col(html_col))).alias("_href"))
    resolved = hrefs.withColumn(out_col, urls.resolve_normalized(F.col("_href"), F.col("_base")))
    if outer:
        # A page whose anchors all fail to resolve still keeps one NULL row.
        return resolved.drop("_href", "_base")
    return resolved.where(F.col(out_col).isNotNull()).drop("_href", "_base")


def extract_links(pages: DataFrame) -> DataFrame:
    """(page_id, site_id, from_page, url): one row per distinct link of every successful fetch."""
    ok = pages.where(fetched_ok(pages)).withColumn("from_page", F.col("url"))
    found = explode_links(ok, ["page_id", "site_id", "from_page"], out_col="link")
    return found.select("page_id", "site_id", "from_page", F.col("link").alias("url")).dropDuplicates(["page_id", "url"])


def with_kind(links: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``kind``: 'pdf' when the path ends in .pdf in any case, else 'page'."""
    return links.withColumn("kind", F.when(urls.is_pdf(F.col(url_col)), "pdf").otherwise("page"))


def site_scope(sites: DataFrame, default_words=DEFAULT_SKIP_WORDS) -> DataFrame:
    """(site_id, scope_host, skip_words, page_budget, pdf_budget) with the skip list made effective.

    NULL means the default list; entries are trimmed and lower-cased and empty ones ignored.
    """
    default = F.array(*[F.lit(w) for w in default_words])
    given = F.col("skip_words") if "skip_words" in sites.columns else F.lit(None).cast("array<string>")
    words = F.coalesce(given, default)
    clean = F.filter(F.transform(words, lambda w: F.lower(F.trim(w))), lambda w: w.isNotNull() & (F.length(w) > 0))
    budgets = [F.col(c) if c in sites.columns else F.lit(None).cast("int").alias(c)
               for c in ("page_budget", "pdf_budget")]
    return sites.select("site_id", F.lower(F.col("host")).alias("scope_host"), clean.alias("skip_list"), *budgets)


def on_site(url: Column, scope_host: Column) -> Column:
    return urls.host(url) == scope_host


def skipped(url: Column, skip_list: Column) -> Column:
    """Page links whose address contains a skip word; PDF links never are."""
    return ~urls.is_pdf(url) & urls.contains_any(url, skip_list)


def filter_domain(links: DataFrame, sites: DataFrame) -> DataFrame:
    """Links whose host equals the linking site's host exactly (after lower-casing)."""
    scope = site_scope(sites).select("site_id", "scope_host")
    return links.join(scope, "site_id").where(on_site(F.col("url"), F.col("scope_host"))).drop("scope_host")


def filter_skip_words(links: DataFrame, sites: DataFrame) -> DataFrame:
    """Drop page links containing one of the linking site's skip words."""
    scope = site_scope(sites).select("site_id", "skip_list")
    return links.join(scope, "site_id").where(~skipped(F.col("url"), F.col("skip_list"))).drop("skip_list")


def dedup_pdf_links(links: DataFrame) -> DataFrame:
    """Each PDF link once per site with its smallest referrer and the number of distinct referrers."""
    pdfs = links.where(urls.is_pdf(F.col("url")))
    return (pdfs.groupBy("site_id", F.col("url").alias("pdf_url"))
                .agg(F.min("from_page").alias("from_page"), F.count_distinct("from_page").alias("n_referrers")))


def pdf_link_counts(pages: DataFrame, approximate: bool = True) -> DataFrame:
    """Per site with stored pages: distinct PDF links over all of its fetches.

    The approximate form keeps one HyperLogLog sketch per site and task, so a
    site holding a large share of pages costs no more than a small one.
    """
    html = F.when(fetched_ok(pages), F.col("html"))
    rows = explode_links(pages.withColumn("html", html), ["site_id"], out_col="pdf_url", outer=True)
    rows = rows.withColumn("pdf_url", F.when(urls.is_pdf(F.col("pdf_url")), F.col("pdf_url")))
    agg = (F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("pdf_url", 14)), F.lit(0)) if approximate else F.count_distinct("pdf_url"))
    return rows.groupBy("site_id").agg(agg.cast("bigint").alias("est_pdf_links"))
