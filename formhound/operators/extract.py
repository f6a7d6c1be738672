"""From PDF links and downloaded files to document rows.

Per-file work (decoding, page assembly, the fillable flag) is a narrow map.
The only shuffles are picking each address's latest download and pairing
links with files, both keyed by address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formhound.config import FILLABLE, MAX_PAGES, NOT_FILLABLE
from formhound.functions import urls
from formhound.functions.filedecode import decode_formdoc
from formhound.operators.merge import latest_by_key
from formhound.operators.ordering import with_global_position


def latest_downloads(files: DataFrame) -> DataFrame:
    """Newest download (largest fetched_at, then file_id) of each stored pdf_url."""
    return latest_by_key(files.select("pdf_url", "file_id", "http_status", "fetched_at", "content"), ["pdf_url"], ["fetched_at", "file_id"])


def by_link_address(files: DataFrame) -> DataFrame:
    """Files under their normalised address, where it can be parsed, to be paired with links."""
    return files.withColumn("pdf_url", F.coalesce(urls.normalize(F.col("pdf_url"), web_only=False), "pdf_url"))


def attach_content(pdf_links: DataFrame, files: DataFrame) -> DataFrame:
    """Pair each distinct PDF link with its latest download; a link never downloaded keeps NULLs."""
    links = pdf_links.select("pdf_url").distinct()
    return (links.join(latest_downloads(by_link_address(files)), "pdf_url", "left")
                 .select("pdf_url", "file_id", "http_status", "content"))


def decode(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``page_texts``, ``n_fields`` and ``has_fields`` (NULL when the file does not decode)."""
    decoded = decode_formdoc(F.col(content_col))
    return files.withColumns({name: decoded.getField(name) for name in ("page_texts", "n_fields", "has_fields")})


def assemble_text(decoded: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Add ``text`` (first ``max_pages`` pages joined by one space), ``num_pages`` and ``num_pages_scraped``."""
    pages = F.col("page_texts")
    return (decoded.withColumn("num_pages", F.size(pages).cast("int"))
                   .withColumn("num_pages", F.when(pages.isNotNull(), F.col("num_pages")))
                   .withColumn("num_pages_scraped",
                               F.when(F.col("num_pages").isNotNull(),
                                      F.least(F.col("num_pages"), F.lit(max_pages))).cast("int"))
                   .withColumn("text", F.array_join(F.slice(pages, 1, max_pages), " ")))


def flag_fillable(decoded: DataFrame) -> DataFrame:
    """Add ``is_fillable``: whether the file has editable fields, NULL when it does not decode."""
    return decoded.withColumn("is_fillable", F.when(F.col("has_fields"), FILLABLE).when(~F.col("has_fields"), NOT_FILLABLE))


def pdf_id_of(pdf_url: Column) -> Column:
    """64-bit document id from the address: the first 15 hex digits of its md5."""
    return F.conv(F.substring(F.md5(pdf_url), 1, 15), 16, 10).cast("bigint")


def to_documents(downloads: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Document rows from (pdf_url, content, ...): decode, assemble and flag in one narrow pass."""
    out = flag_fillable(assemble_text(decode(downloads), max_pages))
    return out.withColumn("pdf_id", pdf_id_of(F.col("pdf_url")))


def extract_documents(files: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """One document row per downloaded address, from its latest download."""
    docs = to_documents(latest_downloads(files), max_pages)
    return docs.select("pdf_id", "pdf_url", "num_pages", "num_pages_scraped", "is_fillable", "text")


def limit_documents(files: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site, its distinct PDF addresses by first download, cut to the site's pdf_budget.

    An address belongs to the site whose host equals its lower-cased host;
    addresses of unknown hosts are dropped.
    """
    firsts = (files.groupBy("pdf_url").agg(F.min("fetched_at").alias("first_fetched_at"))
                   .withColumn("host", urls.host(F.col("pdf_url"))))
    owners = sites.select("site_id", F.lower(F.col("host")).alias("host"), "pdf_budget")
    owned = firsts.join(owners, "host")
    order = [F.asc("site_id"), F.asc("first_fetched_at"), F.asc("pdf_url")]
    positioned = with_global_position(owned, order, "_pos", group_cols=["site_id"])
    return (positioned.where(F.col("pdf_budget").isNull() | (F.col("_pos") <= F.col("pdf_budget")))
                      .select("site_id", "pdf_url", "first_fetched_at"))


def failure_report(files: DataFrame) -> DataFrame:
    """Per host: attempts, distinct addresses, and the outcome of each address's latest download."""
    keyed = files.withColumn("host", urls.host(F.col("pdf_url")))
    attempts = keyed.groupBy("host").agg(F.count(F.lit(1)).alias("n_attempts"),
                                         F.count_distinct("pdf_url").alias("n_urls"))
    latest = decode(latest_downloads(files)).withColumn("host", urls.host(F.col("pdf_url")))
    ok = F.col("has_fields").isNotNull()
    http_error = ~ok & (F.col("http_status") != 200)
    empty = ~ok & (F.col("http_status") == 200) & (F.col("content").isNull() | (F.length("content") == 0))
    outcomes = latest.groupBy("host").agg(
        F.count_if(ok).alias("n_ok"),
        F.count_if(http_error).alias("n_http_error"),
        F.count_if(empty).alias("n_empty"),
        F.count_if(~ok & ~http_error & ~empty).alias("n_undecodable"),
    )
    return attempts.join(outcomes, "host", "left").select(
        "host", "n_attempts", "n_urls",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_ok", "n_http_error", "n_empty", "n_undecodable")])
