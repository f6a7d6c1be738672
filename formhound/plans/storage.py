"""Jobs that write and read back stored tables: reports, shards and merged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.functions import urls
from formhound.operators import merge
from formhound.plans.context import documents
from formhound.plans.scoring import ranked_report, scored_documents
from formhound.session import scratch_path
from formhound.sources import delimited, report
from formhound.sources.tables import read_table


def ranked_csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the ranked report as CSV with a header, rank first, and read it back with declared types."""
    out = path or scratch_path(spark, "ranked-report")
    ranked = ranked_report(scored_documents(spark, data_dir)).drop("pdf_id")
    report.write_ranked_csv(ranked, out)
    return report.read_ranked_csv(spark, out)


def document_shards_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the document table as one backtick-delimited file set per shard and read it back."""
    out = path or scratch_path(spark, "document-shards")
    delimited.write_document_shards(documents(spark, data_dir), out)
    return delimited.read_document_shards(spark, out)


DOCUMENT_KEY = ["pdf_url"]
DOCUMENT_ORDER = ["scraped_at", "pdf_id"]


def upserted_documents(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the document table into a table keyed by pdf_url, newest extraction winning."""
    path = table_path or scratch_path(spark, "documents-by-url")
    updates = documents(spark, data_dir).select("pdf_url", "pdf_id", "from_page", "num_pages", "num_pages_scraped",
                                                "is_fillable", "text", "scraped_at")
    return merge.upsert(spark, path, updates, DOCUMENT_KEY, DOCUMENT_ORDER)


PAGE_KEY = ["site_id", "address"]
PAGE_ORDER = ["fetched_at", "page_id"]


def newest_page_fetches(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge successful page fetches into a page table keyed by (site_id, address), newest fetch winning."""
    path = table_path or scratch_path(spark, "pages-by-address")
    pages = read_table(spark, data_dir, "crawled_pages")
    ok = (pages.where((F.col("status") == 200) & F.col("html").isNotNull())
               .select("site_id", urls.normalize(F.col("url"), web_only=False).alias("address"),
                       "page_id", "fetched_at", "html")
               .where(F.col("address").isNotNull()))
    return merge.upsert(spark, path, ok, PAGE_KEY, PAGE_ORDER)



# Expected-result SQL (DuckDB dialect): newest extraction per address.
UPSERTED_DOCUMENTS_SQL = """
SELECT pdf_url, pdf_id, from_page, num_pages, num_pages_scraped, is_fillable, text, scraped_at
FROM (SELECT *, row_number() OVER (PARTITION BY pdf_url
                                   ORDER BY scraped_at DESC, pdf_id DESC, from_page DESC, num_pages DESC,
                                            num_pages_scraped DESC, is_fillable DESC, text DESC) AS rn
      FROM doc_records) WHERE rn = 1"""
