"""Incremental jobs over the stored tables, each run until its input is drained.

Every job keeps its progress in a checkpoint folder and appends to a Parquet
table; starting it again with the same folders picks up only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formhound.plans.context import classifier, stop_words
from formhound.session import scratch_path
from formhound.sources.tables import read_table, table_path
from formhound.streaming import common, extract, links, pairs, score


def _folders(spark: SparkSession, name: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return sink or f"{root}/table", checkpoint or f"{root}/checkpoint"


def streamed_pdf_links(spark: SparkSession, data_dir: str, sink: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Stream crawled pages, append each PDF link once, and return the link table."""
    sink, checkpoint = _folders(spark, "pdf-link-stream", sink, checkpoint)
    pages = common.parquet_stream(spark, table_path(data_dir, "crawled_pages"))
    common.run_until_drained(links.pdf_links(pages), sink, checkpoint)
    return spark.read.parquet(sink)


def streamed_documents(spark: SparkSession, data_dir: str, sink: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Stream PDF links from crawled pages into document rows and return the document table."""
    sink, checkpoint = _folders(spark, "document-stream", sink, checkpoint)
    pages = common.parquet_stream(spark, table_path(data_dir, "crawled_pages"))
    docs = extract.documents_from_links(links.pdf_links(pages), read_table(spark, data_dir, "pdf_files"))
    common.run_until_drained(docs, sink, checkpoint)
    return spark.read.parquet(sink)


def streamed_scores(spark: SparkSession, data_dir: str, sink: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """Stream the document table through the saved classifier and return the scored rows."""
    sink, checkpoint = _folders(spark, "score-stream", sink, checkpoint)
    docs = common.parquet_stream(spark, table_path(data_dir, "doc_records"))
    scored = score.scored_stream(docs, classifier(spark, data_dir, "v1"), stop_words(spark, data_dir))
    common.run_until_drained(scored, sink, checkpoint)
    return spark.read.parquet(sink)


def paired_downloads(spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream crawled pages and downloaded files side by side; every PDF link with its newest download, however late that came."""
    pages = common.parquet_stream(spark, table_path(data_dir, "crawled_pages"), files_per_batch)
    files = common.parquet_stream(spark, table_path(data_dir, "pdf_files"), files_per_batch)
    return pairs.pair_downloads(pages, files, folder or scratch_path(spark, "paired-downloads"))
