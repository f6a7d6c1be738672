"""Jobs over downloaded files: pairing, decoding, assembling and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.functions import urls
from formhound.operators import extract, links
from formhound.operators.partitioning import spread_for_cpu
from formhound.session import scratch_path
from formhound.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, data_dir, "pdf_files"))


def linked_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every PDF link found on stored pages with the bytes of its latest download."""
    found = links.extract_links(spread_for_cpu(read_table(spark, data_dir, "crawled_pages")))
    pdf_links = found.where(urls.is_pdf(F.col("url"))).select(F.col("url").alias("pdf_url"))
    return extract.attach_content(pdf_links, _files(spark, data_dir))


def decoded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.decode(_files(spark, data_dir)).select("file_id", "page_texts", "n_fields")


def assembled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    out = extract.assemble_text(extract.decode(_files(spark, data_dir)))
    return out.select("file_id", "text", "num_pages", "num_pages_scraped")


def fillable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.flag_fillable(extract.decode(_files(spark, data_dir))).select("file_id", "is_fillable")


def budgeted_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.limit_documents(_files(spark, data_dir), read_table(spark, data_dir, "sites"))


def extraction_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.failure_report(_files(spark, data_dir))


def extracted_documents(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Decode every address's latest download, append the rows to the document table at ``table`` and return that table."""
    out = table or scratch_path(spark, "extracted-documents")
    extract.extract_documents(_files(spark, data_dir)).write.mode("append").parquet(out)
    return spark.read.parquet(out)
