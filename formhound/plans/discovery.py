"""Whole-workload jobs: from stored pages and files to documents, and on to ranked web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.operators import clean, crawl, extract, form_leads, link_graph, ordering, scoring, skip_cost
from formhound.plans.context import classifier, stop_words
from formhound.session import scratch_path, stored
from formhound.sources.tables import read_table


def scrape_documents(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Crawl every site within its budgets, pair its PDF links with downloads and decode them.

    One row per (site, PDF link): pdf_id, from_page, pdf_url, num_pages,
    num_pages_scraped, is_fillable, text, scraped_at (the download time) and site_id.
    """
    result = crawl.crawl(read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "crawled_pages"),
                         state_dir)
    found = crawl.site_pdf_links(result)
    downloads = extract.latest_downloads(extract.by_link_address(read_table(spark, data_dir, "pdf_files")))
    joined = found.join(downloads.select("pdf_url", "content", F.col("fetched_at").alias("scraped_at")),
                        "pdf_url", "left")
    docs = extract.to_documents(joined)
    return docs.select("pdf_id", "from_page", "pdf_url", "num_pages", "num_pages_scraped", "is_fillable", "text",
                       "scraped_at", "site_id")


def scrape_to_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The whole scrape job: write the document table the classifier reads, and return it."""
    out = table or scratch_path(spark, "scraped-documents")
    scrape_documents(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def form_pages(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """Web pages ranked by the forms they link to, straight from stored pages and files.

    Crawl, extract, clean (text longer than 20 characters), score with the
    saved model, then per referring page: PDFs, predicted forms, best and
    mean score, ranked by best score.
    """
    docs = scrape_documents(spark, data_dir)
    kept = clean.clean_for_scoring(docs)
    scored = scoring.score_documents(kept, classifier(spark, data_dir, version), stop_words(spark, data_dir))
    pages = scored.groupBy("site_id", "from_page").agg(
        F.count_distinct("pdf_url").alias("n_pdfs"),
        F.count_distinct(F.when(F.col("prediction") == 1.0, F.col("pdf_url"))).alias("n_forms"),
        F.max("prob").alias("max_prob"),
        F.avg("prob").alias("mean_prob"),
    )
    order = [F.desc("max_prob"), F.asc("from_page"), F.asc("site_id")]
    ranked = ordering.with_global_position(pages, order, "page_rank")
    return ranked.select("page_rank", "site_id", "from_page", "n_pdfs", "n_forms", "max_prob", "mean_prob")


def _file_scores(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    """(pdf_url, prob, prediction) of the newest download of every address, where its text is long enough to score."""
    files = extract.to_documents(extract.latest_downloads(extract.by_link_address(read_table(spark, data_dir, "pdf_files"))))
    kept = clean.clean_for_scoring(files.select("pdf_url", "text"))
    return scoring.score_documents(kept, classifier(spark, data_dir, version), stop_words(spark, data_dir)).select("pdf_url", "prob", "prediction")


def pages_leading_to_forms(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """How well each stored page leads to forms, on the page itself or a few clicks further: where a person should start to look."""
    links = stored(link_graph.site_links(read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "crawled_pages")), "site-links")
    return form_leads.page_leads(links, link_graph.page_edges(links), _file_scores(spark, data_dir, version))


def skip_word_costs(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """Per site and skip word, the pages, PDF links and predicted forms that a crawl would find without that word."""
    result = crawl.crawl(read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "crawled_pages"), stop_at_budget=False)
    forms = stored(_file_scores(spark, data_dir, version).where("prediction = 1").select("pdf_url"), "form-files")
    return skip_cost.skip_word_cost(result, forms)
