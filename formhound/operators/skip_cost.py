"""What each skip word costs a crawl: the pages it would reach without that word.

Every link knows which of its site's skip words block it. The crawl with all words is walked once. For each word taken off
the list, and for the whole list off, only the pages beyond that crawl are walked, all together and level by level, so the
work grows with what the words keep out and not with the number of words. Links back into the first crawl are dropped once,
before the walk, and levels are joined bucket by bucket, so no level sends a table through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formhound.operators.crawl import Crawl
from formhound.operators.levels import Levels, StateFolder
from formhound.session import scratch_path

ALL_WORDS = ""  # stands for the crawl with the whole list off
NEW_PAGE = ["site_id", "skip_word", "url"]
NEW_PAGE_SCHEMA = "site_id BIGINT, skip_word STRING, url STRING"


def links_with_blockers(result: Crawl) -> DataFrame:
    """(site_id, address, url, blocked): links to fetched pages on the site's host that ``result`` did not reach, and the skip words that block each."""
    sites = result.scope.select("site_id", F.col("scope_host").alias("url_host"), F.array_distinct("skip_list").alias("words"))
    fetched = result.links.select(F.col("address").alias("url")).distinct()
    inside = result.links.where("url IS NOT NULL AND NOT is_pdf").join(fetched, "url", "left_semi").join(sites, "url_host")
    beyond = inside.join(result.reached.select("site_id", "url"), ["site_id", "url"], "left_anti")
    return beyond.select("site_id", "address", "url", F.filter("words", lambda w: F.instr(F.lower("url"), w) > 0).alias("blocked"))


def pages_kept_out(result: Crawl) -> DataFrame:
    """(site_id, skip_word, url): pages that only the crawl without ``skip_word`` reaches."""
    spark, source = result.links.sparkSession, ["site_id", "address"]
    store = StateFolder(spark, scratch_path(spark, "skip-words"))
    links = store.bucketed("links", lambda: links_with_blockers(result).repartition(store.buckets, *source), source,
                           "site_id BIGINT, address STRING, url STRING, blocked ARRAY<STRING>")
    known = result.reached.select("site_id", F.col("url").alias("address"))
    visited = Levels(store, NEW_PAGE, NEW_PAGE_SCHEMA)

    every, alone = F.array(F.lit(ALL_WORDS)), F.size("blocked") == 1
    opened = F.explode(F.when(alone, F.concat("blocked", every)).otherwise(every)).alias("skip_word")
    found = links.where(F.size("blocked") > 0).join(known, source, "left_semi").select("site_id", opened, "url")
    level = 0
    while True:
        fresh = found.distinct()
        if level:
            fresh = fresh.join(visited.pages().select(*NEW_PAGE).hint("merge"), NEW_PAGE, "left_anti")
        frontier = visited.add(level, lambda: fresh)
        if frontier.isEmpty():
            break
        passable = (F.col("skip_word") == ALL_WORDS) | (F.size("blocked") == 0) | (alone & F.array_contains("blocked", F.col("skip_word")))
        found = links.join(frontier.withColumnRenamed("url", "address").hint("shuffle_hash"), source).where(passable).select(*NEW_PAGE)
        level += 1
    store.drop_tables()
    return spark.read.schema(NEW_PAGE_SCHEMA).parquet(*[store.path_of(f"level-{i}") for i in range(level + 1)])


def skip_word_cost(result: Crawl, forms: DataFrame) -> DataFrame:
    """(site_id, skip_word, n_pages, n_pdfs, n_forms) for every site and skip word, and for '', the whole list.

    ``result`` is a crawl without budgets and ``forms`` (pdf_url) the PDF links whose file is a predicted form. PDF links
    count if no page of ``result`` has them.
    """
    kept_out = pages_kept_out(result)
    seen = result.pdf_links_from(result.reached).select("site_id", "pdf_url").distinct()
    pdfs = (kept_out.withColumnRenamed("url", "from_page").join(result.pdf_links, "from_page").select("site_id", "skip_word", "pdf_url").distinct()
                    .join(seen, ["site_id", "pdf_url"], "left_anti")
                    .join(forms.select("pdf_url", F.lit(1).alias("form")), "pdf_url", "left"))
    row = ["site_id", "skip_word"]
    words = result.scope.select("site_id", F.explode(F.array_distinct(F.concat("skip_list", F.array(F.lit(ALL_WORDS))))).alias("skip_word"))
    n_pages = kept_out.groupBy(*row).agg(F.count("*").alias("n_pages"))
    n_pdfs = pdfs.groupBy(*row).agg(F.count("*").alias("n_pdfs"), F.count("form").alias("n_forms"))
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_pages", "n_pdfs", "n_forms")]
    return words.join(n_pages, row, "left").join(n_pdfs, row, "left").select(*row, *filled)
