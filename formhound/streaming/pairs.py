"""PDF links paired with their downloads while both arrive as streams.

A link and its downloads may come in either order and any time apart. Instead of holding unmatched rows in the memory of
a stream join, every batch is summed up per address and merged into a stored table, in which a download without a link
waits as a row of its own. The table notes the last batch it took in, so a batch that is replayed after a failure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formhound.functions import urls
from formhound.operators import extract, merge
from formhound.operators.links import explode_links, fetched_ok

KEY, VERSION = ["pdf_url"], ["fetched_at", "file_id"]
PAIR_SCHEMA = "pdf_url string, first_linked_at timestamp, n_downloads bigint, file_id bigint, is_fillable string, text string"


def arrivals(pages: DataFrame, files: DataFrame) -> DataFrame:
    """(pdf_url, linked_at, fetched_at, file_id, content): a row per PDF link of ``pages`` and one per download in ``files``."""
    found = explode_links(pages.where(fetched_ok(pages)).withColumnRenamed("fetched_at", "linked_at"), ["linked_at"], out_col="pdf_url")
    downloads = extract.by_link_address(files).select(*KEY, *VERSION, "content")
    return found.where(urls.is_pdf(F.col("pdf_url"))).select(*KEY, "linked_at").unionByName(downloads, allowMissingColumns=True)


def summed_up(batch: DataFrame) -> DataFrame:
    """One row per address of a batch: earliest link, number of downloads, and the newest download decoded.

    Rows are counted without their content, and only the newest download of an address is decoded.
    """
    downloaded = F.col("file_id").isNotNull()
    counts = batch.groupBy(*KEY).agg(F.min("linked_at").alias("first_linked_at"), F.count("file_id").alias("n_downloads"),
                                     F.max(F.when(downloaded, F.struct(*VERSION))).alias("newest"))
    newest = counts.where("newest IS NOT NULL").select(*KEY, "newest.*")
    files = batch.where(downloaded).select(*KEY, *VERSION, "content").join(newest, [*KEY, *VERSION], "left_semi")
    texts = extract.flag_fillable(extract.assemble_text(extract.decode(merge.latest_by_key(files, KEY, VERSION))))
    return counts.drop("newest").join(texts.select(*KEY, *VERSION, "is_fillable", "text"), KEY, "left")


def combined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per address from its stored row and that of a new batch."""
    address = Window.partitionBy(*keys)
    newest = address.orderBy(*[F.desc_nulls_last(c) for c in VERSION])
    placed = rows.withColumns({"_place": F.row_number().over(newest), "first_linked_at": F.min("first_linked_at").over(address),
                               "n_downloads": F.sum("n_downloads").over(address)})
    return placed.where("_place = 1").drop("_place")


def pair_downloads(pages: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Take in all that two streams hold now and return the pairs: one row per linked PDF, with its newest download.

    ``folder`` keeps the stored table together with the progress of both streams. Call again with the same folder to go on.
    """
    spark, table = pages.sparkSession, f"{folder.rstrip('/')}/pairs"

    def take_in(batch: DataFrame, number: int) -> None:
        merge.merge_into(batch.sparkSession, table, summed_up(batch), KEY, combined, batch=number)

    query = (arrivals(pages, files).writeStream.foreachBatch(take_in).option("checkpointLocation", f"{folder.rstrip('/')}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    pairs = merge.read_table(spark, table)
    if pairs is None:
        return spark.createDataFrame([], PAIR_SCHEMA)
    return pairs.where("first_linked_at IS NOT NULL").select("pdf_url", "first_linked_at", "n_downloads", "file_id", "is_fillable", "text")
