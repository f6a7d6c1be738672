"""Documents extracted as PDF links stream in, joined to the stored downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formhound.operators import extract
from formhound.session import stored


def documents_from_links(link_stream: DataFrame, files: DataFrame) -> DataFrame:
    """Stream of document rows for a stream of distinct (pdf_url, from_page) links.

    Each link is joined to the latest stored download of its address (a
    stream-static left join, so links without a download still give a row)
    and decoded in the same narrow pass. Latest downloads are picked once,
    before the stream starts, not in every micro-batch.
    """
    downloads = stored(extract.latest_downloads(extract.by_link_address(files)).select("pdf_url", "content"), "downloads")
    joined = link_stream.select("pdf_url", "from_page").join(downloads, "pdf_url", "left")
    docs = extract.flag_fillable(extract.assemble_text(extract.decode(joined)))
    return docs.select("pdf_url", "from_page", "num_pages", "num_pages_scraped", "is_fillable", "text")
