"""Links and downloads that arrive as streams, in any order, against plain Python over all rows at once."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from formhound.operators import merge
from formhound.plans import incremental
from formhound.sources.tables import read_table
from formhound.streaming import pairs
from tests import brute
from tests.conftest import data_dir


def expected(pages, files):
    linked, downloads = {}, {}
    for p in pages:
        if p.status == 200 and p.html is not None:
            for url in filter(brute.is_pdf, brute.page_links(p.html, p.url)):
                linked[url] = min(linked.get(url, p.fetched_at), p.fetched_at)
    for f in files:
        downloads.setdefault(brute.normalize(f.pdf_url, web_only=False) or f.pdf_url, []).append(f)
    out = []
    for url, first in linked.items():
        found = downloads.get(url, [])
        last = max(found, key=lambda f: (f.fetched_at, f.file_id), default=None)
        try:
            decoded = brute.formdoc_pages(last.content) if last else None
        except ValueError:
            decoded = None
        text = " ".join(decoded[0][:10]) if decoded else None
        flag = ("Fillable PDF." if decoded[1] else "Not fillable.") if decoded else None
        out.append((url, first, len(found), last and last.file_id, flag, text))
    return sorted(out, key=lambda r: r[0])


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[0])


@pytest.mark.parametrize("order", ["links first", "files first", "mixed"])
def test_arrival_order_and_restarts_make_no_difference(spark, scratch, order):
    tables = {name: read_table(spark, data_dir("sf0.001"), name) for name in ("crawled_pages", "pdf_files")}
    wave = {"links first": {"crawled_pages": F.lit(0), "pdf_files": F.lit(1)}, "files first": {"crawled_pages": F.lit(1), "pdf_files": F.lit(0)},
            "mixed": {"crawled_pages": F.col("page_id") % 2, "pdf_files": F.col("file_id") % 2}}[order]
    for n in range(2):
        for name, df in tables.items():
            df.where(wave[name] == n).repartition(2).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
        got = incremental.paired_downloads(spark, f"{scratch}/in", f"{scratch}/state", files_per_batch=1 if order == "mixed" else None)
    want = expected(*[df.collect() for df in tables.values()])
    assert rows(got) == want and any(r[3] is None for r in want) and any(r[2] > 1 for r in want)
    assert rows(incremental.paired_downloads(spark, f"{scratch}/in", f"{scratch}/state")) == want


def test_replayed_batch_counts_once(spark, scratch):
    # Made-up events: a link, a good download and a later one that failed.
    events = [("u", datetime(2026, 1, 5), None, None, None), ("u", None, datetime(2026, 1, 2), 1, bytearray(b"FORMDOC1\nfields=1\nfence permit")),
              ("v", None, datetime(2026, 1, 2), 2, None)]
    schema = "pdf_url string, linked_at timestamp, fetched_at timestamp, file_id long, content binary"
    later = [("u", None, datetime(2026, 1, 3), 3, None), ("u", datetime(2026, 1, 1), None, None, None)]

    def take(batch, number):
        update = pairs.summed_up(spark.createDataFrame(batch, schema))
        return {r.pdf_url: r for r in merge.merge_into(spark, f"{scratch}/pairs", update, ["pdf_url"], pairs.combined, batch=number).collect()}

    first = take(events, 0)
    assert first == take(events, 0) and first["u"].text == "fence permit" and first["v"].first_linked_at is None
    after = take(later, 1)
    assert after == take(later, 1) == take(events, 0)
    assert (after["u"].n_downloads, after["u"].file_id, after["u"].text, after["u"].first_linked_at) == (2, 3, None, datetime(2026, 1, 1))


def test_empty_streams(spark, scratch):
    for name in ("crawled_pages", "pdf_files"):
        read_table(spark, data_dir("odd"), name).where("false").write.parquet(f"{scratch}/in/{name}.parquet")
    assert incremental.paired_downloads(spark, f"{scratch}/in", f"{scratch}/state").collect() == []
