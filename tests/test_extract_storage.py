"""File decoding, document assembly, shard and report round trips, and keyed merges."""

import duckdb
import pytest
from pyspark.sql import functions as F

from formhound.operators import extract, merge
from formhound.plans import extraction, storage
from formhound.sources import delimited, report
from formhound.sources.tables import read_table
from tests.brute import formdoc_pages
from tests.conftest import data_dir

# Made-up file contents: valid, empty rest, bad magic, bad field count, invalid UTF-8, empty, NULL.
FILES = [
    (1, b"FORMDOC1\nfields=3\npage one\x0cpage two\x0c"),
    (2, b"FORMDOC1\nfields=0\n"),
    (3, b"FORMDOC2\nfields=1\nx"),
    (4, b"FORMDOC1\nfields=-1\nx"),
    (5, b"FORMDOC1\nfields=2\n\xff\xfe"),
    (6, b""),
    (7, None),
    (8, b"FORMDOC1\nfields=007"),
    (9, ("FORMDOC1\nfields=1\n" + "\x0c".join(f"p{i}" for i in range(12))).encode()),
]


def _python_decode(blob):
    try:
        return formdoc_pages(blob)
    except Exception:
        return None, None


def test_sql_decoder_matches_python_decoder(spark):
    df = spark.createDataFrame(FILES, "file_id long, content binary")
    got = {r.file_id: (r.page_texts, r.n_fields) for r in extract.decode(df).collect()}
    for fid, blob in FILES:
        assert got[fid] == _python_decode(blob), fid


def test_any_count_of_fields_keeps_text_and_flag(spark):
    counts = ["00000000003", "99999999999", "9" * 40, "0" * 40]
    df = spark.createDataFrame([(i, f"FORMDOC1\nfields={n}\ntext".encode()) for i, n in enumerate(counts)], "file_id long, content binary")
    rows = extract.flag_fillable(extract.assemble_text(extract.decode(df))).orderBy("file_id").collect()
    assert [r.text for r in rows] == ["text"] * 4 and [r.n_fields for r in rows] == [3, None, None, 0]
    assert [r.is_fillable for r in rows] == ["Fillable PDF."] * 3 + ["Not fillable."]


def test_assembly_and_flag(spark):
    df = spark.createDataFrame(FILES, "file_id long, content binary")
    rows = {r.file_id: r for r in extract.flag_fillable(extract.assemble_text(extract.decode(df))).collect()}
    assert rows[1].text == "page one page two " and rows[1].num_pages == 3 and rows[1].is_fillable == "Fillable PDF."
    assert rows[2].text == "" and rows[2].num_pages == 1 and rows[2].is_fillable == "Not fillable."
    assert rows[9].num_pages == 12 and rows[9].num_pages_scraped == 10
    assert rows[9].text == " ".join(f"p{i}" for i in range(10))
    for fid in (3, 4, 5, 6, 7):
        r = rows[fid]
        assert (r.text, r.num_pages, r.num_pages_scraped, r.is_fillable) == (None, None, None, None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extracted_documents_match_python(spark, folder):
    con = duckdb.connect()
    files = con.execute(f"select file_id, pdf_url, fetched_at, http_status, content "
                        f"from '{data_dir(folder)}/pdf_files.parquet'").fetchall()
    latest = {}
    for fid, url, ts, status, content in files:
        if url not in latest or (ts, fid) > latest[url][0]:
            latest[url] = ((ts, fid), content)
    got = {r.pdf_url: r for r in extraction.extracted_documents(spark, data_dir(folder)).collect()}
    assert set(got) == set(latest)
    for url, (_, content) in latest.items():
        pages, n = _python_decode(content)
        r = got[url]
        if pages is None:
            assert r.text is None and r.is_fillable is None
        else:
            assert r.text == " ".join(pages[:10]) and r.num_pages == len(pages)
            assert r.is_fillable == ("Fillable PDF." if n > 0 else "Not fillable.")


def test_failure_report_adds_up(spark):
    rows = extraction.extraction_failures(spark, data_dir("odd")).collect()
    for r in rows:
        assert r.n_ok + r.n_http_error + r.n_empty + r.n_undecodable == r.n_urls
        assert r.n_attempts >= r.n_urls


def test_document_shards_round_trip(spark, scratch):
    docs = read_table(spark, data_dir("odd"), "doc_records").drop("__index_level_0__")
    # made-up awkward texts on top of the odd table
    extra = spark.createDataFrame(
        [(1, "p", "u", None, None, None, "", None, 9), (2, "p,\"q\"", "u`v", 1, 1, "x", " a`b\"c\n\x0c ", None, 9),
         (3, "p", "u", 2, 2, "", None, None, 9)],
        "pdf_id long, from_page string, pdf_url string, num_pages int, num_pages_scraped int, is_fillable string, "
        "text string, scraped_at timestamp, shard int")
    source = docs.unionByName(extra)
    delimited.write_document_shards(source, scratch + "/shards")
    back = delimited.read_document_shards(spark, scratch + "/shards")
    assert source.exceptAll(back).count() == 0 and back.exceptAll(source).count() == 0
    shard_dirs = {r.shard for r in source.select("shard").distinct().collect()}
    import os
    written = {d for d in os.listdir(scratch + "/shards") if d.startswith("shard=")}
    assert len(written) == len(shard_dirs)


def test_ranked_csv_round_trip(spark, scratch):
    # made-up report rows with awkward values
    rows = [(1, "https://a.example/p?x=1,2", 'u"q"', None, None, None, 1.0, 0.9),
            (2, "p", "u", 3, 3, "", 0.0, 0.1)]
    df = spark.createDataFrame(rows, report.REPORT_SCHEMA)
    report.write_ranked_csv(df, scratch + "/r", single_file=True)
    back = sorted(tuple(r) for r in report.read_ranked_csv(spark, scratch + "/r").collect())
    assert back == sorted(rows)


def test_upsert_is_order_free_and_idempotent(spark, scratch):
    # made-up extraction rows: two versions of one address and an exact repeat of another
    rows = [("u1", 1, "2026-01-01", "old"), ("u1", 2, "2026-02-01", "new"), ("u2", 5, "2026-01-01", "only"),
            ("u2", 5, "2026-01-01", "only")]
    df = spark.createDataFrame(rows, "pdf_url string, pdf_id long, scraped_at string, text string")
    path = scratch + "/table"
    first = merge.upsert(spark, path, df.where("text != 'new'"), ["pdf_url"], ["scraped_at", "pdf_id"])
    assert sorted(r.text for r in first.collect()) == ["old", "only"]
    second = merge.upsert(spark, path, df.orderBy(F.desc("text")), ["pdf_url"], ["scraped_at", "pdf_id"])
    third = merge.upsert(spark, path, df, ["pdf_url"], ["scraped_at", "pdf_id"])
    assert sorted(tuple(r) for r in second.collect()) == sorted(tuple(r) for r in third.collect())
    assert sorted(r.text for r in third.collect()) == ["new", "only"]


def test_upserted_documents_match_sql(spark):
    from tests.sqlcheck import same_rows

    ok, why = same_rows(storage.upserted_documents(spark, data_dir("odd")), data_dir("odd"),
                        storage.UPSERTED_DOCUMENTS_SQL)
    assert ok, why


def test_extraction_appends_to_the_document_table(spark, scratch):
    first = extraction.extracted_documents(spark, data_dir("sf0.001"), scratch + "/documents").count()
    assert first > 0
    assert extraction.extracted_documents(spark, data_dir("sf0.001"), scratch + "/documents").count() == 2 * first


def test_failure_report_tells_the_outcomes_apart(spark):
    # made-up downloads of one host, among them an address that cannot be parsed
    rows = [("https://h.example/a.pdf", 200, b"FORMDOC1\nfields=1\nx"), ("https://h.example/b.pdf", 404, None),
            ("https://h.example/c.pdf", 200, b""), ("https://h.example/d.pdf", 200, b"other"), ("no address", 200, b"")]
    files = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                  "file_id long, pdf_url string, http_status int, content binary").withColumn("fetched_at", F.current_timestamp())
    report_rows = {r.host: tuple(r)[1:] for r in extract.failure_report(files).collect()}
    assert report_rows["h.example"] == (4, 4, 1, 1, 1, 1)


def test_addresses_are_kept_as_stored(spark):
    rows = [(1, "http://A.example/x.pdf"), (2, "http://a.example/x.pdf"), (3, "http://a.example/x.pdf")]
    files = spark.createDataFrame([(i, u, i, 200, b"FORMDOC1\nfields=0\ntext %d" % i) for i, u in rows],
                                  "file_id long, pdf_url string, fetched_at long, http_status int, content binary")
    assert {r.pdf_url: r.text for r in extract.extract_documents(files).collect()} == {rows[0][1]: "text 1", rows[1][1]: "text 3"}
    report = extract.failure_report(files).first()
    assert (report.host, report.n_attempts, report.n_urls, report.n_ok) == ("a.example", 3, 2, 2)
    sites = spark.createDataFrame([(7, "A.example", None)], "site_id long, host string, pdf_budget int")
    assert extract.limit_documents(files, sites).count() == 2
    links = spark.createDataFrame([("http://a.example/x.pdf",)], "pdf_url string")
    assert [r.file_id for r in extract.attach_content(links, files).collect()] == [3]
