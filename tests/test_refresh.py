"""Repeat scrapes into a stored table of scores; all files and words are made up here."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from formhound.operators import merge, refresh
from formhound.operators.scoring import SavedClassifier, score_documents

MODEL = SavedClassifier("test", -1.0, tuple((i % 7 - 3) / 3 for i in range(100)), (1.0,) * 100)
SCHEMA = "file_id long, pdf_url string, fetched_at timestamp, http_status int, content binary"


def file(file_id, url, day, text, fields=0):
    return (file_id, url, datetime(2026, 1, day), 200 if text else 404, f"FORMDOC1\nfields={fields}\n{text}".encode() if text else None)


FIRST = [file(1, "a", 2, "permit application for a new fence"), file(2, "b", 2, "minutes of the town meeting"), file(3, "c", 2, None),
         file(4, "d", 5, "a text that stays as it is, always"), file(5, "http://S.example/x", 2, "capital host name in the address")]
SECOND = [file(6, "a", 3, "permit application for an old fence"), file(7, "b", 3, "minutes of the town meeting"), file(8, "c", 3, "now the file came through well"),
          file(9, "d", 4, "an older copy that arrives late"), file(10, "e", 3, "short"), file(11, "f", 3, "an address never seen before"),
          file(12, "b", 1, "x" * 50), file(13, "http://s.example/x", 2, "another address all the same")]


def run(spark, path, files):
    return refresh.refresh_scores(path, spark.createDataFrame(files, SCHEMA), MODEL, ["the", "a"])


def test_only_new_and_changed_texts_are_scored(spark, scratch):
    path = f"{scratch}/scores"
    assert {r.pdf_url for r in run(spark, path, FIRST).collect()} == {"a", "b", "d", "http://S.example/x"}
    before = merge.read_table(spark, path)
    assert {r.pdf_url for r in run(spark, path, SECOND).collect()} == {"a", "c", "f", "http://s.example/x"}
    now = merge.read_table(spark, path)
    got = {r.pdf_url: r for r in refresh.changes_between(before, now).collect()}
    assert {u: r.change for u, r in got.items()} == {"a": "changed", "b": "same", "c": "changed", "d": "same", "e": "new", "f": "new",
                                                     "http://S.example/x": "same", "http://s.example/x": "new"}
    assert got["e"].prob is None and got["c"].prob_before is None and got["b"].prob == got["b"].prob_before

    # One run over all files gives the same table.
    run(spark, f"{scratch}/once", FIRST + SECOND)
    rows = lambda df: sorted(map(str, df.select(*refresh.COLUMNS).collect()))
    assert rows(merge.read_table(spark, f"{scratch}/once")) == rows(now)
    texts = spark.createDataFrame([("permit application for an old fence",)], "text string")
    assert abs(score_documents(texts, MODEL, ["the", "a"]).first().prob - got["a"].prob) < 1e-12

    # The same files again: nothing is scored and no file is written.
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(path) for f in names)
    known = files()
    assert run(spark, path, SECOND).count() == 0 and files() == known


def test_upsert_writes_only_touched_parts(spark, scratch):
    path = f"{scratch}/table"
    rows = spark.range(200).select(F.col("id").alias("key"), F.lit(1).alias("version"))
    merge.upsert(spark, path, rows, ["key"], ["version"], parts=16)
    folders = lambda: set(merge._layout(spark, path).folders.values())
    before = folders()
    now = merge.upsert(spark, path, spark.createDataFrame([(5, 2), (1000, 1)], "key long, version int"), ["key"], ["version"])
    assert 14 <= len(before & folders()) < 16 and now.count() == 201
    assert now.where("key = 5").first().version == 2
    assert merge.upsert(spark, f"{scratch}/none", rows.where("false"), ["key"], ["version"]).count() == 0
    assert merge.read_table(spark, f"{scratch}/none") is None


def test_payloads_stay_out_of_aggregates(spark):
    from formhound.operators import extract

    plan = extract.latest_downloads(spark.createDataFrame(FIRST, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
