"""Incremental jobs across a restart, and the trained pipeline's save and reload."""

import os

from pyspark.sql import functions as F

from formhound.functions import urls
from formhound.operators import links
from formhound.plans import incremental, training
from formhound.sources.tables import read_table
from tests.conftest import data_dir


def _split_input(spark, folder, scratch, table):
    """Two batches of one table, the second added after the first run."""
    src = read_table(spark, data_dir(folder), table)
    key = src.columns[0]
    inp = f"{scratch}/in"
    target = f"{inp}/{table}.parquet"
    src.where(F.col(key) % 2 == 0).coalesce(1).write.parquet(target)
    return src, key, inp, target


def test_pdf_link_stream_survives_restart(spark, scratch):
    src, key, inp, target = _split_input(spark, "odd", scratch, "crawled_pages")
    sink, ck = f"{scratch}/sink", f"{scratch}/ck"
    incremental.streamed_pdf_links(spark, inp, sink, ck)
    src.where(F.col(key) % 2 == 1).coalesce(1).write.mode("append").parquet(target)
    out = incremental.streamed_pdf_links(spark, inp, sink, ck)
    again = incremental.streamed_pdf_links(spark, inp, sink, ck)
    got = [r.pdf_url for r in again.collect()]
    assert len(got) == len(set(got)) == out.count()
    batch = links.extract_links(src).where(urls.is_pdf(F.col("url")))
    assert set(got) == {r.url for r in batch.select("url").distinct().collect()}


def test_score_stream_matches_batch(spark, scratch):
    from formhound.plans import scoring

    src, key, inp, target = _split_input(spark, "odd", scratch, "doc_records")
    for name in ("stop_words", "model_weights"):
        read_table(spark, data_dir("odd"), name).write.parquet(f"{inp}/{name}.parquet")
    sink, ck = f"{scratch}/sink", f"{scratch}/ck"
    incremental.streamed_scores(spark, inp, sink, ck)
    src.where(F.col(key) % 2 == 1).coalesce(1).write.mode("append").parquet(target)
    streamed = incremental.streamed_scores(spark, inp, sink, ck)
    batch = scoring.scored_documents(spark, data_dir("odd")).select("pdf_id", "pdf_url", "prediction", "prob")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_document_stream_matches_batch(spark, scratch):
    from formhound.operators import extract

    src, key, inp, target = _split_input(spark, "odd", scratch, "crawled_pages")
    read_table(spark, data_dir("odd"), "pdf_files").write.parquet(f"{inp}/pdf_files.parquet")
    sink, ck = f"{scratch}/sink", f"{scratch}/ck"
    incremental.streamed_documents(spark, inp, sink, ck)
    src.where(F.col(key) % 2 == 1).coalesce(1).write.mode("append").parquet(target)
    streamed = incremental.streamed_documents(spark, inp, sink, ck).drop("from_page")
    found = links.extract_links(src).where(urls.is_pdf(F.col("url"))).select(F.col("url").alias("pdf_url"))
    paired = extract.attach_content(found, read_table(spark, data_dir("odd"), "pdf_files"))
    batch = extract.to_documents(paired).select("pdf_url", "num_pages", "num_pages_scraped", "is_fillable", "text")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_saved_pipeline_scores_exactly_as_before(spark):
    rows = training.reload_check(spark, data_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert r.prob_before == r.prob_after
        assert 0.0 <= r.prob_before <= 1.0


def test_training_run_reports_curves_and_saves(spark):
    run = training.train(spark, data_dir("sf0.001"))
    assert os.path.isdir(run.model_path.replace("file:", ""))
    assert os.path.isdir(run.model_path.replace("file:", "") + "-metrics/roc")
    assert run.roc.count() >= 2 and run.pr.count() >= 2 and run.f_measure.count() >= 1
    held = run.held_out.collect()
    assert held and all(0.0 <= r.prob <= 1.0 for r in held)
    coefficients = training.fitted_coefficients(spark, data_dir("sf0.001"))
    assert coefficients.count() == 10001


def test_pdf_link_stream_with_expiring_state(spark, scratch):
    from formhound.streaming import common
    from formhound.streaming import links as stream_links

    pages = common.parquet_stream(spark, data_dir("odd") + "/crawled_pages.parquet")
    found = stream_links.pdf_links(pages, dedup_within="30 days")
    common.run_until_drained(found, scratch + "/sink", scratch + "/ck")
    got = [r.pdf_url for r in spark.read.parquet(scratch + "/sink").collect()]
    batch = links.extract_links(read_table(spark, data_dir("odd"), "crawled_pages")).where(urls.is_pdf(F.col("url")))
    assert len(got) == len(set(got))
    assert set(got) == {r.url for r in batch.select("url").distinct().collect()}


def test_training_reports_held_out_rows_and_separates_them(spark, scratch):
    run = training.train(spark, data_dir("sf0.1"), scratch + "/model", scratch + "/metrics")
    rows = run.held_out.collect()
    good, bad = [r.prob for r in rows if r.label == 1], [r.prob for r in rows if r.label == 0]
    assert len(good) >= 30 and len(bad) >= 30
    area = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    assert area >= 0.75
    points = [(r.FPR, r.TPR) for r in spark.read.parquet(scratch + "/metrics/held_out_roc").orderBy("seq").collect()]
    under = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(points, points[1:]))
    assert abs(under - area) < 1e-9
