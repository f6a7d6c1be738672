"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from formhound.operators import ordering
from formhound.plans import documents, evaluation, scoring, training
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scoring_prunes_columns_pushes_filters_and_does_not_shuffle_by_key(spark):
    plan = _plan(scoring.scored_documents(spark, data_dir("sf0.001")).select("pdf_id", "prob"))
    assert "PushedFilters: [IsNotNull(text)]" in plan
    assert "ReadSchema: struct<pdf_id:bigint,text:string>" in plan
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_profile_aggregates_partially_before_its_one_exchange(spark):
    plan = _plan(documents.document_profile(spark, data_dir("sf0.001")))
    nodes = [line.split(") ", 1)[1].strip() for line in plan.splitlines() if line.startswith("(")]
    assert nodes.count("HashAggregate") == 2
    assert nodes.count("Exchange") == 1
    assert "ReadSchema: struct<is_fillable:string,text:string>" in plan


def test_report_rank_uses_range_partitioning(spark):
    documents_scored = scoring.scored_documents(spark, data_dir("sf0.001"))
    assert "rangepartitioning" in _plan(ordering.in_ranges(documents_scored, [F.desc("prob")], 4)).lower()
    # No window sees documents: the only one adds up the sizes of the ranges.
    windows = re.findall(r"\) Window\nInput \[\d+\]: \[(.*)\]", _plan(scoring.ranked_report(documents_scored)))
    assert windows and all("_size" in columns and "pdf_id" not in columns for columns in windows)


def test_jobs_leave_nothing_cached(spark):
    for job in (scoring.score_report, scoring.refit_idf_scores, evaluation.roc_points, training.reload_check):
        job(spark, data_dir("sf0.001")).write.format("noop").mode("overwrite").save()
        assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty(), job.__name__
