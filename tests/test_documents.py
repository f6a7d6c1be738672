"""Cleaning, labelling, splitting and profiling of the document table."""

import pytest
from pyspark.sql import functions as F

from formhound.operators import clean, profile
from formhound.plans import documents
from tests.conftest import data_dir
from tests.sqlcheck import same_rows

CASES = [
    (documents.documents_with_text, documents.DOCUMENTS_WITH_TEXT_SQL),
    (documents.training_documents, documents.TRAINING_DOCUMENTS_SQL),
    (documents.scoring_documents, documents.SCORING_DOCUMENTS_SQL),
    (documents.short_text_preview, documents.SHORT_TEXT_PREVIEW_SQL),
    (documents.document_labels, documents.DOCUMENT_LABELS_SQL),
    (documents.document_count, documents.DOCUMENT_COUNT_SQL),
    (documents.failed_document_count, documents.FAILED_DOCUMENT_COUNT_SQL),
    (documents.trimmed_length_histogram, documents.TRIMMED_LENGTH_HISTOGRAM_SQL),
    (documents.training_class_balance, documents.TRAINING_CLASS_BALANCE_SQL),
    (documents.document_profile, documents.DOCUMENT_PROFILE_SQL),
    (documents.reindexed_documents, documents.REINDEXED_DOCUMENTS_SQL),
    (documents.labelled_split, documents.LABELLED_SPLIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    ok, why = same_rows(job(spark, data_dir(folder)), data_dir(folder), sql)
    assert ok, why


def test_length_filters_are_untrimmed_and_strict(spark):
    texts = ["x" * 10, "x" * 11, "y" * 20, "y" * 21, " " * 21, None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "pdf_id long, text string")
    train = sorted(r.pdf_id for r in clean.clean_for_training(df).collect())
    score = sorted(r.pdf_id for r in clean.clean_for_scoring(df).collect())
    assert train == [1, 2, 3, 4]
    assert score == [3, 4]


def test_trim_removes_spaces_only(spark):
    df = spark.createDataFrame([(1, " \f\f\n ")], "pdf_id long, text string")
    row = profile.length_histogram(df).collect()[0]
    assert row.len == 3


def test_label_is_exact_match(spark):
    df = spark.createDataFrame([(1, "Fillable PDF."), (2, "fillable pdf."), (3, None), (4, "Not fillable.")],
                               "pdf_id long, is_fillable string")
    labels = {r.pdf_id: r.label for r in clean.derive_label(df).collect()}
    assert labels == {1: 1, 2: 0, 3: 0, 4: 0}


def test_split_is_a_function_of_the_key(spark):
    df = spark.range(2000).select(F.col("id").alias("pdf_id"))
    train, test = clean.train_test_split(df.repartition(7))
    train2, test2 = clean.train_test_split(df.coalesce(1))
    assert sorted(r[0] for r in test.collect()) == sorted(r[0] for r in test2.collect())
    share = test.count() / 2000
    assert 0.25 < share < 0.35
    assert train.count() + test.count() == 2000


def test_quantiles_within_rank_error(spark):
    n = 5000
    df = spark.range(n).select((F.col("id") * 7 % n).cast("string").alias("text"))
    df = df.withColumn("text", F.expr("repeat('a', cast(text as int) + 1)"))
    rows = {r.q: r.length_q for r in profile.text_length_quantiles(df).collect()}
    for q, est in rows.items():
        exact_rank = int(-(-q * n // 1))
        assert abs(est - exact_rank) <= 0.01 * n
