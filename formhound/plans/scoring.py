"""Scoring jobs: the ranked report and the views built on document scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.config import FILLABLE, SCORE_MIN_LENGTH, TRAIN_MIN_LENGTH
from formhound.functions import urls
from formhound.functions.text import longer_than
from formhound.operators import clean, explain, features, grouping, ordering, scoring
from formhound.plans.context import classifier, newest_documents, stop_words, text_documents
from formhound.session import scratch_path, stored
from formhound.sources.report import REPORT_COLUMNS, read_ranked_csv, write_ranked_csv

RANK_ORDER_TAIL = ["from_page", "pdf_url", "num_pages", "num_pages_scraped", "is_fillable", "prediction"]


def scored_documents(spark: SparkSession, data_dir: str, min_length: int = SCORE_MIN_LENGTH,
                     version: str = "v1") -> DataFrame:
    """Cleaned documents scored with a saved classifier and its saved IDF."""
    docs = clean.filter_min_length(text_documents(spark, data_dir), min_length)
    return scoring.score_documents(docs, classifier(spark, data_dir, version), stop_words(spark, data_dir))


def ranked_report(scored: DataFrame) -> DataFrame:
    """Report columns with ``rank`` = position by prob descending, then pdf_id; ranks the whole set."""
    cols = ["pdf_id", *REPORT_COLUMNS]
    order = [F.desc("prob"), F.asc("pdf_id")] + [F.asc_nulls_first(c) for c in RANK_ORDER_TAIL]
    return ordering.with_global_position(scored.select(*cols), order, "rank").select("rank", *cols)


def _written(report: DataFrame) -> DataFrame:
    """Write a ranked report as CSV with a header below the shared checkpoint folder and read it back."""
    path = scratch_path(report.sparkSession, "ranked-report")
    write_ranked_csv(report, path)
    return read_ranked_csv(report.sparkSession, path, report.schema)


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned document scored by the saved model, ranked most form-like first, as written to a CSV report."""
    return _written(ranked_report(scored_documents(spark, data_dir)))


def fixed_weight_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and class of every training-length document under the saved model."""
    return scored_documents(spark, data_dir, TRAIN_MIN_LENGTH).select("pdf_id", "raw", "prob", "prediction")


def corpus_scores_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every cleaned document under the second saved model version."""
    return scored_documents(spark, data_dir, version="v2").select("pdf_id", "pdf_url", "prob", "prediction")


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scoring.positive_probability(scored_documents(spark, data_dir))
    return scored.select("pdf_id", "prob_negative", "prob")


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_documents(spark, data_dir).select(*REPORT_COLUMNS)


def top_documents(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` documents most likely to be forms."""
    scored = scored_documents(spark, data_dir).select("pdf_id", "pdf_url", "prob")
    order = [F.desc("prob"), F.asc("pdf_id"), F.asc("pdf_url")]
    return ordering.top_k(scored, order, k, "rank").select("rank", "pdf_id", "pdf_url", "prob")


def paper_form_candidates(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Documents that read like forms but have no editable fields, best first.

    Non-fillable rows sharing a pdf_id count once (the best-scoring copy).
    """
    scored = scored_documents(spark, data_dir)
    candidates = scored.where(F.col("is_fillable").isNull() | (F.col("is_fillable") != FILLABLE))
    best = (candidates.groupBy("pdf_id")
                      .agg(F.max_by(F.struct("prob", "from_page", "pdf_url", "is_fillable"),
                                    F.struct("prob", F.col("from_page"), F.col("pdf_url"))).alias("b"))
                      .select("pdf_id", "b.prob", "b.from_page", "b.pdf_url", "b.is_fillable"))
    ranked = ordering.top_k(best, [F.desc("prob"), F.asc("pdf_id")], k, "rank")
    return ranked.select("rank", "pdf_id", "from_page", "pdf_url", "is_fillable", "prob")


def page_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referring pages ranked by their best form score, with PDF and predicted-form counts."""
    scored = scored_documents(spark, data_dir)
    per_page = scored.groupBy("from_page").agg(
        F.count_distinct("pdf_url").alias("n_pdfs"),
        F.count_distinct(F.when(F.col("prob") > 0.5, F.col("pdf_url"))).alias("n_forms"),
        F.max("prob").alias("max_prob"),
    )
    ranked = ordering.with_global_position(per_page, [F.desc("max_prob"), F.asc("from_page")], "page_rank")
    return ranked.select("from_page", "n_pdfs", "n_forms", "max_prob", "page_rank")


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: documents, failures, kept rows, fillable files, predicted forms and mean score."""
    docs = text_documents(spark, data_dir).withColumn("host", urls.host(F.col("pdf_url")))
    kept = longer_than(F.col("text"), SCORE_MIN_LENGTH)
    model = classifier(spark, data_dir, "v1")
    # Rows that are not kept are scored as empty texts, which costs nothing, and carry a NULL probability.
    judged = docs.withColumn("_judged", F.when(kept, F.col("text")).otherwise(""))
    counted = features.term_counts(judged, stop_words(spark, data_dir), "_judged", "_tc")
    rows = scoring.apply_classifier(counted, model, "_tc").withColumn("prob", F.when(kept, F.col("prob")))
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("text").isNull()).alias("n_failed"),
        F.count_if(longer_than(F.col("text"), SCORE_MIN_LENGTH)).alias("n_kept"),
        F.count_if(F.col("is_fillable") == FILLABLE).alias("n_fillable"),
        F.count_if(F.col("prob") > 0.5).alias("n_predicted"),
        F.avg("prob").alias("mean_prob"),
    )


def refit_idf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved-model scores next to scores with IDF refitted on the batch, and their difference."""
    docs = clean.filter_min_length(text_documents(spark, data_dir), SCORE_MIN_LENGTH)
    model = classifier(spark, data_dir, "v1")
    counted = stored(features.term_counts(docs, stop_words(spark, data_dir), "text", "_tc").select("pdf_id", "pdf_url", "_tc"),
                     "term-counts")
    refit = model.with_idf(features.idf_vector(features.fit_idf(counted, "_tc")))
    saved = scoring.apply_classifier(counted, model, "_tc").withColumnRenamed("prob", "prob_saved")
    both = scoring.apply_classifier(saved.drop("raw", "prediction"), refit, "_tc")
    return both.select("pdf_id", "prob_saved", F.col("prob").alias("prob_refit"),
                       (F.col("prob") - F.col("prob_saved")).alias("shift"))


def refit_idf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked report when IDF is refitted on the batch being scored."""
    docs = clean.filter_min_length(text_documents(spark, data_dir), SCORE_MIN_LENGTH)
    model = classifier(spark, data_dir, "v1")
    counted = stored(features.term_counts(docs, stop_words(spark, data_dir), "text", "_tc").select("pdf_id", "pdf_url", "_tc"),
                     "term-counts")
    refit = model.with_idf(features.idf_vector(features.fit_idf(counted, "_tc")))
    scored = scoring.apply_classifier(counted, refit, "_tc").drop("_tc")
    order = [F.desc("prob"), F.asc("pdf_id"), F.asc("pdf_url"), F.asc("prediction")]
    ranked = ordering.with_global_position(scored.select("pdf_id", "pdf_url", "prediction", "prob"), order, "rank")
    return _written(ranked.select("rank", "pdf_id", "pdf_url", "prediction", "prob"))


def held_out_preview(spark: SparkSession, data_dir: str, n: int = 50, width: int = 40) -> DataFrame:
    """The first ``n`` held-out rows by pdf_id: shortened text, label and saved-model score."""
    docs = clean.filter_min_length(text_documents(spark, data_dir), TRAIN_MIN_LENGTH)
    test = docs.where(clean.held_out_expr(F.col("pdf_id")))
    head = test.orderBy("pdf_id", "text").limit(n)
    scored = scoring.score_documents(head, classifier(spark, data_dir, "v1"), stop_words(spark, data_dir))
    return scored.select("pdf_id", F.substring("text", 1, width).alias("snippet"),
                         clean.label_expr(F.col("is_fillable")).alias("label"), "prob")


def version_comparison(spark: SparkSession, data_dir: str, current: str = "v1", candidate: str = "v2") -> DataFrame:
    """Every cleaned document scored by two saved model versions from one pass of tokenising and hashing.

    (pdf_id, pdf_url, prob_current, prob_candidate, delta = candidate - current); large deltas show where
    a new model version would reorder the report.
    """
    docs = clean.filter_min_length(text_documents(spark, data_dir), SCORE_MIN_LENGTH)
    counted = features.term_counts(docs, stop_words(spark, data_dir), "text", "_tc")
    first = scoring.apply_classifier(counted, classifier(spark, data_dir, current), "_tc")
    first = first.select("pdf_id", "pdf_url", "_tc", F.col("prob").alias("prob_current"))
    both = scoring.apply_classifier(first, classifier(spark, data_dir, candidate), "_tc")
    return both.select("pdf_id", "pdf_url", "prob_current", F.col("prob").alias("prob_candidate"),
                       (F.col("prob") - F.col("prob_current")).alias("delta"))


def score_reasons(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For the newest version of every document, the terms that push its score hardest toward a form."""
    docs = clean.clean_for_scoring(newest_documents(spark, data_dir)).select("pdf_url", "text")
    return explain.strongest_terms(docs, classifier(spark, data_dir), stop_words(spark, data_dir), ["pdf_url"], k).select(
        "pdf_url", "term_rank", "term", "push", "prob")


def form_terms_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, the terms that push scores toward a form, ranked by how many of its documents use them."""
    docs = clean.clean_for_scoring(text_documents(spark, data_dir))
    return explain.terms_by_host(docs, classifier(spark, data_dir), stop_words(spark, data_dir))


def forms_by_process(spark: SparkSession, data_dir: str, groups: int = 10) -> DataFrame:
    """The predicted forms in groups of like wording, each with terms that name its kind of process."""
    model, words = classifier(spark, data_dir), stop_words(spark, data_dir)
    docs = clean.clean_for_scoring(newest_documents(spark, data_dir)).select("pdf_url", "text")
    forms = scoring.score_documents(docs, model, words).where(F.col("prediction") == 1).select("pdf_url", "text", "prob")
    terms = features.remove_stop_words(features.tokenize(forms, "text", "tokens"), words, "tokens", "terms").select("pdf_url", "prob", "terms")
    grouped = stored(grouping.group_by_wording(terms, model, groups), "grouped-forms")
    return grouped.join(F.broadcast(grouping.telling_terms(grouped)), "group_id").select("pdf_url", "prob", "group_id", "group_terms")
