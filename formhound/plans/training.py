"""Feature and training jobs: tokens, hashed counts, IDF, the fitted classifier and its weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formhound.functions.hashing import double_array_literal, with_term_counts
from formhound.operators import clean, evaluate, features, model, tuning
from formhound.plans.context import classifier, stop_words, text_documents
from formhound.session import scratch_path, stored
from formhound.sources.tables import read_table


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = clean.drop_null_text(text_documents(spark, data_dir)).select("pdf_id", "text")
    return features.tokenize(docs).select("pdf_id", "tokens")


def filtered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = clean.drop_null_text(text_documents(spark, data_dir)).select("pdf_id", "text")
    filtered = features.remove_stop_words(features.tokenize(docs), stop_words(spark, data_dir))
    return filtered.select("pdf_id", "filtered")


def _distinct_documents(counted: DataFrame) -> DataFrame:
    """One row per distinct (pdf_id, text): deduplicated on a digest of the text, not the text itself."""
    return counted.withColumn("_digest", F.sha2(F.col("text"), 256)).dropDuplicates(["pdf_id", "_digest"])


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pdf_id, bucket, tf) for every distinct document text and bucket it uses."""
    docs = clean.drop_null_text(text_documents(spark, data_dir)).select("pdf_id", "text")
    counted = features.term_counts(docs, stop_words(spark, data_dir))
    return features.explode_term_counts(_distinct_documents(counted), ["pdf_id"])


def _training_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = clean.clean_for_training(text_documents(spark, data_dir)).select("pdf_id", "text")
    return features.term_counts(docs, stop_words(spark, data_dir))


def _stored_training_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pdf_id, digest, term_counts) for jobs that fit on the counts and then use them again: texts are read once."""
    return stored(_training_counts(spark, data_dir).select("pdf_id", F.sha2("text", 256).alias("digest"), "term_counts"), "term-counts")


def inverse_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, doc_freq, idf) over all cleaned training-length documents."""
    return features.fit_idf(_training_counts(spark, data_dir))


def tf_idf_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pdf_id, bucket, value) with IDF fitted on the same cleaned rows."""
    counted = _stored_training_counts(spark, data_dir)
    idf = features.fit_idf(counted)
    return features.tf_idf_rows(counted.dropDuplicates(["pdf_id", "digest"]), idf, ["pdf_id"])


def train_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pdf_id, bucket, value) for every cleaned row, IDF fitted on training rows only."""
    counted = _stored_training_counts(spark, data_dir)
    train = counted.where(~clean.held_out_expr(F.col("pdf_id")))
    idf = features.fit_idf(train)
    return features.tf_idf_rows(counted.dropDuplicates(["pdf_id", "digest"]), idf, ["pdf_id"])


def strongest_form_terms(spark: SparkSession, data_dir: str, k: int = 50, min_doc_freq: int = 5) -> DataFrame:
    """Corpus terms (in at least ``min_doc_freq`` scored documents) whose bucket weighs most toward 'form'."""
    docs = clean.clean_for_scoring(text_documents(spark, data_dir))
    filtered = features.remove_stop_words(features.tokenize(docs.select("text")), stop_words(spark, data_dir))
    per_doc = filtered.select(F.explode(F.array_distinct("filtered")).alias("term"))
    freq = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")).where(F.col("doc_freq") >= min_doc_freq)
    saved = classifier(spark, data_dir, "v1")
    bucketed = with_term_counts(freq.withColumn("_one", F.array("term")), "_one", "_tc", saved.num_features)
    bucket = F.col("_tc").getField("buckets")[0]
    coef = F.element_at(double_array_literal(saved.coefficients), bucket + 1)
    terms = bucketed.select("term", bucket.alias("bucket"), coef.alias("coefficient"), "doc_freq")
    # Byte order of UTF-8 equals code point order, which is how strings compare.
    return terms.orderBy(F.desc("coefficient"), F.asc("term")).limit(k)


def ascending_coefficients(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """All per-bucket weights of a saved model, smallest first; a fixed-size table of 10,000 rows."""
    weights = (read_table(spark, data_dir, "model_weights")
               .where((F.col("model_version") == version) & (F.col("bucket") >= 0))
               .groupBy("bucket").agg(F.first("coefficient").alias("coefficient")))
    order = Window.orderBy(F.asc("coefficient"), F.asc("bucket"))
    return weights.select(F.row_number().over(order).cast("int").alias("position"), "bucket", "coefficient")


@dataclass
class TrainingRun:
    """A fitted pipeline with its held-out predictions and the curves of training and held-out rows."""

    model: PipelineModel
    held_out: DataFrame          # (pdf_id, label, prob)
    roc: DataFrame
    pr: DataFrame
    f_measure: DataFrame
    held_out_roc: DataFrame
    held_out_pr: DataFrame
    held_out_f_measure: DataFrame
    model_path: str | None = None


def labelled_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = clean.clean_for_training(text_documents(spark, data_dir))
    return clean.derive_label(docs).select("pdf_id", "text", "label")


def train(spark: SparkSession, data_dir: str, model_path: str | None = None,
          metrics_path: str | None = None) -> TrainingRun:
    """Clean, label and split; fit the whole pipeline on training rows; score held-out rows; save.

    The fitted pipeline (stop list and IDF included) is saved at ``model_path``;
    ROC, precision-recall and F-measure tables are written as Parquet below
    ``metrics_path`` (default: ``<model_path>-metrics``): ``roc``, ``pr`` and
    ``f_measure`` of the training rows, the same with ``held_out_`` in front of the others.
    """
    rows = labelled_training_rows(spark, data_dir)
    train_rows, test_rows = clean.train_test_split(rows)
    fitted = model.fit(train_rows, stop_words(spark, data_dir))
    path = model_path or scratch_path(spark, "form-model")
    model.save(fitted, path)
    held_out = stored(model.predict(fitted, test_rows).select("pdf_id", F.col("label").cast("int").alias("label"), "prob"),
                      "held-out")
    on_train = model.predict(fitted, train_rows).select("label", "prob")
    curves = [curve(counts) for counts in map(evaluate.threshold_counts, (on_train, held_out))
              for curve in (evaluate.roc_curve, evaluate.pr_curve, evaluate.f_measure)]
    run = TrainingRun(fitted, held_out, *curves, path)
    metrics = (metrics_path or f"{path.rstrip('/')}-metrics").rstrip("/")
    for name in ("roc", "pr", "f_measure", "held_out_roc", "held_out_pr", "held_out_f_measure"):
        getattr(run, name).write.mode("errorifexists").parquet(f"{metrics}/{name}")
    return run


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training entry point: fit and save the classifier, return its held-out predictions."""
    return train(spark, data_dir).held_out


def fitted_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, coefficient) of a classifier fitted on the training rows; -1 is the intercept."""
    rows = labelled_training_rows(spark, data_dir)
    train_rows, _ = clean.train_test_split(rows)
    fitted = model.fit(train_rows, stop_words(spark, data_dir))
    model.save(fitted, scratch_path(spark, "form-model"))
    return model.coefficients(fitted)


def reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores from a freshly fitted model and from the same model saved and reloaded."""
    rows = labelled_training_rows(spark, data_dir)
    train_rows, test_rows = clean.train_test_split(rows)
    fitted = model.fit(train_rows, stop_words(spark, data_dir))
    path = scratch_path(spark, "form-model")
    model.save(fitted, path)
    reloaded = model.load(path)
    before = model.predict(fitted, test_rows).select("pdf_id", "text", F.col("prob").alias("prob_before"))
    return model.predict(reloaded, before).select("pdf_id", "prob_before", F.col("prob").alias("prob_after"))


def tuned_penalty(spark: SparkSession, data_dir: str, model_path: str | None = None, penalties: Sequence[float] = (0.01, 0.1, 0.3, 1.0)) -> DataFrame:
    """Choose the ridge penalty by cross-validation, then fit and save the classifier with it.

    (penalty, mean_auc, chosen). The ROC area on the held-out rows is written as Parquet at ``<model_path>-held-out-area``.
    """
    train_rows, test_rows = clean.train_test_split(labelled_training_rows(spark, data_dir))
    train_rows, words = stored(train_rows, "training-rows"), stop_words(spark, data_dir)
    areas = [(r["penalty"], r["mean_auc"]) for r in tuning.penalty_areas(train_rows, words, penalties).collect()]  # one row per penalty
    chosen = tuning.choose_penalty(areas)
    fitted = model.fit(train_rows, words, reg_param=chosen)
    path = (model_path or scratch_path(spark, "form-model")).rstrip("/")
    model.save(fitted, path)
    held_out = evaluate.threshold_counts(model.predict(fitted, test_rows).select("label", "prob"))
    evaluate.area_under_roc(held_out).write.parquet(f"{path}-held-out-area")
    return spark.createDataFrame([(p, area, p == chosen) for p, area in areas], "penalty double, mean_auc double, chosen boolean")


# Expected-result SQL (DuckDB dialect) for the fixed-size coefficient listing.
ASCENDING_COEFFICIENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY coefficient, bucket) AS INTEGER) AS position, bucket, coefficient
FROM (SELECT bucket, any_value(coefficient) AS coefficient FROM model_weights
      WHERE model_version = 'v1' AND bucket >= 0 GROUP BY bucket)"""
