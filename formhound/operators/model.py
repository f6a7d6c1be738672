"""Training, saving and reloading the form classifier as one Spark ML pipeline.

The pipeline holds every fitted step (tokeniser, stop list, hashing, IDF and
logistic regression), so a saved model scores a new batch exactly as it
scored the held-out rows, IDF included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.config import MAX_ITER, MIN_DOC_FREQ, NUM_FEATURES, REG_PARAM, THRESHOLD


def form_pipeline(stop_words: Sequence[str], num_features: int = NUM_FEATURES, min_doc_freq: int = MIN_DOC_FREQ,
                  reg_param: float = REG_PARAM, max_iter: int = MAX_ITER, elastic_net: float = 0.0,
                  text_col: str = "text", label_col: str = "label") -> Pipeline:
    """Tokens, stop words, hashed counts, IDF and ridge logistic regression without class weights."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol=text_col, outputCol="words", pattern="\\W", toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=list(stop_words), caseSensitive=True),
        HashingTF(inputCol="filtered", outputCol="rawFeatures", numFeatures=num_features),
        IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=min_doc_freq),
        LogisticRegression(featuresCol="features", labelCol=label_col, maxIter=max_iter, regParam=reg_param,
                           elasticNetParam=elastic_net, family="binomial", standardization=True,
                           fitIntercept=True, threshold=THRESHOLD),
    ])


def fit(train: DataFrame, stop_words: Sequence[str], **params) -> PipelineModel:
    """Fit every step on the training rows only, so held-out rows never shape the features."""
    data = train.withColumn("label", F.col("label").cast("double"))
    return form_pipeline(stop_words, **params).fit(data)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prob`` (class-1 probability) and ``prediction``; drops the intermediate vectors."""
    out = model.transform(df)
    return (out.withColumn("prob", vector_to_array("probability")[1])
               .drop("words", "filtered", "rawFeatures", "features", "rawPrediction", "probability"))


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def coefficients(model: PipelineModel) -> DataFrame:
    """(bucket, coefficient) of the fitted classifier; bucket -1 is the intercept.

    The vector's length is the feature width, a fixed model size.
    """
    lr = model.stages[-1]
    values = [(-1, float(lr.intercept))] + [(i, float(v)) for i, v in enumerate(lr.coefficients.toArray())]
    return SparkSession.getActiveSession().createDataFrame(values, "bucket int, coefficient double")


def sorted_coefficients(model: PipelineModel) -> DataFrame:
    """All classifier weights, smallest first, with a 1-based position (a fixed-size table)."""
    from pyspark.sql import Window

    weights = coefficients(model).where(F.col("bucket") >= 0)
    order = Window.orderBy(F.asc("coefficient"), F.asc("bucket"))
    return weights.select(F.row_number().over(order).cast("int").alias("position"), "bucket", "coefficient")
