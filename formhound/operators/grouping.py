"""Documents grouped by their wording, each group named by the terms it uses more than the others do."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formhound.operators.scoring import SavedClassifier
from formhound.session import stored


def group_by_wording(docs: DataFrame, model: SavedClassifier, groups: int = 10, seed: int = 1, rounds: int = 100) -> DataFrame:
    """Add ``group_id`` to documents with ``terms``: k-means over their weighted term counts, scaled to length 1.

    Runs until the centres rest, so that each document is in the group whose mean is nearest.
    """
    steps = [HashingTF(inputCol="terms", outputCol="_counts", numFeatures=model.num_features),
             ElementwiseProduct(inputCol="_counts", outputCol="_weighted", scalingVec=Vectors.dense(model.idf)),
             Normalizer(inputCol="_weighted", outputCol="_scaled", p=2.0)]
    vectors = docs
    for step in steps:
        vectors = step.transform(vectors)
    vectors = stored(vectors.drop("_counts", "_weighted"), "scaled-vectors")
    if vectors.isEmpty():
        return docs.withColumn("group_id", F.lit(None).cast("int"))
    fitted = KMeans(featuresCol="_scaled", predictionCol="group_id", k=groups, seed=seed, maxIter=rounds, tol=1e-8).fit(vectors)
    return fitted.transform(vectors).drop("_scaled")


def telling_terms(grouped: DataFrame, k: int = 5) -> DataFrame:
    """(group_id, group_terms): the ``k`` terms whose share of a group's documents exceeds their share of all documents most.

    Terms that are not more frequent in the group than overall never count, so a group may have fewer, or none.
    """
    sizes = {r["group_id"]: r["count"] for r in grouped.groupBy("group_id").count().collect()}  # one row per group
    if not sizes:
        return grouped.select("group_id", F.col("terms").alias("group_terms"))
    size = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("group_id"))
    found = (grouped.select("group_id", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term", "group_id").agg(F.count("*").alias("n"))
             .withColumn("overall", F.sum("n").over(Window.partitionBy("term"))))
    lead = F.col("n") / size - F.col("overall") / F.lit(sum(sizes.values()))
    best = Window.partitionBy("group_id").orderBy(F.desc("lead"), "term")
    named = (found.where(F.col("n") * sum(sizes.values()) > F.col("overall") * size).withColumn("lead", lead)
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
             .groupBy("group_id").agg(F.array_sort(F.collect_list(F.struct("place", "term"))).alias("found"))
             .select("group_id", F.col("found.term").alias("group_terms")))
    groups = grouped.sparkSession.createDataFrame([(g,) for g in sizes], "group_id int")
    return groups.join(named, "group_id", "left").select("group_id", F.coalesce("group_terms", F.array().cast("array<string>")).alias("group_terms"))
