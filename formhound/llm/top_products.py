"""Exact search for the largest inner products, with vectors grouped by length.

Stored vectors are sorted by length and cut into blocks; so are the queries. The longest vectors come first and
give every query a score that its final answers must reach. From this score and a block's longest vector
follows the least cosine that a vector of the block needs. Whole blocks out of reach are never sent. Within a
block each query picks its pruning from its own threshold: with a low cosine only the vectors that are long
enough are looked at, with a high one those whose strongest coordinates lie where that cosine allows. What is
left is verified by its product.

Components are turned into floor(scale * x); products are exact while they stay below 2^53.

Rows and columns: vectors that are NULL, empty, or hold a NULL or non-finite component take no part, nor do rows
without an id. Rows that repeat an id all take part as candidates and as queries; a query never finds its own
id. Vectors of different size are compared as if the shorter one ended in zeros. Only the two named columns are
read. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formhound.session import scratch_path

BLOCK = "part int, longest double, ids binary, vectors binary"
PICKY = 0.4  # cosine from which coordinates prune better than lengths
FOCUS = 3  # coordinates looked at


def _blocks(vectors: DataFrame, count: int, rows: int) -> DataFrame:
    """Cut rows (id, vector, norm) into blocks by falling length; ``part`` numbers their partitions."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                b = batch.slice(start, rows)
                lists = b.column("vector")
                sizes = np.diff(lists.offsets.to_numpy())
                matrix = np.zeros((len(b), int(sizes.max())))
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [b.column("part").slice(0, 1), b.column("norm").slice(0, 1), pa.array([b.column("id").to_numpy().tobytes()], pa.binary()),
                     pa.array([matrix.tobytes()], pa.binary())], ["part", "longest", "ids", "vectors"])

    order = [F.desc("norm"), F.asc("id")]
    return (vectors.repartitionByRange(count, *order).sortWithinPartitions(*order)
            .withColumn("part", F.spark_partition_id()).mapInArrow(cut, BLOCK))


def _matrix(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "i8")
    return ids, np.frombuffer(vectors, "f8").reshape(len(ids), -1)


def search_block(query_ids, queries, least, ids, vectors, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, up to ``k`` ids and scores of a block sorted by falling length, all at least ``least``."""
    width = min(queries.shape[1], vectors.shape[1])
    lengths = np.sqrt((vectors**2).sum(1))
    unit = vectors / np.maximum(lengths, 1e-300)[:, None]
    for query_id, query, bound in zip(query_ids.tolist(), queries, least.tolist()):
        size = float(np.sqrt((query**2).sum()))
        cosine = bound / (size * lengths[0]) if size * lengths[0] > 0 else -np.inf if bound <= 0 else np.inf
        if cosine > 1 + 1e-9:
            continue
        # Long enough: length times the query's length reaches the bound.
        reach = len(ids) if bound <= 0 else int(np.searchsorted(-lengths, -bound / size * (1 - 1e-9), "right"))
        near = np.arange(reach)
        if cosine >= PICKY:
            own = query[:width] / size
            angle = np.arccos(min(cosine, 1.0)) + 1e-6
            for f in np.argsort(-np.abs(own))[:FOCUS]:
                at = np.arccos(np.clip(own[f], -1, 1))
                low, high = np.cos(min(np.pi, at + angle)), np.cos(max(0.0, at - angle))
                near = near[(unit[near, f] >= low - 1e-9) & (unit[near, f] <= high + 1e-9)]
        scores = vectors[near, :width] @ query[:width]
        good = (scores >= bound) & (ids[near] != query_id)
        near, scores = near[good], scores[good]
        if len(near) > k:
            edge = -np.partition(-scores, k - 1)[k - 1]
            near, scores = near[scores >= edge], scores[scores >= edge]
        first = np.lexsort((ids[near], -scores))[:k]
        yield query_id, ids[near[first]], scores[first]


def largest_products(vectors: DataFrame, is_query: Column, k: int, *, scale: float = 1.0, id_col: str = "vec_id",
                     vector_col: str = "embedding", block_rows: int = 2048, query_rows: int = 256) -> DataFrame:
    """The ``k`` largest inner products of each query row with all other rows, ties to the smaller id.

    Columns: query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vector-blocks")
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = (vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & F.coalesce(finite, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
            .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))))
    _blocks(rows.drop("asks"), count, block_rows).write.parquet(f"{path}/stored")
    _blocks(rows.where("asks").drop("asks"), count, query_rows).write.parquet(f"{path}/queries")
    stored = spark.read.parquet(f"{path}/stored")
    # One block is a bounded row, so the first one may go to every task.
    first = F.broadcast(stored.orderBy(F.desc("longest"), "part").limit(1).select(F.col("ids").alias("top_ids"), F.col("vectors").alias("top_vectors")))

    def warm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, queries = _matrix(r["ids"], r["vectors"])
                least = np.full(len(ids), -np.inf)
                found = search_block(ids, queries, least, *_matrix(r["top_ids"], r["top_vectors"]), k)
                least = np.array([scores[-1] if len(scores) == k else -np.inf for _, _, scores in found])
                lengths = np.sqrt((queries**2).sum(1))
                needed = np.where(least > 0, least / np.maximum(lengths, 1e-300), 0).min()  # length that any answer must have
                yield pa.RecordBatch.from_pylist([{"ids": r["ids"], "vectors": r["vectors"], "least": least.tobytes(), "needed": float(needed)}], asked)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                r = batch.slice(i, 1).to_pylist()[0]
                queries = _matrix(r["ids"], r["vectors"])
                found = list(search_block(*queries, np.frombuffer(r["least"], "f8"), *_matrix(r["own_ids"], r["own_vectors"]), k))
                if found:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found]), pa.int64()),
                        pa.array(np.concatenate([x for _, x, _ in found]), pa.int64()),
                        pa.array(np.concatenate([s for _, _, s in found]).astype("i8"), pa.int64())], ["query_id", "vec_id", "score"])

    asked = pa.schema([("ids", pa.binary()), ("vectors", pa.binary()), ("least", pa.binary()), ("needed", pa.float64())])
    queries = (spark.read.parquet(f"{path}/queries").select("ids", "vectors").join(first)
               .mapInArrow(warm, "ids binary, vectors binary, least binary, needed double"))
    parts = stored.groupBy("part").agg(F.max("longest").alias("reach"))  # one row per partition
    sent = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("part")).join(F.broadcast(parts), "part").where("reach >= needed * (1 - 1e-9)")
    pairs = sent.join(stored.select("part", F.col("ids").alias("own_ids"), F.col("vectors").alias("own_vectors")), "part").drop("part", "reach", "needed")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest products of every fiftieth vector with all others."""
    return largest_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5, scale=256)
