"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formhound.llm.skew import join_groups
from formhound.session import stored


def _point_to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to the least node around it: the larger ones (``upward``) or the smaller ones and itself."""
    if upward:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    around = stored(around.distinct(), "around")
    least = stored(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n")), "least")
    joined = join_groups(around, least, ["a"], "n")
    if upward:
        new = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        new = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return stored(new.where("a != b").distinct(), "links")


def connected(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the least node of its component, for every node of the links (a, b).

    Alternates two steps that hang each node's neighbours below the least node near it, until only stars are
    left, which takes a number of rounds logarithmic in the graph. Every round is stored, so a lost executor costs
    no earlier round.
    """
    links, before = stored(links.where("a != b").select("a", "b").distinct(), "given-links"), None
    while True:
        links = _point_to_least(_point_to_least(links, True), False)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
