"""Joining rows with what is known of their group when a few groups hold much of the table."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str, most: int = 1000, least: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with one row per group, where ``size`` counts the group's rows.

    A group is large if it holds more than one in ``most`` of all rows, and more than ``least``. There are fewer than
    ``most`` of these. Only they are broadcast, so their rows stay where they are; the rest is shuffled by key, and no
    key there is large. Without large groups this is a plain join, which spares Spark's driver a broadcast and two
    scans. ``groups`` is read up to three times and ``rows`` twice: pass stored tables.
    """
    total, largest = groups.agg(F.sum(size), F.max(size)).first()
    bound = max((total or 0) / most, least)
    if (largest or 0) <= bound:
        return rows.join(groups, list(keys))
    large = F.col(size) > bound
    found = rows.join(F.broadcast(groups.where(large).withColumn("_large", F.lit(True))), list(keys), "left")
    common = found.where("_large").drop("_large")
    rest = found.where("_large is null").select(*rows.columns).join(groups.where(~large), list(keys))
    return common.unionByName(rest)


def split_by_partner(rows: DataFrame, few: DataFrame, key: str, buckets: int = 2**20) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may have a partner in ``few`` and those that surely have none.

    Only the hash buckets that the keys of ``few`` fall into are broadcast, at most ``buckets`` integers. When few
    rows have a partner, a join after this moves only these; when many have one, it moves all and stays right.
    Follow with an inner or left join: Spark would move a semi or anti join below this split.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    taken = F.broadcast(few.select(bucket.alias("_taken")).distinct())
    marked = rows.join(taken, bucket == F.col("_taken"), "left")
    return marked.where("_taken is not null").drop("_taken"), marked.where("_taken is null").drop("_taken")


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators that give back their input's columns: those named like the operator's own, with ``_`` in front, stay out of its way."""

    @wraps(operator)
    def run(documents: DataFrame, **options) -> DataFrame:
        aside = {c: f"{c}-{uuid.uuid4().hex[:8]}" for c in documents.columns if c.startswith("_") and c not in options.values()}
        return operator(documents.withColumnsRenamed(aside), **options).withColumnsRenamed({new: old for old, new in aside.items()})

    return run
