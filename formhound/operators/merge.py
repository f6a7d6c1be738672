"""Keyed merges: keep the newest row per key, and upsert into a stored table.

The merge is a pure function of the set of rows: the winner per key is the
largest row under a total order, so input order, repeats and re-running the
same updates never change the result.

A stored table is cut into parts by a hash of its key. An upsert writes anew
only the parts that its rows fall into, below a folder of its own, and then a
small list of where each part lies. Readers follow the newest complete list, so
a failed write never leaves a half-merged table, and a table read earlier stays
readable as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formhound.session import stored

def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one largest in ``order``, then in the remaining columns (a total order).

    Rows are sorted rather than aggregated, so texts and files are not copied into aggregation buffers.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    newest = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in [*order, *rest]])
    return df.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place").select(*keys, *[c for c in df.columns if c not in keys])


def _subfolders(spark: SparkSession, path: str, complete: bool = False) -> list[str]:
    """Names of the folders in ``path``, in order; with ``complete`` only those whose write has ended well."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]
    return sorted(f.getName() for f in folders if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


_LIST_SCHEMA = "part int, folder string, parts int, batch long"


@dataclass(frozen=True)
class _Layout:
    """One version of a table: its number, into how many parts keys are dealt, where the parts with rows lie, and the last batch merged."""

    number: int
    parts: int
    folders: dict[int, str]
    batch: int | None = None


def _layout(spark: SparkSession, root: str, parts: int = 0) -> _Layout:
    lists = [f for f in _subfolders(spark, root, complete=True) if f.startswith("parts-")]
    if not lists:
        return _Layout(0, parts, {})
    rows = spark.read.schema(_LIST_SCHEMA).parquet(f"{root}/{lists[-1]}").collect()  # one row per part
    return _Layout(int(lists[-1].split("-")[1]), rows[0]["parts"], {r["part"]: r["folder"] for r in rows}, rows[0]["batch"])


def _read(spark: SparkSession, root: str, folders: Iterable[str]) -> DataFrame:
    return spark.read.parquet(*[f"{root}/{folder}" for folder in sorted(folders)])


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The merged table at ``path`` as it is now, or None when it has no rows yet."""
    root = path.rstrip("/")
    folders = _layout(spark, root).folders.values()
    return _read(spark, root, folders) if folders else None


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], order: Sequence[str], parts: int | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` (newest row per key wins) and return the table."""
    return merge_into(spark, path, updates, keys, lambda rows, by: latest_by_key(rows, by, order), parts)


def merge_into(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame, list[str]], DataFrame],
               parts: int | None = None, batch: int | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` and return the table.

    ``combine`` makes one row of all stored and new rows of a key; it gets the rows and the key columns. A stream passes
    the number of its ``batch``: one that the table holds already is not merged again, so a replay changes nothing.

    Parts without updates keep their files; without any update nothing is written. A new table gets ``parts`` parts, by
    default one per shuffle partition; each is written by one task, so choose them to hold some hundred megabytes.
    """
    root = path.rstrip("/")
    now = _layout(spark, root, parts or int(spark.conf.get("spark.sql.shuffle.partitions")))
    if batch is not None and now.batch is not None and batch <= now.batch:
        return _read(spark, root, now.folders.values())
    part = F.pmod(F.xxhash64(*keys), F.lit(now.parts)).cast("int")
    if now.folders:
        updates = stored(updates, "updates")
        touched = [r[0] for r in updates.select(part).distinct().collect()]  # at most one number per part
        if not touched:
            return _read(spark, root, now.folders.values())
        known = [now.folders[p] for p in touched if p in now.folders]
        if known:
            current = _read(spark, root, known)
            updates = current.unionByName(updates.select(*current.columns))
    folder = f"merge-{now.number + 1:06d}-{uuid.uuid4().hex[:8]}"
    dealt = updates.withColumn("_part", part).repartition(now.parts, "_part")
    combine(dealt, ["_part", *keys]).write.partitionBy("_part").parquet(f"{root}/{folder}")
    written = {int(name.split("=")[1]): f"{folder}/{name}" for name in _subfolders(spark, f"{root}/{folder}") if name.startswith("_part=")}
    folders = now.folders | written
    if not folders:
        return spark.createDataFrame([], updates.schema)
    rows = [(p, f, now.parts, now.batch if batch is None else batch) for p, f in sorted(folders.items())]
    spark.createDataFrame(rows, _LIST_SCHEMA).coalesce(1).write.parquet(f"{root}/parts-{now.number + 1:06d}-{uuid.uuid4().hex[:8]}")
    return _read(spark, root, folders.values())
