"""Stored state of walks over link graphs: tables that are never overwritten, and levels visited so far.

Links and visited pages are kept bucketed on the same keys, so a level of a walk shuffles only the addresses it has
just found. A walk that stops resumes from the last level whose write committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StateFolder:
    """Named tables below one folder; every write goes to a new folder, so nothing is ever overwritten.

    A table counts once its write has committed (Spark's ``_SUCCESS`` marker).
    Folders left by an interrupted write are ignored and never deleted. The
    folder is listed once; later lookups use the index kept here.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._index: dict[str, str] = {}
        self._tables: set[str] = set()
        self.buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
        if self._fs.exists(self._path(root)):
            for status in sorted(self._fs.listStatus(self._path(root)), key=lambda st: st.getPath().getName()):
                folder = status.getPath().getName()
                name = folder.rsplit(".", 1)[0]
                if name not in self._index and self._fs.exists(self._path(status.getPath(), "_SUCCESS")):
                    self._index[name] = folder
                    if "-b" in folder:
                        self.buckets = int(folder.rsplit("-b", 1)[1])

    def committed(self, name: str) -> bool:
        return name in self._index

    def path_of(self, name: str) -> str:
        return f"{self.root}/{self._index[name]}"

    def read_or_write(self, name: str, make) -> DataFrame:
        if name not in self._index:
            folder = f"{name}.{uuid.uuid4().hex[:12]}"
            make().write.mode("errorifexists").parquet(f"{self.root}/{folder}")
            self._index[name] = folder
        return self.spark.read.parquet(self.path_of(name))

    def drop_tables(self) -> None:
        """Forget the catalog entries made for bucketed tables; their files stay."""
        for table in self._tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._tables.clear()

    def external(self, table: str, folder: str, keys: list[str], schema: str, partition: str = "") -> str:
        """Make a catalog entry over ``folder``; dropping it keeps the files."""
        columns = ", ".join(keys)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet {partition} CLUSTERED BY ({columns}) "
                       f"SORTED BY ({columns}) INTO {self.buckets} BUCKETS LOCATION '{self.root}/{folder}'")
        self._tables.add(table)
        return table

    def write_bucketed(self, name: str, make, keys: list[str]) -> None:
        """Write ``name`` as Parquet bucketed on ``keys`` unless it is there already."""
        if name not in self._index:
            folder = f"{name}.{uuid.uuid4().hex[:12]}-b{self.buckets}"
            (make().write.mode("errorifexists").bucketBy(self.buckets, *keys).sortBy(*keys)
                   .option("path", f"{self.root}/{folder}").saveAsTable(_table_name(folder)))
            self._index[name] = folder
            self._tables.add(_table_name(folder))

    def bucketed(self, name: str, make, keys: list[str], schema: str) -> DataFrame:
        """Write (or find) ``name`` bucketed on ``keys``; joins on them read it without a shuffle."""
        self.write_bucketed(name, make, keys)
        folder = self._index[name]
        return self.spark.table(self.external(_table_name(folder), folder, keys, schema))


class Levels:
    """All finished levels of a walk as one table bucketed on ``keys``, one partition a level."""

    def __init__(self, store: StateFolder, keys: list[str], schema: str):
        self.store, self.keys = store, keys
        folder = f"visited.{uuid.uuid4().hex[:12]}"
        self.table = store.external(_table_name(folder), folder, self.keys, f"{schema}, level INT", "PARTITIONED BY (level)")

    def add(self, level: int, make=None) -> DataFrame:
        """Write level ``level`` (or find it) and return its pages."""
        name = f"level-{level}"
        self.store.write_bucketed(name, make, self.keys)
        self.store.spark.sql(f"ALTER TABLE {self.table} ADD PARTITION (level={level}) LOCATION '{self.store.path_of(name)}'")
        return self.pages().where(F.col("level") == level).drop("level")

    def pages(self) -> DataFrame:
        return self.store.spark.table(self.table)


def _table_name(folder: str) -> str:
    return "formhound_crawl_" + "".join(ch if ch.isalnum() else "_" for ch in folder)
