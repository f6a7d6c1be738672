"""Delimited text shards: the backtick-separated files extraction workers write.

Writer and reader options are chosen so every value survives a round trip:
separators, quotes, backticks, newlines, form feeds and edge spaces in text,
and the difference between NULL and the empty string. The writer emits NULL
as an empty unquoted field and "" as a quoted empty field; the reader maps
only the unquoted empty field to NULL (its NULL marker is a string no
extracted text contains).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from formhound.sources.tables import DOCUMENT_SCHEMA, conform_documents

BACKTICK = "`"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_READ_NULL_MARKER = "\u0000<null>\u0000"


def write_options(sep: str) -> dict[str, str]:
    return {
        "sep": sep, "header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
        "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false", "timestampFormat": TIMESTAMP_FORMAT, "lineSep": "\n",
    }


def read_options(sep: str) -> dict[str, str]:
    return {
        "sep": sep, "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
        "nullValue": _READ_NULL_MARKER, "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false", "timestampFormat": TIMESTAMP_FORMAT, "mode": "FAILFAST",
    }


def write_delimited(df: DataFrame, path: str, sep: str = BACKTICK, partition_by: list[str] | None = None,
                    mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text with a header row; one folder per value of ``partition_by``."""
    writer = df.write.mode(mode).options(**write_options(sep))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   sep: str = BACKTICK) -> DataFrame:
    """Read delimited text with a header; infers types only when no schema is given."""
    reader = spark.read.options(**read_options(sep))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_document_shards(docs: DataFrame, path: str, shard_col: str = "shard", mode: str = "errorifexists") -> None:
    """One file set per worker shard (``<path>/shard=<n>/``), header row, declared columns only."""
    write_delimited(conform_documents(docs), path, BACKTICK, [shard_col], mode)


def read_document_shards(spark: SparkSession, path: str) -> DataFrame:
    """All shard files below ``path`` with the declared document schema, in declared column order."""
    return read_delimited(spark, path, DOCUMENT_SCHEMA).select(*[f.name for f in DOCUMENT_SCHEMA.fields])


def shards_to_parquet(spark: SparkSession, src: str, dest: str, prefix: str, mode: str = "errorifexists") -> str:
    """Convert delimited shards to one Parquet dataset at ``<dest>/<prefix>``; inputs are left in place.

    ``dest`` may be any Hadoop file system address the session can write to.
    """
    out = f"{dest.rstrip('/')}/{prefix}"
    read_document_shards(spark, src).write.mode(mode).parquet(out)
    return out


def merge_shards(frames: list[DataFrame]) -> DataFrame:
    """Concatenate worker outputs, each cast to the declared schema first; every row is kept.

    Casting before the union stops one worker's integer column that pandas
    stored as a double from breaking the merged schema.
    """
    if not frames:
        raise ValueError("no shards to merge")
    merged = conform_documents(frames[0])
    for frame in frames[1:]:
        merged = merged.unionByName(conform_documents(frame), allowMissingColumns=True)
    return merged.select(*[f.name for f in DOCUMENT_SCHEMA.fields])



def merge_shard_files(spark: SparkSession, paths: list[str], dest: str, mode: str = "errorifexists") -> None:
    """Read each worker's Parquet output on its own, conform it, and write one merged dataset."""
    merge_shards([spark.read.parquet(p) for p in paths]).write.mode(mode).parquet(dest)
