"""Loading the workload's Parquet tables with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formhound.config import STORED_INDEX_COLUMNS

# Declared schema of the document table, in its stored column order.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("pdf_id", T.LongType(), False),
    T.StructField("from_page", T.StringType(), True),
    T.StructField("pdf_url", T.StringType(), True),
    T.StructField("num_pages", T.IntegerType(), True),
    T.StructField("num_pages_scraped", T.IntegerType(), True),
    T.StructField("is_fillable", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("scraped_at", T.TimestampType(), True),
    T.StructField("shard", T.IntegerType(), True),
])

DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder laid out as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def drop_stored_index(df: DataFrame) -> DataFrame:
    """Remove index columns left behind by pandas writers."""
    return df.drop(*[c for c in STORED_INDEX_COLUMNS if c in df.columns])


def conform_documents(df: DataFrame) -> DataFrame:
    """Cast a document frame to the declared schema, in declared order.

    Missing declared columns become typed NULLs, so shards written by older
    workers still line up; extra columns are kept after the declared ones.
    """
    df = drop_stored_index(df)
    declared = []
    for field in DOCUMENT_SCHEMA.fields:
        if field.name in df.columns:
            declared.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [c for c in df.columns if c not in DOCUMENT_COLUMNS]
    return df.select(*declared, *extra)


def load_documents(spark: SparkSession, data_dir: str, name: str = "doc_records") -> DataFrame:
    """The document table keyed by ``pdf_id``, stored index removed, declared types."""
    return conform_documents(read_table(spark, data_dir, name))


def sql_view(df: DataFrame, name: str, query: str | None = None) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and, if given, run ``query`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query) if query else df
