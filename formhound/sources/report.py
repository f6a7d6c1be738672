"""The ranked report as delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from formhound.sources.delimited import read_delimited, write_delimited

# Report columns, in the order the report has always had them.
REPORT_COLUMNS = ["from_page", "pdf_url", "num_pages", "num_pages_scraped", "is_fillable", "prediction", "prob"]

REPORT_SCHEMA = T.StructType([
    T.StructField("rank", T.LongType(), True),
    T.StructField("from_page", T.StringType(), True),
    T.StructField("pdf_url", T.StringType(), True),
    T.StructField("num_pages", T.IntegerType(), True),
    T.StructField("num_pages_scraped", T.IntegerType(), True),
    T.StructField("is_fillable", T.StringType(), True),
    T.StructField("prediction", T.DoubleType(), True),
    T.StructField("prob", T.DoubleType(), True),
])

def write_ranked_csv(report: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write ``report`` (rank first) as comma-delimited text with a header.

    By default each task writes its own part file. ``single_file`` range-sorts
    into one partition for a single ordered file, which is only sensible for
    report-sized output.
    """
    cols = ["rank"] + [c for c in report.columns if c != "rank"]
    out = report.select(*cols)
    if single_file:
        out = out.repartition(1).sortWithinPartitions("rank")
    else:
        out = out.sortWithinPartitions("rank")
    write_delimited(out, path, sep=",", mode=mode)


def read_ranked_csv(spark: SparkSession, path: str, schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    return read_delimited(spark, path, schema, sep=",")
