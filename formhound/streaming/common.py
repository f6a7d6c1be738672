"""Stream sources and sinks shared by the incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table; new files added later arrive as new micro-batches.

    A table stored as a single file is streamed from its folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def append_to_parquet(stream: DataFrame, sink_path: str, checkpoint_path: str, name: str | None = None,
                      drain: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once file commits and a restartable checkpoint.

    With ``drain`` the query processes everything available and stops;
    call ``awaitTermination`` on the returned query.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint_path).option("path", sink_path))
    if name:
        writer = writer.queryName(name)
    if drain:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_drained(stream: DataFrame, sink_path: str, checkpoint_path: str) -> None:
    query = append_to_parquet(stream, sink_path, checkpoint_path)
    query.awaitTermination()
