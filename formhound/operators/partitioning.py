"""Partition counts for CPU-heavy per-row work.

Tokenising, hashing, decoding files and parsing HTML cost far more than
reading the rows. A table stored as a few large unsplittable files arrives in
few partitions; the setting ``spark.formhound.partitions`` then tells how many
to spread it over. Without it, tables keep the partitions they are read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SETTING = "spark.formhound.partitions"


def spread_for_cpu(df: DataFrame, partitions: int | None = None) -> DataFrame:
    count = partitions or int(df.sparkSession.conf.get(SETTING, "0"))
    return df.repartition(count) if count and not df.isStreaming else df
