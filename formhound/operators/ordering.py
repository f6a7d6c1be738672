"""Global ordering without funnelling all rows through one task.

``row_number().over(Window.orderBy(...))`` moves every row to a single
partition. Here rows are range-partitioned on the sort key instead, numbered
inside each partition, and shifted by the row counts of earlier partitions.
Only one row per partition reaches the driver-side offset table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formhound.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def in_ranges(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Rows in ``n`` ranges of the total order ``order``, with the number of their range as ``_pid``."""
    return df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())


def with_global_position(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                         group_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order ``order``.

    With ``group_cols`` the position restarts in every group; ``order`` must
    then start with the group columns so each group is a contiguous range.
    Ties in ``order`` are numbered in an arbitrary but consistent way.
    """
    n = _partitions(df, num_partitions)
    # Range sampling and the shuffle both read the input, and ranges must not change between the two uses below.
    ranged = (in_ranges(stored(df, "unordered"), order, n)
                .sortWithinPartitions(*order)
                .withColumn("_local", F.monotonically_increasing_id().bitwiseAND((1 << _LOCAL_BITS) - 1)))
    ranged = stored(ranged, "ordered")
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over it is tiny.
    offsets = sizes.select("_pid", (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_offset"))
    positioned = (ranged.join(F.broadcast(offsets), "_pid")
                        .withColumn(position_col, (F.col("_offset") + F.col("_local") + 1).cast("bigint")))
    if group_cols:
        starts = positioned.groupBy(*group_cols).agg(F.min(position_col).alias("_start"))
        positioned = (positioned.join(starts, list(group_cols))
                                .withColumn(position_col, (F.col(position_col) - F.col("_start") + 1).cast("bigint"))
                                .drop("_start"))
    return positioned.drop("_pid", "_local", "_offset")


def top_k(df: DataFrame, order: Sequence[Column], k: int, position_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition, so only ``k`` rows are numbered.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def with_running_sums(df: DataFrame, order: Sequence[Column], sums: Sequence[str],
                      num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums ``<col>_cum`` of numeric ``sums`` in the total order ``order``.

    Rows are range-partitioned on the order, summed within each partition by
    a window over the partition id, and shifted by the totals of earlier
    partitions (one row per partition, broadcast back).
    """
    n = _partitions(df, num_partitions)
    ranged = stored(in_ranges(stored(df, "unordered"), order, n), "ordered")
    local = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.select("*", *[F.sum(c).over(local).alias(f"{c}_cum") for c in sums])
    totals = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_{c}_total") for c in sums])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_{c}_total").over(before), F.lit(0)).alias(f"_{c}_offset")
                                      for c in sums])
    out = summed.join(F.broadcast(offsets), "_pid")
    for c in sums:
        out = out.withColumn(f"{c}_cum", F.col(f"{c}_cum") + F.col(f"_{c}_offset"))
    return out.drop("_pid", *[f"_{c}_offset" for c in sums])


def first_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in a total order, for inspection; no position column."""
    return df.orderBy(*order).limit(n)
