"""Ordering helpers: top-k with explicit tie-breakers, and global row positions.

Global positions (1, 2, ... over a whole table in a given order) are computed without
a single-partition window: the table is range-partitioned and sorted by Spark, each
row gets its partition index and its index within the partition, a tiny per-partition
count gives each partition's offset, and position = offset + index. The sorted table is
checkpointed first so that both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "rank") -> DataFrame:
    """The first `k` rows in `order` (a TakeOrderedAndProject), numbered 1..k.

    The numbering window runs over at most `k` rows, so its single partition is bounded.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_positions(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Number every row 1..n in `order` with distributed work only."""
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per partition of the sorted table: a proven small side.
    joined = sorted_df.join(F.broadcast(offsets), "_pid")
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = joined.withColumn(position, (F.col("_offset") + local_index + F.lit(1)).cast("bigint"))
    return out.drop("_pid", "_mid", "_offset")
