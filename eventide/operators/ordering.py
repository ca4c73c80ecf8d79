"""Total orders, top-k per group and range-ordered output.

A total order over a large table is never computed with a window that has no
partition (that runs in one task).  Rows are range-partitioned on the sort
key and sorted inside each range; a row's position is the number of rows in
earlier ranges plus its place inside its own range.  The per-range counts are
one row per partition, small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import shared_dir


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    position_col: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= k)


def range_sorted(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """Range-partition on ``order`` and sort inside each range.

    Reading the partitions in index order gives the total order; writing the
    result gives files that each hold one range of the order.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def with_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                   num_partitions: int | None = None, keep_layout: bool = False) -> DataFrame:
    """Add the 1-based position of every row in one total order.

    ``order`` must break every tie that matters; rows equal in all order
    columns take consecutive positions in an arbitrary order.  The ranged rows
    are checkpointed to the shared folder so the counts and the positions are
    computed on the same layout, and a lost executor recomputes nothing.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ranged = range_sorted(df, order, num_partitions) \
        .withColumn("_range", F.spark_partition_id()) \
        .withColumn("_rid", F.monotonically_increasing_id()) \
        .checkpoint(eager=True)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    # One row per range partition: the window and the broadcast are bounded by
    # the partition count, not by the data.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_range") \
        .withColumn(position_col, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("bigint"))
    out = out.drop("_offset", "_rid", "_first")
    return out if keep_layout else out.drop("_range")
