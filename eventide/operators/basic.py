"""Per-key value lists and folds, tagging by physical partition, and sinks for inspection.

Most single-call operations (select, where, union, distinct, repartition,
coalesce, sort) are used directly from the DataFrame API; the helpers here
add what takes more than one call.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.arrays import repeat_counted


def group_values(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """Per key, the sorted list of its values with duplicates kept.

    Values are counted per ``(key, value)`` first, so a hot key ships one row
    per distinct value; the list is expanded from the counts at the end.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    pairs = counted.groupBy(key).agg(F.sort_array(F.collect_list(
        F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_p"))
    return pairs.select(key, repeat_counted(F.col("_p"), "v", "n").alias(name))


def fold_by_key(df: DataFrame, keys: Sequence[str], bucket: Column, value: str, zero: int) -> DataFrame:
    """Per key: the seeded sum folded within each bucket, then summed across buckets.

    The seed is added once per bucket in which the key occurs, as a fold over
    the partitions holding the key does.
    """
    per_bucket = df.groupBy(*keys, bucket.alias("_b")).agg(
        (F.lit(zero) + F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0))).alias("_s"))
    return per_bucket.groupBy(*keys).agg(F.sum("_s").alias("folded"))


def with_partition(df: DataFrame, only: int | None = None, name: str = "partition") -> DataFrame:
    """Tag rows with the index of the partition that holds them, or keep one partition.

    Results depend on the physical layout; jobs that must be reproducible use
    an explicit bucket column instead.
    """
    tagged = df.withColumn(name, F.spark_partition_id())
    return tagged if only is None else tagged.where(F.col(name) == only)


def for_each_partition(df: DataFrame, handle: Callable) -> None:
    """Run ``handle(rows)`` on each partition on the executors (a side effect per task)."""
    df.foreachPartition(handle)


def emit(stream: DataFrame, name: str, mode: str = "append", sink: str = "memory",
         trigger: str | None = None) -> StreamingQuery:
    """Start a stream into the console or an in-memory table named ``name`` for inspection."""
    writer = stream.writeStream.format(sink).queryName(name).outputMode(mode)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def with_event_time(df: DataFrame, col: str, unit: str = "s", delay: str | None = None,
                    name: str = "event_time") -> DataFrame:
    """Event time from epoch seconds or milliseconds, with a bounded-disorder watermark."""
    conv = F.timestamp_millis if unit == "ms" else F.timestamp_seconds
    out = df.withColumn(name, conv(F.col(col)))
    return out.withWatermark(name, delay) if delay else out


def with_processing_time(df: DataFrame, clock: Column | None = None, name: str = "arrival") -> DataFrame:
    """Arrival time: the batch's current time, or an injected clock column for tests."""
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


def read_socket(spark, host: str, port: int) -> DataFrame:
    """UTF-8 lines from a TCP socket as a stream (no fault tolerance: for demos only)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
