"""Time windows, count windows, sessions and lateness on tables.

Batch forms of the streaming windows.  Tumbling and sliding windows are plain
grouped aggregations on a computed window start.  Sessions, count windows and
lateness depend on an order within a key (or over the whole table), so they are
built on the chunked running aggregates of :mod:`eventide.operators.sequence`
and never put one key's rows into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timekeys import window_start
from eventide.operators.sequence import (add_order_chunks, framed_aggregates, row_numbers,
                                         running_aggregates, with_group_key)


def tumbling_windows(df: DataFrame, keys: Sequence[str], time_col: str, size: int,
                     aggs: Mapping[str, Column], start_name: str = "window_start") -> DataFrame:
    """Aggregate per key and epoch-aligned window [k*size, k*size + size)."""
    return df.groupBy(*keys, window_start(F.col(time_col), size).alias(start_name)) \
        .agg(*[expr.alias(name) for name, expr in aggs.items()])


def sliding_windows(df: DataFrame, keys: Sequence[str], time_col: str, size: int, slide: int,
                    aggs: Mapping[str, Column], start_name: str = "window_start") -> DataFrame:
    """Aggregate per key and window [k*slide, k*slide + size) for every window holding a row.

    Each row is copied into the ``ceil(size / slide)`` or fewer windows that
    contain it; ``size`` need not be a multiple of ``slide``.
    """
    t = F.col(time_col)
    first = F.floor((t - size) / slide) + 1
    last = F.floor(t / slide)
    starts = F.transform(F.sequence(first.cast("bigint"), last.cast("bigint")),
                         lambda k: k * slide)
    return df.withColumn(start_name, F.explode(starts)) \
        .groupBy(*keys, start_name).agg(*[expr.alias(name) for name, expr in aggs.items()])


def session_ids(df: DataFrame, keys: Sequence[str], time_col: str, gap: int,
                start_name: str = "session_start", rows_per_chunk: int | None = None) -> DataFrame:
    """Tag each row with the start time of its session.

    Within a key, rows sorted by an integer time form sessions; a new session
    starts when a time exceeds the previous distinct time by more than ``gap``
    (exactly ``gap`` apart stays in one session), so rows with equal times
    always share a session.  The time axis is cut into chunks; the last time
    and the latest session start of earlier chunks are carried in, so a busy
    key is spread over many tasks.
    """
    t = F.col(time_col)
    chunked, keys = with_group_key(add_order_chunks(df, time_col, rows_per_chunk, "_tchunk"), keys)
    earlier = Window.partitionBy(*keys).orderBy("_tchunk").rowsBetween(Window.unboundedPreceding, -1)

    last_time = chunked.groupBy(*keys, "_tchunk").agg(F.max(time_col).alias("_last"))
    before = last_time.select(*keys, "_tchunk", F.max("_last").over(earlier).alias("_before"))
    strictly_before = Window.partitionBy(*keys, "_tchunk").orderBy(t) \
        .rangeBetween(Window.unboundedPreceding, -1)
    flagged = chunked.withColumn("_lag", F.max(t).over(strictly_before)) \
        .join(before, [*keys, "_tchunk"], "left") \
        .withColumn("_prev", F.coalesce("_lag", "_before")) \
        .withColumn("_start_here", F.when(F.col("_prev").isNull() | (t - F.col("_prev") > gap), t))

    chunk_starts = flagged.groupBy(*keys, "_tchunk").agg(F.max("_start_here").alias("_s"))
    carried = chunk_starts.select(*keys, "_tchunk", F.max("_s").over(earlier).alias("_carried"))
    up_to = Window.partitionBy(*keys, "_tchunk").orderBy(t) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = flagged.withColumn("_run", F.max("_start_here").over(up_to)) \
        .join(carried, [*keys, "_tchunk"], "left") \
        .withColumn(start_name, F.greatest("_run", "_carried").cast("bigint"))
    return tagged.select(*df.columns, start_name)


def session_windows(df: DataFrame, keys: Sequence[str], time_col: str, gap: int,
                    aggs: Mapping[str, Column]) -> DataFrame:
    """One row per session: ``session_start``, ``session_end`` (last time + gap) and ``aggs``."""
    tagged = session_ids(df, keys, time_col, gap)
    return tagged.groupBy(*keys, "session_start").agg(
        (F.max(time_col) + gap).cast("bigint").alias("session_end"),
        *[expr.alias(name) for name, expr in aggs.items()])


def count_windows(df: DataFrame, keys: Sequence[str], order_col: str, size: int,
                  aggs: Mapping[str, Column]) -> DataFrame:
    """One row per full group of ``size`` consecutive rows of a key; a short tail gives none."""
    numbered = row_numbers(df, keys, order_col, "_n")
    grouped = numbered.groupBy(*keys, (F.floor((F.col("_n") - 1) / size) + 1).cast("bigint")
                               .alias("group_no")) \
        .agg(F.count(F.lit(1)).alias("_rows"), *[expr.alias(name) for name, expr in aggs.items()])
    return grouped.where(F.col("_rows") == size).drop("_rows")


def sliding_count_windows(df: DataFrame, keys: Sequence[str], order_col: str, size: int, slide: int,
                          aggs: Mapping[str, Column], row_name: str = "row_no") -> DataFrame:
    """Aggregates over the last ``size`` rows of a key, emitted at rows size, size+slide, ..."""
    numbered = row_numbers(df, keys, order_col, row_name)
    framed = framed_aggregates(numbered, keys, row_name, size, aggs)
    n = F.col(row_name)
    return framed.where((n >= size) & (F.pmod(n - size, F.lit(slide)) == 0))


def arrival_watermarks(df: DataFrame, arrival_col: str, time_col: str, delay: int,
                       name: str = "watermark") -> DataFrame:
    """Each row's watermark: the greatest time among rows that arrived before it, minus ``delay``.

    Null for the first row (minus infinity).  The prefix maximum runs over
    arrival chunks with a carried maximum, so it never needs one global task.
    """
    out = running_aggregates(df, [], arrival_col, {"_max_before": ("max", time_col)},
                             include_current=False)
    return out.withColumn(name, F.col("_max_before") - delay).drop("_max_before")


def lateness_status(watermark: Column, window_end: Column, lateness: int) -> Column:
    """``on_time`` while the watermark is before the window end, ``late`` within the
    allowed lateness after it, ``dropped`` past that."""
    return F.when(watermark.isNull() | (watermark < window_end), F.lit("on_time")) \
        .when(watermark < window_end + lateness, F.lit("late")) \
        .otherwise(F.lit("dropped"))


def classify_lateness(df: DataFrame, arrival_col: str, time_col: str, size: int, delay: int,
                      lateness: int) -> DataFrame:
    """Add ``window_start`` and ``status`` (on_time, late, dropped) to every row."""
    marked = arrival_watermarks(df, arrival_col, time_col, delay)
    start = window_start(F.col(time_col), size)
    return marked.withColumn("window_start", start) \
        .withColumn("status", lateness_status(F.col("watermark"), start + size, lateness))
