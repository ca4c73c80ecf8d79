"""Streaming forms of windows, joins and reports, built on Spark's own stateful operators.

Each takes streaming DataFrames with event times, sets watermarks so Spark can
expire state, and returns a stream to hand to a sink.  Windows and outer joins
emit a group once the watermark passes its end, in append mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timekeys import day_key
from eventide.operators import clickstream as C
from eventide.operators.reconcile import EARLIEST, LATEST, reconcile_status
from eventide.streaming.stateful import END_TIME


def _seconds(col: str) -> Column:
    return F.timestamp_seconds(F.col(col))


def tumbling_stream(readings: DataFrame, keys: Sequence[str], time_col: str, size: int,
                    aggs: Mapping[str, Column], delay: str = "2 seconds") -> DataFrame:
    """Final per-key aggregates of epoch-aligned windows of ``size`` seconds (epoch-second times)."""
    timed = readings.withColumn("_t", _seconds(time_col)).withWatermark("_t", delay)
    out = timed.groupBy(*keys, F.window("_t", f"{size} seconds").alias("_w")) \
        .agg(*[e.alias(n) for n, e in aggs.items()])
    return out.select(*keys, F.unix_seconds(F.col("_w.start")).alias("window_start"), *aggs)


def sliding_stream(readings: DataFrame, keys: Sequence[str], time_col: str, size: int, slide: int,
                   aggs: Mapping[str, Column], delay: str = "2 seconds") -> DataFrame:
    """Final per-key aggregates of windows of ``size`` seconds starting every ``slide`` seconds."""
    timed = readings.withColumn("_t", _seconds(time_col)).withWatermark("_t", delay)
    out = timed.groupBy(*keys, F.window("_t", f"{size} seconds", f"{slide} seconds").alias("_w")) \
        .agg(*[e.alias(n) for n, e in aggs.items()])
    return out.select(*keys, F.unix_seconds(F.col("_w.start")).alias("window_start"), *aggs)


def session_stream(readings: DataFrame, keys: Sequence[str], time_col: str, gap: int,
                   aggs: Mapping[str, Column], delay: str = "2 seconds") -> DataFrame:
    """Final per-key sessions closed by a gap longer than ``gap`` seconds.

    ``session_end`` is the last time plus the gap, as in the batch form.
    """
    timed = readings.withColumn("_t", _seconds(time_col)).withWatermark("_t", delay)
    out = timed.groupBy(*keys, F.session_window("_t", f"{gap} seconds").alias("_s")) \
        .agg(*[e.alias(n) for n, e in aggs.items()])
    return out.select(*keys, F.unix_seconds(F.col("_s.start")).alias("session_start"),
                      F.unix_seconds(F.col("_s.end")).alias("session_end"), *aggs)


def interval_join_stream(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                         lower_ms: int, upper_ms: int, delay: str = "10 seconds") -> DataFrame:
    """Stream-stream inner join with ``left + lower <= right <= left + upper`` (epoch ms).

    Both sides carry watermarks; the time bounds let Spark drop buffered rows
    that can no longer match.
    """
    lt = left.withColumn("_lt", F.timestamp_millis(F.col(left_ms))).withWatermark("_lt", delay).alias("l")
    rt = right.withColumn("_rt", F.timestamp_millis(F.col(right_ms))).withWatermark("_rt", delay).alias("r")
    cond = (F.col(f"l.{key}") == F.col(f"r.{key}")) \
        & (F.col("r._rt") >= F.col("l._lt") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS")) \
        & (F.col("r._rt") <= F.col("l._lt") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS"))
    return lt.join(rt, cond, "inner").drop("_lt", "_rt")


def window_join_stream(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                       size: str = "10 seconds", how: str = "inner",
                       delay: str = "10 seconds") -> DataFrame:
    """Stream-stream join of rows sharing a key and a tumbling window (epoch-ms times).

    ``how`` is inner or full; a full join emits the unmatched rows of a window
    once the watermark passes its end.
    """
    lt = left.withColumn("_lt", F.timestamp_millis(F.col(left_ms))).withWatermark("_lt", delay) \
        .withColumn("_lw", F.window("_lt", size)).alias("l")
    rt = right.withColumn("_rt", F.timestamp_millis(F.col(right_ms))).withWatermark("_rt", delay) \
        .withColumn("_rw", F.window("_rt", size)).alias("r")
    cond = (F.col(f"l.{key}") == F.col(f"r.{key}")) & (F.col("l._lw") == F.col("r._rw"))
    joined = lt.join(rt, cond, how)
    window_start = F.unix_seconds(F.coalesce(F.col("l._lw.start"), F.col("r._rw.start")))
    return joined.select(window_start.alias("window_start"),
                         F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key),
                         *[F.col(f"l.{c}") for c in left.columns if c != key],
                         *[F.col(f"r.{c}") for c in right.columns if c != key])


def reconcile_stream(pays: DataFrame, receipts: DataFrame, earliest: int = EARLIEST,
                     latest: int = LATEST) -> DataFrame:
    """Pairs of payments and receipts as the second of the two arrives, and at the end what stayed alone.

    ``pays`` has ``tx_id, order_id, pay_ts`` and ``receipts`` has ``tx_id, channel,
    receipt_ts``.  Both also have ``ended``, which is true only in one last row
    that marks the end of the stream.  The join's event time is one fixed time for
    all rows but these, so no row is ever late and both sides wait without limit;
    once both streams have ended, the watermark passes that time, and the outer
    join gives the rows that never met another.  The rows are those of
    :func:`eventide.operators.reconcile.reconcile`, without the end rows.
    """
    def side(stream: DataFrame, name: str) -> DataFrame:
        time = F.timestamp_seconds(F.when(F.col("ended"), END_TIME).otherwise(86400)).alias(name)
        rows = stream.select(*[c for c in stream.columns if c != "ended"], time)
        return rows.withWatermark(name, "2 days").dropDuplicates()

    joined = side(pays, "_p").alias("p").join(
        side(receipts, "_r").alias("r"), (F.col("p.tx_id") == F.col("r.tx_id")) & (F.col("_p") == F.col("_r")), "full")
    ordinary = F.coalesce("_p", "_r") == F.timestamp_seconds(F.lit(86400))
    return joined.where(ordinary).select(
        F.coalesce("p.tx_id", "r.tx_id").alias("tx_id"), "order_id", "pay_ts", "channel", "receipt_ts",
        reconcile_status(F.col("pay_ts"), F.col("receipt_ts"), earliest, latest).alias("status"))


def trace_clean_stream(records: DataFrame, events=C.EVENTS, delay: str = "1 day 1 second",
                       bucket: str = "day") -> DataFrame:
    """Clean trace messages on a stream; ``<bucket>_ts`` carries a watermark of ``delay``."""
    return C.clean_trace(records, events=events, watermark=delay, bucket=bucket)


def report_stream(clean: DataFrame, keys: Sequence[Column | str], measures, bucket: str = "day_ts",
                  last_time: bool = False, rsd: float = 0.02, small_groups: bool = False) -> DataFrame:
    """One streaming aggregation of ``measures`` per key and time bucket (update mode).

    Distinct measures are sketches, which Spark merges across batches; with
    ``small_groups`` a sketch takes little state while its group has few values.
    The bucket column carries the watermark so old buckets leave the state.
    """
    extra = [F.max("time").alias("last_time")] if last_time else []
    out = clean.groupBy(F.col(bucket), *keys).agg(*extra, *C.measure_columns(measures, rsd, small_groups))
    return out.drop(bucket)


def app_daily_stream(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Streaming daily app report per (day, app_version, lib)."""
    rows = clean.where(F.col("event").isin(list(C.APP_EVENTS)))
    return report_stream(rows, ["day", "app_version", "lib"], C.measure_tables()["APP_DAILY_MEASURES"],
                         rsd=rsd)


def sku_daily_stream(clean: DataFrame) -> DataFrame:
    """Streaming daily SKU report; upsert its changed rows by key."""
    keys = [day_key(F.col("day")).alias("date_key"), "app_id", "app_version", "sku_id"]
    return report_stream(clean, keys, C.measure_tables()["SKU_DAILY_MEASURES"], last_time=True)


def exact_user_pairs_stream(clean: DataFrame) -> DataFrame:
    """Exact distinct users per (day, version, lib, measure) on a stream, in long form.

    Rows are expanded to the measures they meet, ``(bucket, group, measure,
    user)`` is de-duplicated within the watermark and counted; pivot the
    changed rows in each micro-batch to get the report's columns.
    """
    t = C.measure_tables()
    rows = clean.where(F.col("event").isin(list(C.APP_EVENTS)) & F.col("userid").isNotNull())
    hits = F.array(*[F.when(C._true(cond), F.struct(F.lit(name).alias("m"), F.col(col).alias("v")))
                     for name, cond, col in t["APP_EXACT_DISTINCT_MEASURES"]])
    pairs = rows.select("day_ts", "day", "app_version", "lib", F.explode(F.array_compact(hits)).alias("_h")) \
        .select("day_ts", "day", "app_version", "lib", F.col("_h.m").alias("measure"), F.col("_h.v").alias("v")) \
        .where(F.col("v").isNotNull()).dropDuplicates(["day_ts", "day", "app_version", "lib", "measure", "v"])
    return pairs.groupBy("day_ts", "day", "app_version", "lib", "measure") \
        .agg(F.count(F.lit(1)).alias("users")).drop("day_ts")
