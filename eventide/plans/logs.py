"""Agent log jobs: cleaning with event-time stamping, and time spent per page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from eventide.operators.logs import body_text, clean_log_events, is_single_json, page_time
from eventide.session import work_dir
from eventide.sources.tables import TABLE_SCHEMAS, read_table, stream_table
from eventide.streaming.cleaning import log_etl_stream
from eventide.streaming.runner import run_available


def log_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Agent log events with a valid JSON body, headers stamped with the body's ts."""
    return clean_log_events(read_table(spark, folder, "app_logs"))


def log_page_time(spark: SparkSession, folder: str) -> DataFrame:
    """Events, total time and distinct users per page from clean agent log events."""
    return page_time(clean_log_events(read_table(spark, folder, "app_logs")))


def log_rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Agent log events dropped by cleaning because their body is not one JSON value."""
    events = read_table(spark, folder, "app_logs")
    return events.where(~is_single_json(body_text(F.col("body")))).select("event_id", "body")


def log_etl_streamed(spark: SparkSession, folder: str) -> DataFrame:
    """Agent log cleaning run as a restartable stream; returns the kept events.

    Each micro-batch writes its kept events, its dropped events and the
    counts of both under its own batch folder, so a batch replayed after a
    restart rewrites its output instead of repeating it.
    """
    base = work_dir(spark, "log_etl_stream")
    events = stream_table(spark, folder, "app_logs")
    run_available(log_etl_stream(events, f"{base}/kept", f"{base}/dropped", f"{base}/counts",
                                 f"{base}/checkpoint"))
    kept = spark.read.schema(TABLE_SCHEMAS["app_logs"] + ", _batch BIGINT").parquet(f"{base}/kept")
    return kept.select("event_id", "body", "headers")

