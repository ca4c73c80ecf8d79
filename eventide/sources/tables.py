"""Declared schemas of the raw tables and readers for them as tables or streams.

Each table is stored as ``<folder>/<name>.parquet`` (a file or a folder of parts).
Reads always pass the declared schema, so a stream never infers one and a
batch read fails early when the stored layout drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared layouts of the raw inputs, column order as stored.
TABLE_SCHEMAS = {
    "trace_records": "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, topic STRING, "
                     "msg_key STRING, value STRING",
    "app_logs": "event_id BIGINT, body BINARY, headers MAP<STRING, STRING>",
    "sensor_readings": "seq BIGINT, sensor_id STRING, ts BIGINT, vc INT, temp DOUBLE",
    "flow_lines": "line_no BIGINT, line STRING",
    "order_events": "order_id BIGINT, event_type STRING, tx_id STRING, ts BIGINT",
    "receipts": "tx_id STRING, channel STRING, ts BIGINT",
    "ad_clicks": "user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts BIGINT",
    "products": "line_no BIGINT, pid STRING, pname STRING",
    "order_lines": "line_no BIGINT, order_id STRING, pid STRING, amount INT",
    "city_versions": "city_id INT, city_name STRING, ts BIGINT",
    "user_moves": "seq BIGINT, user_id BIGINT, user_name STRING, city_id INT, ts BIGINT",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "part": "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
            "p_retailprice DOUBLE",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream with its declared schema.

    The path is given as a pattern that matches only itself: file streams take
    a plain path for a folder, but read whatever a pattern matches, so a table
    may be a single file or a folder of parts in any storage.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_folder(spark: SparkSession, path: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a batch scan read as fewer tasks than the session has cores.

    A large table is read as many splits and comes back unchanged.  A small
    file of one row group is read by a single task, so before CPU-heavy row
    work (splitting text, parsing) its rows are dealt round-robin over the
    cores.  Streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
