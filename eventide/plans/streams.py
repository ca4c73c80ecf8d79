"""Streaming jobs.  Each reads a raw table as a file stream, runs the stream until
all available input is processed, and returns what its sink holds.

On a cluster the same functions take their input from topics and run with a
processing-time trigger; the sinks are idempotent per micro-batch, so a job
stopped at any point resumes from its checkpoint without loss or repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregates import word_count as count_words
from eventide.operators.joins import broadcast_if_small
from eventide.plans.moves import current_cities
from eventide.plans.sensors import SENSOR_BASE_SQL, SENSOR_WINDOW_FIRINGS_SQL, clean_readings, filtered_totals, window_aggregates
from eventide.session import local_path, work_dir
from eventide.sources import jdbc
from eventide.sources.tables import read_table, stream_folder, stream_table
from eventide.sources.topics import csv_value, write_topic_folder
from eventide.streaming.carried import (ARRIVAL, LATEST_RESULT, MONITOR_RESULT, MONITOR_STATE, SESSION_FIRINGS,
                                        SESSION_STATE, VERSION_STATE, WINDOW_FIRINGS, WINDOW_STATE, carry, close,
                                        latest_versions, reading_monitor, session_firings, window_firings)
from eventide.streaming.keyed_table import KeyedTable, current_rows
from eventide.streaming.operators import sliding_stream, tumbling_stream
from eventide.streaming.stateful import (ROLLING_SCHEMA, RUNNING_SCHEMA, changelog_from_rolling,
                                         rolling_stream, running_totals_stream)
from eventide.streaming.runner import (BATCH_COL, append_files, append_jdbc_once, per_batch, run_available)

DEFAULT_SENSOR = "ws_0000000"
SENSOR_SCHEMA = "seq BIGINT, sensor_id STRING, ts BIGINT, vc INT, temp DOUBLE"


def word_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["word"], "word STRING, occurrences BIGINT")


def sensor_count_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["sensor_id"], "sensor_id STRING, readings BIGINT, sum_vc BIGINT")


def stream_word_count_to(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Cumulative word counts of a text stream, kept in a table by word; each batch upserts the words that changed."""
    run_available(word_table(out).keep_updated(count_words(stream, "text"), checkpoint))


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over documents arriving as a stream."""
    base = work_dir(spark, "stream_word_count")
    stream_word_count_to(stream_table(spark, folder, "documents"), f"{base}/out", f"{base}/checkpoint")
    return word_table(f"{base}/out").read(spark)


def batch_word_count(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts within each micro-batch of a text stream, without carry-over.

    On a live source run it with ``run_every(writer, "3 seconds")``.
    """
    base = work_dir(spark, "batch_word_count")
    docs = stream_table(spark, folder, "documents", max_files_per_trigger)
    run_available(per_batch(docs, f"{base}/out", f"{base}/checkpoint", lambda b: count_words(b, "text")))
    return spark.read.parquet(f"{base}/out").select("batch_id", "word", "occurrences")


def resumable_counts(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Per-sensor reading counts and level sums kept in checkpointed state.

    Stopping and calling this again with the same checkpoint continues from
    the last committed batch; a batch that was committed already changes nothing.
    """
    readings = clean_readings(stream)
    totals = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"),
                                               F.sum(F.col("vc").cast("bigint")).alias("sum_vc"))
    run_available(sensor_count_table(out).keep_updated(totals, checkpoint))


def resumable_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return sensor_count_table(out).read(spark)


def filtered_totals_stream(spark: SparkSession, folder: str, min_vc: int = 20) -> DataFrame:
    """Water-level totals per sensor kept as an updatable table by a stream."""
    base = work_dir(spark, "sensor_filtered_totals")
    totals = filtered_totals(clean_readings(stream_table(spark, folder, "sensor_readings")), min_vc)
    return current_rows(totals, base, ["sensor_id"])


def sensor_csv_sink(spark: SparkSession, folder: str, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """One sensor's readings appended from a stream to a CSV table, read back."""
    base = work_dir(spark, "sensor_csv_sink")
    table_path = f"{base}/table"
    table = f"sensor_csv_{base.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (sensor_id STRING, ts BIGINT, vc INT) "
              f"USING csv OPTIONS (header 'false') LOCATION '{table_path}'")
    readings = clean_readings(stream_table(spark, folder, "sensor_readings"))
    rows = readings.where(F.col("sensor_id") == sensor).select("sensor_id", "ts", "vc")
    run_available(append_files(rows, table_path, f"{base}/checkpoint", "csv", {"header": "false"}))
    return spark.read.schema("sensor_id STRING, ts BIGINT, vc INT").csv(table_path)


def sensor_db_append(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of readings appended exactly once to a keyless database table, read back.

    The database is an embedded Derby folder visible only to this Spark
    process; pass another JDBC URL to :func:`eventide.streaming.runner.append_jdbc_once`
    for a shared database.
    """
    base = work_dir(spark, "sensor_db_append")
    url = jdbc.derby_url(f"{local_path(base)}/db")
    readings = clean_readings(stream_table(spark, folder, "sensor_readings")).select("sensor_id", "ts", "vc")
    run_available(append_jdbc_once(readings, url, "SENSOR_READINGS", f"{base}/checkpoint"))
    return jdbc.read_query(spark, url, 'SELECT "sensor_id", "ts", "vc" FROM SENSOR_READINGS')


def sensor_topic_relay(spark: SparkSession, folder: str, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """One sensor's readings relayed from the source topic to another as CSV text messages.

    The readings table stands in for the source topic and a folder for the
    target topic; :func:`eventide.sources.topics.write_topic` is the Kafka form.
    """
    base = work_dir(spark, "sensor_topic_relay")
    readings = clean_readings(stream_table(spark, folder, "sensor_readings"))
    messages = readings.where(F.col("sensor_id") == sensor).select(
        F.lit(None).cast("string").alias("key"), csv_value(["sensor_id", "ts", "vc"]).alias("value"))
    run_available(write_topic_folder(messages, f"{base}/topic", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/topic").select("key", "value")


def sensor_processing_time_window(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Reading counts per sensor in windows of arrival (processing) time."""
    base = work_dir(spark, "sensor_processing_time_window")
    readings = clean_readings(stream_table(spark, folder, "sensor_readings")) \
        .withColumn("arrival", F.current_timestamp())
    counts = readings.groupBy(F.window("arrival", size).alias("w"), "sensor_id") \
        .agg(F.count(F.lit(1)).alias("readings")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "sensor_id", "readings")
    return current_rows(counts, base, ["window_start", "window_end", "sensor_id"])


def city_enrich_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of moves enriched with current city names loaded once at start.

    The dimension is read once, reduced to one row per city and broadcast to
    all tasks after its size is checked; moves of unknown cities are dropped.
    """
    base = work_dir(spark, "city_enrich_stream")
    dim = broadcast_if_small(current_cities(read_table(spark, folder, "city_versions"))
                             .select("city_id", "city_name"))
    moves = stream_table(spark, folder, "user_moves")
    enriched = moves.join(dim, "city_id", "inner") \
        .select("seq", "user_id", "user_name", "city_id", "ts", "city_name")
    run_available(append_files(enriched, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def map_with_context(df: DataFrame, schema: str, setup, step, teardown=None) -> DataFrame:
    """Map a table partition by partition with per-task setup and teardown.

    ``setup(task_context)`` runs once per task and returns a context object;
    ``step(context, pdf)`` maps each pandas batch of the partition; and
    ``teardown(context)`` runs when the task ends, also when it fails.
    """
    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = setup(TaskContext.get())
        try:
            for pdf in batches:
                yield step(context, pdf)
        finally:
            if teardown is not None:
                teardown(context)

    return df.mapInPandas(per_task, schema)


def map_with_task_context(readings: DataFrame) -> DataFrame:
    """Tag readings with the task that mapped them and their place in that task.

    The setup reads the task's partition index and attempt number and starts
    a row counter; the teardown clears the counter.
    """
    def setup(ctx: TaskContext | None) -> dict:
        return {"partition": ctx.partitionId() if ctx else -1,
                "attempt": ctx.attemptNumber() if ctx else 0, "seen": 0}

    def step(context: dict, pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[["seq", "sensor_id", "ts", "vc"]].copy()
        out["vc"] = out["vc"].astype("Int32")
        out["task_partition"] = context["partition"]
        out["task_attempt"] = context["attempt"]
        out["row_in_task"] = range(context["seen"] + 1, context["seen"] + len(out) + 1)
        context["seen"] += len(out)
        return out

    def teardown(context: dict) -> None:
        context.clear()

    schema = ("seq BIGINT, sensor_id STRING, ts BIGINT, vc INT, task_partition INT, "
              "task_attempt INT, row_in_task BIGINT")
    return map_with_context(readings, schema, setup, step, teardown)


def sensor_task_context(spark: SparkSession, folder: str) -> DataFrame:
    """Readings mapped with per-task setup and teardown, tagged with their task index."""
    return map_with_task_context(clean_readings(read_table(spark, folder, "sensor_readings")))


def stream_sensor_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings from a folder of parquet files as a stream, oldest files first."""
    return stream_folder(spark, path, SENSOR_SCHEMA, max_files_per_trigger)


STREAM_WORD_COUNT_SQL = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
t AS (SELECT rtrim(line, ' ') AS l FROM lines)
SELECT word, count(*) AS occurrences FROM (SELECT unnest(string_split(l, ' ')) AS word FROM t WHERE l <> '')
GROUP BY word
"""

SENSOR_CSV_SINK_SQL = """
SELECT trim(sensor_id) AS sensor_id, ts, vc FROM sensor_readings WHERE trim(sensor_id) = 'ws_0000000'
"""

SENSOR_DB_APPEND_SQL = "SELECT trim(sensor_id) AS sensor_id, ts, vc FROM sensor_readings"

SENSOR_TOPIC_RELAY_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key, trim(sensor_id) || ',' || ts || ',' || coalesce(CAST(vc AS VARCHAR), '') AS value
FROM sensor_readings WHERE trim(sensor_id) = 'ws_0000000'
"""

CITY_ENRICH_STREAM_SQL = """
WITH d AS (SELECT city_id, city_name FROM (SELECT city_id, city_name,
           row_number() OVER (PARTITION BY city_id ORDER BY ts DESC, city_name DESC) AS rn FROM city_versions) WHERE rn = 1)
SELECT m.seq, m.user_id, m.user_name, m.city_id, m.ts, d.city_name FROM user_moves m JOIN d ON m.city_id = d.city_id
"""


def sensor_tumbling_window_stream(spark: SparkSession, folder: str, size: int = 5,
                                  delay: str = "2 seconds") -> DataFrame:
    """Per-sensor 5-second window values kept by a stream with a 2-second watermark.

    Each micro-batch upserts the windows that changed; windows older than the
    watermark leave the state, and readings for them are dropped.  Returns
    each window's final values.
    """
    base = work_dir(spark, "sensor_tumbling_window_stream")
    readings = clean_readings(stream_table(spark, folder, "sensor_readings"))
    windows = tumbling_stream(readings, ["sensor_id"], "ts", size, window_aggregates(), delay)
    return current_rows(windows, base, ["sensor_id", "window_start"])


def sensor_sliding_window_stream(spark: SparkSession, folder: str, size: int = 15, slide: int = 5,
                                 delay: str = "2 seconds") -> DataFrame:
    """Per-sensor 15-second windows sliding every 5 seconds, kept by a stream with a 2-second
    watermark; each reading updates the three windows it falls in.  Returns each window's
    final values."""
    base = work_dir(spark, "sensor_sliding_window_stream")
    readings = clean_readings(stream_table(spark, folder, "sensor_readings"))
    windows = sliding_stream(readings, ["sensor_id"], "ts", size, slide, window_aggregates(), delay)
    return current_rows(windows, base, ["sensor_id", "window_start"])


def sensor_running_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running water-level sums and counts per sensor from keyed state on a stream.

    Every reading gets one output row; the totals live in per-sensor state
    across micro-batches and restarts, and the file sink lands each batch once.
    """
    base = work_dir(spark, "sensor_running_totals_stream")
    readings = clean_readings(stream_table(spark, folder, "sensor_readings"))
    run_available(append_files(running_totals_stream(readings), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema(RUNNING_SCHEMA).parquet(f"{base}/out")


def sensor_rolling_reduce_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum level with the first reading's time, and running minimum level with
    the newest reading's time, kept per sensor in stream state across batches and restarts."""
    base = work_dir(spark, "sensor_rolling_reduce_stream")
    readings = clean_readings(stream_table(spark, folder, "sensor_readings"))
    run_available(append_files(rolling_stream(readings), f"{base}/out", f"{base}/checkpoint"))
    rolled = spark.read.schema(ROLLING_SCHEMA).parquet(f"{base}/out")
    return rolled.select("seq", "sensor_id", "first_ts", "max_vc", "ts", "min_vc")


def sensor_retract_changelog_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The retract/add changelog of per-sensor count and level sum, emitted by a stream.

    Each reading retracts the sensor's previous aggregate (``is_add`` false)
    and adds the new one; the first reading of a sensor only adds.
    """
    base = work_dir(spark, "sensor_retract_changelog_stream")
    readings = clean_readings(stream_table(spark, folder, "sensor_readings"))
    changelog = changelog_from_rolling(rolling_stream(readings))
    run_available(append_files(changelog, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema("seq BIGINT, sensor_id STRING, is_add BOOLEAN, cnt BIGINT, sum_vc BIGINT") \
        .parquet(f"{base}/out")



def _fired(spark: SparkSession, folder: str, name: str, state: str, step, result: str) -> DataFrame:
    """Run the readings through ``step`` as a stream and end it; the firings."""
    base = work_dir(spark, name)
    readings = clean_readings(stream_table(spark, folder, "sensor_readings")).drop("temp")
    run_available(carry(readings, base, state, step, f"{base}/checkpoint"))
    close(spark, base, state, step)
    return spark.read.schema(result).parquet(f"{base}/firings").drop(BATCH_COL)


def sensor_window_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Every firing of the 5-second windows; dropped readings are written next to them."""
    return _fired(spark, folder, "sensor_window_firings", WINDOW_STATE, window_firings(), WINDOW_FIRINGS)


def sensor_session_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Every firing of the sessions split by 5-second gaps; dropped readings are written next to them."""
    return _fired(spark, folder, "sensor_session_firings", SESSION_STATE, session_firings(), SESSION_FIRINGS)


def sensor_count_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Moving totals, groups of five, and the last five at every second reading of each sensor."""
    base = work_dir(spark, "sensor_count_monitor")
    readings = clean_readings(stream_table(spark, folder, "sensor_readings")).drop("temp")
    run_available(carry(readings, base, MONITOR_STATE, reading_monitor(), f"{base}/checkpoint"))
    return spark.read.schema(MONITOR_RESULT).parquet(f"{base}/results").drop(BATCH_COL)


SENSOR_COUNT_MONITOR_SQL = SENSOR_BASE_SQL + """
, r AS (SELECT seq, sensor_id, row_number() OVER w AS n, count(*) OVER three AS n3, CAST(sum(vc) OVER three AS BIGINT) AS s3,
               CAST(sum(vc) OVER five AS BIGINT) AS s5 FROM s
        WINDOW w AS (PARTITION BY sensor_id ORDER BY seq),
               three AS (PARTITION BY sensor_id ORDER BY seq ROWS 2 PRECEDING),
               five AS (PARTITION BY sensor_id ORDER BY seq ROWS 4 PRECEDING))
SELECT 'moving' AS kind, seq, sensor_id, n, n3 AS readings, s3 AS sum_vc FROM r
UNION ALL SELECT 'group', seq, sensor_id, n, 5, s5 FROM r WHERE n % 5 = 0
UNION ALL SELECT 'sliding', seq, sensor_id, n, 5, s5 FROM r WHERE n >= 5 AND n % 2 = 1
"""


def city_latest_join_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Moves with the newest city name that had arrived by then, an hour after the version's own time."""
    base = work_dir(spark, "city_latest_join_stream")
    names = [part.split()[0] for part in ARRIVAL.split(", ")]
    moves = stream_table(spark, folder, "user_moves").withColumns(
        {"city_name": F.lit(None).cast("string"), "is_version": F.lit(False)})
    versions = stream_table(spark, folder, "city_versions").withColumns(
        {"seq": F.lit(None).cast("bigint"), "user_name": F.lit(None).cast("string"), "is_version": F.lit(True)})
    rows = moves.select(*names).unionByName(versions.select(*names))
    run_available(carry(rows, base, VERSION_STATE, latest_versions(), f"{base}/checkpoint"))
    return spark.read.schema(LATEST_RESULT).parquet(f"{base}/moves").drop(BATCH_COL)


CITY_LATEST_JOIN_STREAM_SQL = """
WITH c AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS clock FROM user_moves)
SELECT seq, user_name, city_id, ts, version_ts, city_name FROM (
  SELECT c.*, v.ts AS version_ts, v.city_name, row_number() OVER (PARTITION BY seq ORDER BY v.ts DESC, v.city_name DESC) AS rn
  FROM c JOIN city_versions v ON c.city_id = v.city_id AND v.ts + 3600000 <= c.clock) WHERE rn = 1
"""
