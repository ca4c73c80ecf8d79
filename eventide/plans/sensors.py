"""Water-sensor jobs: totals, splits, time/count/session windows, running values, lateness.

Readings are cleaned the same way everywhere: ``sensor_id`` is trimmed of
spaces, ``ts`` is event time in epoch seconds and ``seq`` is arrival order.
Every row counts, redelivered readings included.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.sequence import framed_aggregates, row_numbers, running_aggregates
from eventide.operators.windows import (classify_lateness, count_windows, session_ids,
                                        session_windows, sliding_count_windows, sliding_windows,
                                        tumbling_windows)
from eventide.sources.tables import read_table

SENSOR_BASE_SQL = ("WITH s AS (SELECT seq, trim(sensor_id) AS sensor_id, ts, vc, temp "
                   "FROM sensor_readings)\n")


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings with ``sensor_id`` trimmed of spaces."""
    return readings.select("seq", F.trim(F.col("sensor_id")).alias("sensor_id"), "ts", "vc", "temp")


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return clean_readings(read_table(spark, folder, "sensor_readings"))


def _vc_sum():
    return F.sum(F.col("vc").cast("bigint"))


def sensor_global_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, water-level total and mean temperature of all readings."""
    r = read_table(spark, folder, "sensor_readings")
    return r.agg(F.count(F.lit(1)).alias("readings"), _vc_sum().alias("total_vc"),
                 F.avg("temp").alias("avg_temp"))


SENSOR_GLOBAL_STATS_SQL = """
SELECT count(*) AS readings, CAST(sum(vc) AS BIGINT) AS total_vc, avg(temp) AS avg_temp
FROM sensor_readings
"""


def filtered_totals(readings: DataFrame, min_vc: int = 20) -> DataFrame:
    """Per sensor: count and sum of readings with ``vc >= min_vc`` (works on streams too)."""
    kept = readings.where(F.col("vc") >= min_vc)
    return kept.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"), _vc_sum().alias("sum_vc"))


def sensor_filtered_totals(spark: SparkSession, folder: str, min_vc: int = 20) -> DataFrame:
    """Water-level totals per sensor over readings at or above ``min_vc``."""
    return filtered_totals(_readings(spark, folder), min_vc)


SENSOR_FILTERED_TOTALS_SQL = SENSOR_BASE_SQL + """
SELECT sensor_id, count(*) AS readings, CAST(sum(vc) AS BIGINT) AS sum_vc FROM s
WHERE vc >= 20 GROUP BY sensor_id
"""


def high_low_split(readings: DataFrame, threshold: float = 30.0,
                   select: Iterable[str] = ("high", "low")) -> DataFrame:
    """Label readings ``high`` (temp over ``threshold``) or ``low`` and keep the selected labels.

    Readings with a null temperature get no label and are left out.
    """
    label = F.when(F.col("temp") > threshold, "high").when(F.col("temp") <= threshold, "low")
    labelled = readings.select("seq", "sensor_id", "ts", "temp", label.alias("label"))
    return labelled.where(F.col("label").isin(list(select)))


def sensor_high_low_split(spark: SparkSession, folder: str) -> DataFrame:
    """Readings labelled high (temperature over 30) or low; both labels selected."""
    return high_low_split(_readings(spark, folder))


SENSOR_HIGH_LOW_SPLIT_SQL = SENSOR_BASE_SQL + """
SELECT seq, sensor_id, ts, temp, CASE WHEN temp > 30 THEN 'high' ELSE 'low' END AS label
FROM s WHERE temp IS NOT NULL
"""


def connect_streams(levels: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Merge a level stream and a temperature stream into one, tagged by origin.

    The two inputs have different columns; the missing ones are filled with
    nulls.  Works on tables and on streams.
    """
    a = levels.withColumn("origin", F.lit("level"))
    b = temperatures.withColumn("origin", F.lit("temp"))
    merged = a.unionByName(b, allowMissingColumns=True)
    return merged.select("origin", "seq", "sensor_id", "ts", F.col("vc").cast("int"),
                         F.col("temp").cast("double"))


def sensor_connect_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Level and temperature views of the readings merged into one stream tagged by origin."""
    r = _readings(spark, folder)
    return connect_streams(r.select("seq", "sensor_id", "ts", "vc"),
                           r.select("seq", "sensor_id", "ts", "temp"))


SENSOR_CONNECT_STREAMS_SQL = SENSOR_BASE_SQL + """
SELECT 'level' AS origin, seq, sensor_id, ts, vc, CAST(NULL AS DOUBLE) AS temp FROM s
UNION ALL
SELECT 'temp' AS origin, seq, sensor_id, ts, CAST(NULL AS INTEGER) AS vc, temp FROM s
"""


def window_aggregates():
    """Readings, water-level sum and peak temperature: the values of every sensor window."""
    return {"readings": F.count(F.lit(1)), "sum_vc": _vc_sum(), "max_temp": F.max("temp")}


def sensor_tumbling_window(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Readings, water-level sum and peak temperature per sensor and 5-second window."""
    return tumbling_windows(_readings(spark, folder), ["sensor_id"], "ts", size, window_aggregates())


SENSOR_TUMBLING_WINDOW_SQL = SENSOR_BASE_SQL + """
SELECT sensor_id, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start, count(*) AS readings,
       CAST(sum(vc) AS BIGINT) AS sum_vc, max(temp) AS max_temp
FROM s GROUP BY ALL
"""


def sensor_sliding_window(spark: SparkSession, folder: str, size: int = 15,
                          slide: int = 5) -> DataFrame:
    """Readings and water-level sum per sensor in 15-second windows sliding every 5 seconds."""
    return sliding_windows(_readings(spark, folder), ["sensor_id"], "ts", size, slide, window_aggregates())


SENSOR_SLIDING_WINDOW_SQL = SENSOR_BASE_SQL + """
SELECT sensor_id, window_start, count(*) AS readings, CAST(sum(vc) AS BIGINT) AS sum_vc,
       max(temp) AS max_temp
FROM (SELECT *, CAST(k * 5 AS BIGINT) AS window_start
      FROM s, unnest(range(CAST(floor((ts - 15) / 5) + 1 AS BIGINT),
                           CAST(floor(ts / 5) + 1 AS BIGINT))) AS t(k))
GROUP BY sensor_id, window_start
"""


def sensor_session_window(spark: SparkSession, folder: str, gap: int = 5) -> DataFrame:
    """Sensor sessions split by gaps longer than 5 seconds, with start, end and counts."""
    out = session_windows(_readings(spark, folder), ["sensor_id"], "ts", gap, window_aggregates())
    return out.select("sensor_id", "session_start", "session_end", "readings", "sum_vc", "max_temp")


SENSOR_SESSION_WINDOW_SQL = SENSOR_BASE_SQL + """
, g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) IS NULL
                         OR ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) > 5 THEN 1 ELSE 0 END AS new
        FROM s),
n AS (SELECT *, sum(new) OVER (PARTITION BY sensor_id ORDER BY ts
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT sensor_id, min(ts) AS session_start, max(ts) + 5 AS session_end, count(*) AS readings,
       CAST(sum(vc) AS BIGINT) AS sum_vc, max(temp) AS max_temp
FROM n GROUP BY sensor_id, sid
"""


def sensor_count_window(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """One result per five consecutive readings of a sensor in arrival order."""
    out = count_windows(_readings(spark, folder), ["sensor_id"], "seq", size,
                        {"first_seq": F.min("seq"), "last_seq": F.max("seq"),
                         "sum_vc": _vc_sum(), "max_temp": F.max("temp")})
    return out.select("sensor_id", "group_no", "first_seq", "last_seq", "sum_vc", "max_temp")


SENSOR_COUNT_WINDOW_SQL = SENSOR_BASE_SQL + """
SELECT sensor_id, group_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS sum_vc, max(temp) AS max_temp
FROM (SELECT *, CAST((row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 5 + 1 AS BIGINT)
                AS group_no FROM s)
GROUP BY sensor_id, group_no HAVING count(*) = 5
"""


def sensor_sliding_count_window(spark: SparkSession, folder: str, size: int = 5,
                                slide: int = 2) -> DataFrame:
    """The last five readings of a sensor, emitted at readings 5, 7, 9 and so on."""
    out = sliding_count_windows(_readings(spark, folder), ["sensor_id"], "seq", size, slide,
                                {"sum_vc": _vc_sum(), "max_temp": F.max("temp")})
    return out.select("sensor_id", "row_no", "seq", "sum_vc", "max_temp")


SENSOR_SLIDING_COUNT_WINDOW_SQL = SENSOR_BASE_SQL + """
SELECT sensor_id, row_no, seq, sum_vc, max_temp FROM (
  SELECT sensor_id, seq, row_number() OVER w AS row_no,
         CAST(sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc,
         max(temp) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS max_temp
  FROM s WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
WHERE row_no >= 5 AND (row_no - 5) % 2 = 0
"""


def sensor_window_apply(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """All water levels of a sensor's 10-second window, sorted, with their spread.

    A window of one sensor holds as many readings as the sensor sends in ten
    seconds, so its list stays small.
    """
    out = tumbling_windows(_readings(spark, folder), ["sensor_id"], "ts", size,
                           {"readings": F.count(F.lit(1)),
                            "vcs": F.sort_array(F.collect_list("vc"))})
    return out.withColumn("spread", F.array_max("vcs") - F.array_min("vcs"))


SENSOR_WINDOW_APPLY_SQL = SENSOR_BASE_SQL + """
SELECT sensor_id, CAST(floor(ts / 10) * 10 AS BIGINT) AS window_start, count(*) AS readings,
       coalesce(list_sort(list(vc) FILTER (WHERE vc IS NOT NULL)), CAST([] AS INTEGER[])) AS vcs,
       max(vc) - min(vc) AS spread
FROM s GROUP BY ALL
"""


def running_totals(readings: DataFrame) -> DataFrame:
    """Per sensor in arrival order: running water-level sum (0 while all null) and count."""
    out = running_aggregates(readings, ["sensor_id"], "seq",
                             {"_sum": ("sum", "vc"), "running_count": ("count_all", None)})
    return out.select("seq", "sensor_id", "ts", "vc",
                      F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint").alias("running_sum"),
                      F.col("running_count").cast("bigint"))


def sensor_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running water-level sum and reading count per sensor, one row per reading."""
    return running_totals(_readings(spark, folder))


RUNNING_TOTALS_NAMED_WINDOW_SQL = """
SELECT seq, sensor_id, ts, vc, CAST(coalesce(sum(vc) OVER w, 0) AS BIGINT) AS running_sum,
       count(*) OVER w AS running_count
FROM {view}
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_TOTALS_INLINE_SQL = """
SELECT seq, sensor_id, ts, vc,
       CAST(coalesce(sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_sum,
       count(*) OVER (PARTITION BY sensor_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM {view}
"""


def running_totals_sql(spark: SparkSession, view: str, named: bool = True) -> DataFrame:
    """The running totals written in SQL over a registered view, with a named or inline window.

    Convenient for ad-hoc use on small views; the window is partitioned by
    sensor only, so the plan of :func:`running_totals` is the one for large tables.
    """
    sql = RUNNING_TOTALS_NAMED_WINDOW_SQL if named else RUNNING_TOTALS_INLINE_SQL
    return spark.sql(sql.format(view=view))


SENSOR_RUNNING_TOTALS_SQL = SENSOR_BASE_SQL + RUNNING_TOTALS_NAMED_WINDOW_SQL.format(view="s")


def sensor_moving_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Water-level sum and count over each reading and the two before it of the same sensor."""
    numbered = row_numbers(_readings(spark, folder), ["sensor_id"], "seq", "_n")
    out = framed_aggregates(numbered, ["sensor_id"], "_n", 3,
                            {"moving_sum": _vc_sum(), "moving_count": F.count(F.lit(1))})
    return out.select("seq", "sensor_id", "ts", "vc", "moving_sum", "moving_count")


SENSOR_MOVING_TOTALS_SQL = SENSOR_BASE_SQL + """
SELECT seq, sensor_id, ts, vc, CAST(sum(vc) OVER w AS BIGINT) AS moving_sum, count(*) OVER w AS moving_count
FROM s WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def sensor_rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum level with the first reading's time, and running minimum level."""
    out = running_aggregates(_readings(spark, folder), ["sensor_id"], "seq",
                             {"first_ts": ("first", "ts"), "max_vc": ("max", "vc"),
                              "min_vc": ("min", "vc")})
    return out.select("seq", "sensor_id", "first_ts", "max_vc", "ts", "min_vc")


SENSOR_ROLLING_REDUCE_SQL = SENSOR_BASE_SQL + """
SELECT seq, sensor_id, first_value(ts) OVER w AS first_ts, max(vc) OVER w AS max_vc, ts, min(vc) OVER w AS min_vc
FROM s WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def retract_changelog(readings: DataFrame) -> DataFrame:
    """Changelog of a per-sensor count and water-level sum in arrival order.

    The first reading of a sensor adds its aggregate; every later reading
    retracts the previous aggregate (``is_add`` false) and adds the new one.
    """
    run = running_aggregates(readings, ["sensor_id"], "seq",
                             {"cnt": ("count_all", None), "sum_vc": ("sum", "vc"),
                              "_vals": ("count", "vc")})
    prev_vals = F.col("_vals") - F.when(F.col("vc").isNotNull(), 1).otherwise(0)
    prev_sum = F.when(prev_vals == 0, F.lit(None).cast("bigint")) \
        .otherwise(F.col("sum_vc") - F.coalesce(F.col("vc"), F.lit(0)))
    add = F.struct(F.lit(True).alias("is_add"), F.col("cnt").cast("bigint").alias("cnt"),
                   F.col("sum_vc").cast("bigint").alias("sum_vc"))
    retract = F.struct(F.lit(False).alias("is_add"), (F.col("cnt") - 1).cast("bigint").alias("cnt"),
                       prev_sum.cast("bigint").alias("sum_vc"))
    rows = F.when(F.col("cnt") == 1, F.array(add)).otherwise(F.array(retract, add))
    out = run.select("seq", "sensor_id", F.explode(rows).alias("_c"))
    return out.select("seq", "sensor_id", "_c.is_add", "_c.cnt", "_c.sum_vc")


def sensor_retract_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Retract-and-add changelog of a per-sensor count and water-level sum."""
    return retract_changelog(_readings(spark, folder))


SENSOR_RETRACT_CHANGELOG_SQL = SENSOR_BASE_SQL + """
, r AS (SELECT seq, sensor_id, vc, count(*) OVER w AS cnt, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc,
               CAST(sum(vc) OVER p AS BIGINT) AS prev_sum
        FROM s WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                      p AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, sensor_id, true AS is_add, cnt, sum_vc FROM r
UNION ALL
SELECT seq, sensor_id, false AS is_add, cnt - 1 AS cnt, prev_sum AS sum_vc FROM r WHERE cnt > 1
"""


def _lateness(spark: SparkSession, folder: str, size: int, delay: int, lateness: int) -> DataFrame:
    return classify_lateness(_readings(spark, folder), "seq", "ts", size, delay, lateness)


def sensor_window_lateness(spark: SparkSession, folder: str, size: int = 5, delay: int = 2,
                           lateness: int = 2) -> DataFrame:
    """Final 5-second window counts including late readings accepted within the lateness.

    A reading's watermark is the greatest time among readings that arrived
    before it minus the delay; readings past their window's end plus the
    allowed lateness are dropped here and go to :func:`sensor_late_side_output`.
    """
    marked = _lateness(spark, folder, size, delay, lateness).where(F.col("status") != "dropped")
    return marked.groupBy("sensor_id", "window_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("status") == "late", 1)).alias("late_readings"),
        _vc_sum().alias("sum_vc"))


_LATENESS_SQL = SENSOR_BASE_SQL + """
, m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
               CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start FROM s),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < window_start + 5 THEN 'on_time'
                     WHEN wm < window_start + 5 + 2 THEN 'late' ELSE 'dropped' END AS status FROM m)
"""

SENSOR_WINDOW_LATENESS_SQL = _LATENESS_SQL + """
SELECT sensor_id, window_start, count(*) AS readings, count(*) FILTER (WHERE status = 'late') AS late_readings,
       CAST(sum(vc) AS BIGINT) AS sum_vc
FROM c WHERE status <> 'dropped' GROUP BY sensor_id, window_start
"""


SENSOR_WINDOW_FIRINGS_SQL = _LATENESS_SQL + """
, f AS (SELECT sensor_id, window_start, false AS late, CAST(NULL AS BIGINT) AS seq, count(*) AS readings, CAST(sum(vc) AS BIGINT) AS sum_vc
        FROM c WHERE status = 'on_time' GROUP BY sensor_id, window_start
        UNION ALL
        SELECT sensor_id, window_start, true, seq, readings, sum_vc FROM (
          SELECT *, count(*) OVER w AS readings, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc FROM c WHERE status <> 'dropped'
          WINDOW w AS (PARTITION BY sensor_id, window_start ORDER BY seq)) WHERE status = 'late')
SELECT sensor_id, window_start, row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY seq NULLS FIRST) AS firing,
       late, seq, readings, sum_vc FROM f
"""


def sensor_late_side_output(spark: SparkSession, folder: str, size: int = 5, delay: int = 2,
                            lateness: int = 2) -> DataFrame:
    """Readings that arrive after their window closed for good (the side output)."""
    marked = _lateness(spark, folder, size, delay, lateness).where(F.col("status") == "dropped")
    return marked.select("seq", "sensor_id", "ts", "vc", "window_start")


SENSOR_LATE_SIDE_OUTPUT_SQL = _LATENESS_SQL + """
SELECT seq, sensor_id, ts, vc, window_start FROM c WHERE status = 'dropped'
"""


def sensor_session_lateness(spark: SparkSession, folder: str, gap: int = 5, delay: int = 2,
                            lateness: int = 2) -> DataFrame:
    """Gap sessions over the readings a watermarked stream would accept.

    A reading is accepted while its arrival watermark (greatest earlier time
    minus ``delay``) is below the end of its own session window ``ts + gap``
    plus ``lateness``; accepted late readings can bridge two sessions into
    one.  Output: one row per session (sensor, start, end = last time plus
    ``gap``) with its readings, late readings and level sum; dropped readings
    are left out, as :func:`sensor_late_side_output` lists them.
    """
    marked = _lateness(spark, folder, gap, delay, lateness)
    own_end = F.col("ts") + gap
    status = F.when(F.col("watermark").isNull() | (F.col("watermark") < own_end), "on_time") \
        .when(F.col("watermark") < own_end + lateness, "late").otherwise("dropped")
    accepted = marked.withColumn("status", status).where(F.col("status") != "dropped") \
        .drop("window_start", "watermark")
    tagged = session_ids(accepted, ["sensor_id"], "ts", gap)
    return tagged.groupBy("sensor_id", "session_start").agg(
        (F.max("ts") + gap).cast("bigint").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("status") == "late", 1)).alias("late_readings"),
        _vc_sum().alias("sum_vc"))
