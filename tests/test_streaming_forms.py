"""Native streaming windows, joins and reports equal their batch forms on ordered replays."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators import clickstream as C
from eventide.operators.windows import session_windows, sliding_windows, tumbling_windows
from eventide.plans import trace
from eventide.plans.sensors import clean_readings
from eventide.sources.tables import TABLE_SCHEMAS, read_table, stream_folder
from eventide.streaming import operators as S
from eventide.streaming.runner import append_files, latest_rows, run_available, upsert_by_batch
from tests.oracle import normalize

END_SECONDS = 7258118400  # a far-future time that closes every open window


def _rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def _ordered_folder(df, path, order, parts=3):
    """Write ``df`` in ``order`` as files whose modification times follow that order."""
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(path + "_tmp")
    names = sorted(n for n in os.listdir(path + "_tmp") if n.startswith("part-"))
    os.makedirs(path)
    for i, n in enumerate(names):
        shutil.copyfile(f"{path}_tmp/{n}", f"{path}/{n}")
        os.utime(f"{path}/{n}", (1_700_000_000 + i * 10,) * 2)
    return len(names)


def _aggs():
    return {"readings": F.count(F.lit(1)), "sum_vc": F.sum(F.col("vc").cast("bigint")),
            "max_temp": F.max("temp")}


def test_time_windows_stream(spark, data_root):
    tmp = tempfile.mkdtemp()
    readings = clean_readings(read_table(spark, f"{data_root}/sf0.001", "sensor_readings"))
    end = spark.createDataFrame([(10 ** 12, "\u0000end", END_SECONDS, None, None)], readings.schema)
    n = _ordered_folder(readings, f"{tmp}/in", "ts")
    end.coalesce(1).write.parquet(f"{tmp}/end")
    shutil.copyfile([f"{tmp}/end/{f}" for f in os.listdir(f"{tmp}/end") if f.startswith("part-")
                     and f.endswith(".parquet")][0], f"{tmp}/in/zz-end.parquet")
    os.utime(f"{tmp}/in/zz-end.parquet", (1_700_000_000 + n * 10,) * 2)
    cases = {
        "tumbling": (lambda s: S.tumbling_stream(s, ["sensor_id"], "ts", 5, _aggs()),
                     tumbling_windows(readings, ["sensor_id"], "ts", 5, _aggs())),
        "sliding": (lambda s: S.sliding_stream(s, ["sensor_id"], "ts", 15, 5, _aggs()),
                    sliding_windows(readings, ["sensor_id"], "ts", 15, 5, _aggs())),
        "session": (lambda s: S.session_stream(s, ["sensor_id"], "ts", 5, _aggs()),
                    session_windows(readings, ["sensor_id"], "ts", 5, _aggs())
                    .select("sensor_id", "session_start", "session_end", "readings", "sum_vc", "max_temp")),
    }
    for name, (make, want) in cases.items():
        stream = stream_folder(spark, f"{tmp}/in", TABLE_SCHEMAS["sensor_readings"], 1)
        run_available(append_files(make(stream), f"{tmp}/{name}", f"{tmp}/ck_{name}"))
        got = spark.read.parquet(f"{tmp}/{name}").where(F.col("sensor_id") != "\u0000end")
        assert _rows(got) == _rows(want), name


def _click_move_streams(spark, tmp, folder):
    clicks = read_table(spark, folder, "ad_clicks")
    moves = read_table(spark, folder, "user_moves")
    clicks.unionByName(spark.createDataFrame([(-1, -1, None, "end", END_SECONDS)], clicks.schema)) \
        .write.parquet(f"{tmp}/clicks")
    moves.unionByName(spark.createDataFrame([(-1, -2, "end", -1, END_SECONDS * 1000)], moves.schema)) \
        .write.parquet(f"{tmp}/moves")
    c = stream_folder(spark, f"{tmp}/clicks", TABLE_SCHEMAS["ad_clicks"]).select(
        "user_id", "ad_id", F.col("ts").alias("click_ts"), (F.col("ts") * 1000).alias("click_ms"))
    m = stream_folder(spark, f"{tmp}/moves", TABLE_SCHEMAS["user_moves"]).select(
        "user_id", F.col("seq").alias("move_seq"), F.col("ts").alias("move_ts"))
    return c, m


def test_trace_reports_stream(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tmp = tempfile.mkdtemp()
    records = read_table(spark, folder, "trace_records")
    _ordered_folder(records.withColumn("_o", F.coalesce(
        F.try_to_timestamp(F.get_json_object("value", "$.time"), F.lit("yyyy-MM-dd HH:mm:ss")),
        F.col("kafka_ts"))), f"{tmp}/in", "_o", parts=4)
    schema = TABLE_SCHEMAS["trace_records"] + ", _o TIMESTAMP"
    clean = S.trace_clean_stream(stream_folder(spark, f"{tmp}/in", schema, 1))
    run_available(upsert_by_batch(S.sku_daily_stream(clean), f"{tmp}/sku", f"{tmp}/ck_sku"))
    keys = ["date_key", "app_id", "app_version", "sku_id"]
    got = latest_rows(spark, f"{tmp}/sku", keys)
    want = C.sku_daily(C.clean_trace(records))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_daily_app_report_stream_equals_the_batch_report(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = trace.trace_app_daily_stream(spark, folder)
    want = trace.trace_app_daily(spark, folder)
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_cleaning_stream_appends_the_cleaned_events(spark, data_root):
    folder = f"{data_root}/odd"
    got = trace.trace_clean_stream(spark, folder)
    want = trace.trace_clean(spark, folder)
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_revised_and_sku_reports_stream_equal_the_batch_reports(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for stream_job, batch_job in ((trace.trace_app_daily_orders_stream, trace.trace_app_daily_orders),
                                  (trace.trace_sku_daily_stream, trace.trace_sku_daily)):
        got, want = stream_job(spark, folder), batch_job(spark, folder)
        assert got.columns == want.columns
        assert _rows(got) == _rows(want)


def test_user_reports_stream_equal_the_batch_reports_with_sketched_devices(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for stream_job, batch_job, key in ((trace.trace_user_daily_stream, trace.trace_user_daily, "date_key"),
                                       (trace.trace_user_hourly_stream, trace.trace_user_hourly, "hour_key")):
        got, want = stream_job(spark, folder), batch_job(spark, folder)
        assert got.columns == want.columns
        exact = [c for c in want.columns if c != "device_cnt"]
        assert _rows(got.select(*exact)) == _rows(want.select(*exact))
        keys = [key, "app_id", "app_version", "userid"]
        pairs = got.alias("g").join(want.alias("w"), [got[k].eqNullSafe(want[k]) for k in keys]) \
            .select(F.col("g.device_cnt").alias("g"), F.col("w.device_cnt").alias("w")).collect()
        assert len(pairs) == want.count()
        assert all(abs(p["g"] - p["w"]) <= 0.1 * p["w"] for p in pairs)


def test_published_report_stream_ends_with_the_batch_messages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = trace.trace_report_publish_stream(spark, folder)
    want = trace.trace_report_publish(spark, folder)
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_exact_daily_report_streams_equal_the_batch_report(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        got = trace.trace_app_daily_exact_stream(spark, folder)
        want = trace.trace_app_daily_exact(spark, folder)
        assert got.columns == want.columns
        assert _rows(got) == _rows(want)


def test_sensor_window_and_running_total_streams_equal_the_batch_jobs(spark, data_root):
    from eventide.plans import sensors, streams

    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        for stream_job, batch_job in ((streams.sensor_tumbling_window_stream, sensors.sensor_tumbling_window),
                                      (streams.sensor_sliding_window_stream, sensors.sensor_sliding_window),
                                      (streams.sensor_running_totals_stream, sensors.sensor_running_totals)):
            got, want = stream_job(spark, folder), batch_job(spark, folder)
            assert got.columns == want.columns
            assert _rows(got) == _rows(want)


def test_rolling_reduce_and_changelog_streams_equal_the_batch_jobs(spark, data_root):
    from eventide.plans import sensors, streams

    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        for stream_job, batch_job in ((streams.sensor_rolling_reduce_stream, sensors.sensor_rolling_reduce),
                                      (streams.sensor_retract_changelog_stream, sensors.sensor_retract_changelog)):
            got, want = stream_job(spark, folder), batch_job(spark, folder)
            assert got.columns == want.columns
            assert _rows(got) == _rows(want)


def test_log_cleaning_stream_keeps_the_batch_events(spark, data_root):
    from eventide.plans import logs

    folder = f"{data_root}/odd"
    got, want = logs.log_etl_streamed(spark, folder), logs.log_etl(spark, folder)
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("name", ["trace_user_hourly_stream", "trace_user_daily_stream"])
def test_a_user_takes_little_state(spark, data_root, name):
    getattr(trace, name)(spark, f"{data_root}/sf0.01")
    base = max(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/eventide/{name}-*"), key=os.path.getmtime)
    for operator in (0, 1):
        state = spark.read.format("statestore").option("operatorId", operator).option("batchId", 0).load(f"{base}/checkpoint")
        assert state.agg(F.median(F.length(F.to_json("value")))).first()[0] < 1000


def test_small_distinct_counts_of_few_many_empty_and_null_values(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") < 5, "few").otherwise("many").alias("k"),
                                      F.when(F.col("id") == 0, "").when(F.col("id") != 1, F.col("id").cast("string")).alias("v"))
    got = {r.k: r.n for r in rows.union(rows).groupBy("k").agg(C.small_distinct_count(F.col("v")).alias("n")).collect()}
    assert got["few"] == 4 and abs(got["many"] - 19_995) < 0.08 * 19_995
