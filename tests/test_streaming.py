"""Streams equal their batch forms, across restarts from a checkpoint."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from eventide.operators.aggregates import word_count
from eventide.operators.reconcile import payments_of, receipts_of, reconcile_alerts
from eventide.plans.sensors import clean_readings, running_totals
from eventide.plans.streams import (resumable_counts, resumable_counts_result, sensor_db_append, stream_sensor_folder,
                                    stream_word_count_to, word_table)
from eventide.sources.tables import TABLE_SCHEMAS, read_table, stream_folder
from eventide.streaming.runner import append_files, run_available
from eventide.streaming.stateful import (END_KEY, END_TIME, reconcile_alerts_stream,
                                         running_totals_stream)
from tests.oracle import normalize


def _stage(df, path, parts, order):
    """Write ``df`` as ``parts`` files in ``order`` and return their names in that order."""
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(path)
    return sorted(f for f in os.listdir(path) if f.startswith("part-"))


def _feed(src, dst, names):
    """Add files to a streamed folder; their modification times follow ``names`` order,
    which is the order a file stream reads them in."""
    os.makedirs(dst, exist_ok=True)
    start = 1_700_000_000 + len(os.listdir(dst)) * 10
    for i, n in enumerate(names):
        target = os.path.join(dst, n)
        shutil.copyfile(os.path.join(src, n), target)
        os.utime(target, (start + i * 10, start + i * 10))


def _same(a, b):
    key = lambda r: tuple(normalize(v) for v in r)
    return sorted(map(key, a.collect()), key=repr) == sorted(map(key, b.collect()), key=repr)


def test_word_count_stream_resumes(spark, data_root):
    tmp = tempfile.mkdtemp()
    docs = read_table(spark, f"{data_root}/sf0.001", "documents")
    names = _stage(docs, f"{tmp}/staged", 4, "doc_id")
    _feed(f"{tmp}/staged", f"{tmp}/feed", names[:2])
    schema = TABLE_SCHEMAS["documents"]
    stream_word_count_to(stream_folder(spark, f"{tmp}/feed", schema, 1), f"{tmp}/out", f"{tmp}/ck")
    _feed(f"{tmp}/staged", f"{tmp}/feed", names[2:])
    stream_word_count_to(stream_folder(spark, f"{tmp}/feed", schema, 1), f"{tmp}/out", f"{tmp}/ck")
    assert _same(word_table(f"{tmp}/out").read(spark), word_count(docs))


def test_resumable_counts(spark, data_root):
    tmp = tempfile.mkdtemp()
    readings = read_table(spark, f"{data_root}/odd", "sensor_readings")
    names = _stage(readings, f"{tmp}/staged", 3, "seq")
    _feed(f"{tmp}/staged", f"{tmp}/feed", names[:1])
    resumable_counts(stream_sensor_folder(spark, f"{tmp}/feed", 1), f"{tmp}/out", f"{tmp}/ck")
    _feed(f"{tmp}/staged", f"{tmp}/feed", names[1:])
    resumable_counts(stream_sensor_folder(spark, f"{tmp}/feed", 1), f"{tmp}/out", f"{tmp}/ck")
    want = clean_readings(readings).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("sum_vc"))
    assert _same(resumable_counts_result(spark, f"{tmp}/out"), want)


def test_running_totals_state_across_runs(spark, data_root):
    tmp = tempfile.mkdtemp()
    readings = read_table(spark, f"{data_root}/sf0.001", "sensor_readings")
    names = _stage(readings, f"{tmp}/staged", 4, "seq")
    for part in (names[:2], names[2:]):
        _feed(f"{tmp}/staged", f"{tmp}/feed", part)
        stream = clean_readings(stream_sensor_folder(spark, f"{tmp}/feed", 1))
        run_available(append_files(running_totals_stream(stream), f"{tmp}/out", f"{tmp}/ck"))
    assert _same(spark.read.parquet(f"{tmp}/out"), running_totals(clean_readings(readings)))


def test_reconcile_alerts_stream_equals_batch(spark, data_root):
    tmp = tempfile.mkdtemp()
    folder = f"{data_root}/sf0.01"
    events, receipts = read_table(spark, folder, "order_events"), read_table(spark, folder, "receipts")
    pays = payments_of(events).select("tx_id", F.col("pay_ts").alias("ts"))
    recs = receipts_of(receipts).select("tx_id", F.col("receipt_ts").alias("ts"))
    end = spark.createDataFrame([(END_KEY, END_TIME)], "tx_id STRING, ts BIGINT")
    for name, df in (("pays", pays), ("recs", recs)):
        _stage(df, f"{tmp}/{name}", 3, "ts")
        end.write.mode("append").parquet(f"{tmp}/{name}")
    schema = "tx_id STRING, ts BIGINT"
    alerts = reconcile_alerts_stream(stream_folder(spark, f"{tmp}/pays", schema),
                                     stream_folder(spark, f"{tmp}/recs", schema), delay="1 hour")
    run_available(append_files(alerts, f"{tmp}/out", f"{tmp}/ck"))
    run_available(append_files(alerts, f"{tmp}/out", f"{tmp}/ck"))  # the end marker's deadlines fire
    got = spark.read.parquet(f"{tmp}/out")
    assert got.count() == got.distinct().count()
    assert _same(got, reconcile_alerts(events, receipts))


def test_readings_reach_a_database_in_a_shared_folder_given_as_uri(spark, monkeypatch):
    tmp = tempfile.mkdtemp()
    spark.createDataFrame([(0, " a ", 5, 1, 0.5), (1, " a ", 5, 1, 0.5), (2, "b", 6, None, None)],
                          TABLE_SCHEMAS["sensor_readings"]).write.parquet(f"{tmp}/sensor_readings.parquet")
    monkeypatch.setattr("eventide.session.shared_dir", lambda spark: f"file://{tmp}/shared")
    rows = sensor_db_append(spark, tmp).collect()
    assert sorted(map(tuple, rows)) == [("a", 5, 1), ("a", 5, 1), ("b", 6, None)]


def test_rolling_state_and_changelog(spark, data_root):
    from eventide.plans.sensors import retract_changelog
    from eventide.operators.sequence import running_aggregates
    from eventide.streaming.stateful import changelog_from_rolling, rolling_stream
    tmp = tempfile.mkdtemp()
    readings = read_table(spark, f"{data_root}/odd", "sensor_readings")
    names = _stage(readings, f"{tmp}/staged", 4, "seq")
    for part in (names[:2], names[2:]):
        _feed(f"{tmp}/staged", f"{tmp}/feed", part)
        stream = clean_readings(stream_sensor_folder(spark, f"{tmp}/feed", 1))
        run_available(append_files(rolling_stream(stream), f"{tmp}/out", f"{tmp}/ck"))
    rolled = spark.read.parquet(f"{tmp}/out")
    want = running_aggregates(clean_readings(readings), ["sensor_id"], "seq",
                              {"first_ts": ("first", "ts"), "max_vc": ("max", "vc"), "min_vc": ("min", "vc")})
    assert _same(rolled.select("seq", "first_ts", "max_vc", "min_vc"), want.select("seq", "first_ts", "max_vc", "min_vc"))
    assert _same(changelog_from_rolling(rolled), retract_changelog(clean_readings(readings)))


def test_cleaning_streams_keep_rejects(spark, data_root):
    from eventide.operators.clickstream import clean_trace, rejected_messages
    from eventide.operators.logs import clean_log_events
    from eventide.streaming.cleaning import log_etl_stream, trace_clean_to_table
    tmp = tempfile.mkdtemp()
    folder = f"{data_root}/odd"
    logs = read_table(spark, folder, "app_logs")
    _stage(logs, f"{tmp}/logs", 2, "event_id")
    writer = log_etl_stream(stream_folder(spark, f"{tmp}/logs", TABLE_SCHEMAS["app_logs"], 1),
                            f"{tmp}/kept", f"{tmp}/dropped", f"{tmp}/counts", f"{tmp}/ck_logs")
    run_available(writer)
    kept = spark.read.parquet(f"{tmp}/kept").drop("_batch")
    assert _same(kept, clean_log_events(logs))
    totals = spark.read.parquet(f"{tmp}/counts").agg(F.sum("kept"), F.sum("dropped")).first()
    assert (totals[0], totals[1]) == (kept.count(), logs.count() - kept.count())
    records = read_table(spark, folder, "trace_records")
    _stage(records, f"{tmp}/trace", 2, "kafka_offset")
    stream = stream_folder(spark, f"{tmp}/trace", TABLE_SCHEMAS["trace_records"])
    for w in trace_clean_to_table(stream, f"{tmp}/clean", f"{tmp}/rejects", f"{tmp}/ck_trace"):
        run_available(w)
    assert _same(spark.read.parquet(f"{tmp}/clean"), clean_trace(records))
    assert _same(spark.read.parquet(f"{tmp}/rejects"), rejected_messages(records))
