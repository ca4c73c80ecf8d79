"""Streams that carry state from batch to batch: hand-worked rows, cut into batches in other places."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators.clickstream import purchase_funnel, user_retention
from eventide.operators.reconcile import daily_settlement
from eventide.sources.tables import stream_folder
from eventide.sources.topics import decode_csv, quoted_csv_value
from eventide.streaming import carried
from eventide.streaming.cleaning import decode_topic
from eventide.streaming.keyed_table import KeyedTable
from eventide.streaming.operators import reconcile_stream
from eventide.streaming.runner import append_files, run_available
from eventide.streaming.stateful import END_KEY, END_TIME, in_arrival_order, reconcile_alerts_stream


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def fed(spark, base, step, state, rows, row_schema, cuts, end=True):
    """Run ``rows`` through ``step``, one batch and one restart for each part between the cuts."""
    for first, last in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[first:last], row_schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
        run_available(carried.carry(stream_folder(spark, f"{base}/in", row_schema), base, state, step, f"{base}/checkpoint"))
    if end:
        carried.close(spark, base, state, step)
    return lambda name, columns: rows_of(spark.read.parquet(f"{base}/{name}").select(*columns))


SESSION_COLUMNS = ["sensor_id", "session_start", "session_end", "late", "readings", "sum_vc"]
SESSIONS = [
    (1, "a", 10, 1), (2, "a", 13, None),  # one session, 10 to 18
    (3, "a", 21, 4),  # after it; the watermark becomes 19 and the first session fires
    (4, "a", 17, 2),  # late, but it touches both: 10 to 26, not over yet
    (5, "b", 29, 3),  # the watermark becomes 27: the merged session fires
    (6, "a", 20, 5),  # late again, and it fires at once
    (7, "a", 5, 9),  # touches the session from 10 on, which is still remembered
    (8, "c", 12, 9),  # too late, and there is no session to touch
]


@pytest.mark.parametrize("cuts", [[], [4], [1, 3, 5, 6]])
def test_sessions_merge_and_fire_again(spark, tmp_path, cuts):
    read = fed(spark, str(tmp_path), carried.session_firings(), carried.SESSION_STATE, SESSIONS, carried.READING, cuts)
    assert read("firings", SESSION_COLUMNS) == sorted([
        ("a", 10, 18, False, 2, 1), ("a", 10, 26, False, 4, 7), ("a", 10, 26, True, 5, 12), ("a", 5, 26, True, 6, 21),
        ("b", 29, 34, False, 1, 3)], key=str)
    assert read("dropped", ["seq"]) == [(8,)]


WINDOWS = [(1, "a", 11, 5), (2, "a", 17, 1), (3, "a", 14, 2), (4, "a", 12, None), (5, "b", 10, 3), (6, "a", 19, 4), (7, "a", 13, 9)]


@pytest.mark.parametrize("cuts", [[2], [1, 3, 4, 6]])
def test_windows_fire_again_for_late_readings(spark, tmp_path, cuts):
    read = fed(spark, str(tmp_path), carried.window_firings(), carried.WINDOW_STATE, WINDOWS, carried.READING, cuts)
    assert read("firings", ["sensor_id", "window_start", "firing", "late", "seq", "readings", "sum_vc"]) == sorted([
        ("a", 10, 1, False, None, 1, 5), ("a", 10, 2, True, 3, 2, 7), ("a", 10, 3, True, 4, 3, 7),
        ("b", 10, 1, True, 5, 1, 3), ("a", 15, 1, False, None, 2, 5)], key=str)
    assert read("dropped", ["seq"]) == [(7,)]


def test_monitor_counts_on_across_batches(spark, tmp_path):
    rng = random.Random(2)
    rows = [(k, rng.choice(["a", "a", "b"]), k, rng.choice([None, k])) for k in range(40)]
    read = fed(spark, str(tmp_path), carried.reading_monitor(), carried.MONITOR_STATE, rows, carried.READING, [1, 9, 11, 30], False)
    want, seen = [], {"a": [], "b": []}
    for seq, sensor, _, vc in rows:
        seen[sensor].append(vc)
        n = len(seen[sensor])
        for kind, size, due in (("moving", 3, True), ("group", 5, n % 5 == 0), ("sliding", 5, n >= 5 and n % 2 == 1)):
            if due:
                some = [x for x in seen[sensor][-size:] if x is not None]
                want.append((kind, seq, sensor, n, min(n, size), sum(some) if some else None))
    assert read("results", ["kind", "seq", "sensor_id", "n", "readings", "sum_vc"]) == sorted(want, key=str)


def test_moves_take_the_newest_version_that_has_arrived(spark, tmp_path):
    move = lambda seq, city, ts: (seq, f"u{seq}", city, ts, None, False)
    version = lambda city, ts, name: (None, None, city, ts, name, True)
    rows = [version(1, 0, "old"), version(1, 50, "new"), move(1, 1, 5), move(2, 1, 12), move(3, 1, 8), move(4, 2, 20),
            version(2, 40, "two"), move(5, 1, 60), move(6, 2, 45)]
    for name, cuts in (("whole", [7]), ("cut", [3, 5, 7, 8])):
        read = fed(spark, f"{tmp_path}/{name}", carried.latest_versions(10), carried.VERSION_STATE, rows, carried.ARRIVAL, cuts, False)
        assert read("moves", ["seq", "ts", "version_ts", "city_name"]) == [
            (2, 12, 0, "old"), (3, 8, 0, "old"), (5, 60, 50, "new"), (6, 45, 40, "two")]


def test_pairs_wait_without_limit(spark, tmp_path):
    pay, receipt = "tx_id STRING, order_id BIGINT, pay_ts BIGINT, ended BOOLEAN", "tx_id STRING, channel STRING, receipt_ts BIGINT, ended BOOLEAN"
    parts = [([("a", 1, 100, False), ("b", 2, 5, False)], [("c", "card", 900000, False)]),
             ([("a", 1, 100, False), ("c", 3, 7, False)], [("a", "card", 104, False), ("a", "bank", 300, False)]),
             ([("end", 0, 0, True)], [("d", None, 1, False), ("end", None, 0, True)]), ([], [])]
    for pays, receipts in parts:
        for name, rows, schema in (("pays", pays, pay), ("receipts", receipts, receipt)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        pairs = reconcile_stream(stream_folder(spark, f"{tmp_path}/pays", pay), stream_folder(spark, f"{tmp_path}/receipts", receipt))
        run_available(append_files(pairs, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    found = spark.read.parquet(f"{tmp_path}/out")
    assert rows_of(found) == sorted([
        ("a", 1, 100, "card", 104, "matched"), ("a", 1, 100, "bank", 300, "matched_late"), ("c", 3, 7, "card", 900000, "matched_late"),
        ("b", 2, 5, None, None, "pay_only"), ("d", None, None, None, 1, "receipt_only")], key=str)
    day = daily_settlement(found).where("channel = 'card'").groupBy().sum("matched", "matched_late").first()
    assert tuple(day) == (1, 1)


def test_keyed_table_keeps_one_version_and_ignores_replays(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["k"], "k STRING, v INT", parts=3)
    batch = lambda *rows: spark.createDataFrame(rows, "k STRING, v INT")
    assert table.read(spark).collect() == []
    table.upsert(batch(("a", 1), ("b", 1), (None, 1)), 0)
    table.upsert(batch(("a", 2), ("c", 2), (None, 2)), 1)
    table.upsert(batch(("a", 9)), 1)  # replayed after a restart
    table.upsert(batch(), 2)
    assert rows_of(table.read(spark)) == [("a", 2), ("b", 1), ("c", 2), (None, 2)]


def test_messages_come_back_character_by_character(spark, tmp_path):
    schema = "seq BIGINT, sensor_id STRING, ts BIGINT, vc INT"
    texts = ["plain", "", None, ' a,"b"\\ \r\n\té ', '"', ",", "null"]
    readings = spark.createDataFrame([(k, text, -k, None if k % 2 else k) for k, text in enumerate(texts)], schema)
    messages = readings.select(quoted_csv_value(readings).cast("binary").alias("value"))
    assert rows_of(messages.select(decode_csv(F.col("value"), schema).alias("r")).select("r.*")) == rows_of(readings)
    bad = [b"1,a,2", b"1,a,2,3,4", b"x,a,2,3", b'1,"a,2,3', b'1,a"b,2,3', None]
    messages.unionByName(spark.createDataFrame([(x,) for x in bad], "value BINARY")).write.parquet(f"{tmp_path}/in")
    run_available(decode_topic(stream_folder(spark, f"{tmp_path}/in", "value BINARY"), schema, f"{tmp_path}/out", f"{tmp_path}/bad",
                               f"{tmp_path}/checkpoint"))
    assert rows_of(spark.read.parquet(f"{tmp_path}/out").select("seq", "sensor_id", "ts", "vc")) == rows_of(readings)
    assert {row.value and bytes(row.value) for row in spark.read.parquet(f"{tmp_path}/bad").collect()} == set(bad)


def test_funnel_and_retention_of_hand_worked_users(spark):
    show, click, cart, order = ("exposure_product", None), ("view_operate", "0"), ("view_operate", "2"), ("ordersubmit", None)
    visits = {"all": [(1, 1, show), (1, 1, click), (1, 2, cart), (3, 0, order)], "early": [(1, 5, click), (1, 9, show), (2, 1, cart)],
              "none": [(1, 1, click)], None: [(1, 1, show)]}
    rows = [(user, f"2024-05-0{day} 0{hour}:00:00", event, kind) for user, seen in visits.items() for day, hour, (event, kind) in seen]
    clean = spark.createDataFrame(rows, "userid STRING, t STRING, event STRING, operatetype STRING").withColumn(
        "time", F.to_timestamp("t")).withColumn("day", F.to_date("time"))
    assert [tuple(row)[1:] for row in purchase_funnel(clean).collect()] == [(2, 1, 1, 1)]
    assert sorted((row.day_no, row.users, round(row.retention, 3)) for row in user_retention(clean).collect()) == [
        (0, 3, 1.0), (1, 1, 0.333), (2, 1, 0.333)]


def test_a_receipt_hours_after_its_payment_is_not_taken_for_one_without(spark, tmp_path):
    schema, start = "tx_id STRING, ts BIGINT", 1_700_000_000
    runs = [([("a", start), ("b", start + 6900)], [("b", start + 6901)]),  # a's alert is due, and an hour has passed
            ([("a", start), ("c", start + 7000)], [("a", start + 7100), ("d", start + 7200)]),  # a's payment comes again
            ([(END_KEY, END_TIME)], [(END_KEY, END_TIME)])]
    for pays, receipts in runs:
        for name, rows in (("pays", pays), ("receipts", receipts)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        alerts = reconcile_alerts_stream(*(stream_folder(spark, f"{tmp_path}/{name}", schema) for name in ("pays", "receipts")))
        run_available(append_files(alerts, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [
        ("a", "receipt_late", start + 10), ("c", "receipt_late", start + 7010), ("d", "pay_late", start + 7205)]


def test_a_busy_sensor_takes_little_memory_in_a_batch():
    rows, size = 400_000, 10_000
    frames = (pd.DataFrame({"seq": np.arange(first + size, first, -1), "sensor_id": [f"sensor {k}" for k in range(size)],
                            "ts": first, "vc": pd.array([None, 7] * (size // 2), "Int32")}) for first in range(0, rows, size))
    tracemalloc.start()
    pieces = [(len(seq), seq[0], np.isnan(vc).sum()) for seq, ts, vc in in_arrival_order(frames)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * rows and max(n for n, *_ in pieces) < rows / 4
    assert [first for _, first, _ in pieces] == [1 + sum(n for n, *_ in pieces[:k]) for k in range(len(pieces))]
    assert sum(null for *_, null in pieces) == rows / 2
