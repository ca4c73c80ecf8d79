"""Jobs with no SQL statement of their result, checked against direct Python
computations on small tables built here (awkward rows included), against an
exact round trip, or against invariants their definition fixes."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import eventide.operators.sequence as sequence
from eventide.plans import logs, sensors, streams, trace
from eventide.sources.tables import TABLE_SCHEMAS, read_table, stream_table

# Made-up agent log bodies, with broken, partial and repeated ones.
LOG_BODIES = [
    '{"page":{"page_id":"home","during_time":7},"common":{"uid":"u1"}}',
    '{"page":{"page_id":"home","during_time":3},"common":{"uid":"u1"}}',
    '{"page":{"page_id":"home","during_time":12.5},"common":{"uid":"u2"}}',
    '{"page":{"page_id":"Home "},"common":{"uid":"u3"}}',
    '{"page":{"during_time":4},"common":{}}',
    '{"page":"home","common":{"uid":"u4"}}',
    '{"common":{"uid":"u5"}}',
    'not json',
    '{"page":{"page_id":"home"}} trailing',
    '',
    None,
    '{"page":{"page_id":"home","during_time":7},"common":{"uid":"u1"}}',
    '[1, 2]',
    '{"page":{"page_id":"cart","during_time":-2},"common":{"uid":7}}',
    '{"page":"{not an object","common":{"uid":"u6"}}',
]


def _as_text(value):
    return None if value is None else value if isinstance(value, str) else json.dumps(value)


def _page_time_by_hand(bodies):
    groups = {}
    for body in bodies:
        if body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("page"), dict):
            continue
        page = doc["page"]
        during = page.get("during_time")
        during = during if isinstance(during, int) and not isinstance(during, bool) else None
        common = doc.get("common") if isinstance(doc.get("common"), dict) else {}
        uid = _as_text(common.get("uid"))
        entry = groups.setdefault(_as_text(page.get("page_id")), [0, None, set()])
        entry[0] += 1
        if during is not None:
            entry[1] = (entry[1] or 0) + during
        if uid is not None:
            entry[2].add(uid)
    return {k: (n, total, len(users)) for k, (n, total, users) in groups.items()}


def test_page_time_matches_a_direct_count(spark, tmp_path):
    rows = [(i, None if b is None else bytearray(b.encode()), {"src": "agent"})
            for i, b in enumerate(LOG_BODIES)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["app_logs"]).write.parquet(str(tmp_path / "app_logs.parquet"))
    got = {r["page_id"]: (r["events"], r["total_during"], r["users"])
           for r in logs.log_page_time(spark, str(tmp_path)).collect()}
    assert got == _page_time_by_hand(LOG_BODIES)


def test_published_report_rows_parse_back_to_the_report(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = trace.trace_sku_daily(spark, folder)
    messages = trace.trace_report_publish(spark, folder)
    text_schema = ", ".join(f"{f.name} {'STRING' if f.name == 'last_time' else f.dataType.simpleString()}"
                            for f in report.schema.fields)
    parsed = messages.select(
        "key", F.size(F.json_object_keys("value")).alias("fields"),
        F.from_json("value", text_schema).alias("r")).select("key", "fields", "r.*")
    rows = parsed.withColumn("last_time", F.to_timestamp("last_time", "yyyy-MM-dd HH:mm:ss")).collect()
    assert all(r["fields"] == len(report.columns) for r in rows)
    assert all(r["key"] == r["sku_id"] for r in rows)
    back = sorted((tuple(r[c] for c in report.columns) for r in rows), key=repr)
    want = sorted((tuple(r) for r in report.collect()), key=repr)
    assert back == want


# Made-up documents, one list per file of the stream; odd spacing, blank lines and nulls.
DOCUMENT_FILES = [
    ["a b  c\nb a \n\n", None, "  lead\nx x x"],
    ["", "tail   ", "词 词\n"],
    ["a\na\na", " "],
]


def _words_by_hand(texts):
    counts = Counter()
    for text in texts:
        if text is None:
            continue
        for line in text.split("\n"):
            line = line.rstrip(" ")
            if line:
                counts.update(line.split(" "))
    return counts


def test_batch_word_counts_are_the_counts_of_each_batch(spark, tmp_path):
    table = tmp_path / "documents.parquet"
    table.mkdir()
    doc_id = 0
    for i, texts in enumerate(DOCUMENT_FILES):
        ids = list(range(doc_id, doc_id + len(texts)))
        doc_id += len(texts)
        pq.write_table(pa.table({
            "doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string()),
            "lang": pa.array(["xx"] * len(texts)), "source": pa.array(["test"] * len(texts)),
            "n_chars": pa.array([len(t or "") for t in texts], pa.int64())}), str(table / f"part-{i}.parquet"))
        os.utime(table / f"part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    out = streams.batch_word_count(spark, str(tmp_path), max_files_per_trigger=1).collect()
    batches = {}
    for r in out:
        batches.setdefault(r["batch_id"], Counter())[r["word"]] += r["occurrences"]
    want = [_words_by_hand(texts) for texts in DOCUMENT_FILES]
    assert sorted(map(sorted, (c.items() for c in batches.values()))) == \
        sorted(map(sorted, (c.items() for c in want if c)))


# Made-up sensor readings in arrival order (seq): late, dropped, bridging and repeated ones.
READINGS = [
    (1, "s1", 10, 5), (2, " s1", 12, 7), (3, "s2", 11, None), (4, "s2", 28, 2), (5, "s1", 30, 1),
    (6, "s1", 22, 2),   # late: watermark 28 is past its end 27 but within 2 more
    (7, "s1", 14, 3),   # dropped: watermark 28 is past its end 19 plus 2
    (8, "s2", 38, 4), (9, "s1", 37, 9), (10, "s1", 37, 9), (11, "s1", 40, None),
    (12, "s2", 33, 1),  # late (watermark 38, end 38); 5 from 28 and from 38, so it joins them
]


def _sessions_by_hand(readings, gap, delay, lateness):
    accepted, high = [], None
    for seq, sensor, ts, vc in sorted(readings):
        watermark = None if high is None else high - delay
        end = ts + gap
        status = "on_time" if watermark is None or watermark < end else \
            "late" if watermark < end + lateness else "dropped"
        high = ts if high is None else max(high, ts)
        if status != "dropped":
            accepted.append((sensor.strip(), ts, vc, status))
    sessions = {}
    for sensor in {a[0] for a in accepted}:
        rows = sorted(a for a in accepted if a[0] == sensor)
        start = prev = None
        for _, ts, vc, status in rows:
            if prev is None or ts - prev > gap:
                start = ts
            prev = ts
            s = sessions.setdefault((sensor, start), [start, 0, 0, None])
            s[0] = ts + gap
            s[1] += 1
            s[2] += status == "late"
            if vc is not None:
                s[3] = (s[3] or 0) + vc
    return {k: tuple(v) for k, v in sessions.items()}


def test_session_lateness_matches_a_direct_simulation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_PER_CHUNK", 2)
    rows = [(seq, sensor, ts, vc, 20.0) for seq, sensor, ts, vc in READINGS]
    spark.createDataFrame(rows, TABLE_SCHEMAS["sensor_readings"]) \
        .write.parquet(str(tmp_path / "sensor_readings.parquet"))
    got = {(r["sensor_id"], r["session_start"]): (r["session_end"], r["readings"], r["late_readings"], r["sum_vc"])
           for r in sensors.sensor_session_lateness(spark, str(tmp_path)).collect()}
    want = _sessions_by_hand(READINGS, 5, 2, 2)
    assert want[("s2", 28)] == (43, 3, 1, 7) and want[("s1", 22)] == (27, 1, 1, 2)
    assert got == want


def test_windows_fire_on_time_and_again_for_each_late_reading(spark, tmp_path):
    readings = [
        (1, "a", 11, 5), (2, "a", 17, 1),
        (3, "a", 14, 2), (4, "a", 12, None),  # late: the watermark is 15, the window ends at 15
        (5, "b", 10, 3),  # late, and the only reading of its window
        (6, "a", 19, 4),
        (7, "a", 13, 9),  # dropped: the watermark is 17
    ]
    spark.createDataFrame([(*r, 20.0) for r in readings], TABLE_SCHEMAS["sensor_readings"]) \
        .write.parquet(str(tmp_path / "sensor_readings.parquet"))
    got = {tuple(r) for r in streams.sensor_window_firings(spark, str(tmp_path)).collect()}
    assert got == {("a", 10, 1, False, None, 1, 5), ("a", 10, 2, True, 3, 2, 7), ("a", 10, 3, True, 4, 3, 7),
                   ("b", 10, 1, True, 5, 1, 3), ("a", 15, 1, False, None, 2, 5)}


def test_a_table_streams_the_same_as_one_file_and_as_a_folder(spark, data_root, tmp_path):
    name, whole = "sensor_readings", f"{data_root}/sf0.001"
    batch = read_table(spark, whole, name)
    batch.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for folder in (whole, str(tmp_path)):
        query = stream_table(spark, folder, name).writeStream.format("memory").queryName("streamed") \
            .trigger(availableNow=True).start()
        query.awaitTermination()
        assert Counter(spark.table("streamed").collect()) == Counter(batch.collect())


def test_task_context_maps_every_reading_once_and_numbers_rows_per_task(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = streams.sensor_task_context(spark, folder).collect()
    source = sensors.clean_readings(spark.read.parquet(f"{folder}/sensor_readings.parquet")).collect()
    assert sorted((r["seq"], r["sensor_id"], r["ts"], r["vc"]) for r in out) == \
        sorted((r["seq"], r["sensor_id"], r["ts"], r["vc"]) for r in source)
    per_task = {}
    for r in out:
        per_task.setdefault((r["task_partition"], r["task_attempt"]), []).append(r["row_in_task"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_task.values())


def test_processing_time_windows_count_every_reading_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = streams.sensor_processing_time_window(spark, folder).collect()
    source = sensors.clean_readings(spark.read.parquet(f"{folder}/sensor_readings.parquet")).collect()
    totals = Counter()
    for r in out:
        assert (r["window_end"] - r["window_start"]).total_seconds() == 5
        assert r["window_start"].timestamp() % 5 == 0
        totals[r["sensor_id"]] += r["readings"]
    assert totals == Counter(r["sensor_id"] for r in source)
