"""Bodies, messages and phones are taken exactly as they are written (all rows are made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.operators.clickstream import clean_trace, rejected_messages, search_keywords, sku_hourly
from eventide.operators.logs import clean_log_events, page_time
from eventide.plans import trace, traffic

EVENT = '{"time":"2024-05-02 10:00:00","event":"page_view","app_id":"ios","keywords":%s}'


def test_log_bodies(spark):
    bodies = [
        (b'{"ts":1} junk', None), (b'{"ts":1}] junk', None), (b'{"ts":1},{"ts":2}', None), (b'{"ts":"\xc3"}', None),
        (b"", None), (b"{'ts':1}", None), (b'{"ts":1', None), (None, None),
        (b'\n\t{"ts":5}', "5"), (b'{"ts":1,"ts":2}', ("1", "2")), (b'{"ts":1714521600000.5}', "1714521600000.5"),
        (b'{"ts":"1E5"}', "1E5"), (b'{"ts":null}', "old"), (b"[1]", "old"), (b'"text"', "old"), (b"null", "old"), (b" 7 ", "old"),
    ]
    rows = [(k, None if body is None else bytearray(body), {"timestamp": "old", "host": "h"}) for k, (body, _) in enumerate(bodies)]
    events = spark.createDataFrame(rows, "event_id BIGINT, body BINARY, headers MAP<STRING, STRING>")
    got = {row.event_id: row.headers for row in clean_log_events(events).collect()}
    want = {k: stamp for k, (_, stamp) in enumerate(bodies) if stamp is not None}
    assert set(got) == set(want)
    for k, stamp in want.items():
        assert got[k]["host"] == "h" and got[k]["timestamp"] in (stamp if isinstance(stamp, tuple) else (stamp,))


def test_only_page_objects_count(spark):
    bodies = ['{"page":{"page_id":"a","during_time":5},"common":{"uid":"u"}}', '{"page":{"page_id":"a","during_time":"x"},"common":3}',
              '{"page":"{\\"page_id\\":\\"a\\"}"}', '{"page":null}', "[1]"]
    events = spark.createDataFrame([(body,) for body in bodies], "body STRING").select(F.col("body").cast("binary"))
    assert [tuple(row) for row in page_time(events).collect()] == [("a", 2, 5, 1)]


def test_sku_report_counts_repeated_messages_once(spark):
    shown = '{"time":"2024-05-02 10:00:00","event":"exposure_product","app_id":"ios","dataid":%s,"userid":%s}'
    values = [shown % ('"a"', 1), shown % ('"a"', 1), shown % ('"a"', 2), shown % ("null", 1), shown % ("null", '""'),
              shown % ('""', "null"), EVENT % "null", EVENT % "null", None, ""]
    report = sku_hourly(clean_trace(spark.createDataFrame([(value,) for value in values], "value STRING")))
    assert {(row.app_version, row.sku_id): row.exposure_cnt for row in report.collect()} == {
        (None, "a"): 2, (None, None): 2, (None, ""): 1}


def test_user_profile_takes_repeated_messages_once(spark, tmp_path):
    seen = '{"time":"2024-05-0%d 10:00:00","event":"page_view","app_id":"ios","userid":%s}'
    values = [seen % (1, 7), seen % (1, 7), seen % (2, 7), seen % (1, 8), seen % (1, "null"), seen % (1, '""'), None, ""]
    rows = [(0, k, None, "t", None, value) for k, value in enumerate(values)]
    spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, topic STRING, msg_key STRING, "
                          "value STRING").write.parquet(f"{tmp_path}/trace_records.parquet")
    profiles = trace.trace_user_profile(spark, str(tmp_path)).collect()
    assert {row.userid: (row.active_days, row.events, row.user_cityid) for row in profiles} == {"7": (2, 2, None), "8": (1, 1, None)}


def test_trace_values_are_one_object(spark):
    good = EVENT % '"x"'
    values = [good, good, f"\n{good}", f"{good} junk", f"{good}] junk", f"[{good}]", None, "7"]
    records = spark.createDataFrame([(0, k, value) for k, value in enumerate(values)],
                                    "kafka_partition INT, kafka_offset BIGINT, value STRING")
    assert clean_trace(records).count() == 2
    got = {row.kafka_offset: row.reason for row in rejected_messages(records).collect()}
    assert got == {3: "not_json_object", 4: "not_json_object", 5: "not_json_object", 6: "tombstone", 7: "not_json_object"}


def test_keywords(spark):
    texts = ["['a','b']", '["a"] x', '["a", 2.5, null, [2]]', "plain words", "5"]
    clean = spark.createDataFrame([(text,) for text in texts], "keywords STRING")
    got = {row.keyword for row in search_keywords(clean).collect()}
    assert got == {"['a','b']", '["a"] x', "a", "2.5", "[2]", "plain words", "5"}


@pytest.mark.parametrize("job", [traffic.flow_traffic_totals, traffic.flow_rank_traffic])
def test_phones_keep_their_signs(spark, tmp_path, job):
    phones = ['"138', "#138", "a\\b", "1,2", '"q"']
    lines = [(k, f"{k}\t{phone}\t1.1.1.1\t10\t20\t200") for k, phone in enumerate(phones)]
    spark.createDataFrame(lines, "line_no BIGINT, line STRING").write.parquet(f"{tmp_path}/flow_lines.parquet")
    got = {(row.phone, row.up, row.down, row.total) for row in job(spark, str(tmp_path)).collect()}
    assert got == {(phone, 10, 20, 30) for phone in phones}
