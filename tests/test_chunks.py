"""Chunks of an ordered column: their sizes, and values carried over them for null keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.sequence import add_order_chunks, running_aggregates
from eventide.operators.windows import session_ids


def test_far_off_values_do_not_widen_chunks(spark):
    rows = spark.range(100_000).select((F.col("id") + 1_700_000_000).alias("ts"))
    rows = rows.union(spark.createDataFrame([(0,), (10**12,), (None,)], "ts long"))
    sizes = {r["_chunk"]: r["count"] for r in add_order_chunks(rows, "ts", 5_000).groupBy("_chunk").count().collect()}
    assert sizes.pop(None) == 1
    assert sum(sizes.values()) == 100_002
    assert max(sizes.values()) <= 10_000


def test_chunks_follow_the_order(spark):
    rows = spark.range(2_000).select((F.col("id") * F.col("id") - 500).alias("ts"))
    for size in (1, 7, 300, 5_000):
        chunks = [r["_chunk"] for r in add_order_chunks(rows, "ts", size).orderBy("ts").collect()]
        assert chunks == sorted(chunks) and chunks[0] == 0


def test_running_sum_of_a_null_key(spark):
    rows = spark.createDataFrame([(None, 1, 5), (None, 2, 5), (None, 3, 5), ("a", 2, 1), ("a", 9, 2)],
                                 "k string, ts long, v long")
    found = running_aggregates(rows, ["k"], "ts", {"total": ("sum", "v")}, rows_per_chunk=1)
    assert found.columns == ["k", "ts", "v", "total"]
    assert {(r.k, r.ts): r.total for r in found.collect()} == {
        (None, 1): 5, (None, 2): 10, (None, 3): 15, ("a", 2): 1, ("a", 9): 3}


def test_sessions_of_a_null_key(spark):
    rows = spark.createDataFrame([(None, 1), (None, 3), (None, 5), (None, 20), ("a", 5)], "k string, ts long")
    found = session_ids(rows, ["k"], "ts", 2, rows_per_chunk=1)
    assert sorted((r.k or "", r.ts, r.session_start) for r in found.collect()) == [
        ("", 1, 1), ("", 3, 1), ("", 5, 1), ("", 20, 20), ("a", 5, 5)]
