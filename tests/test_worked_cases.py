"""Small hand-built cases with known answers for the operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions import arrays as A
from eventide.functions.text import line_words, register_text_length, utf16_length
from eventide.operators import sequence
from eventide.operators.aggregates import (bucket_summary, fold_all, int_avg, register_int_avg,
                                          weighted_word_count, word_count)
from eventide.operators.joins import asof_join, cogroup_lists, interval_join, latest_per_key
from eventide.operators.ordering import with_positions
from eventide.operators.reconcile import reconcile
from eventide.operators.windows import (classify_lateness, count_windows, session_windows,
                                        sliding_count_windows, tumbling_windows)
from eventide.plans.orders import zip_by_position
from eventide.plans.sensors import retract_changelog, running_totals


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_join_and_cogroup(spark):
    left = spark.createDataFrame([(7, "oak"), (7, "elm"), (9, "fir")], "k INT, l STRING")
    right = spark.createDataFrame([(7, 30), (8, 10), (7, 20)], "k INT, r INT")
    assert left.join(right, "k", "left").count() == 5
    out = cogroup_lists(left, right, "k", "l", "r", "ls", "rs")
    got = {r.k: (list(r.ls), list(r.rs)) for r in out.collect()}
    assert got == {7: (["elm", "oak"], [20, 30]), 8: ([], [10]), 9: (["fir"], [])}


def test_asof_join_takes_newest_version_at_or_before(spark, monkeypatch):
    probes = spark.createDataFrame([(1, 1, 1), (2, 1, 10), (3, 2, 2), (4, 2, 15), (5, 3, 1)],
                                   "seq INT, k INT, t BIGINT")
    versions = spark.createDataFrame([(1, 1, "v1"), (1, 10, "v10"), (2, 1, "w1"), (2, 5, "w5"),
                                      (3, 2, "late")], "k INT, vt BIGINT, v STRING")
    for chunk in (1 << 16, 1):
        monkeypatch.setattr(sequence, "ROWS_PER_CHUNK", chunk)
        out = asof_join(probes, versions, "k", "t", "vt", ["v"])
        assert _rows(out, "seq", "v") == [(1, "v1"), (2, "v10"), (3, "w1"), (4, "w5")]


def test_interval_join_bounds_are_inclusive(spark):
    left = spark.createDataFrame([(1, 100)], "k INT, t BIGINT")
    right = spark.createDataFrame([(1, 95), (1, 94), (1, 105), (1, 106), (2, 100)], "k INT, rt BIGINT")
    out = interval_join(left, right, "k", "t", "rt", -5, 5)
    assert sorted(r.rt for r in out.collect()) == [95, 105]


def test_latest_per_key_last_duplicate_wins(spark):
    dim = spark.createDataFrame([(1, "p1", "old"), (2, "p1", None), (3, "p2", "x")],
                                "line_no INT, pid STRING, pname STRING")
    out = latest_per_key(dim, ["pid"], ["line_no"], ["pname"])
    assert _rows(out, "pid", "pname") == [("p1", None), ("p2", "x")]


def test_reconcile_statuses(spark):
    pays = spark.createDataFrame([(1, "pay", f"t{i}", 100) for i in range(6)] + [(9, "create", "", 1)],
                                 "order_id BIGINT, event_type STRING, tx_id STRING, ts BIGINT")
    recs = spark.createDataFrame([("t0", "card", 103), ("t1", "card", 100), ("t2", "card", 96),
                                  ("t3", "card", 93), ("t4", "card", 91), ("x", "bank", 1)],
                                 "tx_id STRING, channel STRING, ts BIGINT")
    out = reconcile(pays, recs)
    got = sorted(r.status for r in out.collect())
    assert got == sorted(["matched"] * 3 + ["matched_late"] * 2 + ["pay_only", "receipt_only"])


def test_words(spark):
    lines = spark.createDataFrame([("rain sun rain", 5), ("sun", 3), ("fog", -1), (None, 2)], "line STRING, w INT")
    got = {r.word: r.weight for r in weighted_word_count(lines, "line", "w").collect()}
    assert got == {"rain": 10, "sun": 8, "fog": -1}
    docs = spark.createDataFrame([(" a  b  \nb\n\n   ",), (None,)], "text STRING")
    counts = {r.word: r.occurrences for r in word_count(docs, "text").collect()}
    assert counts == {"": 2, "a": 1, "b": 2}
    assert spark.range(1).select(line_words(F.lit("x  "))).first()[0] == ["x"]


def test_int_avg_truncates_toward_zero(spark):
    df = spark.createDataFrame([("up", 10), ("up", 11), ("up", 12), ("up", 20), ("down", -7), ("down", 0),
                                ("none", None), ("one", 8)], "k STRING, v INT")
    native = {r.k: r.m for r in df.groupBy("k").agg(int_avg("v").alias("m")).collect()}
    assert native == {"up": 13, "down": -3, "none": None, "one": 8}
    register_int_avg(spark, "int_avg_test")
    df.createOrReplaceTempView("int_avg_cases")
    sql = {r.k: r.m for r in spark.sql("SELECT k, int_avg_test(v) AS m FROM int_avg_cases GROUP BY k").collect()}
    assert sql == native


def test_fold_and_bucket_summary(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 11)], "line_no INT, amount INT")
    bucket = F.pmod(F.col("line_no"), F.lit(4))
    assert fold_all(df, bucket, 4, "amount", 10).first().total == 105
    pairs = spark.createDataFrame([(0, 1), (0, 2), (0, 3), (1, 4), (1, 5), (1, 6)], "b INT, amount INT")
    out = bucket_summary(pairs, F.col("b"), "amount")
    assert _rows(out, "bucket", "max_amount", "sum_of_max") == [(0, 3, 9), (1, 6, 9)]


def test_array_folds_and_groups(spark):
    row = spark.range(1).select(F.array(*[F.lit(i) for i in range(1, 6)]).alias("a")).select(
        A.left_fold_subtract(F.col("a")).alias("l"), A.right_fold_subtract(F.col("a")).alias("r"),
        A.right_scan_subtract(F.col("a"), 5).alias("s"),
        A.sliding_group_sums(F.slice("a", 1, 4), 3, 1).alias("g1"),
        A.sliding_group_sums(F.slice("a", 1, 4), 3, 3).alias("g3"),
        A.sliding_group_sums(F.array().cast("array<int>"), 3, 1).alias("g0")).first()
    assert (row.l, row.r, list(row.s)) == (-15, 3, [-2, 3, -1, 4, 0, 5])
    assert (list(row.g1), list(row.g3), list(row.g0)) == ([6, 9], [6, 4], [])
    ms = spark.range(1).select(F.array(*[F.lit(v) for v in (1, 1, 2, 2, 2, 5)]).alias("a")).select(
        A.multiset_intersect(F.col("a"), [1, 2, 2, 3]).alias("c"),
        A.multiset_except(F.col("a"), [1, 2, 2, 3]).alias("e")).first()
    assert (list(ms.c), list(ms.e)) == ([1, 2, 2], [1, 2, 5])


def test_zip_by_position(spark):
    a = spark.createDataFrame([(i,) for i in (40, 10, 30)], "x INT")
    b = spark.createDataFrame([(i,) for i in (7, 9, 8)], "y INT")
    out = zip_by_position(a, b, [F.col("x")], [F.col("y")])
    assert _rows(out, "left_x", "right_y") == [(10, 7), (30, 8), (40, 9)]


def test_positions_are_a_total_order(spark):
    df = spark.createDataFrame([(v,) for v in (5, 3, 3, 9, 1, 3)], "v INT")
    out = with_positions(df, [F.col("v")], num_partitions=3)
    assert _rows(out, "position", "v") == [(1, 1), (2, 3), (3, 3), (4, 3), (5, 5), (6, 9)]


def _sensor(spark, vals):
    return spark.createDataFrame([(i + 1, "s", ts, vc, 1.0) for i, (ts, vc) in enumerate(vals)],
                                 "seq BIGINT, sensor_id STRING, ts BIGINT, vc INT, temp DOUBLE")


def test_running_totals_and_changelog(spark):
    df = _sensor(spark, [(1, 45), (2, 45), (3, 45)])
    assert _rows(running_totals(df), "seq", "running_sum", "running_count") == \
        [(1, 45, 1), (2, 90, 2), (3, 135, 3)]
    log = retract_changelog(df)
    assert _rows(log, "seq", "is_add", "sum_vc") == [(1, True, 45), (2, False, 45), (2, True, 90),
                                                     (3, False, 90), (3, True, 135)]


def test_windows(spark):
    df = _sensor(spark, [(199, 1), (199, 1), (200, 1), (203, 1)])
    t = tumbling_windows(df, ["sensor_id"], "ts", 5, {"n": F.count(F.lit(1))})
    assert _rows(t, "window_start", "n") == [(195, 2), (200, 2)]
    s = session_windows(_sensor(spark, [(199, 1), (206, 1), (211, 1), (218, 1)]), ["sensor_id"], "ts", 5,
                        {"n": F.count(F.lit(1))})
    assert _rows(s, "session_start", "session_end", "n") == [(199, 204, 1), (206, 216, 2), (218, 223, 1)]
    nine = _sensor(spark, [(i, 1) for i in range(9)])
    sc = sliding_count_windows(nine, ["sensor_id"], "seq", 5, 2, {"n": F.count(F.lit(1))})
    assert _rows(sc, "row_no", "n") == [(5, 5), (7, 5), (9, 5)]
    cw = count_windows(nine, ["sensor_id"], "seq", 5, {"n": F.count(F.lit(1))})
    assert _rows(cw, "group_no", "n") == [(1, 5)]


def test_lateness_fires_and_side_output(spark):
    df = _sensor(spark, [(199, 1), (202, 1), (198, 1), (195, 1), (205, 1), (196, 1)])
    marked = classify_lateness(df, "seq", "ts", 5, 2, 2)
    assert _rows(marked, "ts", "status") == [(195, "late"), (196, "dropped"), (198, "late"),
                                             (199, "on_time"), (202, "on_time"), (205, "on_time")]


def test_text_length(spark):
    register_text_length(spark, "text_length_test")
    row = spark.sql("SELECT text_length_test('a😀') AS a, text_length_test(NULL) AS b, "
                    "text_length_test(12345) AS c").first()
    assert (row.a, row.b, row.c) == (3, 0, 5)
    assert spark.range(1).select(utf16_length(F.lit("é😀"))).first()[0] == 3


def test_split_fields_trims_blanks_and_drops_trailing_empty_fields(spark):
    from eventide.operators.traffic import split_fields

    # Made-up traffic lines with every kind of blank around the fields.
    lines = ["1\t 13736230513 \t192.0.2.1\t\r2481\t24681\f\t200\t\t",
             "\u000b7\t\n\t\t9\t ",
             "\t\t",
             "",
             "a b\t c "]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    got = [list(r["f"]) for r in df.select(split_fields(F.col("line")).alias("f")).collect()]

    def by_hand(line):
        fields = line.rstrip("\t").split("\t")
        return [f.strip(" \t\n\u000b\f\r") for f in fields]

    assert got == [by_hand(x) for x in lines]
