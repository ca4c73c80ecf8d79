"""Array, map and per-key helpers on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions import collections as L
from eventide.functions.udtf import register_tokenize
from eventide.operators.basic import fold_by_key, group_values, with_event_time, with_partition


def _arr(*vals):
    return F.array(*[F.lit(v) for v in vals])


def test_array_helpers(spark):
    a = _arr(1, 2, 3, 4, 5)
    row = spark.range(1).select(
        L.take(a, 2).alias("take"), L.drop(a, 2).alias("drop"), L.take_right(a, 2).alias("tr"),
        L.drop_right(a, 2).alias("dr"), L.head(a).alias("h"), L.last(a).alias("l"),
        L.tail(a).alias("t"), L.init(a).alias("i"), L.update_at(a, 1, F.lit(9)).alias("u"),
        L.remove_at(a, 0).alias("r"), L.insert_at(a, 0, F.lit(0)).alias("ins"),
        L.half_open_range(F.lit(3), F.lit(1)).alias("empty"), L.half_open_range(F.lit(1), F.lit(4)).alias("rng"),
        L.sliding(F.slice(a, 1, 4), 3, 1).alias("s1"), L.sliding(F.slice(a, 1, 4), 3, 3).alias("s3"),
        L.fold_right(a, F.lit(0), lambda x, acc: x - acc).alias("fr"),
        L.scan_right(a, F.lit(5), lambda x, acc: x - acc).alias("sr"),
        L.head(F.array().cast("array<int>")).alias("h0")).first()
    assert list(row.take) == [1, 2] and list(row["drop"]) == [3, 4, 5]
    assert list(row.tr) == [4, 5] and list(row.dr) == [1, 2, 3]
    assert (row.h, row.l, row.h0) == (1, 5, None)
    assert list(row.t) == [2, 3, 4, 5] and list(row.i) == [1, 2, 3, 4]
    assert list(row.u) == [1, 9, 3, 4, 5] and list(row.r) == [2, 3, 4, 5] and list(row.ins) == [0, 1, 2, 3, 4, 5]
    assert list(row.empty) == [] and list(row.rng) == [1, 2, 3]
    assert [list(g) for g in row.s1] == [[1, 2, 3], [2, 3, 4]] and [list(g) for g in row.s3] == [[1, 2, 3], [4]]
    assert row.fr == 3 and list(row.sr) == [-2, 3, -1, 4, 0, 5]
    z = spark.range(1).select(L.zip_shorter(_arr(1, 2, 3), _arr("a", "b")).alias("z")).first().z
    assert [tuple(p) for p in z] == [(1, "a"), (2, "b")]


def test_sort_and_maps(spark):
    people = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(a).alias("age")) for n, a in
                       (("b", 30), ("a", 30), ("c", 20))])
    row = spark.range(1).select(
        L.sort_by_fields(people, ["age", "name"], [True, False]).alias("s"),
        L.map_last_wins(_arr("a", "b", "a"), _arr(1, 2, 3)).alias("m")).first()
    assert [p.name for p in row.s] == ["a", "b", "c"]
    assert row.m == {"a": 3, "b": 2}
    m = F.create_map(F.lit("a"), F.lit(1))
    r = spark.range(1).select(L.map_put(m, F.lit("a"), F.lit(5)).alias("p"), L.map_remove(m, F.lit("a")).alias("d"),
                              L.map_get_or(m, F.lit("z"), F.lit(0)).alias("g")).first()
    assert (r.p, r.d, r.g) == ({"a": 5}, {}, 0)
    kw = spark.createDataFrame([('["x", "y", null, 3]',), ("plain words",)], "k STRING")
    got = sorted(r[0] for r in kw.select(F.explode(L.flatten_mixed(F.col("k")))).collect() if r[0] is not None)
    assert got == ["3", "plain words", "x", "y"]


def test_group_values_and_fold_by_key(spark):
    df = spark.createDataFrame([("a", 1, 0), ("a", 1, 1), ("a", 2, 0), ("b", 5, 1)], "k STRING, v INT, b INT")
    got = {r.k: list(r["values"]) for r in group_values(df, "k", "v").collect()}
    assert got == {"a": [1, 1, 2], "b": [5]}
    folded = {r.k: r.folded for r in fold_by_key(df, ["k"], F.col("b"), "v", 10).collect()}
    assert folded == {"a": 24, "b": 15}


def test_tokenize_table_function(spark):
    register_tokenize(spark, "tokenize_test")
    spark.createDataFrame([("a b  a ",), (None,)], "line STRING").createOrReplaceTempView("lines_test")
    rows = spark.sql("SELECT word, sum(one) AS n FROM lines_test, LATERAL tokenize_test(line) GROUP BY word").collect()
    assert {r.word: r.n for r in rows} == {"a": 2, "b": 1, "": 1}


def test_partition_tags_and_event_time(spark):
    df = spark.range(10).repartition(3)
    assert with_partition(df).select("partition").distinct().count() == 3
    assert with_partition(df, only=0).count() == with_partition(df).where("partition = 0").count()
    t = with_event_time(spark.createDataFrame([(1714521600,)], "ts BIGINT"), "ts").first().event_time
    assert t.year == 2024


def test_array_statistics(spark):
    from eventide.functions.arrays import array_product, array_sum

    df = spark.createDataFrame([([2, 3, 4],), ([],), ([-1, 5],)], "a ARRAY<INT>")
    got = [(r["s"], r["p"]) for r in df.select(array_sum(F.col("a")).alias("s"),
                                                 array_product(F.col("a")).alias("p")).collect()]
    assert got == [(9, 24.0), (0, 1.0), (4, -5.0)]
