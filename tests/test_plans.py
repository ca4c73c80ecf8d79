"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

from eventide.operators.clickstream import clean_trace, user_profiles
from eventide.plans import ads, orders, sensors, trace
from eventide.sources.tables import stream_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lookup_join_broadcasts_checked_dimension(spark, data_root):
    plan = _plan(orders.order_product_map_join(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, data_root):
    df = ads.ad_top3_by_province(spark, f"{data_root}/sf0.01")
    df.collect()
    assert "WindowGroupLimit" in _plan(df) or "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = sensors.sensor_filtered_totals(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(vc), GreaterThanOrEqual(vc,20)]" in plan
    assert "ReadSchema: struct<sensor_id:string,vc:int>" in plan


def test_running_totals_never_gather_one_partition(spark, data_root):
    df = sensors.sensor_running_totals(spark, f"{data_root}/sf0.01")
    assert "SinglePartition" not in _plan(df)
    assert "_chunk" in _optimized(df)


def test_sketched_report_aggregates_partially(spark, data_root):
    plan = _plan(trace.trace_app_daily(spark, f"{data_root}/sf0.01"))
    assert "partial_approx_count_distinct" in plan or "partial_" in plan


def test_sku_report_shuffles_few_columns_and_groups_once(spark, data_root):
    plan = _plan(trace.trace_sku_hourly(spark, f"{data_root}/sf0.01"))
    assert plan.count("Exchange hashpartitioning") == 2
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "device_id" in line]


def test_profile_stream_shuffles_few_columns(spark, data_root, capsys):
    user_profiles(clean_trace(stream_table(spark, f"{data_root}/sf0.01", "trace_records"))).explain()
    below = capsys.readouterr().out.split("StreamingDeduplicate")[1]
    shuffled = next(line for line in below.splitlines() if "Project" in line)
    assert "AS user_cityid" in shuffled and "AS device_id" not in shuffled


def test_dimension_past_the_byte_bound_is_shuffled(spark):
    from eventide.operators.joins import broadcast_if_small, estimated_size, lookup_join

    fact = spark.createDataFrame([(i, i % 3) for i in range(30)], "id INT, k INT")
    dim = spark.createDataFrame([(0, "a" * 100), (1, "b"), (2, None)], "k INT, name STRING")
    rows, size = estimated_size(dim, 10)
    # key and name text: 1 + 100, 1 + 1, 1 + 0; plus 8 bytes for each of 2 fields and the row
    assert rows == 3 and size == 104 + 3 * 3 * 8
    assert estimated_size(dim, 1)[0] == 2
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = _plan(lookup_join(fact, dim, ["k"]))
        large = _plan(fact.join(broadcast_if_small(dim, max_bytes=100), ["k"], "left"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large
