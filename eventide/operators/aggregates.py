"""Keyed and whole-table aggregations.

All of them are ``groupBy().agg()`` plans, so Spark aggregates partially in
every task before the shuffle and a hot key costs one row per task, not one
row per record.  Where a result depends on how rows are split into
partitions, the split is an explicit ``bucket`` column, so results are
reproducible on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import line_words


def word_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every word: text is cut at line feeds, lines at single spaces.

    Trailing empty tokens of a line are dropped; leading and inner empty tokens
    count as the empty word.  Words are compared exactly.
    """
    lines = df.select(F.explode(F.split(F.col(text_col), "\n", -1)).alias("line"))
    words = lines.select(F.explode(line_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def weighted_word_count(df: DataFrame, text_col: str, weight_col: str) -> DataFrame:
    """Sum of the line weight over every occurrence of each word in the lines."""
    rows = df.where(F.col(text_col).isNotNull() & F.col(weight_col).isNotNull())
    words = rows.select(F.explode(line_words(F.col(text_col))).alias("word"),
                        F.col(weight_col).cast("bigint").alias("w"))
    return words.groupBy("word").agg(F.sum("w").alias("weight"))


def sum_and_count(df: DataFrame, keys: Sequence[str], value_col: str,
                  rows_name: str = "rows", sum_name: str = "total",
                  count_name: str = "values") -> DataFrame:
    """Mergeable ``(rows, sum, count)`` per key; the sum is null when no value is set."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(rows_name),
                                 F.sum(F.col(value_col).cast("bigint")).alias(sum_name),
                                 F.count(value_col).alias(count_name))


def int_avg(col: str) -> Column:
    """Mean of the non-null values of ``col``, integer division truncated toward zero.

    Null when the group has no value.  ``div`` on BIGINT truncates like the
    JVM's long division, so -7 and 0 give -3.
    """
    return F.expr(f"sum(CAST(`{col}` AS BIGINT)) div count(`{col}`)").cast("bigint")


def register_int_avg(spark: SparkSession, name: str = "int_avg") -> None:
    """Register the truncating integer mean as a SQL aggregate called ``name``.

    This is a grouped pandas aggregate: it is convenient from SQL but cannot
    aggregate partially, so every value of a group meets in one task.  Plans
    over large or skewed keys use :func:`int_avg` instead, which Spark
    aggregates partially.
    """
    @F.pandas_udf("bigint")
    def _int_avg(values: pd.Series) -> float:
        v = values.dropna().astype("int64")
        if len(v) == 0:
            return None
        total, n = int(v.sum()), len(v)
        q = abs(total) // n
        return q if total >= 0 else -q

    spark.udf.register(name, _int_avg)


def bucket_max_sum(df: DataFrame, key: str, bucket: Column, value_col: str) -> DataFrame:
    """Per key: the greatest value inside each bucket, then the sum of those maxima.

    Rows with a null value are skipped; ``buckets`` counts the buckets that had
    a value.
    """
    per_bucket = df.where(F.col(value_col).isNotNull()) \
        .groupBy(key, bucket.alias("_bucket")).agg(F.max(value_col).alias("_max"))
    return per_bucket.groupBy(key).agg(F.sum(F.col("_max").cast("bigint")).alias("max_sum"),
                                       F.count(F.lit(1)).alias("buckets"))


def bucket_summary(df: DataFrame, bucket: Column, value_col: str) -> DataFrame:
    """Greatest value in each bucket and the sum of all bucket maxima on every row."""
    per_bucket = df.where(F.col(value_col).isNotNull()) \
        .groupBy(bucket.alias("bucket")).agg(F.max(value_col).alias("max_amount"))
    # One row per bucket: the window below spans the bucket count, a parameter.
    everything = Window.partitionBy()
    return per_bucket.select(F.col("bucket").cast("bigint"), "max_amount",
                             F.sum(F.col("max_amount").cast("bigint")).over(everything)
                             .alias("sum_of_max"))


def fold_all(df: DataFrame, bucket: Column, buckets: int, value_col: str, seed: int) -> DataFrame:
    """Fold all values with a seed applied once per bucket and once at the final merge.

    Every bucket ``0 .. buckets - 1`` counts, empty or not, as a fold over
    partitions does.  One row: ``total``.
    """
    spark = df.sparkSession
    sums = df.groupBy(bucket.alias("bucket")).agg(F.sum(F.col(value_col).cast("bigint")).alias("s"))
    all_buckets = spark.range(buckets).withColumnRenamed("id", "bucket")
    # ``sums`` has at most ``buckets`` rows, a parameter, so it is broadcast.
    per_bucket = all_buckets.join(F.broadcast(sums), "bucket", "left") \
        .select((F.lit(seed) + F.coalesce(F.col("s"), F.lit(0))).alias("part"))
    return per_bucket.agg((F.lit(seed) + F.sum("part")).cast("bigint").alias("total"))


def count_by_value(df: DataFrame, count_name: str = "occurrences") -> DataFrame:
    """How many times each whole row occurs; nulls are equal to nulls."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))


def group_by_initial(df: DataFrame, name_col: str, item_col: str) -> DataFrame:
    """Rows grouped by the first character of ``name_col``, with the sorted item list.

    A null or empty name gives a null initial, which is its own group.
    """
    initial = F.when(F.length(name_col) > 0, F.substring(name_col, 1, 1))
    return df.groupBy(initial.alias("initial")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list(item_col)).alias("pids"))


def approx_reach(df: DataFrame, key: str, who: str, cond: Column,
                 rsd: float = 0.02) -> DataFrame:
    """Rows, approximate distinct ``who`` and approximate distinct ``who`` under ``cond``.

    The sketches merge across tasks (HyperLogLog++), so memory is fixed per
    key whatever the number of rows.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.approx_count_distinct(who, rsd).alias("users"),
        F.approx_count_distinct(F.when(cond, F.col(who)), rsd).alias("province_users"))
