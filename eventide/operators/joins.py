"""Joins: lookups, cogroups, as-of, interval and window joins.

Design rules at scale:

* A side is broadcast only after its row count was checked against a bound;
  past the bound the join is a shuffle join and adaptive execution may still
  split skewed partitions.
* Range joins (interval, as-of) are turned into equi-joins on a time bucket or
  into a union ordered by time, never into cross joins.
* Per-key orderings that a hot key could make huge are cut into time chunks
  with a carried value, as in :mod:`eventide.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.arrays import repeat_counted
from eventide.operators import sequence

# Largest dimension, in rows and in estimated bytes, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024
# Fixed cost per field of a row held in memory, added to the text size of its values.
_FIELD_BYTES = 8


def estimated_size(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """Rows and estimated in-memory bytes of ``df``, reading at most ``max_rows + 1`` rows.

    The limit bounds the cost of asking about a table that turns out to be
    large.  Bytes are the text length of every value plus a fixed cost per field.
    """
    text = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    row_bytes = sum(text[1:], text[0]) if text else F.lit(0)
    stats = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(row_bytes.cast("bigint")).alias("b")).first()
    rows = int(stats["n"])
    return rows, int(stats["b"] or 0) + rows * (len(df.columns) + 1) * _FIELD_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its size is checked to be within both bounds.

    Past either bound ``df`` is returned unchanged and the planner uses a
    shuffle join, with adaptive execution splitting skewed partitions.
    """
    rows, size = estimated_size(df, max_rows)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                   value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row greatest in ``order_cols`` (compared in order).

    Ties on all order columns go to the greatest values.  Aggregated partially,
    so a key repeated many times costs one row per task.
    """
    latest = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_v_{c}")
                                                               for c in value_cols]))
    out = df.groupBy(*keys).agg(latest.alias("_latest"))
    return out.select(*keys, *[F.col("_latest")[c].alias(c) for c in order_cols
                               if c not in value_cols],
                      *[F.col("_latest")[f"_v_{c}"].alias(c) for c in value_cols])


def lookup_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left",
                max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a fact table to a dimension holding one row per key.

    The dimension is broadcast when its size is checked to be small, which
    keeps the fact table where it is (no shuffle of the large side).
    """
    return fact.join(broadcast_if_small(dim, max_broadcast_rows), list(on), how)


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_name: str, right_name: str) -> DataFrame:
    """One row per key present on either side with the sorted non-null values of each side.

    A side with no rows gives an empty list.  Both sides are tagged and
    unioned, and ``(key, side, value)`` is counted first, so a hot key ships
    one row per distinct value, not one per record; the lists are expanded
    from the counts at the end.  Two shuffles in all.
    """
    ltype = left.schema[left_value].dataType.simpleString()
    rtype = right.schema[right_value].dataType.simpleString()
    tagged = left.select(key, F.lit(0).alias("_side"), F.col(left_value).alias("_lv"),
                         F.lit(None).cast(rtype).alias("_rv")) \
        .unionByName(right.select(key, F.lit(1).alias("_side"), F.lit(None).cast(ltype).alias("_lv"),
                                  F.col(right_value).alias("_rv")))
    counted = tagged.groupBy(key, "_side", "_lv", "_rv").agg(F.count(F.lit(1)).alias("_n"))
    pairs = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.when(F.col("_lv").isNotNull(), F.struct(
            F.col("_lv").alias("v"), F.col("_n").alias("n"))))).alias("_l"),
        F.sort_array(F.collect_list(F.when(F.col("_rv").isNotNull(), F.struct(
            F.col("_rv").alias("v"), F.col("_n").alias("n"))))).alias("_r"))
    return pairs.select(key, repeat_counted(F.col("_l"), "v", "n").cast(f"array<{ltype}>").alias(left_name),
                        repeat_counted(F.col("_r"), "v", "n").cast(f"array<{rtype}>").alias(right_name))


def asof_join(probes: DataFrame, versions: DataFrame, key: str, probe_time: str,
              version_time: str, version_cols: Sequence[str],
              rows_per_chunk: int | None = None) -> DataFrame:
    """Inner as-of join: each probe takes the version of its key with the greatest
    version time at or before the probe time; probes with no such version are dropped.

    Probes and versions are put in one table ordered by time (versions first on
    equal times) and each probe takes the last version seen.  The time axis is
    cut into chunks; the last version of earlier chunks is carried in, so a hot
    key is spread over many tasks.  Among versions with equal times the one
    greatest in ``version_cols`` wins.  Output: the probe columns plus
    ``version_cols`` (the version time under ``version_time``).
    """
    vcols = list(dict.fromkeys([version_time, *version_cols]))
    probe_cols = probes.columns
    tagged_p = probes.select(F.col(key).alias("_k"), F.col(probe_time).cast("bigint").alias("_t"),
                             F.lit(1).alias("_tag"),
                             F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"),
                             F.lit(None).cast(versions.select(F.struct(*vcols)).schema[0].dataType)
                             .alias("_ver"))
    tagged_v = versions.select(F.col(key).alias("_k"), F.col(version_time).cast("bigint").alias("_t"),
                               F.lit(0).alias("_tag"),
                               F.lit(None).cast(probes.select(F.struct(*probe_cols)).schema[0].dataType)
                               .alias("_probe"),
                               F.struct(*[F.col(c) for c in vcols]).alias("_ver"))
    both = tagged_p.unionByName(tagged_v)
    both = sequence.add_order_chunks(both, "_t", rows_per_chunk, "_chunk")

    # Every (key, chunk) holding any row gets a carried value, also chunks with probes only.
    last_in_chunk = both.groupBy("_k", "_chunk").agg(F.max("_ver").alias("_last"))
    earlier = Window.partitionBy("_k").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_chunk.select("_k", "_chunk",
                                   F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    inside = Window.partitionBy("_k", "_chunk").orderBy("_t", "_tag", "_ver") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    probed = both.select("_k", "_chunk", "_tag", "_probe",
                         F.last("_ver", ignorenulls=True).over(inside).alias("_seen")) \
        .where(F.col("_tag") == 1)
    joined = probed.join(carried, ["_k", "_chunk"], "left") \
        .withColumn("_v", F.coalesce("_seen", "_carried")).where(F.col("_v").isNotNull())
    return joined.select(*[F.col("_probe")[c].alias(c) for c in probe_cols],
                         *[F.col("_v")[c].alias(c) for c in vcols if c not in probe_cols])


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  lower: int, upper: int) -> DataFrame:
    """Pairs with equal key and ``left_time + lower <= right_time <= left_time + upper``.

    Both bounds are inclusive and in the time columns' unit.  Right rows are
    placed in buckets as wide as the interval; each left row looks into the at
    most two buckets its interval touches, so the join is an equi-join on
    ``(key, bucket)`` and every pair is found exactly once.
    """
    width = max(1, upper - lower)
    rb = right.withColumn("_b", F.floor(F.col(right_time) / width).cast("bigint"))
    first = F.floor((F.col(left_time) + lower) / width).cast("bigint")
    last = F.floor((F.col(left_time) + upper) / width).cast("bigint")
    lb = left.withColumn("_b", F.explode(F.sequence(first, last)))
    cond = [lb[key] == rb[key], lb["_b"] == rb["_b"],
            rb[right_time] >= lb[left_time] + lower, rb[right_time] <= lb[left_time] + upper]
    return lb.join(rb, cond, "inner").drop(lb["_b"]).drop(rb["_b"])


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows that share the keys, typically ``(key, window_start)``.

    Inner: every pair in a shared window.  Full: also each unmatched row once
    with the other side's columns null.
    """
    return left.join(right, list(keys), how)
