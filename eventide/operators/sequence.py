"""Aggregates over an explicit order within a key, split so no key sits in one task.

Running totals, row numbers and fixed-size row frames are usually written as a
window partitioned by the key.  That puts every row of a hot key (say a third
of a table) into one task.  Here the order column is cut into chunks of
bounded size instead:

1. each ``(key, chunk)`` is aggregated on its own (partial aggregation, parallel);
2. the totals of earlier chunks of the same key are carried forward with a
   window over the chunk totals, which hold one row per chunk, not per record;
3. a window partitioned by ``(key, chunk)`` finishes the running values inside
   each chunk and the carried totals are added.

Row frames of fixed size (the current row and the ``n - 1`` before it) are
computed on exact per-key row numbers: the numbers are cut into blocks and the
last rows of each block are copied into the next block as a halo.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

# Target rows per chunk when a caller does not choose; about 64k rows keeps
# the carried tables small and every chunk well inside one task's memory.
ROWS_PER_CHUNK = 1 << 16

# Combination rules of the supported running aggregates:
# (aggregate within a chunk, combine chunk totals, merge carried and running value)
_KINDS = ("sum", "count", "count_all", "max", "min", "first")


# Shares of the rows at which the order column may be cut; the close cuts at
# both ends keep a few far-off values from widening the chunks of many rows.
CUTS = (0.001, 0.01, *(k / 64 for k in range(1, 64)), 0.99, 0.999)


def add_order_chunks(df: DataFrame, order_col: str, rows_per_chunk: int | None = None,
                     chunk_col: str = CHUNK) -> DataFrame:
    """Add ``chunk_col`` = the range of ``order_col`` a row falls in.

    Approximate quantiles cut the order column into stretches of at least
    ``rows_per_chunk`` rows, and long stretches into equal spans of about that
    many rows.  The statistics are one row read on the driver.  A null has a
    null chunk.
    """
    rows_per_chunk = rows_per_chunk or ROWS_PER_CHUNK
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                   F.count(order_col).alias("n"),
                   F.percentile_approx(order_col, list(CUTS)).alias("cuts")).first()
    if not stats["n"]:
        return df.withColumn(chunk_col, F.lit(0).cast("bigint"))
    starts = [(int(stats["lo"]), 0.0)]
    for value, share in zip(stats["cuts"], CUTS):
        if value > starts[-1][0] and (share - starts[-1][1]) * stats["n"] >= rows_per_chunk:
            starts.append((int(value), share))
    ends = [*starts[1:], (int(stats["hi"]) + 1, 1.0)]
    chunk, first = None, 0
    for (start, below), (end, share) in zip(starts, ends):
        parts = max(1, math.ceil((share - below) * stats["n"] / rows_per_chunk))
        width = max(1, math.ceil((end - start) / parts))
        place = F.floor((F.col(order_col) - F.lit(start)) / F.lit(width)) + F.lit(first)
        chunk = place if chunk is None else F.when(F.col(order_col) >= F.lit(start), place).otherwise(chunk)
        first += parts
    return df.withColumn(chunk_col, chunk.cast("bigint"))


def with_group_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add the keys as one struct, which equals itself in joins even where a key is null."""
    return (df.withColumn("_key", F.struct(*keys)), ["_key"]) if keys else (df, [])


def _within(kind: str, col: str, order_col: str) -> Column:
    if kind == "sum":
        return F.sum(col)
    if kind == "count":
        return F.count(col)
    if kind == "count_all":
        return F.count(F.lit(1))
    if kind == "max":
        return F.max(col)
    if kind == "min":
        return F.min(col)
    if kind == "first":
        return F.first(col, ignorenulls=False)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _chunk_total(kind: str, col: str, order_col: str) -> Column:
    if kind == "first":
        return F.min_by(F.struct(F.col(col).alias("v")), F.col(order_col))
    return _within(kind, col, order_col)


def _combine(kind: str, col: str) -> Column:
    if kind in ("sum", "count", "count_all"):
        return F.sum(col)
    if kind == "max":
        return F.max(col)
    if kind == "min":
        return F.min(col)
    return F.first(col, ignorenulls=True)


def _merge(kind: str, carried: Column, running: Column) -> Column:
    if kind == "sum":
        return F.when(carried.isNull() & running.isNull(), F.lit(None)) \
            .otherwise(F.coalesce(carried, F.lit(0)) + F.coalesce(running, F.lit(0)))
    if kind in ("count", "count_all"):
        return F.coalesce(carried, F.lit(0)) + F.coalesce(running, F.lit(0))
    if kind == "max":
        return F.greatest(carried, running)
    if kind == "min":
        return F.least(carried, running)
    return F.when(carried.isNotNull(), carried.getField("v")).otherwise(running)


def running_aggregates(df: DataFrame, keys: Sequence[str], order_col: str,
                       aggs: Mapping[str, tuple[str, str | None]],
                       include_current: bool = True,
                       rows_per_chunk: int | None = None,
                       chunk_col: str | None = None) -> DataFrame:
    """Add one running aggregate column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of
    ``sum`` (null while all values are null), ``count`` (non-null values),
    ``count_all`` (rows), ``max``, ``min`` and ``first`` (value on the first row).
    The frame is every row of the key up to and including the current one in
    ``order_col`` order, or strictly before it when ``include_current`` is false.
    ``order_col`` must order the rows of a key without ties.  ``keys`` may be
    empty for one running value over the whole table.
    """
    keys = list(keys)
    for kind, _ in aggs.values():
        if kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {kind!r}")
    added = chunk_col is None
    if added:
        chunk_col = CHUNK
        df = add_order_chunks(df, order_col, rows_per_chunk, chunk_col)
    columns = df.columns
    df, keys = with_group_key(df, keys)

    totals = df.groupBy(*keys, chunk_col).agg(
        *[_chunk_total(kind, col or order_col, order_col).alias(f"_t_{name}")
          for name, (kind, col) in aggs.items()])
    earlier = Window.partitionBy(*keys).orderBy(chunk_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, chunk_col, *[
        _combine(kind, f"_t_{name}").over(earlier).alias(f"_c_{name}")
        for name, (kind, _) in aggs.items()])

    upper = Window.currentRow if include_current else -1
    inside = Window.partitionBy(*keys, chunk_col).orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, upper)
    running = df.select("*", *[
        _within(kind, col or order_col, order_col).over(inside).alias(f"_r_{name}")
        for name, (kind, col) in aggs.items()])

    joined = running.join(carried, [*keys, chunk_col], "left")
    out = joined.select(*columns, *[
        _merge(kind, F.col(f"_c_{name}"), F.col(f"_r_{name}")).alias(name)
        for name, (kind, _) in aggs.items()])
    return out.drop(chunk_col) if added else out


def row_numbers(df: DataFrame, keys: Sequence[str], order_col: str, name: str = "row_no",
                rows_per_chunk: int | None = None) -> DataFrame:
    """Exact 1-based row number of each row within its key in ``order_col`` order."""
    return running_aggregates(df, keys, order_col, {name: ("count_all", None)},
                              rows_per_chunk=rows_per_chunk)


def framed_aggregates(df: DataFrame, keys: Sequence[str], row_no_col: str, frame_rows: int,
                      aggs: Mapping[str, Column], block_rows: int = 4096) -> DataFrame:
    """Aggregates over the current row and the ``frame_rows - 1`` rows before it.

    ``row_no_col`` holds exact per-key row numbers from 1.  Rows are placed in
    blocks of ``block_rows`` numbers; the last ``frame_rows - 1`` rows of a
    block are also placed in the next block, marked as halo, so every frame
    lies inside one ``(key, block)`` group.  ``aggs`` maps output names to
    aggregate expressions evaluated over the frame.
    """
    if frame_rows < 1 or frame_rows > block_rows:
        raise ValueError("frame_rows must be between 1 and block_rows")
    keys = list(keys)
    n = F.col(row_no_col) - 1
    block = F.floor(n / block_rows).cast("bigint")
    halo_needed = F.pmod(n, F.lit(block_rows)) >= F.lit(block_rows - (frame_rows - 1)) \
        if frame_rows > 1 else F.lit(False)
    placements = F.when(halo_needed, F.array(
        F.struct(block.alias("b"), F.lit(False).alias("halo")),
        F.struct((block + 1).alias("b"), F.lit(True).alias("halo")))) \
        .otherwise(F.array(F.struct(block.alias("b"), F.lit(False).alias("halo"))))
    placed = df.withColumn("_place", F.explode(placements)) \
        .withColumn("_blk", F.col("_place.b")).withColumn("_halo", F.col("_place.halo")) \
        .drop("_place")
    frame = Window.partitionBy(*keys, "_blk").orderBy(row_no_col) \
        .rowsBetween(-(frame_rows - 1), Window.currentRow)
    out = placed.select(*df.columns, "_halo", *[expr.over(frame).alias(name)
                                                for name, expr in aggs.items()])
    return out.where(~F.col("_halo")).drop("_halo")
