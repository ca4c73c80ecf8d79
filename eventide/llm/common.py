"""Words of a text, input tables and intermediate tables of the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir

#: A word is a run of characters other than these six (as ``bytes.split`` has it).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared working folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text"):
    """The text as UTF-8 bytes; null gives empty.  ``bytes.lower`` changes A-Z only."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def bounded(batches: Iterable[pa.RecordBatch], size: int = 1 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold less than ``size`` bytes of text besides their first text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
        for first, last in zip(starts, [*starts[1:], len(ends)]):
            yield batch.slice(first, last - first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (wrapping arithmetic)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def held_out(modulus: int, remainder: int, key: str = "doc_id"):
    """Whether crc32 of the key as text has this remainder; null keys are not held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % modulus == remainder, F.lit(False))


def draw(rows: DataFrame, limit: int, key: str = "doc_id") -> list[Row]:
    """The ``limit`` rows (all, if fewer) whose key has the lowest hash, to train on.

    Rows far above the hash to be expected are left where they are, so the rows
    that tasks send do not grow with the table.
    """
    order, share = F.xxhash64(key), 1.5 * limit / max(rows.count(), 1)
    while True:
        low = rows if share >= 1 else rows.where(order < int(2.0 ** 64 * share) - 2 ** 63)
        found = low.orderBy(order, key).limit(limit).collect()
        if len(found) == limit or share >= 1:
            return found
        share *= 4
