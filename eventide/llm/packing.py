"""Packing of tokenised documents into training sequences of one length.

Only the lengths decide which pieces share a sequence, and there are no more
different lengths than the capacity.  So the plan is made for the counts of each
length, and every piece finds its place in it by its rank among equal lengths.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import keep, read_table, text_bytes

CAPACITY = 2048
#: Words remembered with their ids by a Python worker, over all its tasks (about
#: 300 MB); beyond that it starts afresh.
REMEMBERED_WORDS = 1_500_000


@cache
def word_encoder(tokenizer_file: str):
    """The tokenizer, and the ids of the words it has met in this process."""
    # Spark runs a task per core; threads of the tokenizer would only compete with these.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file), {}


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and a final 0, cut at ``capacity``.

    The tokenizer must drop white space and never join words over it, so a word
    has the same ids everywhere and is encoded once.
    """

    def run(batches):
        # Looked up by module, so that the worker's own memory is used from task to task.
        from eventide.llm.packing import word_encoder

        tokenizer, known = word_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                words = text.as_py().split()
                new = list({word for word in words if word not in known})
                if new:
                    if len(known) > REMEMBERED_WORDS:
                        known.clear()
                        new = list(set(words))
                    for word, found in zip(new, tokenizer.encode_batch_fast(
                            [word.decode() for word in new], add_special_tokens=False)):
                        known[word] = np.array(found.ids, "<u4").tobytes()
                ids = b"".join(map(known.__getitem__, words)) + bytes(4)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"]) if rows else pa.RecordBatch.from_pylist(
                [], pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                               ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


class OpenBins:
    """Groups of equally filled bins, found by the space that is left in them."""

    def __init__(self):
        self.gaps: list[int] = []
        self.groups: dict[int, list] = defaultdict(list)

    def add(self, gap: int, first: int, count: int) -> None:
        if gap and gap not in self.groups:
            insort(self.gaps, gap)
        if gap:
            self.groups[gap].append((first, count))

    def take(self, length: int, wanted: int):
        """``gap, first, count`` of up to ``wanted`` bins with the tightest space, or None."""
        at = bisect_left(self.gaps, length)
        if at == len(self.gaps):
            return None
        gap = self.gaps[at]
        first, count = self.groups[gap].pop()
        if count > wanted:
            self.groups[gap].append((first + wanted, count - wanted))
        elif not self.groups[gap]:
            del self.groups[gap], self.gaps[at]
        return gap, first, min(count, wanted)


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` items each: ``length, rank, count, sequence_id, offset``.

    Items ``rank`` to ``rank + count - 1`` of a length go to consecutive sequences
    at one offset.  At most two items above a third of the capacity fit together:
    each is matched, largest first, with the largest partner that fits.  The
    others then fill the tightest gap, largest first, and open new sequences
    when none is left.
    """
    left = {length: count for length, count in counts.items() if count}
    rank: dict[int, int] = defaultdict(int)
    bins, plan, opened = OpenBins(), [], 0

    def place(length, count, first, offset):
        plan.append((length, rank[length], count, first, offset))
        rank[length] += count
        left[length] -= count

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large.pop()
        while left[length]:
            at = bisect_left(large, capacity - length + 1) - 1
            partner, count = (large[at], min(left[length], left[large[at]])) if at >= 0 else (0, left[length])
            if 2 * length <= capacity and left[length] > 1:
                partner, count = length, left[length] // 2
            place(length, count, opened, 0)
            if partner:
                place(partner, count, opened, length)
            if partner not in (0, length) and not left[partner]:
                large.pop(at)
            bins.add(capacity - length - partner, opened, count)
            opened += count
    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            found = bins.take(length, left[length])
            if found is None:
                each = capacity // length
                count = -(-left[length] // each)
                bins.add(capacity, opened, count)
                opened += count
                continue
            gap, first, count = found
            place(length, count, first, capacity - gap)
            bins.add(gap - length, first, count)
    return pd.DataFrame(plan, columns=["length", "rank", "count", "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Sequences are filled from offset 0 without gaps.  Pieces are ranked within
    (slice, length), and the slices' counts are summed up per length, so a
    length that very many documents share is no single group.
    """
    spark = pieces.sparkSession
    sliced = keep(pieces.withColumn("slice", F.spark_partition_id()), "pieces")
    counts = sliced.groupBy("length", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = keep(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "lengths")
    total = {row[0]: row[1] for row in counts.groupBy("length").agg(F.sum("n")).collect()}
    plan = packing_plan(total, capacity)
    starts = {length: (group["rank"].to_numpy(), group[["sequence_id", "offset"]].to_numpy())
              for length, group in plan.groupby("length")}

    columns = pieces.columns

    def run(batches):
        for batch in batches:
            lengths, all_ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            out = np.empty((len(lengths), 2), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                first, places = starts[length]
                at = np.searchsorted(first, all_ranks[rows], "right") - 1
                out[rows] = places[at]
                out[rows, 0] += all_ranks[rows] - first[at]
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(out[:, 0]), pa.array(out[:, 1])],
                                             [*columns, "sequence_id", "offset"])

    within = Window.partitionBy("slice", "length").orderBy("doc_id", "piece")
    ranked = sliced.withColumn("at", F.row_number().over(within) - 1).join(
        counts.select("slice", "length", "before"), ["slice", "length"])
    ranked = ranked.select(*pieces.columns, (F.col("at") + F.col("before")).alias("rank"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece with its sequence and offset.

    A null or empty text is the single closing token; a null id is kept as it
    is; rows that repeat are packed each; other columns are ignored.
    """
    return pack(tokenized_pieces(docs, tokenizer_file, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the lower-case word tokenizer."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)
