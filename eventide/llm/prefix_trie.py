"""The prefix tree of conversations: which beginnings are shared, by whom, and what sharing saves.

A prefix is named by a digest that sums over its turns, so the prefixes of a
long conversation are computed in pieces.  A count-min sketch never counts too
low: a prefix that it has seen once belongs to one conversation, and so do all
longer ones.  Their nodes are complete where they are; only prefixes that may be
shared are shuffled and grouped.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import keep
from eventide.operators.ordering import with_positions
from eventide.operators.sequence import running_aggregates

#: Counters of the sketch for each prefix, and at most in all.  Past that bound
#: more prefixes are shuffled; the result is the same.
SPARE, LARGEST = 8, 1 << 25
#: Counters that travel together while the tasks' sketches are added up.
SEGMENT = 1 << 16
NO_IDS = hashlib.sha256().hexdigest()


def long(value) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast("long")


def prefixes(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """``conv_id, depth, node, parent, chars, ends``: every prefix of every conversation, from the empty one."""
    said = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    hashed = lambda seed: F.xxhash64(F.lit(seed), said("role"), said("text"))
    rows = keep(turns.where("conv_id is not null").select(
        long(F.col("conv_id")).alias("conv_id"), "turn", hashed(1).alias("a"), hashed(2).alias("b"),
        long(F.char_length(said("text"))).alias("chars")), "turns")
    placed = with_positions(rows, [F.asc(name) for name in ("conv_id", "turn", "a", "b")], "place")
    placed = placed.withColumn("chunk", F.floor(F.col("place") / 65536))
    deep = running_aggregates(placed, ["conv_id"], "place", {"depth": ("count_all", None)}, chunk_col="chunk")
    # A turn is hashed with its depth before it is added, so the order of turns counts.
    deep = deep.withColumns({name: F.xxhash64(name, "depth").cast("decimal(20,0)") for name in "ab"})
    summed = running_aggregates(deep, ["conv_id"], "place", {f"sum_{name}": ("sum", name) for name in "ab"}, chunk_col="chunk")
    node = lambda a, b: F.struct(*(F.xxhash64(F.lit(x).cast("decimal(38,0)")).alias(name) for x, name in ((a, "a"), (b, "b"))))
    a, b = F.col("sum_a"), F.col("sum_b")
    summed = keep(summed.select("conv_id", "depth", node(a, b).alias("node"), node(a - F.col("a"), b - F.col("b")).alias("parent"),
                                "chars"), "prefixes")
    lengths = summed.select("conv_id", "depth")
    if members is not None:
        lengths = lengths.unionByName(members.where("conv_id is not null").select(
            long(F.col("conv_id")).alias("conv_id"), long(0).alias("depth")))
    lengths = lengths.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    roots = lengths.select("conv_id", long(0).alias("depth"), node(0, 0).alias("node"),
                           F.lit(None).cast("struct<a: long, b: long>").alias("parent"), long(0).alias("chars"))
    return summed.unionByName(roots).join(lengths.withColumn("ends", F.lit(True)), ["conv_id", "depth"], "left").fillna(
        False, "ends")


def counters(batch: pa.RecordBatch, column: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two counters of each digest in the column, one in each half of the sketch."""
    a, b = (batch.column(column).field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(2))
    return a & (size - 1), (b & (size - 1)) + size


def sketch(rows: DataFrame) -> np.ndarray:
    """A count-min sketch of the rows' nodes with counters that stop at 2."""
    size = min(LARGEST, 1 << (SPARE * rows.count() // 2 + SEGMENT).bit_length())

    def count(batches):
        total = np.zeros(2 * size, np.uint8)
        for batch in batches:
            for at in counters(batch, "node", size):
                at, times = np.unique(at, return_counts=True)
                total[at] = np.minimum(total[at] + times, 2)
        parts = total.reshape(-1, SEGMENT)
        some = np.flatnonzero(parts.any(axis=1))
        for k in some:
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([parts[k].tobytes()])], ["segment", "counts"])

    def add(batches):
        total = {}
        for batch in batches:
            for k, counts in zip(batch.column("segment").to_pylist(), batch.column("counts")):
                total[k] = np.minimum(total.get(k, 0) + np.frombuffer(counts.as_py(), np.uint8), 2).astype(np.uint8)
        for k, counts in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([counts.tobytes()])], ["segment", "counts"])

    kind = "segment long, counts binary"
    found = np.zeros((2 * size // SEGMENT, SEGMENT), np.uint8)
    for k, counts in rows.select("node").mapInArrow(count, kind).repartition("segment").mapInArrow(add, kind).toLocalIterator():
        found[k] = np.frombuffer(counts, np.uint8)
    return found.ravel()


def screen(rows: DataFrame) -> DataFrame:
    """Add whether the sketch proves that the node, and its parent, belong to this conversation alone."""
    sent = rows.sparkSession.sparkContext.broadcast(sketch(rows))

    def run(batches):
        counts = sent.value
        for batch in batches:
            for column, name in (("node", "alone"), ("parent", "parent_alone")):
                first, second = counters(batch, column, len(counts) // 2)
                batch = batch.append_column(name, pa.array(np.minimum(counts[first], counts[second]) == 1))
            yield batch

    roots = rows.where("parent is null").withColumns({"alone": F.lit(False), "parent_alone": F.lit(False)})
    kind = rows.withColumns({"alone": F.lit(True), "parent_alone": F.lit(True)}).schema
    return rows.where("parent is not null").mapInArrow(run, kind).unionByName(roots)


def digest_ids(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the SHA-256 of each node's conversation ids, ascending, between commas.

    Neighbouring ids are joined to one text first, so the ids of a large group
    reach the task that hashes them, one after the other, in few rows.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    texts = ends.groupBy("node", F.floor(F.col("conv_id") / 4096).alias("part")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches):
        last, found = None, None
        done = lambda: pa.RecordBatch.from_arrays(
            [pa.array([last[0]]), pa.array([last[1]]), pa.array([found.hexdigest()])], ["a", "b", "ends_sha256"])
        for batch in batches:
            for row in batch.to_pylist():
                if (row["a"], row["b"]) == last:
                    found.update(b"," + row["ids"].encode())
                else:
                    if last:
                        yield done()
                    last, found = (row["a"], row["b"]), hashlib.sha256(row["ids"].encode())
        if last:
            yield done()

    texts = texts.repartition("node").sortWithinPartitions("node", "part").select("node.a", "node.b", "ids")
    return texts.mapInArrow(run, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns(conv_id, turn, role, text)``.

    Turns are in the order of ``turn``, nulls first, equal ones in the order of a
    hash of role and text; a null role or text is empty.  ``members(conv_id)``
    adds conversations that may have no turns.  Rows without a conversation are
    left out, other columns ignored, and an empty table gives no rows.

    Returns ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256``: the smallest conversation with the prefix, its
    number of turns, the same conversation of the prefix one turn shorter, the
    conversations that start with it, the prefixes one turn longer, the prefixes
    below it that nothing extends, the code points that are not stored again
    there when prefixes are shared, and a digest of the conversations that are
    just this prefix.
    """
    rows = keep(screen(keep(prefixes(turns, members), "all_prefixes")), "screened")
    shared = rows.where("not alone")
    nodes = keep(shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"), F.first("chars").alias("chars")), "nodes")
    single = rows.where("alone").select(
        "conv_id", "depth", "parent", "parent_alone", long(1).alias("n_convs"), long(~F.col("ends")).alias("n_children"),
        long(1).alias("n_leaves"), long(0).alias("saved_tokens"), "ends",
        F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_IDS).alias("ends_sha256"))

    # What a node adds to itself and all above it is put on the path of its smallest
    # conversation, summed from the end of that path, and then over all paths.
    none = F.lit(None).cast("struct<a: long, b: long>").alias("node")
    gains = nodes.select("conv_id", "depth", long(F.col("n_ends") == F.col("n_convs")).alias("leaves"),
                         ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), none)
    gains = gains.unionByName(single.where("ends").select("conv_id", "depth", long(1).alias("leaves"), long(0).alias("saved"), none))
    paths = shared.select("conv_id", "depth", long(0).alias("leaves"), long(0).alias("saved"), "node").unionByName(gains)
    paths = keep(paths.groupBy("conv_id", (-F.col("depth")).alias("up")).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.first("node", True).alias("node")), "paths")
    paths = running_aggregates(paths, ["conv_id"], "up", {"n_leaves": ("sum", "leaves"), "saved_tokens": ("sum", "saved")})
    below = paths.where("node is not null").groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    first = single.where("not parent_alone")
    children = nodes.select("parent").unionByName(first.select("parent")).groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    columns = ["conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    known = nodes.join(below, "node").join(children, "node", "left").join(
        digest_ids(shared.where("ends").select("node", "conv_id")), "node", "left").fillna(0, "n_children").fillna(
        NO_IDS, "ends_sha256")
    known = known.select(columns).unionByName(first.select(columns))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A parent that is not among the shared nodes belongs to the same conversation.
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id")
    result = [*columns[:2], parent, *columns[3:]]
    return known.join(above, "parent", "left").select(result).unionByName(
        single.where("parent_alone").withColumn("parent_conv_id", F.col("conv_id")).select(result))
