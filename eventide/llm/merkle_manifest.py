"""A content-addressed manifest of a table: rows are the leaves of hash trees, one root vouches for all.

Each group (such as a source) has its own tree, whose top is a leaf of the tree
over all groups.  An inner node is stored as a record from its digest to its
children's digests, so a proof is found by looking digests up from the root down.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import keep
from eventide.operators.ordering import with_positions

#: Children of an inner node.
FANOUT = 16


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 over the values: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value as text."""
    texts = [F.col(name).cast("string") for name in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def place_leaves(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the ``place`` of each leaf in its ``tree`` (from 0) and the tree's ``size``; nulls come first."""
    placed = with_positions(leaves, [F.col(name).asc_nulls_first() for name in ("tree", *order)], "place")
    placed = placed.withColumn("_tree", F.struct("tree"))  # a struct equals itself where the value is null
    sizes = placed.groupBy("_tree").agg(F.min("place").alias("_first"), F.count("*").alias("size"))
    return placed.join(sizes, "_tree").withColumn("place", F.col("place") - F.col("_first")).drop("_tree", "_first")


@dataclass
class Trees:
    """``levels[k]`` maps the digests of height ``k + 1`` to their children; ``tops`` has ``tree, digest``."""

    levels: list[DataFrame]
    tops: DataFrame


def grow(leaves: DataFrame) -> Trees:
    """Hash runs of siblings of ``leaves(tree, size, place, digest)``, level by level, until one node is left."""
    nodes, levels = leaves.select("tree", "size", "place", "digest"), []
    tops = nodes.where("size = 1")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        runs = nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest"))).getField("digest").alias("children"))
        runs = keep(runs.select("tree", F.ceil(F.col("size") / FANOUT).alias("size"), "place",
                                F.sha2(F.concat_ws("", "children"), 256).alias("digest"), "children"), "tree_level")
        levels.append(runs.select("digest", "children"))
        nodes = runs.drop("children")
        tops = tops.unionByName(nodes.where("size = 1"))
        largest = -(-largest // FANOUT)
    return Trees(levels, tops.select("tree", "digest"))


def open_nodes(requests: DataFrame, levels: list[DataFrame], height: int, place: str) -> DataFrame:
    """Look up each request's ``node`` among the records of this height and add its ``children``.

    A request waits, without children, while its tree is lower than that; it
    then has a key that is no digest, so that waiting rows spread over the tasks.
    """
    if height > len(levels):
        return requests.withColumn("children", F.lit(None).cast("array<string>"))
    # Repeated rows may give equal nodes; any of them has the same children.
    record = levels[height - 1].groupBy(F.col("digest").alias("_key")).agg(F.first("children").alias("children"))
    key = F.when(F.col("size") > FANOUT ** (height - 1), F.col("node")).otherwise(F.xxhash64("tree", place).cast("string"))
    return requests.withColumn("_key", key).join(record, "_key", "left").drop("_key")


def select_child(requests: DataFrame, height: int, place: str) -> DataFrame:
    """Go to the child that this digit of ``place`` selects; the children before and after it join the ``path``."""
    digit = (F.floor(F.col(place) / FANOUT ** (height - 1)) % FANOUT).cast("int")
    side = lambda start, count, name: F.concat_ws("", F.slice("children", start, count)).alias(name)
    others = F.struct(side(F.lit(1), digit, "before"), side(digit + 2, F.lit(FANOUT), "after"))
    waits = F.col("children").isNull()
    return requests.withColumns({
        "node": F.when(waits, F.col("node")).otherwise(F.get("children", digit)),
        "path": F.when(waits, F.col("path")).otherwise(F.concat("path", F.array(others)))}).drop("children")


def descend(requests: DataFrame, levels: list[DataFrame], place: str, to: int = 0) -> DataFrame:
    """Follow ``requests(tree, size, node, path)`` down to height ``to`` by the digits of ``place``."""
    for height in range(len(levels), to, -1):
        requests = select_child(open_nodes(requests, levels, height, place), height, place)
    return requests


def prove_rows(rows: DataFrame, group: str, order: str, columns: Sequence[str],
               received: Mapping[str, str] | None = None) -> DataFrame:
    """Build the manifest of ``rows``, prove every row by it, and check the values that were received.

    ``columns`` make up a leaf.  ``received`` names, for some of them, the
    columns that hold the values as received from elsewhere; by default they are
    the rows' own.  Returns per row ``order, leaf, subroot, root, proof_sha256,
    folded_root, verified``: the leaf's digest, the top of its group's tree, the
    root over all groups, the digest of the proof (all siblings from the leaf up),
    the root that the received values lead to, and whether it is the right one.

    Leaves are sorted by ``order``, groups by name, nulls first; rows with equal
    ``order`` by their digest.  Repeated rows are leaves of their own.  An empty
    table gives no rows.  Other columns are ignored.
    """
    received = received or {}
    leaves = keep(rows.select(F.col(group).alias("tree"), F.col(order).alias("id"), row_digest(columns).alias("digest"),
                              row_digest([received.get(name, name) for name in columns]).alias("received")), "leaves")
    leaves = keep(place_leaves(leaves, ["id", "digest", "received"]), "placed_leaves")
    trees = grow(leaves)
    tops = trees.tops.select(F.lit(0).alias("tree"), F.struct("tree").alias("name"), "digest")
    tops = keep(place_leaves(tops, ["name"]), "placed_trees")
    over = grow(tops)
    root = over.tops.first()
    root = F.lit(root["digest"] if root else None).cast("string")
    path = F.array().cast("array<struct<before: string, after: string>>")
    subroots = descend(tops.select("tree", "name", "size", "place", root.alias("node"), path.alias("path")), over.levels, "place")
    # Siblings ask together until their ways part at the last level.
    runs = leaves.groupBy(F.struct("tree").alias("name"), "size", F.floor(F.col("place") / FANOUT).alias("run")).agg(
        F.collect_list(F.struct("place", "id", "received")).alias("leaves"))
    asked = runs.join(subroots.select("name", "node", "path"), "name").select(
        F.col("name").alias("tree"), "size", (F.col("run") * FANOUT).alias("first"), "leaves", "node", "path",
        F.col("node").alias("subroot"))
    parents = open_nodes(descend(asked, trees.levels, "first", to=1), trees.levels, 1, "first")
    each = parents.withColumn("leaf", F.explode("leaves")).drop("leaves").withColumn("place", F.col("leaf.place"))
    steps = F.reverse("path")
    proof = F.concat_ws("", F.transform(steps, lambda step: F.concat(step["before"], step["after"])))
    folded = F.aggregate(steps, F.col("leaf.received"), lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))
    return select_child(each, 1, "place").select(
        F.col("leaf.id").alias(order), F.col("node").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(proof, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
