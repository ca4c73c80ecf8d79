"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import keep


def merged_neighbours(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node at most two links of ``links(a, b)`` away.

    This joins every star of links; longer chains may keep several nodes.  It is
    a cheap step on the way, where all links are followed to their end later.
    """
    both = links.select(F.inline(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x in "ab" for y in "ab"))))
    low = both.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "b")
    return both.join(low, "b").groupBy(F.col("a").alias("node")).agg(F.min("low").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``: its smallest reachable node.

    Every pass hangs the larger neighbours of a node, then the smaller ones, on
    the smallest node of its neighbourhood, until nothing changes.  The minimum
    is aggregated before the shuffle, so a node with many edges is no hot spot;
    links stay in tables.  Each link is read once for both its directions and
    gives one new link, so a pass has few shuffles for the driver to keep track of.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen = None
    while True:
        links = keep(links, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = state
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # A node hangs on its smallest neighbour by its link to it, a larger neighbour by its own.
        large = both.join(low, "a").where("b > a or b = low").select(F.greatest("a", "b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        links = large.join(low, "a").select(
            F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("low").alias("b")).distinct()
