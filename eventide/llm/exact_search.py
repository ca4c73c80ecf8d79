"""Exact search for the highest inner products, one term (component) at a time.

The candidates of a block are kept as postings: for each term, the rows that
have it and its weight there.  A query adds each of its terms' postings, times
its own weight, into an array with a score for every row of the block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import keep, read_table
from eventide.operators.ordering import top_k_per_group

#: Rows of a block of candidates and of a block of queries.  They bound a task's
#: memory; the work is the same at any size.
CANDIDATES, QUERIES = 8192, 8192


def postings(vectors: pa.ChunkedArray) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """For each term: the rows whose weight is not 0, and their weights.

    A list of more than a quarter of all rows is filled up with zeros: adding to
    every row in turn takes less time than looking rows up.
    """
    lengths = np.array([len(vector) for vector in vectors], np.int64)
    weights = np.asarray(vectors.combine_chunks().flatten(), np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    some = weights != 0
    rows, terms, weights = rows[some], terms[some], weights[some]
    order = np.argsort(terms, kind="stable")
    names, starts = np.unique(terms[order], return_index=True)
    lists = {}
    for name, at, found in zip(names.tolist(), np.split(rows[order], starts[1:]), np.split(weights[order], starts[1:])):
        if 4 * len(at) > len(lengths):
            full = np.zeros(len(lengths), np.int64)
            full[at] = found
            at, found = slice(None), full
        lists[name] = at, found
    return lists


def highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores; of equal ones, those that come first."""
    if len(scores) <= count:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - count)[len(scores) - count]
    above = np.flatnonzero(scores > least)
    return np.append(above, np.flatnonzero(scores == least)[:count - len(above)])


def search_block(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """The ``count`` best candidates of the block for each query; a row is no candidate for itself."""
    candidates = candidates.sort_by([("id", "ascending"), ("row", "ascending")])
    lists = postings(candidates.column("weights"))
    ids, rows = candidates.column("id").to_numpy(), candidates.column("row").to_numpy()
    place = {row: k for k, row in enumerate(rows.tolist())}
    found = []
    for row, query in zip(queries.column("row").to_pylist(), queries.column("weights")):
        scores = np.zeros(len(ids), np.int64)
        for term, weight in enumerate(query.as_py()):
            if weight and term in lists:
                at, weights = lists[term]
                scores[at] += weight * weights
        best = highest(scores, count + 1)
        found.append((best[best != place.get(row, -1)], scores))
    found = [(best, scores[best]) for best, scores in found]
    sizes = [len(best) for best, _ in found]
    best, scores = (np.concatenate([np.empty(0, np.int64), *column]) for column in (zip(*found) if found else ((), ())))
    repeated = lambda name: np.repeat(queries.column(name).to_numpy(), sizes)
    return pa.table({"query_row": repeated("row"), "query_id": repeated("id"), "row": rows[best], "id": ids[best], "score": scores})


def best_matches(vectors: DataFrame, queries: str, count: int = 20) -> DataFrame:
    """The ``count`` candidates with the highest inner product for each query, all of them if there are fewer.

    ``vectors`` has ``id`` (long) and ``weights`` (array of long); ``queries`` is
    the condition that a row is a query, and every row is a candidate for all but
    itself.  Returns ``query_id, rank, id, score``; equal scores are ranked by id.
    Rows without an id, without weights or with a null among them take no part.
    A missing term counts as 0.  Rows that share an id are searched and found
    separately.  Sums must stay within 64 bits.

    Queries meet candidates in blocks of bounded size, whose rows are drawn by a
    hash of the row's number; a block sends on at most ``count + 1`` rows a query.
    """
    whole = vectors.where("id is not null and weights is not null and not exists(weights, x -> x is null)")
    rows = keep(whole.select(F.monotonically_increasing_id().alias("row"), F.col("id").cast("long").alias("id"), "weights",
                             F.coalesce(F.expr(queries), F.lit(False)).alias("asks")), "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = -(-total // CANDIDATES) or 1, -(-asking // QUERIES) or 1
    drawn = lambda seed, number: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(number))
    numbers = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)).cast("array<long>"))
    asked = rows.where("asks").select("row", "id", "weights", drawn(1, parts).alias("part"), numbers(blocks).alias("block"))
    # Columns of their own, or Spark leaves them out on this side when the results are only counted.
    given = rows.toDF(*rows.columns).select("row", "id", "weights", drawn(2, blocks).alias("block"), numbers(parts).alias("part"))
    found = asked.groupBy("part", "block").cogroup(given.groupBy("part", "block")).applyInArrow(
        lambda queries, candidates: search_block(queries, candidates, count),
        "query_row long, query_id long, row long, id long, score long")
    best = top_k_per_group(found, ["query_row"], [F.desc("score"), F.asc("id"), F.asc("row")], count, "rank")
    return best.select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth, by components cut to 64ths.

    Vectors that hold a component that is not finite take no part.
    """
    table = read_table(spark, folder, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    vectors = table.select(F.col("vec_id").alias("id"), F.expr("transform(embedding, x -> floor(64 * double(x)))").alias("weights"))
    return best_matches(vectors, "id % 20 = 0").withColumnRenamed("id", "vec_id")
