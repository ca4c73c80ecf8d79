"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Each hash function gives two
signature values, the smallest and the largest hash of the set; both agree
between two sets with a probability equal to their Jaccard similarity, so half
as many hash evaluations fill the same number of bands.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import keep, mix, read_table, text_bytes
from eventide.llm.components import connected_components, merged_neighbours
from eventide.operators.joins import broadcast_if_small

#: Bands of three hash functions (six values) each.  A pair at similarity 0.8
#: misses every band with probability (1 - 0.8**6)**44, about 2e-6; a pair that
#: only shares a passage (0.3) meets in one with probability 0.03.
BANDS, BAND_FUNCTIONS = 44, 3
#: Pairs whose signatures agree in fewer values than similar sets would, by this
#: many standard deviations, are not compared in full (about one similar pair in 10**8).
DEVIATIONS = 6
#: Documents that are compared with each other in one task share blocks of about so many shingles.
BLOCK_SHINGLES = 2**15


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all ``size``-word shingles; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(min(size, len(words))):
        out = mix(out + hashes[k:k + count])
    return np.unique(out)


def min_max_bands(shingles: np.ndarray, functions: np.ndarray) -> tuple[np.ndarray, bytes]:
    """One 64-bit key per band from the minimum and maximum under each hash function, and one byte of each value."""
    shingles = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(functions), np.iinfo(np.uint32).max, np.uint32)
    high = np.zeros(len(functions), np.uint32)
    for at in range(0, len(shingles), 2048):
        hashed = np.multiply.outer(functions, shingles[at:at + 2048])
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    key = np.arange(1, len(functions) // BAND_FUNCTIONS + 1, dtype=np.uint64)
    for k in range(BAND_FUNCTIONS):
        key = mix(mix(key + low[k::BAND_FUNCTIONS]) + high[k::BAND_FUNCTIONS])
    return key.view(np.int64), np.concatenate([low, high]).astype(np.uint8).tobytes()


def sign(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, n_shingles, digest, bands, sketch`` of every document."""
    functions = np.random.default_rng(11).integers(0, 2**32, BANDS * BAND_FUNCTIONS, np.uint32) | np.uint32(1)

    def run(batches):
        for batch in batches:
            counts, digests, bands, sketches = [], [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), shingle)
                counts.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys, sketch = min_max_bands(found, functions) if len(found) else ([], b"")
                bands.append(keys)
                sketches.append(sketch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary")


def shingle_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, shingles`` (the sorted set as bytes) of the wanted documents."""

    def run(batches):
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.join(wanted, "doc_id", "left_semi").mapInArrow(run, "doc_id long, shingles binary")


def similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> bool:
    """Whether any set on the left reaches the similarity with any set on the right."""
    if len(left) > len(right):
        left, right = right, left
    sizes = np.array([len(found) for found in right])
    values, starts = np.concatenate(right), np.cumsum(sizes) - sizes
    for found in left:
        place = np.minimum(np.searchsorted(found, values), len(found) - 1)
        both = np.add.reduceat(found[place] == values, starts, dtype=np.int64)
        if (100 * both >= percent * (sizes + len(found) - both)).any():
            return True
    return False


def least_agreement(values: int, percent: int) -> float:
    """In how many of their ``values`` the sketches of similar sets agree at least."""
    share = percent / 100
    return share * values - DEVIATIONS * (share * (1 - share) * values) ** 0.5


def alike(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> bool:
    """Whether any sketch on the left agrees with any on the right as often as those of similar sets do."""
    right = np.stack(right)
    least = least_agreement(right.shape[1], percent)
    return any(np.count_nonzero(right == sketch, axis=1).max() >= least for sketch in left)


def matching(pairs: DataFrame, blocks: DataFrame, column: str, kind: type, test, percent: int) -> DataFrame:
    """The ``pairs`` of blocks whose arrays in ``column`` pass the test."""

    def run(batches):
        for batch in batches:
            passed = [test(*([np.frombuffer(x, kind) for x in side.as_py()] for side in sides), percent)
                      for sides in zip(batch.column("left"), batch.column("right"))]
            yield batch.drop_columns(["left", "right"]).filter(pa.array(passed, pa.bool_()))

    side = lambda name, to: blocks.select(F.col("block").alias(name), F.col(column).alias(to))
    return pairs.join(side("block_a", "left"), "block_a").join(side("block_b", "right"), "block_b").select(
        *pairs.columns, "left", "right").mapInArrow(run, pairs.schema)


def confirm(pairs: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """The pairs of labels ``a, b`` for which a set of ``block_a`` is similar to one of ``block_b``.

    The short sketches rule out most pairs, so few whole sets travel.
    """
    likely = keep(matching(pairs, blocks, "sketches", np.uint8, alike, percent), "likely")
    return matching(likely, blocks, "sets", np.uint64, similar, percent).select("a", "b").distinct()


def place_in_blocks(rows: DataFrame) -> DataFrame:
    """``doc_id, label, n_shingles, block`` of the documents in ``rows(band, doc_id, n_shingles, label)``.

    A block holds texts of similar length that share a crowded band, or that belong
    to one large group, so texts that may be similar meet in few pairs of blocks.
    """
    crowds = rows.groupBy("band").agg(F.count("*").alias("crowd"))
    docs = rows.join(crowds, "band").groupBy("doc_id", "label", "n_shingles").agg(
        F.max(F.struct("crowd", "band")).alias("most")).select("doc_id", "label", "n_shingles", "most.band")
    docs = keep(docs, "homes")
    large = docs.groupBy("label").agg(F.sum("n_shingles").alias("total")).where(F.col("total") >= BLOCK_SHINGLES)
    docs = docs.join(broadcast_if_small(large), "label", "left").withColumn("home", F.xxhash64(
        F.when(F.col("total").isNull(), F.col("band")), F.when(F.col("total").isNotNull(), F.col("label")),
        F.floor(4 * F.log2("n_shingles"))))
    parts = docs.groupBy("home").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts")).where("parts > 1")
    return docs.join(broadcast_if_small(parts), "home", "left").select(
        "doc_id", "label", "n_shingles",
        F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))).alias("block"))


def linked_labels(left: list[tuple], right: list[tuple], percent: int, same: bool) -> list[tuple[int, int]]:
    """Links between the groups of two blocks of ``(label, sketch, set)``, without those that follow from others."""
    joined: dict[int, int] = {}

    def root(label: int) -> int:
        while label in joined:
            label = joined[label]
        return label

    links, sketches = [], np.stack([sketch for _, sketch, _ in right])
    least = least_agreement(sketches.shape[1], percent)
    for at, (label, sketch, shingles) in enumerate(left):
        for other in np.flatnonzero(np.count_nonzero(sketches == sketch, axis=1) >= least):
            if same and other <= at:
                continue
            a, b = root(label), root(right[other][0])
            if a != b and similar([shingles], [right[other][2]], percent):
                joined[a] = b
                links.append((a, b))
    return links


def links_in_blocks(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the labels of different groups in ``rows(band, doc_id, n_shingles, label)``.

    Spark pairs blocks that share a band, never single documents.  A task
    compares the short sketches of two blocks first; whole sets travel only for
    blocks in which some sketches agree.
    """
    placed = keep(place_in_blocks(rows), "placed")
    spans = placed.groupBy("block").agg(F.min("n_shingles").alias("short"), F.max("n_shingles").alias("long"),
                                        F.min("label").alias("low"), F.max("label").alias("high"))
    side = rows.select("band", "doc_id").join(placed.select("doc_id", "block"), "doc_id").select("band", "block").distinct()
    side = keep(side.join(spans, "block").select("band", F.struct("block", "short", "long", "low", "high").alias("a")), "sides")
    pairs = side.join(side.withColumnRenamed("a", "b"), "band").where(
        (F.col("a.block") <= F.col("b.block")) & (F.least("a.low", "b.low") < F.greatest("a.high", "b.high"))
        & (F.col("a.long") * 100 >= F.col("b.short") * percent) & (F.col("b.long") * 100 >= F.col("a.short") * percent))
    pairs = pairs.select(F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b")).distinct()
    blocks = placed.select("doc_id", "label", "block").join(sets, "doc_id").groupBy("block").agg(
        F.collect_list("sketch").alias("sketches"), F.collect_list(F.struct("label", "sketch", "shingles")).alias("members"))
    blocks = keep(blocks, "blocks")

    def run(batches):
        members = lambda side: [(x["label"], np.frombuffer(x["sketch"], np.uint8), np.frombuffer(x["shingles"], np.uint64))
                                for x in side.as_py()]
        for batch in batches:
            for a, b, left, right in zip(*(batch.column(name) for name in ("block_a", "block_b", "left", "right"))):
                links = linked_labels(members(left), members(right), percent, a == b)
                ends = zip(*links) if links else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int64()) for labels in ends], ["a", "b"])

    likely = keep(matching(pairs, blocks, "sketches", np.uint8, alike, percent), "likely_blocks")
    side = lambda name, to: blocks.select(F.col("block").alias(name), F.col("members").alias(to))
    return likely.join(side("block_a", "left"), "block_a").join(side("block_b", "right"), "block_b").select(
        "block_a", "block_b", "left", "right").mapInArrow(run, "a long, b long").distinct()


def link_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id, label`` of the documents in ``members(band, doc_id, n_shingles)`` that have a link.

    Comparing all pairs of a band would be quadratic in a large group of near
    copies.  Instead every document is compared with the centre it shares most
    bands with, and the links found join groups.  That is repeated with other
    centres until no group shares a band with another, or the number of groups
    that do no longer falls by a third: what is left are mostly different texts.
    Documents of different groups that still share a band are then compared
    block by block, so no link is lost.  A group is named by one of its documents, so the links of
    all turns together connect the documents; they are followed once, at the end.
    """
    grouped = members.withColumn("label", F.col("doc_id"))
    fits = F.least("n_shingles", "other_shingles") * 100 >= F.greatest("n_shingles", "other_shingles") * percent
    single = sets.select(F.col("doc_id").alias("block"), F.array("shingles").alias("sets"), F.array("sketch").alias("sketches"))
    found, before, turn = [], None, 0
    while True:
        split = grouped.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        open_rows = keep(grouped.join(split.select("band"), "band", "left_semi"), "open_bands")
        left = open_rows.agg(F.count_distinct("label")).first()[0]
        last = before is not None and 3 * left > 2 * before
        if not left:
            break
        if last:
            found.append(links_in_blocks(open_rows, sets, percent))
            break
        else:
            centre = open_rows.groupBy("band").agg(F.min(F.struct(
                F.xxhash64("doc_id", F.lit(turn)).alias("order"), "doc_id", "n_shingles", "label")).alias("centre"))
            centre = centre.select("band", F.col("centre.doc_id").alias("other"), F.col("centre.label").alias("b"),
                                   F.col("centre.n_shingles").alias("other_shingles"))
            near = open_rows.join(centre, "band").where((F.col("label") != F.col("b")) & fits)
            near = near.repartition("doc_id")  # at most one row per band; serves both groupings and the join that follows
            near = near.groupBy("doc_id", "label", "other", "b").agg(F.count("*").alias("shared"))
            near = near.groupBy("doc_id", "label").agg(F.max(F.struct("shared", "other", "b")).alias("best"))
            links = keep(confirm(near.select(F.col("label").alias("a"), "best.b", F.col("doc_id").alias("block_a"),
                                             F.col("best.other").alias("block_b")), single, percent), "links")
            found.append(links)
            grouped = keep(grouped.join(merged_neighbours(links), F.col("label") == F.col("node"), "left").select(
                "band", "doc_id", "n_shingles", F.coalesce("component", "label").alias("label")), "grouped")
            before, turn = left, turn + 1
    links = reduce(DataFrame.union, found, members.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0))
    return connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("label"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept`` per row: the smallest id
    reachable over links, and whether the row is that document.  Null or empty
    texts have no shingles and stay alone; a null id stays alone and is kept;
    rows that repeat an id count as that document.  Other columns are ignored.
    """
    signed = keep(sign(docs, shingle), "signatures")
    sets = signed.where("n_shingles > 0 and doc_id is not null")
    # Equal sets meet in one representative, so copies never form pairs.
    first = sets.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first = keep(first, "distinct_sets")
    unique = sets.join(first.select(F.col("first_id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
    bands = unique.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = keep(bands.join(shared.select("band"), "band", "left_semi").distinct(), "bands")
    wanted = members.select("doc_id").distinct()
    sketches = unique.select("doc_id", "sketch").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = keep(shingle_sets(docs, wanted, shingle).join(sketches, "doc_id"), "sets")
    labels = link_groups(members, sets, percent)
    groups = first.join(labels, F.col("first_id") == F.col("doc_id"), "left").select(
        "digest", F.coalesce("label", "first_id").alias("component_id"))
    in_sets = F.col("n_shingles") > 0
    return signed.select("doc_id", "n_shingles", F.when(in_sets, F.col("digest")).alias("digest")).join(
        groups, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=2)
