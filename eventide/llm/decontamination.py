"""Benchmark items inside documents, with a few edits allowed.

Pigeonhole matching: an item cut into one piece more than the edits allowed
keeps one piece unchanged in every copy.  All pieces are searched at once, and
the text around a hit is verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from eventide.llm.common import read_table

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20
#: Characters of items that are sent to the tasks at once; more items take more scans.
BLOCK_CHARS = 20_000_000


def plain(text: str) -> str:
    """Lower-case words with one space around each, so that a match is one of whole words."""
    return f" {' '.join(text.lower().split())} "


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to a substring of ``text``, and where that ends."""
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for k, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << k
    plus, minus, distance = full, 0, len(item)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        equal = places.get(char, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


def pieces_of(items: list[tuple[int, str]], chars_per_edit: int) -> ahocorasick.Automaton:
    """Every item's pieces, each with the (item number, offset) pairs where it stands."""
    found: dict[str, list] = {}
    for number, (_, text) in enumerate(items):
        parts = len(text) // chars_per_edit + 1
        cuts = [len(text) * k // parts for k in range(parts + 1)]
        for start, end in zip(cuts, cuts[1:]):
            found.setdefault(text[start:end], []).append((number, start))
    automaton = ahocorasick.Automaton()
    for piece, places in found.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton


def item_blocks(items: DataFrame, size: int) -> Iterator[list[tuple[int, str]]]:
    block, chars = [], 0
    for item_id, text in items.select("item_id", "text").where("text is not null").toLocalIterator():
        if text.strip():
            block.append((item_id, plain(text)))
            chars += len(text)
        if chars > size:
            yield block
            block, chars = [], 0
    yield block


def leaks(docs: DataFrame, items: DataFrame, chars_per_edit: int = CHARS_PER_EDIT,
          block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, item_id, edits, position`` for each item that a document contains.

    Case and white space are ignored.  ``edits`` is the least number of inserted,
    deleted or changed characters, at most one in ``chars_per_edit``;
    ``position`` is where that match ends among the document's words joined by
    one space.  Null and empty texts match nothing; repeated rows repeat their
    matches; other columns are ignored.
    """
    spark, out = docs.sparkSession, None
    texts = docs.select("doc_id", "text").where("text is not null")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(items.dtypes)['item_id']}, edits int, position long"
    kind = to_arrow_type(items.schema["item_id"].dataType)
    for block in item_blocks(items, block_chars):
        sent = spark.sparkContext.broadcast(block)

        def run(batches, sent=sent):
            items = sent.value
            automaton = pieces_of(items, chars_per_edit)
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    text, best, seen = plain(text.as_py()), {}, {}
                    for end, (length, places) in automaton.iter(text) if items else ():
                        for number, offset in places:
                            item, start = items[number][1], end + 1 - length - offset
                            edits = len(item) // chars_per_edit
                            if best.get(number, (1,))[0] == 0 or start in seen.setdefault(number, set()):
                                continue
                            seen[number].add(start)
                            low = max(0, start - edits)
                            distance, at = best_match(item, text[low:start + len(item) + edits])
                            if distance <= edits:
                                best[number] = min(best.get(number, (distance, low + at)), (distance, low + at))
                    rows += [(doc_id.as_py(), items[number][0], *match) for number, match in best.items()]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.schema.field("doc_id").type), pa.array(columns[1], kind),
                     pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int64())],
                    ["doc_id", "item_id", "edits", "position"])

        found = texts.mapInArrow(run, schema)
        out = found if out is None else out.union(found)
    return out


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the benchmark table found in the documents."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
