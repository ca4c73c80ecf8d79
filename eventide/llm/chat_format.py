"""Conversations formatted for training, with the template used as a black box.

A template is any function from a list of turns to text.  Successive prefixes of
a conversation are rendered; what a turn adds to the output is its span, and two
probe texts show where in the span its own text stands.  A template that changes
what it wrote for earlier turns is found out by the same comparison.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[dict]], str]
#: With a context-free template, a turn is rendered after at most so many earlier
#: ones, so a very long conversation takes time in proportion to its turns.
CONTEXT_TURNS = 32


def context_free(template: Template) -> Template:
    """Declare that a template writes each turn the same way, whatever turns stand before it."""
    template.context_free = True
    return template


def escape(text: str) -> str:
    """Break up control strings: every ``<|``, also an escaped one, gets one more backslash inside."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@context_free
def marked_turns(turns: list[dict]) -> str:
    """The default template: each turn between a start mark with its role and an end mark."""
    return "".join(f"<|im_start|>{escape(turn['role'])}\n{escape(turn['text'])}<|im_end|>\n" for turn in turns)


def common(a: str, b: str) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def spans(turns: Iterator[dict], template: Template) -> Iterator[tuple[str, int, int, bool]]:
    """For each turn: the text it adds, where its own text begins and ends there, and whether earlier output changed.

    Each turn is rendered after all earlier ones, or after the last few if the template is declared context-free.
    """
    first = -CONTEXT_TURNS if getattr(template, "context_free", False) else 0
    context: list[dict] = []
    for turn in turns:
        before = template(context) if context else ""
        after = template([*context, turn])
        kept = common(before, after)
        one, other = (template([*context, turn | {"text": probe}]) for probe in "ab")
        start = common(one, other)
        tail = len(one) - start - 1
        yield after[kept:], max(0, start - kept), max(0, len(after) - tail - kept), kept < len(before)
        context = [*context, turn][first:]


def format_turns(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """``conv_id, rendered, text_start, text_end, loss, rewrites`` per turn, in order within each task.

    The ``rendered`` parts of a conversation joined in order are its formatted
    text; ``loss`` marks assistant turns, whose text is learned.  Turns are
    ordered by ``turn``, then role and text; a null role or text is empty, rows
    with a null ``conv_id`` form one conversation, repeated rows are turns of
    their own.  A conversation is streamed; it is held whole only for a template
    that is not declared ``context_free``, which also takes time with the square
    of its turns, as any turn may change what the template writes for others.
    """

    def run(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        out = []
        for conv_id, turns in groupby(rows, lambda row: row["conv_id"]):
            roles = []
            seen = (roles.append(turn["role"]) or turn for turn in turns)
            for span in spans(seen, template):
                out.append((conv_id, *span[:3], roles.pop() == "assistant", span[3]))
                if len(out) == 2000:
                    yield table(out)
                    out = []
        yield table(out)

    kinds = [("conv_id", pa.int64()), ("rendered", pa.string()), ("text_start", pa.int64()), ("text_end", pa.int64()),
             ("loss", pa.bool_()), ("rewrites", pa.bool_())]
    table = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array([row[k] for row in rows], kind) for k, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", *(
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id long, rendered string, text_start long, text_end long, loss boolean, rewrites boolean")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the learned text, read back from marked-up turns.

    Reads the rows of ``format_turns`` in their order, so no further shuffle is needed.
    """

    def run(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        out = []
        for conv_id, turns in groupby(rows, lambda row: row["conv_id"]):
            count, learned, length = 0, 0, 0
            all_turns, loss = hashlib.sha256(), hashlib.sha256()
            for row in turns:
                span = row["rendered"]
                role = unescape(span[len("<|im_start|>"):row["text_start"] - 1])
                text = unescape(span[row["text_start"]:row["text_end"]])
                all_turns.update(f"{role}\n{text}\n".encode())
                count, length = count + 1, length + len(span)
                if row["loss"]:
                    loss.update(text.encode())
                    learned += len(text)
            out.append({"conv_id": conv_id, "n_turns": count, "turns_sha256": all_turns.hexdigest(), "loss_chars": learned,
                        "loss_sha256": loss.hexdigest(), "formatted_chars": length})
        if out:
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
