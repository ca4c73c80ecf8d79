"""Quality of documents from rules that vote or abstain.

No rule is trusted by itself.  Expectation-maximisation estimates from the votes
of all documents how often each rule is right, and a document's probability of
being good combines the votes by that.  Everything is SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import keep, read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def count_of(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more in ``words``."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("window"), i.alias("at")))

    def places(ordered):
        same = lambda i, j: ordered[i]["window"] == F.get(ordered, j)["window"]
        twice = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1),
                         lambda i: F.coalesce(same(i, i + 1), F.lit(False)) | F.coalesce(same(i, i - 1), F.lit(False)))
        return F.array_sort(F.transform(twice, lambda i: ordered[i]["at"]))

    def covered(at):
        steps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.when(F.size(words) < 4, 0).otherwise(bind(bind(F.sort_array(windows), places), covered))


def text_counts(text: Column) -> Column:
    """The counts of a text as a struct (see ``judge``)."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    of_words = bind(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    of_lines = bind(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return F.struct(of_words.alias("of_words"), of_lines.alias("of_lines"))


def share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, Column]:
    """Each rule votes 1 (good), -1 (bad) or 0 (abstains) on the counts of a text.

    Most look for one fault and abstain without it: text that is free of one
    fault may well have another.
    """
    fault = lambda bad: F.when(bad, -1).otherwise(0)
    length = share("word_chars", "n_words")
    return {
        "prose": F.when(length.between(3, 9) & (share("n_letters", "word_chars") > 0.9)
                        & (share("n_loose", "n_words") < 0.02), 1).otherwise(0),
        "word_length": fault((length > 14) | (length < 2)),
        "symbols": fault(share("n_symbols", "n_words") > 0.15),
        "letters": fault(share("n_letters", "word_chars") < 0.8),
        "loose_symbols": fault(share("n_loose", "n_words") > 0.1),
        "lines": fault(share("n_dup_lines", "n_lines") > 0.3),
        "repeats": fault(share("n_repeat_words", "n_words") > 0.3),
        "capitals": fault(share("n_capitals", "word_chars") > 0.4),
        "shouting": fault(share("n_marks", "n_words") > 0.2),
    }


def estimate(votes: DataFrame, names: list[str], good_share: float = 0.8, rounds: int = 20) -> Column:
    """The probability that a row is good, given its votes.

    A rule that votes is right with an unknown accuracy.  The expectation step
    weighs the votes by the accuracies, the maximisation step sets an accuracy to
    the rule's agreement with that.  Accuracies stay between 0.6 and 0.99, as
    rules are written to be right.  ``good_share`` is the share of good rows to
    expect before any vote.  ``votes`` is first counted by pattern (there
    are at most 3 to the number of rules), so each round reads a small table.
    """
    patterns = keep(votes.groupBy(*names).agg(F.count("*").alias("n")), "patterns")
    accuracy = dict.fromkeys(names, 0.8)
    for _ in range(rounds):
        odds = F.lit(math.log(good_share / (1 - good_share)))
        for name in names:
            odds = odds + F.col(name) * math.log(accuracy[name] / (1 - accuracy[name]))
        quality = 1 / (1 + F.exp(-odds))
        right = lambda name: F.when(F.col(name) == 1, F.col("quality")).when(F.col(name) == -1, 1 - F.col("quality"))
        sums = patterns.withColumn("quality", quality).agg(
            *(F.sum(F.col("n") * right(name)).alias(f"right {name}") for name in names),
            *(F.sum(F.when(F.col(name) != 0, F.col("n"))).alias(f"votes {name}") for name in names)).first()
        before = dict(accuracy)
        for name in names:
            new = ((sums[f"right {name}"] or 0) + 4) / ((sums[f"votes {name}"] or 0) + 5)
            accuracy[name] = min(max(new, 0.6), 0.99)
        if all(abs(accuracy[name] - before[name]) < 1e-4 for name in names):
            break
    return quality


def judge(docs: DataFrame, threshold: float = 0.5, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts, quality probability and verdict per document.

    The columns named in ``carry``; ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words in repeated three-word windows; ``base_failed``,
    fewer than 50 words or more than half of them repeated; ``quality``, the
    probability of being good; ``kept``.  A null text counts as empty and fails;
    each row is judged by itself, so repeated rows and null ids do no harm;
    other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        F.struct(*carry).alias("carried"), text_counts(text).alias("counts"),
        (F.length(text) - count_of(text, SPACES)).alias("word_chars"), count_of(text, SYMBOLS).alias("n_symbols"),
        count_of(text, "!").alias("n_marks"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("n_capitals"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", ""))).alias("n_letters"),
        F.regexp_count(text, F.lit(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)")).alias("n_loose"))
    found = found.select("carried", "counts.of_words.*", "counts.of_lines.*", "n_symbols", "n_marks", "n_capitals", "n_letters", "n_loose", "word_chars")
    voted = rules()
    found = keep(found.select("carried", *(F.col(name).cast("long") for name in COUNTS),
                              *(rule.cast("int").alias(name) for name, rule in voted.items())), "votes")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    quality = estimate(found, list(voted))
    return found.select("carried.*", *COUNTS, failed.alias("base_failed"), quality.alias("quality")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return judge(read_table(spark, folder, "documents"))
