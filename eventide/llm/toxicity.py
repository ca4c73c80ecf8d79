"""Toxicity of texts from boosted trees over dense features.

The features are rates: words of a learned lexicon and of its word beginnings,
their closeness to second-person words, capitals, punctuation and disguised
spellings.  The trees' sum is turned into a probability by isotonic regression.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import held_out, read_table

#: At most so many labelled texts are used for training.
TRAINING_TEXTS = 6000
#: Second-person words in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch ti tú usted su".split())
#: Signs that stand for a letter in disguised spellings.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
EDGES = ".,;:!?\"'()[]{}*#%&|-_$<>"
DISGUISED = re.compile(r"[^\W\d_]+[\d@$*!.\-_]+[^\W\d_]")
BEGINNINGS = (4, 5, 6)


@dataclass
class Model:
    lexicon: frozenset[str]
    beginnings: frozenset[str]
    trees: list[tuple]
    steps: tuple[np.ndarray, np.ndarray]  # sums of the trees and their probabilities


def plain_words(text: str) -> list[str]:
    """Lower-case words without outer punctuation; disguised letters are restored."""
    words = [word.strip(EDGES) for word in text.lower().split()]
    return [word if not word or word.isalpha() else re.sub(r"[*.\-_]", "", word.translate(LOOKALIKES)) for word in words]


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> tuple[frozenset[str], frozenset[str]]:
    """Words, and word beginnings, that toxic texts hold far more often than others."""
    out = []
    for kind in (lambda words: words, lambda words: {word[:n] for word in words for n in BEGINNINGS if len(word) > n}):
        counts = Counter(), Counter()
        for text, label in zip(texts, toxic):
            counts[int(label)].update(kind(set(plain_words(text))))
        bad, good = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
        least = max(3, 0.03 * bad)
        out.append(frozenset(word for word, n in counts[1].items()
                             if word and n >= least and n / bad > 12 * (counts[0][word] + 0.5) / good))
    return out[0], out[1]


def features(text: str, lexicon: frozenset[str], beginnings: frozenset[str]) -> list[float]:
    words = plain_words(text)
    n, chars = max(1, len(words)), max(1, len(text))
    listed = [k for k, word in enumerate(words) if word in lexicon]
    begun = sum(word[:4] in beginnings or word[:5] in beginnings or word[:6] in beginnings for word in words)
    near = sum(any(word in SECOND_PERSON for word in words[max(0, k - 3):k + 4]) for k in listed)
    upper = sum(map(str.isupper, text)) if not text.islower() else 0
    return [len(listed), len(listed) / n, begun, begun / n, near, near / n, upper / chars,
            text.count("!") / n, text.count("?") / n, len(DISGUISED.findall(text)) / n, float(np.log1p(n))]


def grow(table: np.ndarray, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray, depth: int) -> tuple:
    """A regression tree: ``(feature, threshold, left, right)`` or ``(value,)``."""
    value = lambda s, c: s / (c + 1)
    total, bend = slope[rows].sum(), curve[rows].sum()
    best = (1e-3, None, None)
    for column in range(table.shape[1]) if depth and len(rows) >= 10 else ():
        order = rows[np.argsort(table[rows, column], kind="stable")]
        seen, s, c = table[order, column], slope[order].cumsum()[:-1], curve[order].cumsum()[:-1]
        gain = s * value(s, c) + (total - s) * value(total - s, bend - c) - total * value(total, bend)
        gain[seen[1:] == seen[:-1]] = 0
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], column, (seen[at] + seen[at + 1]) / 2)
    if best[1] is None:
        return (value(total, bend),)
    low = table[rows, best[1]] <= best[2]
    return best[1], best[2], *(grow(table, slope, curve, part, depth - 1) for part in (rows[low], rows[~low]))


def tree_values(tree: tuple, table: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(table), tree[0])
    column, threshold, low, high = tree
    return np.where(table[:, column] <= threshold, tree_values(low, table), tree_values(high, table))


def margins(trees: list[tuple], table: np.ndarray) -> np.ndarray:
    return sum((0.2 * tree_values(tree, table) for tree in trees), np.zeros(len(table)))


def isotonic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function closest to the labels (pool adjacent violators)."""
    order = np.argsort(values, kind="stable")
    points, place = np.unique(values[order], return_inverse=True)
    pools: list[list[float]] = []  # sum of labels, count, points covered
    for total, count in zip(np.bincount(place, labels[order]), np.bincount(place)):
        pools.append([total, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return points, np.repeat([total / count for total, count, _ in pools], [int(covered) for *_, covered in pools])


def boost(table: np.ndarray, toxic: np.ndarray, rounds: int, depth: int) -> list[tuple]:
    """Trees that each correct the sum of those before."""
    trees: list[tuple] = []
    total = np.zeros(len(table))
    for _ in range(rounds if len(table) else 0):
        chance = 1 / (1 + np.exp(-total))
        trees.append(grow(table, toxic - chance, chance * (1 - chance), np.arange(len(table)), depth))
        total += margins(trees[-1:], table)
    return trees


def train(texts: list[str], labels: list[int], rounds: int = 40, depth: int = 3) -> Model:
    """Half of the texts give the lexicon, the others the trees and the calibration.

    The calibration learns from sums of trees that were grown without the text in
    question: each third of the others is judged by trees from the other two.
    """
    toxic = np.array(labels, float)
    first = np.arange(len(texts)) % 2 == 0
    lexicon = learn_lexicon([text for text, chosen in zip(texts, first) if chosen], toxic[first])
    table = np.array([features(text, *lexicon) for text, chosen in zip(texts, first) if not chosen])
    table = table.reshape(-1, len(features("", *lexicon)))
    target, third = toxic[~first], np.arange(len(table)) % 3
    unseen = np.zeros(len(table))
    for k in range(3):
        unseen[third == k] = margins(boost(table[third != k], target[third != k], rounds, depth), table[third == k])
    return Model(*lexicon, boost(table, target, rounds, depth), isotonic(unseen, target))


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> Model:
    """Train on at most ``limit`` rows of ``labels(doc_id, toxic)``, drawn by a hash of their id."""
    drawn = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"]))
    return train([row["text"] for row in rows], [row["toxic"] for row in rows])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` per row: the probability that the text is toxic.

    A null text counts as empty.  Rows are scored each by itself; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = sent.value
        for batch in batches:
            table = np.array([features(text.as_py() or "", model.lexicon, model.beginnings) for text in batch.column("text")])
            points, chances = model.steps
            if len(points) and len(table):
                at = np.searchsorted(points, margins(model.trees, table), "right") - 1
                found = chances[np.maximum(at, 0)]
            else:
                found = np.zeros(len(table))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    test = held_out(3, 1)
    return score(docs, fit(docs, labels.where(~test))).select(
        "doc_id", test.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
