"""Language of texts from a word labeller.

A linear-chain conditional random field labels every word: affixes, letter
n-grams and whole words speak for a language, learned transitions say how readily
it changes from word to word.  Forward-backward gives each word's probabilities,
so a text that switches languages is labelled piece by piece, and its language is
the one with the largest share.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.common import bounded, draw, held_out, mix, read_table

#: Weights are kept for so many hashed features.
FEATURES = 1 << 17
#: At most so many labelled texts are used for training.
TRAINING_TEXTS = 2000


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # features x languages
    transitions: np.ndarray  # from x to


@cache
def letters() -> np.ndarray:
    return np.fromiter((chr(k).isalpha() for k in range(0x110000)), bool, 0x110000)


def word_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, and where each word's begin.

    Words are runs of letters.  Their edges count as a letter, so the n-grams of
    two to four letters hold the affixes too; the last feature is the word.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters()[codes]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    codes = np.concatenate([[0], np.where(is_letter, codes, 0)[keep], [0]]).astype(np.uint64)
    if codes[-2] == 0:
        codes = codes[:-1]
    edges = np.flatnonzero(codes == 0)
    if len(edges) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = np.diff(edges)  # letters and the closing edge
    depth = np.arange(1, len(codes)) - np.repeat(edges[:-1], sizes)
    mask = np.uint64(FEATURES - 1)
    found = np.zeros((len(codes) - 1, 4), np.int64)
    gram = codes[1:].copy()
    for order in range(1, 4):
        gram[order - 1:] = mix(gram[order - 1:] + codes[:len(codes) - order] + np.uint64(order))
        found[:, order - 1] = np.where(depth >= order, (gram >> np.uint64(20)) & mask, -1)
    whole = np.add.reduceat(mix(codes[1:] * np.uint64(1 << 20) + depth.astype(np.uint64)), edges[:-1])
    found[edges[1:] - 1, 3] = (mix(whole) >> np.uint64(20)) & mask
    valid = found >= 0
    valid[:, 3] = codes[1:] == 0
    counts = np.add.reduceat(valid.sum(axis=1), edges[:-1])
    return found[valid], np.concatenate([[0], np.cumsum(counts)[:-1]])


def word_scores(text: str, model: Model) -> np.ndarray:
    features, starts = word_features(text)
    if not len(starts):
        return np.empty((0, len(model.languages)))
    return np.add.reduceat(model.weights[features], starts, axis=0)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label probabilities of every word of many texts whose words follow one another in ``scores``.

    All texts advance together, the longest first, so each step handles those
    that still have a word.  Rows are normalised at each step.
    """
    lengths = np.asarray(lengths)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    seen = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(seen), np.ones_like(seen)
    state = np.ones((len(lengths), scores.shape[1]))
    for step, count in enumerate(active):
        at = starts[:count] + step
        state = (state[:count] @ move if step else state[:count]) * seen[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    for step in range(len(active) - 2, -1, -1):
        at = starts[:active[step + 1]] + step
        state = (backward[at + 1] * seen[at + 1]) @ move.T
        backward[at] = state / state.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], steps: int = 250, chains: int = 96, chain_words: int = 48) -> Model:
    """Fit the field on chains of words that switch between labelled texts.

    A label covers a whole text, so chains are put together from runs of several
    texts; the transitions learn from the places where these meet.
    """
    languages = sorted(set(labels))
    model = Model(languages, np.zeros((FEATURES, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    rng = np.random.default_rng(5)
    parts = [(*(x.astype(np.int32) for x in word_features(text)), languages.index(label)) for text, label in zip(texts, labels)]
    parts = [(features, np.append(starts, len(features)), label) for features, starts, label in parts if len(starts)]
    by_label = [[part for part in parts if part[2] == k] for k in range(len(languages))]
    by_label = [group for group in by_label if group]
    if len(by_label) < 2:
        return model
    squares, move_squares = np.full(model.weights.shape, 1e-6, np.float32), np.full(model.transitions.shape, 1e-6)
    for _ in range(steps):
        features, counts, gold = [], [], []
        for _ in range(chains):
            room = chain_words
            while room:
                group = by_label[rng.integers(len(by_label))]
                found, starts, label = group[rng.integers(len(group))]
                first = rng.integers(len(starts) - 1)
                last = min(len(starts) - 1, first + min(room, int(rng.integers(6, 40))))
                features.append(found[starts[first]:starts[last]])
                counts.append(np.diff(starts[first:last + 1]))
                gold += [label] * (last - first)
                room -= last - first
        features, counts, gold = np.concatenate(features), np.concatenate(counts), np.array(gold)
        scores = np.add.reduceat(model.weights[features], np.cumsum(counts) - counts, axis=0)
        found = forward_backward(scores.astype(float), np.full(chains, chain_words), model.transitions)
        error = np.eye(len(languages))[gold] - found
        spread = np.repeat(error, counts, axis=0)
        slope = np.stack([np.bincount(features, spread[:, k], FEATURES) for k in range(len(languages))], 1) / chains
        squares += slope ** 2
        model.weights += (0.2 * slope / np.sqrt(squares)).astype(np.float32)
        inner = np.arange(len(gold)) % chain_words != 0
        pairs = np.zeros_like(model.transitions)
        np.add.at(pairs, (gold[:-1][inner[1:]], gold[1:][inner[1:]]), 1)
        joint = found[:-1][inner[1:], :, None] * np.exp(model.transitions) * np.exp(
            scores - scores.max(axis=1, keepdims=True))[1:][inner[1:], None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        slope = (pairs - joint.sum(axis=0)) / chains
        move_squares += slope ** 2
        model.transitions += 0.05 * slope / np.sqrt(move_squares)
    return model


def fit(docs: DataFrame, limit: int = TRAINING_TEXTS) -> Model:
    """Train on at most ``limit`` rows of ``docs(doc_id, text, lang)``, drawn by a hash of their id."""
    rows = draw(docs.where("text is not null and lang is not null").select("text", "lang", "doc_id"), limit)
    return train([row["text"] for row in rows], [row["lang"] for row in rows])


def identify(docs: DataFrame, model: Model, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``lang_pred, score, n_switches`` per row, after the columns named in ``carry``.

    ``score`` is the language's share of the text's words, by their
    probabilities; ``n_switches`` counts neighbouring words of different
    languages.  A null text or one without letters is ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = sent.value
        names = np.array(model.languages or ["und"], object)
        for batch in bounded(batches):  # label probabilities take many times the room of the text
            texts = [text.as_py() or "" for text in batch.column("text")]
            scores = [word_scores(text, model) for text in texts] if model.languages else [()] * len(texts)
            lengths = np.array([len(x) for x in scores], np.int64)
            best, share, switches = np.full(len(texts), "und", object), np.zeros(len(texts)), np.zeros(len(texts), int)
            some = np.flatnonzero(lengths)
            if len(some):
                found = forward_backward(np.concatenate([scores[k] for k in some]), lengths[some], model.transitions)
                starts = np.cumsum(lengths[some]) - lengths[some]
                mean = np.add.reduceat(found, starts, axis=0) / lengths[some, None]
                best[some], share[some] = names[mean.argmax(axis=1)], np.clip(mean.max(axis=1), 0, 1)
                label = found.argmax(axis=1)
                changed = np.append(0, label[1:] != label[:-1])
                changed[starts] = 0
                switches[some] = np.add.reduceat(changed, starts)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, carry), pa.array(best, pa.string()), pa.array(share), pa.array(switches, pa.int64())],
                [*carry, "lang_pred", "score", "n_switches"])

    kept = "".join(f"`{name}` {kind}, " for name, kind in docs.select(*carry).dtypes)
    return docs.select(*dict.fromkeys((*carry, "text"))).mapInArrow(
        run, f"{kept}lang_pred string, score double, n_switches long")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    test = held_out(5, 0)
    return identify(docs, fit(docs.where(~test))).select("doc_id", test.alias("held_out"), "lang_pred", "score", "n_switches")
