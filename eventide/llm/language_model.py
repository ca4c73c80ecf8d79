"""Log-likelihood of whole documents under a gated recurrent language model.

The network is trained in numpy by backpropagation through short windows; its
state is carried from window to window, in training and in scoring.  A sample gives
its first weights; then all training documents are read once, in rounds: every
partition trains on its documents, and the weights are averaged.  The output
is factored: first the class of the next word, then the word within its class.
Frequent words share learned classes.  All others fall into classes by their
ending, where exact counts over all training documents, gathered by Spark, give
their probability; each of these classes keeps a place for an unseen word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import draw, held_out, keep, read_table, text_bytes

CLASSES, CLASS_WORDS = 32, 32
LEARNED = CLASSES * CLASS_WORDS
ENDINGS = 32
#: Words counted without a shuffle; rarer ones are counted by key.
COUNTED = 60_000
#: So many training documents give the words to list and the network's first weights.
FIRST_TEXTS = 2500
#: The partitions' weights are averaged so many times over all training documents.
ROUNDS = 3
UNITS = 16
WINDOW = 16


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


@dataclass
class Network:
    """Weights; rows of ``gates`` are what an input word adds to the three gates."""

    gates: np.ndarray  # (LEARNED + ENDINGS, 3 * UNITS)
    carry: np.ndarray  # (UNITS, 3 * UNITS)
    classes: np.ndarray  # (UNITS + 1, CLASSES + ENDINGS), the last row is the bias
    words: np.ndarray  # (CLASSES, UNITS + 1, CLASS_WORDS)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def step(net: Network, state: np.ndarray, inputs: np.ndarray):
    """The next state of a gated recurrent unit, with what its gradient needs."""
    into, carried = net.gates[inputs], state @ net.carry
    gates = sigmoid(into[:, :2 * UNITS] + carried[:, :2 * UNITS])
    update, reset, back = gates[:, :UNITS], gates[:, UNITS:], carried[:, 2 * UNITS:]
    new = np.tanh(into[:, 2 * UNITS:] + reset * back)
    return update * state + (1 - update) * new, (state, inputs, update, reset, back, new)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def class_of(targets: np.ndarray) -> np.ndarray:
    return np.where(targets < LEARNED, targets // CLASS_WORDS, targets - LEARNED + CLASSES)


def output(net: Network, states: np.ndarray, targets: np.ndarray, slopes: Network | None = None):
    """Natural log probability of each target given its state (classes only for rare words).

    With ``slopes``, also adds the gradients there and returns that of the states.
    """
    states = np.hstack([states, np.ones((len(states), 1), np.float32)])
    classes = class_of(targets)
    found = log_softmax(states @ net.classes)
    rows = np.arange(len(targets))
    chance = found[rows, classes]
    if slopes is not None:
        error = -np.exp(found)
        error[rows, classes] += 1
        slopes.classes += states.T @ error
        back = error @ net.classes.T
    order = np.argsort(classes, kind="stable")
    cuts = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    for k in range(CLASSES):
        at = order[cuts[k]:cuts[k + 1]]
        if len(at):
            found = log_softmax(states[at] @ net.words[k])
            word = targets[at] % CLASS_WORDS
            chance[at] += found[np.arange(len(at)), word]
            if slopes is not None:
                error = -np.exp(found)
                error[np.arange(len(at)), word] += 1
                slopes.words[k] += states[at].T @ error
                back[at] += error @ net.words[k].T
    return chance if slopes is None else (chance, back[:, :-1])


def window_slopes(net: Network, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray):
    """Gradients of the log-likelihood over one window, its sum, and the state after it."""
    slopes = Network(*(np.zeros_like(x) for x in vars(net).values()))
    states, saved = [], []
    for column in inputs.T:
        state, kept = step(net, state, column)
        states.append(state)
        saved.append(kept)
    chance, back = output(net, np.concatenate(states), targets.T.ravel(), slopes)
    back, ahead, added = back.reshape(len(saved), *state.shape), np.zeros_like(state), []
    for (before, _, update, reset, carried, new), own in zip(reversed(saved), back[::-1]):
        own = own + ahead
        inner = own * (1 - update) * (1 - new ** 2)
        raw = np.hstack([own * (before - new) * update * (1 - update), inner * carried * reset * (1 - reset)])
        added.append(np.hstack([raw, inner]))
        raw = np.hstack([raw, inner * reset])
        slopes.carry += before.T @ raw
        ahead = own * update + raw @ net.carry.T
    words = inputs.T[::-1].ravel()
    order = np.argsort(words, kind="stable")
    found, first = np.unique(words[order], return_index=True)
    slopes.gates[found] = np.add.reduceat(np.concatenate(added)[order], first)
    return slopes, float(chance.sum()), state


def first_weights(counts: np.ndarray) -> Network:
    """Small random weights; the biases are the words' frequencies, so training only adds what context tells."""
    rng = np.random.default_rng(3)
    draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    net = Network(draw(LEARNED + ENDINGS, 3 * UNITS), draw(UNITS, 3 * UNITS),
                  draw(UNITS + 1, CLASSES + ENDINGS), draw(CLASSES, UNITS + 1, CLASS_WORDS))
    counts = counts + 0.5
    net.classes[-1] = np.log(np.bincount(class_of(np.arange(len(counts))), counts))
    net.words[:, -1] = np.log(counts[:LEARNED].reshape(CLASSES, CLASS_WORDS))
    return net


def learn(net: Network, line: np.ndarray, steps: int, streams: int, rate: float = 0.01) -> None:
    """Fit the network on a line of word numbers; every stream reads on where its last window ended."""
    starts = np.linspace(0, len(line) - 1, streams, endpoint=False).astype(np.int64)
    state = np.zeros((streams, UNITS), np.float32)
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in vars(net).values()]
    for turn in range(1, steps + 1):
        at = (starts[:, None] + np.arange(WINDOW + 1)) % len(line)
        slopes, _, state = window_slopes(net, state, line[at[:, :-1]], line[at[:, 1:]])
        starts = at[:, -1]
        for weights, slope, (first, second) in zip(vars(net).values(), vars(slopes).values(), moments):
            slope = slope / (streams * WINDOW)
            first += 0.1 * (slope - first)
            second += 0.01 * (slope ** 2 - second)
            weights += rate * (first / (1 - 0.9 ** turn)) / (np.sqrt(second / (1 - 0.99 ** turn)) + 1e-7)


def train(texts: list[np.ndarray], steps: int = 500, streams: int = 64, counts: np.ndarray | None = None) -> Network:
    """A network fitted on texts of word numbers; ``counts`` are the words' frequencies, by default in these texts."""
    line = np.concatenate([np.zeros(1, np.int64), *texts])
    net = first_weights(np.bincount(line[1:], minlength=LEARNED + ENDINGS) if counts is None else counts)
    if len(line) > 1:
        learn(net, line, steps, streams)
    return net


def train_on_all(read: DataFrame, net: Network, inputs: np.ndarray, rounds: int = ROUNDS) -> Network:
    """Train on every training document of ``read`` once; each round takes its share of every partition."""
    for turn in range(rounds):
        sent = read.sparkSession.sparkContext.broadcast((net, inputs))

        def run(batches):
            net, inputs = sent.value
            net, total = Network(*(x.copy() for x in vars(net).values())), 0
            for batch in batches:
                line = inputs[np.frombuffer(b"\0\0" + b"".join(batch.column("line").to_pylist()), "<u2")]
                if len(line) > 1:
                    streams = min(256, max(1, len(line) // (8 * WINDOW)))
                    learn(net, line, -(-len(line) // (streams * WINDOW)), streams, 0.002)
                    total += len(line) - 1
            if total:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.concatenate([x.ravel() for x in vars(net).values()]).astype("<f4").tobytes()], pa.binary()),
                     pa.array([total], pa.int64())], ["weights", "n"])

        share = read.where(~F.col("held_out") & (F.col("row") % rounds == turn)).select("line")
        found = share.mapInArrow(run, "weights binary, n long").collect()
        if found:
            total = sum(row["n"] for row in found)
            flat = sum(np.frombuffer(row["weights"], "<f4") * (row["n"] / total) for row in found).astype(np.float32)
            cuts = np.cumsum([x.size for x in vars(net).values()])[:-1]
            net = Network(*(part.reshape(x.shape) for part, x in zip(np.split(flat, cuts), vars(net).values())))
    return net


def score_texts(net: Network, line: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of each text, as far as the network gives it.

    ``line`` holds the texts' word numbers one after the other, each with its
    end (0).  All texts advance together, a window at a time.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    total, state = np.zeros(len(lengths)), np.zeros((len(lengths), UNITS), np.float32)
    for first in range(0, int(lengths.max(initial=0)), WINDOW):
        states, places, owners = [], [], []
        for at in range(first, min(first + WINDOW, int(sizes[0]))):
            active = int(np.searchsorted(-sizes, -at, "left"))
            place = starts[:active] + at
            state, _ = step(net, state[:active], line[place - 1] if at else np.zeros(active, np.int64))
            states.append(state)
            places.append(place)
            owners.append(np.arange(active))
        chance = output(net, np.concatenate(states), line[np.concatenate(places)])
        total += np.bincount(np.concatenate(owners), chance, len(total))
    out = np.empty(len(lengths))
    out[order] = total
    return out


def first_texts(docs: DataFrame, limit: int = FIRST_TEXTS) -> tuple[list[bytes], list[list[bytes]]]:
    """The words to list (the end is word 0), and the words of the texts that they are from."""
    rows = draw(docs.select("doc_id", text_bytes().alias("text")), limit)
    texts = [bytes(row["text"]).lower().split() for row in rows]
    counts = Counter(word for words in texts for word in words)
    return [b" ", *sorted(counts, key=lambda word: (-counts[word], word))[:COUNTED - 1]], texts


def read_documents(docs: DataFrame, listed: list[bytes]) -> DataFrame:
    """One pass over the texts: their words as numbers, and the words left to count.

    ``line`` holds two bytes for each word and the end: the number of a listed
    word, or ``COUNTED`` and the class of another.  ``rare`` holds a key for every
    other word, whose last five bits are its class.
    """
    sent = docs.sparkSession.sparkContext.broadcast(listed)

    def run(batches):
        number = {word: k for k, word in enumerate(sent.value)}
        for batch in batches:
            lines, lengths, rare = [], [], []
            for text in batch.column("text"):
                words = text.as_py().lower().split()
                found = np.fromiter((number.get(word, -1) for word in words), np.int64, len(words))
                missing = np.flatnonzero(found < 0)
                keys = np.zeros(len(missing), np.uint64)
                if len(missing):
                    other = [words[k] for k in missing]
                    kinds = np.fromiter(map(ending, other), np.int64, len(other))
                    found[missing] = COUNTED + kinds
                    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, other), np.uint64, len(other))
                    keys = keys & ~np.uint64(ENDINGS - 1) | kinds.astype(np.uint64)
                lengths.append(len(words) + 1)
                lines.append(np.append(found, 0).astype("<u2").tobytes())
                rare.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(lengths, pa.int64()), pa.array(lines, pa.binary()),
                 pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "held_out", "n_tokens", "line", "rare"])

    return docs.select("doc_id", "held_out", text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, line binary, rare array<long>")


def count_numbers(read: DataFrame) -> np.ndarray:
    """How often each word number occurs in training documents."""

    def run(batches):
        total = np.zeros(COUNTED + ENDINGS, np.int64)
        for batch in batches:
            for line in batch.column("line"):
                np.add.at(total, np.frombuffer(line.as_py(), "<u2"), 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "n"])

    counts = np.zeros(COUNTED + ENDINGS, np.int64)
    for word, n in read.where("not held_out").select("line").mapInArrow(run, "word long, n long").groupBy("word").agg(
            F.sum("n")).collect():
        counts[word] = n
    return counts


def network_inputs(kinds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The network's number for each word number: its rank for the most frequent words, else its class."""
    inputs = np.append(np.zeros(COUNTED, np.int64), np.arange(ENDINGS)) + LEARNED
    inputs[:len(kinds)] += kinds
    frequent = np.append(0, 1 + np.argsort(-counts[1:len(kinds)], kind="stable"))[:LEARNED]
    inputs[frequent] = np.arange(len(frequent))
    return inputs


def count_rare(read: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """How many words of each class are seen in training, and ``row, logs, known`` of each document's rare words.

    A word frequent enough to crowd a task is among the listed words, which are not shuffled.
    """
    rare = read.select(F.explode("rare").alias("key"), "row", "held_out")
    counts = keep(rare.groupBy("key").agg(F.count_if(~F.col("held_out")).alias("n")), "rare_counts")
    words = np.zeros(ENDINGS)
    kind = F.col("key").bitwiseAND(F.lit(ENDINGS - 1)).alias("kind")
    for row in counts.where("n > 0").groupBy(kind).agg(F.count("*").alias("words")).collect():
        words[row["kind"]] = row["words"]
    return words, rare.join(counts, "key").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count_if(F.col("n") > 0).alias("known"))


def score_documents(docs: DataFrame, limit: int = FIRST_TEXTS) -> DataFrame:
    """Score ``docs(doc_id, text, held_out)``; rows that are not held out are learned from.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: the words and the end of a text, those seen in training, all
    training tokens, and the log10 probability of the text by word frequencies
    alone and by the network.  A null or empty text is just its end.  Repeated
    rows and null ids are scored like others; other columns are ignored.
    """
    listed, texts = first_texts(docs.where("not held_out"), limit)
    read = keep(read_documents(docs, listed).withColumn("row", F.monotonically_increasing_id()), "read")
    counts = count_numbers(read)
    kinds = np.array([ending(word) for word in listed])
    inputs = network_inputs(kinds, counts)
    number = {word: inputs[k] for k, word in enumerate(listed)}
    net = train([np.array([number[word] if word in number else LEARNED + ending(word) for word in words] + [0])
                 for words in texts], counts=np.bincount(inputs, counts, LEARNED + ENDINGS))
    net = train_on_all(read, net, inputs)
    rare_words, rest = count_rare(read)
    seen = counts > 0
    seen[COUNTED:] = False  # rare words are looked up one by one
    tokens, words = int(counts.sum()), int(seen.sum() + rare_words.sum())
    logs = np.where(np.arange(len(counts)) < COUNTED, np.log10(counts + 1), 0)
    outside = inputs >= LEARNED
    sizes = rare_words + sum(np.bincount(inputs[outside] - LEARNED, part[outside], ENDINGS) for part in (counts, seen))
    inner = np.where(outside, logs - np.log10(sizes + 1)[np.maximum(inputs - LEARNED, 0)], 0)
    tables = docs.sparkSession.sparkContext.broadcast((net, inputs, logs, inner, seen))

    def run(batches):
        net, inputs, logs, inner, seen = tables.value
        for batch in batches:
            lines = [np.frombuffer(line.as_py(), "<u2") for line in batch.column("line")]
            chance = score_texts(net, inputs[np.concatenate(lines)], np.array([*map(len, lines)])) if lines else np.empty(0)
            out = np.array([(logs[at].sum(), inner[at].sum(), seen[at].sum()) for at in lines]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("row", "doc_id", "held_out", "n_tokens")), pa.array(chance / np.log(10)),
                 pa.array(out[:, 0]), pa.array(out[:, 1]), pa.array(out[:, 2].astype(np.int64))],
                ["row", "doc_id", "held_out", "n_tokens", "network", "base", "inner", "seen"])

    scored = read.select("row", "doc_id", "held_out", "n_tokens", "line").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, network double, base double, inner double, seen long")
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("seen") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(tokens + words + 1))).alias("base_score"),
        (F.col("network") + F.col("inner") + logs).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a seventh of the documents is held out."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return score_documents(docs.withColumn("held_out", held_out(7, 2)))
