"""The row manifest, exact search and the prefix tree against brute force, on small made-up tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from eventide.llm import exact_search, prefix_trie
from eventide.llm.exact_search import best_matches
from eventide.llm.merkle_manifest import prove_rows


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][k:k + 16]) for k in range(0, len(out[-1]), 16)])
    return out


def siblings(tree, place):
    for level in tree[:-1]:
        first = place // 16 * 16
        yield level[first:place], level[place + 1:first + 16]
        place //= 16


def proven(rows):
    """``id, leaf, subroot, root, proof, folded root`` of ``rows(source, id, text, received)``."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    for group in groups.values():
        group.sort(key=lambda row: (row[1] is not None, row[1] or 0, leaf(row[:3]), leaf([*row[:2], row[3]])))
    trees = {name: levels([leaf(row[:3]) for row in group]) for name, group in groups.items()}
    over = levels([trees[name][-1][0] for name in names])
    for at, name in enumerate(names):
        for k, row in enumerate(groups[name]):
            steps, node = [*siblings(trees[name], k), *siblings(over, at)], leaf([*row[:2], row[3]])
            for before, after in steps:
                node = sha(*before, node, *after)
            proof = sha(*(x for before, after in steps for x in before + after))
            yield row[1], trees[name][0][k], trees[name][-1][0], over[-1][0], proof, node, node == over[-1][0]


def manifest_rows(count):
    rng = random.Random(count)
    rows = [(rng.choice(["hot", "hot", "é", None, f"s{k % 40}"]), k, rng.choice(["Text", "", "ü" * 3, None]), None) for k in range(count)]
    rows += [("hot", 5, "again", None)] * 3 + [("hot", None, "no id", None), ("alone", 1, "only one", None)]
    return [(*row[:3], row[2] if k % 3 else (row[2] or "") + " changed") for k, row in enumerate(rows)]


@pytest.mark.parametrize("count", [0, 700])
def test_manifest_matches_brute_force(spark, count):
    rows = manifest_rows(count)
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "source string, id long, text string, received_text string, "
                                  "digest string, place int")  # the last two only have clashing names
    found = prove_rows(table, "source", "id", ["source", "id", "text"], {"text": "received_text"}).collect()
    assert sorted(map(tuple, found), key=str) == sorted(proven(rows), key=str)
    assert {row.verified for row in found} == {True, False}


def test_manifest_of_an_empty_table_and_of_one_row(spark):
    kind = "source string, id long"
    assert prove_rows(spark.createDataFrame([], kind), "source", "id", ["id"]).collect() == []
    row, = prove_rows(spark.createDataFrame([(None, 7)], kind), "source", "id", ["id"]).collect()
    assert row.leaf == row.subroot == row.root == leaf([7]) and row.verified and row.proof_sha256 == sha()


def matches(vectors, every, count):
    for row, (name, query) in enumerate(vectors):
        if name % every == 0:
            scores = [(-sum(a * b for a, b in zip(query, other)), found, k) for k, (found, other) in enumerate(vectors) if k != row]
            yield from ((name, rank + 1, found, -score) for rank, (score, found, _) in enumerate(sorted(scores)[:count]))


@pytest.mark.parametrize("share", [0.1, 0.9])
def test_search_matches_brute_force(spark, monkeypatch, share):
    monkeypatch.setattr(exact_search, "CANDIDATES", 50)
    monkeypatch.setattr(exact_search, "QUERIES", 20)
    rng = np.random.default_rng(3)
    vectors = [(k % 280, (rng.integers(-3, 4, 12 - k % 2) * (rng.random(12 - k % 2) < share)).tolist()) for k in range(300)]
    odd = [(None, [1]), (4, None), (4, [1, None])]
    table = spark.createDataFrame([(*row, 1.0) for row in vectors + odd], "id long, weights array<long>, score double")
    found = best_matches(table, "id % 5 = 0", 7).collect()
    assert sorted(map(tuple, found)) == sorted(matches(vectors, 5, 7))


def test_search_results_can_be_counted_alone(spark):
    vectors = spark.createDataFrame([(k, [k, 1]) for k in range(6)], "id long, weights array<long>")
    assert exact_search.best_matches(vectors, "id % 3 = 0", 4).count() == 8


def test_search_with_few_or_no_vectors(spark):
    kind = "id long, weights array<long>"
    assert best_matches(spark.createDataFrame([], kind), "true").collect() == []
    found = best_matches(spark.createDataFrame([(1, [2, 3]), (2, []), (3, [-1])], kind), "id = 1").collect()
    assert [tuple(row) for row in found] == [(1, 1, 2, 0), (1, 2, 3, -2)]


def trie(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = [conv for conv in convs if len(conversations[conv]) == len(node)]
        yield (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
               sum(len(x) == len(node) + 1 for x in below),
               sum(all(len(y) <= len(x) or y[:len(x)] != x for y in below) for x in below),
               sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), sha(",".join(map(str, ends))))


@pytest.mark.parametrize("proves", [True, False])
def test_trie_matches_brute_force(spark, monkeypatch, proves):
    if not proves:  # a full sketch proves nothing, and everything is grouped
        monkeypatch.setattr(prefix_trie, "sketch", lambda rows: np.full(2 * prefix_trie.SEGMENT, 2, np.uint8))
    rng = random.Random(5)  # invented turns
    conversations = {k: [(rng.choice(["user", ""]), rng.choice(["a", "é€", ""])) for _ in range(rng.randrange(6))] for k in range(60)}
    conversations |= {5000 + 3000 * k: [("user", "same"), ("assistant", "copy")] for k in range(9)}
    conversations |= {-3: [("user", f"turn {k}") for k in range(150)]}
    rows = [(conv, turn or None, role or None, text or None, 0) for conv, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", 0)],
                                  "conv_id long, turn long, role string, text string, depth int")
    members = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(table, members).collect()
    assert sorted(map(tuple, found), key=str) == sorted(trie(conversations), key=str)


def test_trie_of_an_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
