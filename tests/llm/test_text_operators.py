"""The text operators on small made-up tables: brute force, round trips, held-out accuracy, odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import time
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import (chat_format, decontamination, html_text, language_id, language_model, near_duplicates, packing,
                          quality_rules, toxicity, url_filters)
from eventide.llm.common import bounded

DOCS = "doc_id long, text string, lang string, length int, label string"  # the last two are unrelated columns
ODD_TEXTS = [None, "", " \n\t ", "x", "word " * 30000, "same text here", "same text here", "123 %% !!"]


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + k, text, "en", 1, "a") for k, text in enumerate(texts)], DOCS)


def odd(spark):
    rows = [(k, text, None, None, None) for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "en", 1, "a")], DOCS)


def invented(rng, words=60, start="abcdefgh"):
    return " ".join(rng.choice(start) + "".join(rng.choices("aeioklmnrst", k=5)) for _ in range(words))


def groups_by_brute_force(texts):
    """Each text's group over all pairs of two-word shingle sets that overlap by 80 %, and the sets."""
    sets = [set(zip(words, words[1:])) for words in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    return group, sets


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = invented(rng, 1)
    return " ".join(words)


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for _ in range(12):
        base = invented(rng)
        texts += [edited(rng, base, changes) for changes in (0, 0, 1, 2, 3, 5, 8)]
    group, sets = groups_by_brute_force(texts)
    found = near_duplicates.near_duplicates(table(spark, texts), shingle=2).collect()
    assert {row.doc_id: row.component_id for row in found} == dict(enumerate(group))
    assert {row.doc_id: row.n_shingles for row in found} == {k: len(x) for k, x in enumerate(sets)}


def test_near_duplicates_among_many_texts_just_below_the_threshold(spark, monkeypatch):
    """Most pairs of one subject share bands without being similar, so they are compared over many blocks."""
    in_blocks, used = near_duplicates.links_in_blocks, []
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    monkeypatch.setattr(near_duplicates, "links_in_blocks", lambda *args: used.append(args) or in_blocks(*args))
    rng = random.Random(8)
    base = invented(rng)
    texts = [edited(rng, base, rng.choice((4, 5, 6))) for _ in range(150)]
    texts += [edited(rng, text, 1) for text in texts[::10]]
    group, _ = groups_by_brute_force(texts)
    assert 20 < len(set(group)) < len(texts)
    found = near_duplicates.near_duplicates(table(spark, texts), shingle=2).collect()
    assert used and {row.doc_id: row.component_id for row in found} == dict(enumerate(group))


def test_near_duplicates_of_odd_rows(spark):
    found = near_duplicates.near_duplicates(odd(spark), shingle=2).collect()
    assert len(found) == 10
    by_id = {row.doc_id: row for row in found}
    assert [by_id[k].n_shingles for k in range(5)] == [0, 0, 0, 1, 1]
    assert by_id[6].component_id == 5 and not by_id[6].kept and by_id[0].kept and by_id[None].kept
    assert near_duplicates.near_duplicates(table(spark, []), shingle=2).count() == 0


def test_packing_plan_fills_without_gaps():
    for seed in range(60):
        rng = random.Random(seed)
        capacity = rng.choice([10, 100, 2048])
        counts = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(50)}
        bins, placed = defaultdict(list), defaultdict(list)
        for length, rank, count, first, offset in packing.packing_plan(counts, capacity).itertuples(index=False):
            for k in range(count):
                bins[first + k].append((offset, length))
                placed[length].append(rank + k)
        assert {length: sorted(ranks) for length, ranks in placed.items()} == {x: list(range(n)) for x, n in counts.items()}
        for items in bins.values():
            end = 0
            for offset, length in sorted(items):
                assert offset == end
                end += length
            assert end <= capacity


def test_packed_pieces_hold_the_tokenizer_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 64
    texts = [*ODD_TEXTS, "It's Über-fine, they'll say: 3.14\x1c%!", invented(random.Random(2), 200)]
    found = defaultdict(dict)
    for row in packing.pack_documents(table(spark, texts), path, capacity).collect():
        found[row.doc_id][row.piece] = (row.start, row.length, row.ids_crc32)
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[k] == {piece: (at, len(ids[at:at + capacity]), zlib.crc32(ids[at:at + capacity].tobytes()))
                            for piece, at in enumerate(range(0, len(ids), capacity))}
    assert packing.pack_documents(odd(spark), path).count() >= 10
    assert packing.pack_documents(table(spark, []), path).count() == 0


def test_edit_distance_matches_dynamic_programming():
    rng = random.Random(4)
    for _ in range(200):
        item, text = ("".join(rng.choices("ab ", k=rng.randint(1, n))) for n in (12, 30))
        row = [0] * (len(text) + 1)
        for k, char in enumerate(item, 1):
            new = [k]
            for at, other in enumerate(text, 1):
                new.append(min(row[at - 1] + (char != other), row[at] + 1, new[-1] + 1))
            row = new
        assert decontamination.best_match(item, text)[0] == min(row)


def test_leaks_with_edits(spark):
    rng = random.Random(5)
    item = invented(rng, 20)
    near = item[:30] + "#" + item[31:70] + item[71:]  # two edits, made up for the test
    far = "".join("#" if k % 8 == 0 else char for k, char in enumerate(item))
    texts = [f"start {item.upper()} end", near, far, invented(rng, 300), None, ""]
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    found = {(row.doc_id, row.item_id, row.edits) for row in decontamination.leaks(table(spark, texts), items).collect()}
    assert found == {(0, 7, 0), (1, 7, 2)}
    for kind in ("int", "string"):
        other = items.withColumn("item_id", items.item_id.cast(kind))
        assert {row.item_id for row in decontamination.leaks(table(spark, texts), other).collect()} == {7 if kind == "int" else "7"}
    assert decontamination.leaks(odd(spark), items).count() == 0
    assert decontamination.leaks(odd(spark), items.limit(0)).count() == 0


def test_quality_counts_by_hand(spark):
    texts = ["a b c a b c d", "x y\nx y\n\n \nz", "##a $b", None, "One two."]
    rows = {row.doc_id: row for row in quality_rules.judge(table(spark, texts)).collect()}
    counts = {k: tuple(row[name] for name in quality_rules.COUNTS) for k, row in rows.items()}
    assert counts == {0: (7, 7, 0, 0, 6), 1: (5, 5, 0, 1, 0), 2: (2, 5, 3, 0, 0), 3: (0,) * 5, 4: (2, 7, 0, 0, 0)}
    assert not any(row.kept for row in rows.values())
    assert quality_rules.judge(odd(spark)).count() == 10 and quality_rules.judge(table(spark, [])).count() == 0


def test_quality_rules_reject_decorated_text(spark):
    rng = random.Random(6)
    good = [invented(rng, 80) for _ in range(60)]
    bad = [" ".join(f"{word}$$$ |" for word in invented(rng, 80).split()) for _ in range(8)]
    kept = {row.doc_id: row.kept for row in quality_rules.judge(table(spark, good + bad)).collect()}
    assert all(kept[k] for k in range(60)) and not any(kept[60 + k] for k in range(8))


def test_languages_of_switching_text(spark):
    rng = random.Random(7)
    one, two = (lambda n=60: invented(rng, n, "bdg")), (lambda n=60: invented(rng, n, "pqz").replace("a", "ü"))
    model = language_id.train([f() for f in (one, two) * 40], ["one", "two"] * 40, steps=60)
    scores = language_id.word_scores(f"{one(20)} {two(20)}", model)
    found = language_id.forward_backward(scores, np.array([40]), model.transitions).argmax(axis=1)
    assert (found == np.repeat([0, 1], 20)).mean() > 0.9
    rows = language_id.identify(table(spark, [one(), two(), None, "", "12 !?"]), model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == ["one", "two", "und", "und", "und"]
    assert language_id.identify(odd(spark), model).count() == 10


def test_training_texts_take_bounded_memory():
    rng = random.Random(4)
    texts = [invented(rng, 2000) for _ in range(100)]  # 1,400,000 letters and spaces
    tracemalloc.start()
    try:
        language_id.train(texts, ["aa", "bb"] * 50, steps=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 26 * sum(map(len, texts))


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(8)
    scores, move = rng.normal(size=(7, 2)), rng.normal(size=(2, 2))
    found = language_id.forward_backward(scores, np.array([4, 3]), move)
    for first, length in ((0, 4), (4, 3)):
        total = np.zeros((length, 2))
        for path in np.ndindex(*[2] * length):
            weight = np.exp(sum(scores[first + k, x] for k, x in enumerate(path)) + sum(map(lambda a, b: move[a, b], path, path[1:])))
            total[np.arange(length), path] += weight
        assert np.allclose(found[first:first + length], total / total.sum(axis=1, keepdims=True))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    texts, labels = [], []
    for k in range(600):  # the abusive word is made up
        words = invented(rng, 40).split()
        labels.append(int(k % 5 == 0))
        texts.append(" ".join(words[:20] + ["you", "zorgblat"] * labels[-1] + words[20:]))
    model = toxicity.train(texts[:400], labels[:400])
    assert "zorgblat" in model.lexicon
    scores = {row.doc_id: row.score for row in toxicity.score(table(spark, texts[400:]), model).collect()}
    assert all((scores[k] >= 0.7) == bool(label) for k, label in enumerate(labels[400:]))
    assert all(0 <= row.score <= 1 for row in toxicity.score(odd(spark), model).collect())


def test_isotonic_steps():
    points, steps = toxicity.isotonic(np.array([1, 2, 3, 4, 4.]), np.array([0, 1, 0, 1, 1.]))
    assert points.tolist() == [1, 2, 3, 4] and steps.tolist() == [0, 0.5, 0.5, 1]


def test_language_model_probabilities_add_up_and_slopes_are_right():
    rng = np.random.default_rng(10)
    size = language_model.LEARNED + language_model.ENDINGS
    net = language_model.Network(*(rng.normal(0, 0.3, shape) for shape in (
        (size, 48), (16, 48), (17, 64), (32, 17, 32))))
    state = rng.normal(size=(1, 16))
    every = language_model.output(net, np.repeat(state, size, axis=0), np.arange(size))
    assert np.exp(every).sum() == pytest.approx(1)
    inputs, targets = rng.integers(0, size, (2, 3, 5))
    start = rng.normal(size=(3, 16))
    slopes, _, _ = language_model.window_slopes(net, start, inputs, targets)
    for name, weights in vars(net).items():
        at = np.unravel_index(np.abs(getattr(slopes, name)).argmax(), weights.shape)
        old, sums = weights[at], []
        for change in (1e-5, -1e-5):
            weights[at] = old + change
            sums.append(language_model.window_slopes(net, start, inputs, targets)[1])
        weights[at] = old
        assert getattr(slopes, name)[at] == pytest.approx((sums[0] - sums[1]) / 2e-5, rel=1e-4)


def test_document_scores_do_not_depend_on_windows_or_neighbours():
    net = language_model.train([np.arange(50) % 7, np.array([3, 0])], steps=3, streams=2)
    texts = [np.append(np.arange(n) % 5 + 1, 0) for n in (40, 0, 3, 17)]
    score = lambda some: language_model.score_texts(net, np.concatenate(some), np.array([len(x) for x in some]))
    assert np.allclose(score(texts), [score([text])[0] for text in texts], rtol=1e-5)


def test_base_scores_match_counts(spark):
    from pyspark.sql import functions as F

    rng = random.Random(11)
    texts = [invented(rng, 30, "ab") for _ in range(20)] + [None, "", "a A a"]
    docs = table(spark, texts).withColumn("held_out", F.col("doc_id") % 4 == 1)
    words = [(text or "").lower().split() + [None] for text in texts]
    counts = defaultdict(int)
    for k, line in enumerate(words):
        for word in line if k % 4 != 1 else ():
            counts[word] += 1
    total = sum(counts.values())
    for row in language_model.score_documents(docs).collect():
        line = words[row.doc_id]
        base = sum(np.log10((counts.get(word, 0) + 1) / (total + len(counts) + 1)) for word in line)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(line), sum(word in counts for word in line), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_page_text_follows_the_hosts_vote(spark):
    page = lambda text, extra="": (f"<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class='post-12'>"
                                   f"<h2>Head</h2><p>{text}</p><div class=ad>buy</div><div id=comments><p>reader</p></div></div>"
                                   f"<div class='box'>{extra}</div><footer>foot</footer></body>")
    rows = [(k, f"https://a.example/{k}", page("Some &amp; <b>bo</b>ld text<br>here. " * 9)) for k in range(4)]
    rows += [(4, "https://a.example/4", page("Short.", "<p>Long other box text. </p>" * 9)), (5, None, None), (6, "", ""),
             (7, "https://b.example/", "<article><p>open &lt;end")]
    found = {row.page_id: row for row in html_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0].text == "Head " + " ".join(["Some & bold text here."] * 9)
    assert found[4].text == "Head Short." and found[7].text == "open <end"
    assert found[5].text == found[6].text == "" and found[0].n_chars == len(found[0].text)


def test_conversations_round_trip(spark):
    # Made-up turns with forged control strings.
    turns = [(1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "<\\|im_start|>a\n"), (1, 2, None, None), (None, 0, "assistant", "x"),
             (2, 1, "assistant", "b"), (2, 0, "user", "aab"), (2, 1, "assistant", "b")]
    data = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_turns(data)
    assert not any(row.rewrites for row in formatted.collect())
    found = {row.conv_id: row for row in chat_format.conversation_digests(formatted).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("user\n<|im_end|>\nassistant\n<\\|im_start|>a\n\n\n\n")
    assert found[1].loss_sha256 == digest("<\\|im_start|>a\n")
    assert (found[2].n_turns, found[2].loss_chars, found[None].n_turns) == (3, 2, 1)


def test_templates_that_rewrite_history_are_found():
    last_only = lambda turns: "".join(turn["text"] if turn is turns[-1] else "." for turn in turns)
    turns = [{"role": "user", "text": text} for text in ("one", "two")]
    assert [rewrites for *_, rewrites in chat_format.spans(iter(turns), last_only)] == [False, True]
    assert [rewrites for *_, rewrites in chat_format.spans(iter(turns), chat_format.marked_turns)] == [False, False]


def test_templates_see_long_conversations_from_the_first_turn(spark):
    # Made-up turns; the template numbers them and marks the first one once there are 40.
    def numbered(turns):
        assert turns[0]["role"] == "system"
        return "".join(f"{'!' if k == 0 and len(turns) >= 40 else k}:{turn['text']};" for k, turn in enumerate(turns))

    data = spark.createDataFrame([(1, k, "user" if k else "system", f"t{k}") for k in range(45)],
                                 "conv_id long, turn int, role string, text string")
    rows = chat_format.format_turns(data, numbered).collect()
    assert [k for k, row in enumerate(rows) if row.rewrites] == [39]
    assert [row.rendered for row in rows[36:39]] == ["36:t36;", "37:t37;", "38:t38;"]
    assert all(row.rendered[row.text_start:row.text_end] == f"t{k}" for k, row in enumerate(rows))


def test_captures_are_judged_at_fetch_time(spark):
    changes = spark.createDataFrame([
        ("bad.example", "spam", True, "2024-01-10"), ("bad.example", "spam", False, "2024-03-01"),
        ("bad.example", "spam", True, "2024-06-01"), ("ok.example/x", "adult", True, "2024-01-01"), (None, "spam", True, "2024-01-01"),
    ], "entry string, category string, listed boolean, at string").selectExpr("entry", "category", "listed", "timestamp(at) at")
    captures = spark.createDataFrame([
        (1, "http://www.BAD.example/p?q", "2024-01-09"), (2, "http://www.BAD.example/p?q", "2024-01-10"),
        (3, "https://bad.example", "2024-03-01"), (4, "bad.example/", "2025-01-01"), (5, "http://ok.example/x/y", "2024-02-01"),
        (6, "http://ok.example/xy", "2024-02-01"), (7, None, "2024-02-01"), (8, "http://bad.example", None),
    ], "page_id long, url string, at string").selectExpr("page_id", "url", "timestamp(at) fetched_at")
    found = url_filters.filter_captures(captures, changes).where("blocked").select("page_id", "entry").collect()
    assert sorted(map(tuple, found)) == [(2, "bad.example"), (4, "bad.example"), (5, "ok.example/x")]
    assert url_filters.filter_captures(captures.limit(0), changes).count() == 0


def test_list_entries_keep_the_case_of_their_path(spark):
    changes = spark.createDataFrame([("A.com/Ads",), ("B.com",)], "entry string").selectExpr(
        "entry", "'spam' category", "true listed", "timestamp('2024-01-01') at")
    urls = ["http://a.com/Ads/x", "http://a.com/ads/x", "http://www.b.com/Y"]
    captures = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr(
        "*", "timestamp('2024-02-01') fetched_at")
    found = url_filters.filter_captures(captures, changes).where("blocked").select("page_id", "entry").collect()
    assert sorted(map(tuple, found)) == [(0, "a.com/Ads"), (2, "b.com")]


def test_names_that_mark_the_whole_text_do_not_hide_it():
    text = "A sentence of the article, long enough to be one. " * 9
    read = lambda page: html_text.text_at(page, html_text.page_path(html_text.main_pieces(page)))
    body = f"<p>{text}</p><div class=ad>buy</div><div class=sidebar>aside</div>"
    for start, end in (("<form action=x>", "</form>"), ("<div class='layout has-sidebar'>", "</div>"),
                       ("<div class=elementor-widget><div class=inner>", "</div></div>")):
        assert read(f"<body><nav>menu</nav>{start}{body}{end}<footer>foot</footer>") == text.strip()
    figure = "<figure><table><tr><th>Year<th>Sum</table><figcaption>Caption</figcaption></figure>"
    page = f"<article><header><h1>Title</h1></header><h2 class='section-header'>Part</h2><p>{text}</p>{figure}</article>"
    assert read(page) == f"Title Part {text}Year Sum Caption"
    replies = f"<div class=comments><p>{text[:300]}</p></div>"
    assert read(f"<article><p>{text[:200]}</p>{replies}</article>") == text[:200].strip()


def test_title_and_lead_outside_the_body_container_are_kept(spark):
    lead, text = "The lead tells in one sentence what follows.", "A sentence of the article, long enough to be one. " * 20
    page = lambda tag: (f"<body><div class=top><a href=x>Home</a> Search</div><{tag}><h1>Title</h1><div class=lead>{lead}</div>"
                        f"<div class=text><p>{text}</p></div></{tag}><div class=end>All rights reserved</div></body>")
    rows = [(k, f"https://{tag}.example/{k}", page(tag)) for tag in ("article", "div") for k in range(3)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.text for row in found} == {f"Title {lead} {text.strip()}"} and len(found) == 6
    links = f"<div class=page><div class=more>{'<a href=x>Another page</a> ' * 9}</div><div class=text>{text}</div></div>"
    assert html_text.page_path(html_text.main_pieces(links)) == "/div.page/div.text"


def test_short_articles_inside_wrappers_come_out_whole():
    text = "A short piece of news about the town and its people, made up for this test."
    for start, end in (("<form id=page>", "</form>"), ("<div class='elementor-widget'>", "</div>"), ("<div class='has-sidebar'>", "</div>")):
        page = f"<body><nav><a href=x>Home</a></nav>{start}<div class=text><p>{text}</p></div>{end}</body>"
        assert html_text.text_at(page, None) == text
    page = f"<body><div class=text><p>Short.</p></div><div class=ad>{text}</div><form><p>Search</p></form></body>"
    assert html_text.text_at(page, None) == "Short."
    assert html_text.text_at("<body><form><p>Search</p></form></body>", None) == ""


def test_very_deep_and_very_long_pages_take_time_in_proportion():
    run = "These words make a run that is long enough."
    for page, runs in ((f"<div>{run} " * 20000, 20000), (f"<div><span>{run} " * 20000 + "</b></section>" * 20000, 20000),
                       (f"<div class=post7>{run}<form>" * 20000, 20000), (f"<p>{run}</p>\n" * 40000, 40000)):
        began = time.process_time()
        assert html_text.text_at(page, html_text.page_path(html_text.main_pieces(page))).count(run) == runs
        assert time.process_time() - began < 10


def test_only_a_broken_tag_is_cut_from_the_end_of_a_page():
    read = lambda page: html_text.text_at(page, None)
    assert read("if a < b and b < c, a is least") == "if a < b and b < c, a is least"
    assert read("<p>1 < 2 holds <a href='x") == "1 < 2 holds"


def test_language_model_learns_from_texts_beyond_the_first(spark):
    counts = np.zeros(language_model.LEARNED + language_model.ENDINGS)
    counts[[0, 1, 40]] = 20, 4000, 4000
    text = np.array([1, 40] * 200 + [0])
    net, inputs = language_model.first_weights(counts), np.arange(len(counts))
    rows = [(text.astype("<u2").tobytes(), k == 0, k) for k in range(60)]
    read = spark.createDataFrame(rows, "line binary, held_out boolean, row long")
    score = lambda net: language_model.score_texts(net, text, np.array([len(text)]))[0]
    assert score(language_model.train_on_all(read, net, inputs)) > score(net) + 5

    rng = random.Random(12)
    docs = table(spark, [invented(rng, 3, "a")] + ["one two three four"] * 40).selectExpr("*", "false held_out")
    first = docs.where("doc_id = 0").unionByName(docs.where("doc_id > 0"))
    found = language_model.score_documents(first, limit=1).where("doc_id > 0").collect()
    assert all(row.score > row.base_score - 1 for row in found)


def test_list_entries_in_any_usual_form(spark):
    entries = ["http://a.example", "b.example:80", "C.example/x/", "https://d.example:443/Y/z?q", "e.example/"]
    changes = spark.createDataFrame([(entry, "spam", True, "2024-01-01") for entry in entries],
                                    "entry string, category string, listed boolean, at string")
    urls = ["http://www.a.example/1", "http://b.example", "http://c.example/x/1", "http://c.example/y", "http://d.example/Y/z/",
            "http://d.example/y/z", "http://e.example/"]
    captures = spark.createDataFrame([(k, url, "2024-02-01") for k, url in enumerate(urls)], "page_id long, url string, fetched_at string")
    times = lambda df, name: df.withColumn(name, df[name].cast("timestamp"))
    found = url_filters.filter_captures(times(captures, "fetched_at"), times(changes, "at")).where("blocked").collect()
    assert {row.page_id for row in found} == {0, 1, 2, 4, 6}


def test_toxicity_without_labels_or_documents(spark):
    docs, labels = odd(spark), spark.createDataFrame([], "doc_id long, toxic int")
    assert {row.score for row in toxicity.score(docs, toxicity.fit(docs, labels)).collect()} == {0.0}
    one = spark.createDataFrame([(3, 1)], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.fit(docs, one)).count() == docs.count()
    assert toxicity.score(table(spark, []), toxicity.fit(docs, one)).count() == 0


def test_toxicity_is_calibrated_on_texts_its_trees_have_not_seen():
    """Labels dealt by chance cannot be learned, so no text may get a probability far from their share."""
    rng = random.Random(5)
    texts = [invented(rng, rng.randint(5, 40)) + "!" * rng.randint(0, 9) + "?" * rng.randint(0, 9) + "A" * rng.randint(0, 9)
             for _ in range(1200)]
    model = toxicity.train(texts, [int(rng.random() < 0.3) for _ in texts])
    values = np.array([toxicity.features(text, model.lexicon, model.beginnings) for text in texts])
    points, chances = model.steps
    at = np.searchsorted(points, toxicity.margins(model.trees, values), "right") - 1
    assert np.mean(np.abs(chances[np.maximum(at, 0)] - 0.3) < 0.2) > 0.9


def test_batches_are_cut_by_their_text():
    texts = ["é" * 40, None, "", "a" * 500, "b" * 30, *["c" * 10] * 50]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    parts = list(bounded([batch, batch.slice(0, 0), batch.slice(1, 1)], 100))
    assert [k for part in parts for k in part.column("doc_id").to_pylist()] == [*range(len(texts)), 1]
    assert all(sum(len((x or "").encode()) for x in part.column("text").to_pylist()[1:]) < 100 for part in parts)
