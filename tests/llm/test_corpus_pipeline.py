"""The stages of the corpus pipeline on a small made-up table with odd rows and clashing column names."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

WORDS = {"en": "the and of water house with from they have been this which under over".split(),
         "de": "der und von wasser haus mit aus sie haben wurde dies welche unter ueber".split()}


def text(lang, seed, words=120):
    rng = random.Random(seed)
    return ". ".join(" ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er"]) for _ in range(12)) for _ in range(words // 12)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = text("en", 999, 36)
    texts = {k: text("de" if k % 3 == 0 else "en", k) for k in range(60)}
    texts |= {60: texts[1], 61: texts[2] + " more", 62: "12 34 !!", 63: None, 64: "", 65: f"{texts[4]} {item} {texts[5]}"}
    rows = [(k, x, "de" if k < 60 and k % 3 == 0 else "en", "web", 1.0, True, "a", 2) for k, x in texts.items()]
    rows += [rows[7], (8, text("en", 8888), "en", "web", 1.0, True, "a", 2)]  # a repeated row, and another text under one id
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, kept boolean, "
                          "labelled string, quality int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should_and_keeps_all_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.keep(stage(spark, docs, corpus), name)
        assert docs.columns == columns
        left[name] = sorted(row.doc_id for row in docs.collect())
    assert left["language"] == sorted([*(k for k in range(66) if k not in (62, 63, 64)), 7, 8])
    assert left["near_copies"] == sorted([*(k for k in range(60)), 8, 65])
    assert left["benchmark"] == sorted([*range(60), 8])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_all_kept_documents_are_packed(spark, corpus):
    assert {row.doc_id for row in corpus_pipeline.run(spark, corpus).select("doc_id").collect()} == set(range(60))
