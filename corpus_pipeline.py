"""Documents to training sequences: language, quality, near copies, benchmark leaks, packing.

Each stage takes the documents that the one before kept and returns a table,
which is written and read again before the next stage starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, language_id, near_duplicates, packing, quality_rules
from eventide.llm.common import keep, read_table
from eventide.operators.joins import broadcast_if_small

#: A text whose main language has a smaller share of its words is no text in any language.
LEAST_LANGUAGE_SHARE = 0.4


def carried(docs: DataFrame) -> DataFrame:
    """The documents with their columns numbered, except the text, so that no name clashes with a result's."""
    return docs.toDF(*(name if name == "text" else f"column_{k}" for k, name in enumerate(docs.columns)))


def in_one_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters that are mostly in one known language."""
    rows = carried(docs)
    found = language_id.identify(rows, language_id.fit(docs), tuple(rows.columns))
    found = found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SHARE))
    return found.select(*rows.columns).toDF(*docs.columns)


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rows = carried(docs)
    return quality_rules.judge(rows, carry=tuple(rows.columns)).where("kept").select(*rows.columns).toDF(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies.

    Of rows that repeat both id and text one stays; different texts under one id
    stay or go together.  Rows without an id stay.
    """
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    once = docs.withColumn("text_digest_", F.md5("text")).dropDuplicates(["doc_id", "text_digest_"]).drop("text_digest_")
    return once.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; rows without an id stay."""
    found = keep(decontamination.leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(broadcast_if_small(found), "doc_id", "left_anti").select(*docs.columns)


def as_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", in_one_language),
    ("quality", of_good_quality),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark_items),
    ("packing", as_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name)
    return docs
