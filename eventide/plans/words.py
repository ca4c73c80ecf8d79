"""Text jobs: word counts, weighted word counts and text length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import register_text_length, utf16_length
from eventide.operators.aggregates import weighted_word_count as weighted_words
from eventide.operators.aggregates import word_count as count_words
from eventide.sources.tables import read_table, spread_scan


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all document texts."""
    return count_words(spread_scan(read_table(spark, folder, "documents").select("text")), "text")


# The same count stated with DuckDB list functions.
WORD_COUNT_SQL = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
t AS (SELECT rtrim(line, ' ') AS l FROM lines)
SELECT word, count(*) AS occurrences FROM (SELECT unnest(string_split(l, ' ')) AS word FROM t WHERE l <> '')
GROUP BY word
"""


def weighted_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals over part names where each word adds its line's size as weight."""
    return weighted_words(read_table(spark, folder, "part"), "p_name", "p_size")


WEIGHTED_WORD_COUNT_SQL = """
WITH t AS (SELECT rtrim(p_name, ' ') AS l, p_size FROM part WHERE p_name IS NOT NULL AND p_size IS NOT NULL)
SELECT word, CAST(sum(p_size) AS BIGINT) AS weight
FROM (SELECT unnest(string_split(l, ' ')) AS word, p_size FROM t WHERE l <> '') GROUP BY word
"""


def text_length(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-16 length of each document's text and language, also registered for SQL."""
    register_text_length(spark, "text_length")
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", utf16_length(F.col("text")).alias("text_len"),
                       utf16_length(F.col("lang")).alias("lang_len"))


TEXT_LENGTH_SQL = """
SELECT doc_id, CAST(coalesce(length(text)
                             + length(regexp_replace(text, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')), 0) AS INTEGER) AS text_len,
       CAST(coalesce(length(lang) + length(regexp_replace(lang, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')), 0) AS INTEGER) AS lang_len
FROM documents
"""
