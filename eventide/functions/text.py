"""Text expressions: word splitting and text length in UTF-16 code units."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def line_words(line: Column) -> Column:
    """Tokens of one line split at single spaces (U+0020), trailing empty tokens dropped.

    Leading and inner empty tokens stay, as the empty word; a line that is
    empty or all spaces gives no token.
    """
    trimmed = F.rtrim(line, F.lit(" "))
    return F.when(trimmed == "", F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, " ", -1))


def utf16_length(value: Column) -> Column:
    """Length of the text form of ``value`` in UTF-16 code units; null gives 0.

    A character outside the Basic Multilingual Plane counts 2.
    """
    units = F.octet_length(F.encode(value.cast("string"), "UTF-16BE"))
    return F.coalesce(F.floor(units / 2).cast("int"), F.lit(0))


TEXT_LENGTH_SQL = ("CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) RETURNS INT "
                   "RETURN coalesce(CAST(octet_length(encode(value, 'UTF-16BE')) div 2 AS INT), 0)")


def register_text_length(spark: SparkSession, name: str = "text_length") -> None:
    """Register ``name(value)`` in SQL: UTF-16 length of any primitive's text, 0 for null.

    It is a SQL function, so it is inlined into the plan and runs in generated
    code; any primitive argument is cast to its text form.
    """
    spark.sql(TEXT_LENGTH_SQL.format(name=name))
