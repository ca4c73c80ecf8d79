"""A table function that gives one ``(word, 1)`` row per token of a line, callable from SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_tokenize(spark: SparkSession, name: str = "tokenize") -> None:
    """Register the table function for ``SELECT ... FROM t, LATERAL tokenize(t.line)``.

    It splits a line at single spaces; trailing empty tokens are dropped, and a
    null line or one of spaces only gives no rows.  It is written in SQL, so the
    planner puts its body into the query and no row leaves the JVM.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING) RETURNS TABLE (word STRING, one INT) RETURN
        SELECT word, 1 FROM explode(CASE WHEN rtrim(line) <> '' THEN split(rtrim(line), ' ') END) AS tokens(word)""")
