"""Agent log events: JSON validation, event-time stamping and page-time reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.json import STRICT, is_object_text, is_one_value


def body_text(body: Column) -> Column:
    """The byte body decoded as UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(body.cast("string"))


def is_single_json(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value (object, array, string, number, ...)."""
    return is_one_value(text)


def stamp_event_time(headers: Column, text: Column, field: str = "ts",
                     header: str = "timestamp") -> Column:
    """Headers with ``header`` set to the body's ``field`` as text, when the body is an
    object with a non-null ``field``; otherwise the headers unchanged. A number is
    written as decimal digits."""
    value = F.when(is_object_text(text), F.from_json(text, f"`{field}` STRING", STRICT)[field])
    # A fraction is read in scientific form; a text field of that form is no number and stays.
    is_number = F.from_json(text, f"`{field}` DOUBLE", STRICT)[field].isNotNull()
    digits = F.regexp_replace(value.try_cast("decimal(38,9)").cast("string"), r"\.?0+$", "")
    value = F.when(value.contains("E") & is_number, F.coalesce(digits, value)).otherwise(value)
    kept = F.map_filter(headers, lambda k, v: k != F.lit(header))
    stamped = F.map_concat(F.coalesce(kept, F.create_map().cast("map<string,string>")), F.create_map(F.lit(header), value))
    return F.when(value.isNotNull(), stamped).otherwise(headers)


def clean_log_events(events: DataFrame) -> DataFrame:
    """Keep events whose body is one JSON value and stamp their headers with the body's ts.

    Works on tables and streams.  Columns: event_id, body, headers.
    """
    text = body_text(F.col("body"))
    kept = events.where(is_single_json(text))
    return kept.select("event_id", "body",
                       stamp_event_time(F.col("headers"), body_text(F.col("body"))).alias("headers"))


def page_time(events: DataFrame) -> DataFrame:
    """Events, total time and distinct users per page over clean events with a page object.

    A ``page`` of another type, such as text that looks like an object, is no page.
    """
    fields = "page STRUCT<page_id: STRING, during_time: STRING>, common STRUCT<uid: STRING>"
    body = F.from_json(body_text(F.col("body")), fields, STRICT)
    rows = events.select(F.inline(F.array(body))).where(F.col("page").isNotNull())
    during = F.when(F.col("page.during_time").rlike(r"^-?[0-9]+$"), F.col("page.during_time").try_cast("bigint"))
    return rows.select("page.page_id", during.alias("during"), F.col("common.uid").alias("uid")) \
        .groupBy("page_id").agg(F.count(F.lit(1)).alias("events"),
                                F.sum("during").alias("total_during"),
                                F.countDistinct("uid").alias("users"))
