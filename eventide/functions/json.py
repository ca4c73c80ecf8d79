"""Strict JSON parsing of text that must be exactly one value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def exactly_one(text: Column, kind: str, end: str = '"%s"', mark: Callable[[Column], Column] = lambda value: value) -> Column:
    """A struct with the ``value`` that ``text`` is exactly one of, as ``kind``; null for any other text.

    Parsers stop after the first value and so accept text that follows it.  Here
    the text is parsed inside an array that closes with a digest of the text, which
    the text itself cannot contain; anything after its first value breaks the array
    or ends it before the digest.  ``end`` writes the digest as a value of the same
    kind, and ``mark`` reads it from there.
    """
    digest = F.md5(text)
    before, after = end.split("%s")
    found = F.from_json(F.concat(F.lit("["), text, F.lit(f",{before}"), digest, F.lit(f"{after}]")), f"array<{kind}>", STRICT)
    # As a function's argument the parsed array is computed once, however often it is named.
    value = lambda x: F.when((F.size(x) == 2) & (mark(F.get(x, F.lit(1))) == digest), F.struct(F.get(x, F.lit(0)).alias("value")))
    return F.get(F.transform(F.array(found), value), F.lit(0))


def is_one_value(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value of any type; null is not."""
    return exactly_one(text, "string").isNotNull()


def is_object_text(text: Column) -> Column:
    """Whether valid JSON text is an object; JSON white space may come first."""
    return F.ltrim(F.translate(text, "\t\n\r", "   ")).startswith("{")
