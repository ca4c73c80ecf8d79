"""Array and map expressions for list-valued columns.

Positions here are 0-based like the list operations they stand for; Spark's
``slice`` and ``element_at`` are 1-based, which these helpers hide.  Every
helper is a built-in expression (higher-order functions included), so it runs
in generated code on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_open_range(start: Column, stop: Column) -> Column:
    """Integers start, start+1, ..., stop-1; empty when stop <= start (never counts down)."""
    return F.when(stop > start, F.sequence(start, stop - 1)).otherwise(F.array().cast("array<int>"))


def take(arr: Column, n: int) -> Column:
    """The first ``n`` elements."""
    return F.slice(arr, 1, n) if n > 0 else F.filter(arr, lambda x: F.lit(False))


def drop(arr: Column, n: int) -> Column:
    """All but the first ``n`` elements."""
    return F.filter(arr, lambda x, i: i >= n)


def take_right(arr: Column, n: int) -> Column:
    """The last ``n`` elements."""
    return F.filter(arr, lambda x, i: i >= F.size(arr) - n)


def drop_right(arr: Column, n: int) -> Column:
    """All but the last ``n`` elements."""
    return F.filter(arr, lambda x, i: i < F.size(arr) - n)


def head(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def tail(arr: Column) -> Column:
    return drop(arr, 1)


def init(arr: Column) -> Column:
    return drop_right(arr, 1)


def update_at(arr: Column, pos: int, value: Column) -> Column:
    """The array with the element at 0-based ``pos`` replaced by ``value``."""
    return F.transform(arr, lambda x, i: F.when(i == pos, value).otherwise(x))


def remove_at(arr: Column, pos: int) -> Column:
    """The array without the element at 0-based ``pos``."""
    return F.filter(arr, lambda x, i: i != pos)


def insert_at(arr: Column, pos: int, value: Column) -> Column:
    """The array with ``value`` inserted before 0-based ``pos``."""
    return F.array_insert(arr, F.lit(pos + 1), value)


def zip_shorter(a: Column, b: Column) -> Column:
    """Pairs of elements at the same position, cut to the shorter array."""
    return F.slice(F.arrays_zip(a, b), 1, F.least(F.size(a), F.size(b)))


def sliding(arr: Column, size: int, step: int = 1) -> Column:
    """Groups of ``size`` starting every ``step`` elements; the first group always,
    a later one only while the previous did not reach the end (a short last group kept)."""
    n = F.size(arr)
    groups = F.when(n <= 0, F.lit(0)).when(n <= size, F.lit(1)) \
        .otherwise(F.ceil((n - size) / F.lit(step)).cast("int") + 1)
    starts = F.filter(F.sequence(F.lit(0), groups - 1), lambda i: i * step < n)
    out = F.transform(starts, lambda i: F.slice(arr, i * step + 1, size))
    return F.when(groups > 0, out).otherwise(F.array())


def flatten_mixed(text: Column) -> Column:
    """A JSON list given as text yields its elements; any other text yields itself (one level)."""
    return F.coalesce(F.from_json(text, "array<string>"), F.array(text))


def fold_left(arr: Column, zero: Column, op: Callable[[Column, Column], Column]) -> Column:
    """op(...op(op(zero, a1), a2)..., an)."""
    return F.aggregate(arr, zero, op)


def fold_right(arr: Column, zero: Column, op: Callable[[Column, Column], Column]) -> Column:
    """op(a1, op(a2, ... op(an, zero)))."""
    return F.aggregate(F.reverse(arr), zero, lambda acc, x: op(x, acc))


def scan_right(arr: Column, zero: Column, op: Callable[[Column, Column], Column]) -> Column:
    """Partial right folds from the left end to the seed: [s1, ..., sn, zero]."""
    return F.aggregate(F.reverse(arr), F.array(zero), lambda acc, x: F.concat(F.array(op(x, acc[0])), acc))


def sort_by_fields(arr: Column, fields: Sequence[str], descending: Sequence[bool] = ()) -> Column:
    """Sort an array of structs by several fields, each ascending or descending."""
    desc = list(descending) + [False] * (len(fields) - len(descending))

    def compare(left: Column, right: Column) -> Column:
        result = F.lit(0)
        for field, d in reversed(list(zip(fields, desc))):
            a, b = (right[field], left[field]) if d else (left[field], right[field])
            result = F.when(a < b, -1).when(a > b, 1).otherwise(result)
        return result

    return F.array_sort(arr, compare)


def map_last_wins(keys: Column, values: Column) -> Column:
    """A map from parallel key and value arrays where a repeated key keeps its last value."""
    entries = F.arrays_zip(keys.alias("k"), values.alias("v"))
    kept = F.filter(entries, lambda e, i: i == F.size(keys) - F.array_position(F.reverse(keys), e["k"]))
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"], e["v"])))


def map_put(m: Column, key: Column, value: Column) -> Column:
    """The map with ``key`` set to ``value`` (replacing an existing entry)."""
    return F.map_concat(F.map_filter(m, lambda k, v: k != key), F.create_map(key, value))


def map_remove(m: Column, key: Column) -> Column:
    return F.map_filter(m, lambda k, v: k != key)


def map_get_or(m: Column, key: Column, default: Column) -> Column:
    """The value of ``key``, or ``default`` when the key is absent."""
    return F.coalesce(F.try_element_at(m, key), default)
