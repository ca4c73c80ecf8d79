"""Array expressions on collected lists: statistics, folds, sliding groups, multisets.

Positions in Spark's ``slice`` and ``element_at`` start at 1; the lambdas
below take 0-based indexes from ``filter`` and ``transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(arr: Column) -> Column:
    """Sum of the elements as BIGINT, 0 for an empty array."""
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def array_product(arr: Column) -> Column:
    """Product of the elements as DOUBLE, 1.0 for an empty array."""
    return F.aggregate(arr, F.lit(1.0).cast("double"), lambda acc, x: acc * x.cast("double"))


def left_fold_subtract(arr: Column, zero: int = 0) -> Column:
    """((zero - a1) - a2) ... - an."""
    return F.aggregate(arr, F.lit(zero).cast("bigint"), lambda acc, x: acc - x.cast("bigint"))


def right_fold_subtract(arr: Column, zero: int = 0) -> Column:
    """a1 - (a2 - (... - (an - zero)))."""
    return F.aggregate(F.reverse(arr), F.lit(zero).cast("bigint"),
                       lambda acc, x: x.cast("bigint") - acc)


def right_scan_subtract(arr: Column, zero: int) -> Column:
    """Partial right folds s1 .. s(n+1) with s(n+1) = zero and s(i) = ai - s(i+1)."""
    start = F.array(F.lit(zero).cast("bigint"))
    return F.aggregate(F.reverse(arr), start,
                       lambda acc, x: F.concat(F.array(x.cast("bigint") - acc[0]), acc))


def sliding_group_sums(arr: Column, size: int, step: int = 1) -> Column:
    """Sums of groups of ``size`` starting every ``step`` elements, short last group kept.

    The first group is always taken for a non-empty array; a later group is
    taken only while the previous one did not reach the end.
    """
    if size < 1 or step < 1:
        raise ValueError("size and step must be positive")
    n = F.size(arr)
    groups = F.when(n <= 0, F.lit(0)) \
        .when(n <= size, F.lit(1)) \
        .otherwise(F.ceil((n - size) / F.lit(step)).cast("int") + 1)
    starts = F.filter(F.sequence(F.lit(0), groups - 1), lambda i: i * step < n)
    sums = F.transform(starts, lambda i: array_sum(F.slice(arr, i * step + 1, size)))
    return F.when(groups > 0, sums).otherwise(F.array().cast("array<bigint>"))


def _occurrence(arr: Column, x: Column, i: Column) -> Column:
    # 0-based occurrence number of element i among equal elements of a sorted array.
    return i - (F.array_position(arr, x) - 1)


def _count_in(ref: Column, x: Column) -> Column:
    return F.size(F.filter(ref, lambda r: r == x))


def multiset_intersect(sorted_arr: Column, ref: Sequence[int]) -> Column:
    """Each value v of ``sorted_arr`` kept min(count in arr, count in ref) times."""
    ref_col = F.array(*[F.lit(v) for v in ref])
    return F.filter(sorted_arr, lambda x, i: _occurrence(sorted_arr, x, i) < _count_in(ref_col, x))


def multiset_except(sorted_arr: Column, ref: Sequence[int]) -> Column:
    """Each value v of ``sorted_arr`` kept max(0, count in arr - count in ref) times."""
    ref_col = F.array(*[F.lit(v) for v in ref])
    return F.filter(sorted_arr, lambda x, i: _occurrence(sorted_arr, x, i) >= _count_in(ref_col, x))


def repeat_counted(pairs: Column, value_field: str, count_field: str) -> Column:
    """Expand a list of (value, count) structs into the value repeated count times."""
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p[value_field],
                                                                 p[count_field].cast("int"))))
