"""Time expressions: epoch conversions, bucket keys and clamping to now."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_key(ts: Column) -> Column:
    """yyyyMMdd of a timestamp or date as INT."""
    return F.date_format(ts, "yyyyMMdd").cast("int")


def hour_key(ts: Column) -> Column:
    """yyyyMMddHH of a timestamp as BIGINT."""
    return F.date_format(F.date_trunc("hour", ts), "yyyyMMddHH").cast("bigint")


def clamp_to(ts: Column, now: Column) -> Column:
    """A time later than ``now`` becomes ``now``."""
    return F.when(ts > now, now).otherwise(ts)


def window_start(ts: Column, size: int, offset: int = 0) -> Column:
    """Start of the epoch-aligned tumbling window [k*size, k*size+size) holding ``ts``."""
    return (F.floor((ts - offset) / size) * size + offset).cast("bigint")
