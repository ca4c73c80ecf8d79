"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) if abs(value) < 1e15 else float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return normalize(float(value))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def compare(schema, spark_rows, duck_relation, limit: int = 5):
    """Compare Spark rows with a DuckDB cursor; returns (ok, reason)."""
    duck_cols = [d[0] for d in duck_relation.description]
    duck_rows = duck_relation.fetchall()
    names = [f.name for f in schema.fields]
    if names != duck_cols:
        return False, f"columns {names} != {duck_cols}"
    got = Counter(tuple(normalize(v) for v in r) for r in spark_rows)
    want = Counter(tuple(normalize(v) for v in r) for r in duck_rows)
    if got == want:
        return True, ""
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return False, f"{sum(got.values())} vs {sum(want.values())} rows; extra {extra}; missing {missing}"
