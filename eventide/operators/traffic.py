"""Phone-traffic lines: parsing, totals, prefix routes and rankings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import with_positions

# Phone prefixes and the output route each one goes to; other phones go to DEFAULT_ROUTE.
PREFIX_ROUTES = {"136": 0, "137": 1, "138": 2, "139": 3}
DEFAULT_ROUTE = 4

_WHOLE = r"^[0-9]+$"
_SIGNED_WHOLE = r"^[+-]?[0-9]+$"


# Characters trimmed from each field: space, tab, line feed, vertical tab, form feed, carriage return.
_BLANKS = " \t\n\u000b\f\r"


def split_fields(line: Column, sep: str = "\t") -> Column:
    """Fields of a delimited line: trailing empty fields dropped, each field trimmed of blanks."""
    stripped = F.rtrim(line, F.lit(sep))
    return F.transform(F.split(stripped, sep, -1), lambda f: F.trim(f, F.lit(_BLANKS)))


def parse_flow_lines(lines: DataFrame) -> DataFrame:
    """Typed fields and a validity flag for every raw traffic line.

    phone is the second field; up, down and status are third, second and last
    from the end, so optional fields in the middle do not matter.  A line is
    valid with at least six fields, a phone, and up/down whole non-negative
    64-bit numbers and a 32-bit status.
    """
    fields = split_fields(F.col("line"))
    parsed = lines.select("line_no", "line", fields.alias("_f"))
    f = F.col("_f")
    phone = F.try_element_at(f, F.lit(2))
    up_text, down_text = F.try_element_at(f, F.lit(-3)), F.try_element_at(f, F.lit(-2))
    status_text = F.try_element_at(f, F.lit(-1))
    up = F.when(up_text.rlike(_WHOLE), up_text.try_cast("bigint"))
    down = F.when(down_text.rlike(_WHOLE), down_text.try_cast("bigint"))
    status = F.when(status_text.rlike(_SIGNED_WHOLE), status_text.try_cast("int"))
    valid = (F.size(f) >= 6) & (F.coalesce(phone, F.lit("")) != "") \
        & up.isNotNull() & down.isNotNull() & status.isNotNull()
    return parsed.select("line_no", "line", phone.alias("phone"), up.alias("up"),
                         down.alias("down"), status.alias("status"),
                         F.coalesce(valid, F.lit(False)).alias("valid"))


def traffic_totals(records: DataFrame) -> DataFrame:
    """Upload, download and combined traffic per phone, all 64-bit."""
    sums = records.groupBy("phone").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return sums.withColumn("total", F.col("up") + F.col("down"))


def route_of(phone: Column, routes: Mapping[str, int] = PREFIX_ROUTES,
             default: int = DEFAULT_ROUTE) -> Column:
    """Route number of a phone from its three-digit prefix."""
    prefix = F.substring(phone, 1, 3)
    expr = None
    for p, r in routes.items():
        expr = (F.when(prefix == p, F.lit(r)) if expr is None else expr.when(prefix == p, F.lit(r)))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("int")


def rank_traffic(totals: DataFrame, position_col: str = "position") -> DataFrame:
    """Phones in one order: total descending, then upload ascending, then phone."""
    order = [F.desc("total"), F.asc("up"), F.asc("phone")]
    return with_positions(totals, order, position_col)


def rank_within_routes(routed: DataFrame) -> DataFrame:
    """Position of each phone inside its route in the order of :func:`rank_traffic`.

    One total order over (route, total desc, up, phone) is computed by ranges;
    a route's positions start after the rows of the routes before it.  The
    per-route starts are one row per route, so they are broadcast.
    """
    order = [F.asc("route"), F.desc("total"), F.asc("up"), F.asc("phone")]
    ranked = with_positions(routed, order, "_global", keep_layout=True)
    starts = ranked.groupBy("route").agg(F.min("_global").alias("_first"))
    out = ranked.join(F.broadcast(starts), "route")
    return out.withColumn("position", F.col("_global") - F.col("_first") + 1) \
        .drop("_global", "_first")
