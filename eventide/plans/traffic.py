"""Phone-traffic jobs: parse with quarantine, totals as TSV, prefix routes, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.traffic import parse_flow_lines, rank_traffic, rank_within_routes, route_of, traffic_totals
from eventide.session import work_dir
from eventide.sources.files import read_text_fields, write_text_lines
from eventide.sources.tables import read_table


def parse_with_quarantine(spark: SparkSession, folder: str, quarantine_path: str) -> DataFrame:
    """Valid typed traffic records; malformed lines are written to ``quarantine_path``.

    The parse is checkpointed once so the quarantine write and the returned
    records do not parse the lines twice.
    """
    lines = read_table(spark, folder, "flow_lines")
    parsed = parse_flow_lines(lines).checkpoint(eager=True)
    parsed.where(~F.col("valid")).select("line_no", "line") \
        .write.mode("overwrite").parquet(quarantine_path)
    return parsed.where(F.col("valid")).select("line_no", "phone", "up", "down", "status")


def flow_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed traffic records; malformed lines go to a quarantine folder."""
    return parse_with_quarantine(spark, folder, work_dir(spark, "flow_quarantine"))


def flow_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic lines set aside as malformed, with their line numbers."""
    lines = read_table(spark, folder, "flow_lines")
    return parse_flow_lines(lines).where(~F.col("valid")).select("line_no", "line")


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "flow_lines")
    records = parse_flow_lines(lines).where(F.col("valid"))
    return traffic_totals(records)


def flow_traffic_totals(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Traffic per phone, also written as tab-separated lines phone, up, down, total."""
    path = out_path or work_dir(spark, "flow_totals")
    totals = _totals(spark, folder)
    write_text_lines(totals, path, ["phone", "up", "down", "total"])
    return read_text_fields(spark, path, "phone STRING, up BIGINT, down BIGINT, total BIGINT")


def flow_route_by_prefix(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Traffic totals routed by phone prefix into one output folder per route."""
    path = out_path or work_dir(spark, "flow_routes")
    routed = _totals(spark, folder).withColumn("route", route_of(F.col("phone")))
    routed.write.mode("overwrite").partitionBy("route").parquet(path)
    back = spark.read.parquet(path)
    return back.select("phone", "up", "down", "total", F.col("route").cast("int"))


def flow_rank_traffic(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Phones ranked by total traffic, written as one range-ordered text output."""
    path = out_path or work_dir(spark, "flow_ranked")
    ranked = rank_traffic(_totals(spark, folder)).select("position", "phone", "up", "down", "total")
    write_text_lines(ranked, path, ranked.columns)
    return read_text_fields(spark, path, "position BIGINT, phone STRING, up BIGINT, down BIGINT, total BIGINT")


def flow_sort_within_routes(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Traffic totals ranked inside each prefix route, one ordered folder per route."""
    path = out_path or work_dir(spark, "flow_route_ranks")
    routed = _totals(spark, folder).withColumn("route", route_of(F.col("phone")))
    ranked = rank_within_routes(routed).select("route", "position", "phone", "up", "down", "total")
    ranked.sortWithinPartitions("route", "position") \
        .write.mode("overwrite").partitionBy("route").parquet(path)
    back = spark.read.parquet(path)
    return back.select(F.col("route").cast("int"), "position", "phone", "up", "down", "total")


_PARSED_SQL = r"""
WITH f AS (SELECT line_no, list_transform(string_split(regexp_replace(line, '\t+$', ''), chr(9)),
                                           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS a
           FROM flow_lines),
p AS (SELECT line_no, a[2] AS phone, a[len(a) - 2] AS up_t, a[len(a) - 1] AS down_t, a[len(a)] AS st_t, len(a) AS n
      FROM f),
v AS (SELECT line_no, phone, TRY_CAST(up_t AS BIGINT) AS up, TRY_CAST(down_t AS BIGINT) AS down,
             TRY_CAST(st_t AS INTEGER) AS status
      FROM p WHERE n >= 6 AND phone <> '' AND regexp_full_match(up_t, '[0-9]+')
               AND regexp_full_match(down_t, '[0-9]+') AND regexp_full_match(st_t, '[+-]?[0-9]+')),
valid AS (SELECT * FROM v WHERE up IS NOT NULL AND down IS NOT NULL AND status IS NOT NULL),
totals AS (SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
                  CAST(sum(up) + sum(down) AS BIGINT) AS total FROM valid GROUP BY phone),
routed AS (SELECT *, CAST(CASE substring(phone, 1, 3) WHEN '136' THEN 0 WHEN '137' THEN 1
                     WHEN '138' THEN 2 WHEN '139' THEN 3 ELSE 4 END AS INTEGER) AS route FROM totals)
"""

FLOW_PARSE_SQL = _PARSED_SQL + "SELECT line_no, phone, up, down, status FROM valid"
FLOW_TRAFFIC_TOTALS_SQL = _PARSED_SQL + "SELECT phone, up, down, total FROM totals"
FLOW_ROUTE_BY_PREFIX_SQL = _PARSED_SQL + "SELECT phone, up, down, total, route FROM routed"
FLOW_RANK_TRAFFIC_SQL = _PARSED_SQL + """
SELECT row_number() OVER (ORDER BY total DESC, up, phone) AS position, phone, up, down, total FROM totals
"""
FLOW_SORT_WITHIN_ROUTES_SQL = _PARSED_SQL + """
SELECT route, row_number() OVER (PARTITION BY route ORDER BY total DESC, up, phone) AS position,
       phone, up, down, total FROM routed
"""

FLOW_QUARANTINE_SQL = _PARSED_SQL + "SELECT line_no, line FROM flow_lines WHERE line_no NOT IN (SELECT line_no FROM valid)"
