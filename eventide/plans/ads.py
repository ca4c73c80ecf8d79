"""Ad-click jobs: top ads per province, repeat audits, reach, user overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregates import approx_reach, count_by_value
from eventide.operators.ordering import top_k_per_group
from eventide.sources.tables import read_table

HOT_PROVINCE = "Norland"


def top_ads_by_province(clicks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-clicked ads per province, ties to the smaller ad id.

    Counting is a partial aggregation, so the hot (province, ad) pair costs
    one row per task; the top-k filter is applied inside each task before the
    rows are shuffled by province.
    """
    counts = clicks.where(F.col("province").isNotNull()) \
        .groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    top = top_k_per_group(counts, ["province"], [F.desc("clicks"), F.asc("ad_id")], k)
    return top.select("province", F.col("position").cast("int"), "ad_id", "clicks")


def ad_top3_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """The three most-clicked ads in each province (repeated clicks count)."""
    return top_ads_by_province(read_table(spark, folder, "ad_clicks"), 3)


AD_TOP3_BY_PROVINCE_SQL = """
SELECT province, CAST(position AS INTEGER) AS position, ad_id, clicks FROM (
  SELECT province, ad_id, clicks,
         row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS position
  FROM (SELECT province, ad_id, count(*) AS clicks FROM ad_clicks
        WHERE province IS NOT NULL GROUP BY province, ad_id) c) r
WHERE position <= 3
"""


def ad_click_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How often each whole click row occurs, to audit repeated deliveries."""
    return count_by_value(read_table(spark, folder, "ad_clicks"), "occurrences")


AD_CLICK_REPEATS_SQL = """
SELECT user_id, ad_id, province, city, ts, count(*) AS occurrences
FROM ad_clicks GROUP BY ALL
"""


def ad_clicks_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Click rows with exact repeats removed (nulls equal to nulls)."""
    return read_table(spark, folder, "ad_clicks").distinct()


AD_CLICKS_DISTINCT_SQL = "SELECT DISTINCT user_id, ad_id, province, city, ts FROM ad_clicks"


def ad_reach_approx(spark: SparkSession, folder: str, province: str = HOT_PROVINCE) -> DataFrame:
    """Approximate distinct users per ad, overall and within one province."""
    clicks = read_table(spark, folder, "ad_clicks")
    return approx_reach(clicks, "ad_id", "user_id", F.col("province") == province)


# Exact counts; the job's sketches must lie within 10% of them.
AD_REACH_EXACT_SQL = """
SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN province = 'Norland' THEN user_id END) AS province_users
FROM ad_clicks GROUP BY ad_id
"""


def users_in_both(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users who clicked ads and also moved between cities.

    Both sides are reduced to distinct ids first (partial aggregation), and the
    semi-join then reuses their hash partitioning on ``user_id``.
    """
    clickers = read_table(spark, folder, "ad_clicks").select("user_id").distinct()
    movers = read_table(spark, folder, "user_moves").select("user_id").distinct()
    return clickers.join(movers, "user_id", "left_semi")


USERS_IN_BOTH_SQL = """
SELECT DISTINCT user_id FROM ad_clicks WHERE user_id IN (SELECT user_id FROM user_moves)
"""


def clicks_without_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Click rows of users never seen moving; repeated rows stay repeated."""
    clicks = read_table(spark, folder, "ad_clicks")
    movers = read_table(spark, folder, "user_moves").select("user_id").distinct()
    return clicks.join(movers, "user_id", "left_anti").select(*clicks.columns)


CLICKS_WITHOUT_MOVES_SQL = """
SELECT * FROM ad_clicks c WHERE NOT EXISTS (SELECT 1 FROM user_moves m WHERE m.user_id = c.user_id)
"""
