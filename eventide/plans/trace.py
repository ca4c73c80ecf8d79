"""Clickstream jobs over the trace topic: cleaning, app/user/SKU/device reports, details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timekeys import day_key, hour_key
from eventide.operators import clickstream as C
from eventide.session import work_dir
from eventide.sources.tables import read_table, spread_scan, stream_table
from eventide.streaming import operators as S
from eventide.streaming.cleaning import trace_clean_to_table
from eventide.streaming.keyed_table import KeyedTable, current_rows
from eventide.streaming.runner import latest_rows, run_available, upsert_by_batch


def _clean(spark: SparkSession, folder: str, events=C.EVENTS) -> DataFrame:
    """Clean trace events from the raw topic table."""
    return C.clean_trace(spread_scan(read_table(spark, folder, "trace_records").select("value")), events=events)


def trace_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed, filtered, de-duplicated trace events with clamped times, SKU and day."""
    return _clean(spark, folder)


def trace_app_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily app traffic report per day, app version and client library."""
    return C.app_daily(_clean(spark, folder))


def trace_app_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Revised daily app report with order submit and settle users (camel-case order events)."""
    return C.app_daily_orders(_clean(spark, folder, events=C.APP_ORDER_EVENTS))


def trace_app_daily_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Daily app report with exact distinct-user counts, named users only."""
    return C.app_daily_exact(_clean(spark, folder))


def trace_app_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Views, time, bounce rate and order conversion per user of the exact daily report."""
    return C.app_ratios(C.app_daily_exact(_clean(spark, folder)))


def trace_user_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, app and version each day: activity counts and last time."""
    return C.user_daily(_clean(spark, folder))


def trace_sku_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per SKU, app and version each day: exposures by source and product actions."""
    return C.sku_daily(_clean(spark, folder))


def trace_device_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Logged-in devices and all devices per day, app and version."""
    return C.device_daily(_clean(spark, folder))


def trace_user_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-user activity report."""
    return C.user_hourly(_clean(spark, folder))


def trace_sku_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-SKU exposures by source, favourites, cart adds and product-page views."""
    return C.sku_hourly(_clean(spark, folder))


def trace_event_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One detail row per clean event with its attributed SKU."""
    return C.event_detail(_clean(spark, folder))


def trace_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users first seen on a day that come back on each later day."""
    return C.user_retention(_clean(spark, folder))


def trace_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users first shown a product on a day that then click, add to cart and order."""
    return C.purchase_funnel(_clean(spark, folder))


def trace_search_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """How often each search keyword occurs."""
    return C.search_keywords(_clean(spark, folder))


def trace_report_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Daily SKU report rows as topic messages keyed by SKU, each row as JSON."""
    return C.report_messages(C.sku_daily(_clean(spark, folder)), "sku_id")


def _clean_sql(events: str) -> str:
    return f"""
WITH v AS (SELECT DISTINCT value FROM trace_records WHERE value IS NOT NULL AND json_valid(value)
           AND json_type(value) = 'OBJECT'),
j AS (SELECT value, json_extract_string(value, '$.time') AS t_text,
             json_extract(value, '$.is_test') AS is_test,
             json_extract_string(value, '$.event') AS event,
             upper(json_extract_string(value, '$.app_id')) AS app_id FROM v),
k AS (SELECT value, least(strptime(t_text, '%Y-%m-%d %H:%M:%S'), TIMESTAMP '2024-05-15 00:00:00') AS time, event, app_id
      FROM j WHERE regexp_full_match(t_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      AND try_strptime(t_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND coalesce(CAST(is_test AS VARCHAR), 'false') <> 'true'
      AND app_id IN ('ANDROID', 'IOS', 'MINI') AND event IN ({events})),
clean AS (SELECT time, CAST(time AS DATE) AS day, event,
  json_extract_string(value, '$.logtype') AS logtype, json_extract_string(value, '$.operatetype') AS operatetype,
  nullif(json_extract_string(value, '$.userid'), '') AS userid, json_extract_string(value, '$.__device_id') AS device_id,
  app_id, json_extract_string(value, '$.__app_version') AS app_version, json_extract_string(value, '$.__lib') AS lib,
  json_extract_string(value, '$.pageid') AS pageid, json_extract_string(value, '$.plateviewid') AS plateviewid,
  json_extract_string(value, '$.dataid') AS dataid, json_extract_string(value, '$.datatype') AS datatype,
  json_extract_string(value, '$.page_data_id') AS page_data_id, json_extract_string(value, '$.page_data_type') AS page_data_type,
  json_extract_string(value, '$.keywords') AS keywords,
  CASE WHEN event IN ('exposure_product', 'view_operate') THEN json_extract_string(value, '$.dataid')
       WHEN event = 'page_view' THEN json_extract_string(value, '$.page_data_id')
       ELSE json_extract_string(value, '$.sku_id') END AS sku_id,
  json_extract_string(value, '$.session_event') AS session_event,
  TRY_CAST(json_extract_string(value, '$.pageduration') AS BIGINT) AS pageduration,
  TRY_CAST(json_extract_string(value, '$.user_cityid') AS BIGINT) AS user_cityid,
  TRY_CAST(json_extract_string(value, '$.city_region_id') AS INTEGER) AS city_region_id
FROM k)
"""


CLEAN_SQL = _clean_sql("'page_view', 'exposure_product', 'view_operate', 'product_search_result', "
                       "'ordersubmit', 'ordersettle'")

TRACE_CLEAN_SQL = CLEAN_SQL + "SELECT * FROM clean"

TRACE_SKU_DAILY_SQL = CLEAN_SQL + """
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, app_id, app_version, sku_id, max(time) AS last_time,
  count(*) FILTER (WHERE event = 'exposure_product') AS exposure_cnt,
  count(*) FILTER (WHERE event = 'exposure_product' AND pageid = 'ProductList') AS search_exposure_cnt,
  count(*) FILTER (WHERE event = 'exposure_product' AND pageid = 'RecommendIndex' AND plateviewid IN ('为你推荐', '猜你喜欢')) AS rec_exposure_cnt,
  count(*) FILTER (WHERE event = 'view_operate' AND operatetype IN ('0', '2', '3') AND datatype = '1') AS visit_cnt,
  count(*) FILTER (WHERE event = 'view_operate' AND operatetype = '3' AND datatype = '1') AS fav_cnt,
  count(*) FILTER (WHERE event = 'view_operate' AND operatetype = '2' AND datatype = '1') AS cart_cnt,
  count(*) FILTER (WHERE event = 'page_view' AND pageid = 'Product' AND sku_id IS NOT NULL) AS product_page_cnt
FROM clean GROUP BY 1, 2, 3, 4
"""

TRACE_SKU_HOURLY_SQL = CLEAN_SQL + """
SELECT CAST(strftime(time, '%Y%m%d%H') AS BIGINT) AS hour_key, app_id, app_version, sku_id, max(time) AS last_time,
  count(*) FILTER (WHERE event = 'exposure_product') AS exposure_cnt,
  count(*) FILTER (WHERE event = 'exposure_product' AND pageid = 'ProductList') AS search_exposure_cnt,
  count(*) FILTER (WHERE event = 'exposure_product' AND (plateviewid = 'productlist_recommend'
      OR (plateviewid = 'productlist' AND pageid IN ('LeaderBoard', 'FoundGoods', 'NewProduct2', 'NewProduct')))) AS rec_exposure_cnt,
  count(*) FILTER (WHERE event = 'view_operate' AND operatetype = '3') AS fav_cnt,
  count(*) FILTER (WHERE event = 'view_operate' AND operatetype = '2') AS cart_cnt,
  count(*) FILTER (WHERE event = 'page_view' AND pageid = 'Product' AND sku_id IS NOT NULL) AS product_page_cnt
FROM clean GROUP BY 1, 2, 3, 4
"""

TRACE_USER_PROFILE_SQL = CLEAN_SQL + """
SELECT userid, min(time) AS first_time, max(time) AS last_time, count(DISTINCT day) AS active_days, count(*) AS events,
       max({'t': time, 'v': app_id}) FILTER (app_id IS NOT NULL).v AS app_id,
       max({'t': time, 'v': app_version}) FILTER (app_version IS NOT NULL).v AS app_version,
       max({'t': time, 'v': lib}) FILTER (lib IS NOT NULL).v AS lib,
       max({'t': time, 'v': user_cityid}) FILTER (user_cityid IS NOT NULL).v AS user_cityid
FROM clean WHERE userid IS NOT NULL GROUP BY userid
"""

TRACE_USER_RETENTION_SQL = CLEAN_SQL + """
, active AS (SELECT DISTINCT userid, day FROM clean WHERE userid IS NOT NULL),
firsts AS (SELECT userid, min(day) AS first_day FROM active GROUP BY userid),
counts AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS day_no, count(*) AS users
           FROM active JOIN firsts USING (userid) GROUP BY 1, 2)
SELECT first_day, day_no, users, users / max(users) FILTER (day_no = 0) OVER (PARTITION BY first_day) AS retention FROM counts
"""

TRACE_PURCHASE_FUNNEL_SQL = CLEAN_SQL + """
, steps AS (SELECT userid, time, day, CASE WHEN event = 'exposure_product' THEN 1
                   WHEN event = 'view_operate' AND operatetype = '0' THEN 2
                   WHEN event = 'view_operate' AND operatetype = '2' THEN 3 WHEN event = 'ordersubmit' THEN 4 END AS step
            FROM clean WHERE userid IS NOT NULL),
a AS (SELECT userid, min(time) AS time, min(day) AS day FROM steps WHERE step = 1 GROUP BY userid),
b AS (SELECT userid, min(s.time) AS time FROM steps s JOIN a USING (userid) WHERE step = 2 AND s.time >= a.time GROUP BY userid),
c AS (SELECT userid, min(s.time) AS time FROM steps s JOIN b USING (userid) WHERE step = 3 AND s.time >= b.time GROUP BY userid),
d AS (SELECT userid, min(s.time) AS time FROM steps s JOIN c USING (userid) WHERE step = 4 AND s.time >= c.time GROUP BY userid)
SELECT day, count(*) AS exposed_users, count(b.time) AS click_users, count(c.time) AS cart_users, count(d.time) AS order_users
FROM a LEFT JOIN b USING (userid) LEFT JOIN c USING (userid) LEFT JOIN d USING (userid) GROUP BY day
"""

TRACE_EVENT_DETAIL_SQL = CLEAN_SQL + """
SELECT time, CAST(strftime(time, '%Y%m%d%H') AS BIGINT) AS hour_key, app_id, app_version, lib, userid, device_id,
       event, operatetype, pageid, session_event,
       CASE WHEN event = 'exposure_product' OR (event = 'view_operate' AND operatetype IN ('2', '3')) THEN dataid
            WHEN event = 'page_view' AND page_data_type = '2' THEN page_data_id END AS attributed_sku
FROM clean
"""

TRACE_SEARCH_KEYWORDS_SQL = CLEAN_SQL + """
, kw AS (SELECT keywords, CASE WHEN json_valid(keywords) AND json_type(keywords) = 'ARRAY' THEN 1 ELSE 0 END AS is_list
         FROM clean WHERE keywords IS NOT NULL),
items AS (SELECT keywords AS keyword FROM kw WHERE is_list = 0
          UNION ALL
          SELECT CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') ELSE CAST(e AS VARCHAR) END
          FROM (SELECT unnest(CAST(json_extract(keywords, '$') AS JSON[])) AS e FROM kw WHERE is_list = 1)
          WHERE json_type(e) <> 'NULL')
SELECT keyword, count(*) AS occurrences FROM items GROUP BY keyword
"""

_EXACT_SQL = CLEAN_SQL + """
, r AS (SELECT * FROM clean WHERE event IN ('page_view', 'exposure_product', 'view_operate', 'product_search_result')
        AND userid IS NOT NULL),
x AS (SELECT day, app_version, lib,
  count(*) FILTER (WHERE event = 'page_view') AS pv,
  count(DISTINCT userid) AS uv,
  count(DISTINCT device_id) FILTER (WHERE event = 'view_operate') AS visitors,
  CAST(sum(pageduration) AS BIGINT) AS duration,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype IN ('0', '1')) AS active_users,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype NOT IN ('0', '1', '2', '3')) AS bounced_users,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND pageid = 'OrderComplete') AS order_users,
  count(DISTINCT userid) FILTER (WHERE event = 'exposure_product') AS exposed_users,
  count(DISTINCT userid) FILTER (WHERE event = 'exposure_product' AND pageid = 'ProductList') AS search_exposed_users,
  count(DISTINCT userid) FILTER (WHERE event = 'exposure_product' AND plateviewid IN
      ('productlist_recommend', 'recommend_product_combine_view', 'promotion_calendar_view')) AS rec_exposed_users,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype IN ('0', '2')) AS view_users,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype = '3') AS fav_users,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype = '2') AS cart_users,
  count(*) FILTER (WHERE event = 'exposure_product') AS exposures,
  count(*) FILTER (WHERE event = 'exposure_product' AND pageid = 'ProductList') AS search_exposures,
  count(*) FILTER (WHERE event = 'exposure_product' AND plateviewid IN
      ('productlist_recommend', 'recommend_product_combine_view', 'promotion_calendar_view')) AS rec_exposures,
  count(*) FILTER (WHERE event = 'page_view' AND pageid = 'Product') AS product_views,
  count(*) FILTER (WHERE event = 'view_operate' AND operatetype = '3') AS favs,
  count(*) FILTER (WHERE event = 'view_operate' AND operatetype = '2') AS cart_adds,
  count(*) FILTER (WHERE event = 'exposure_product' AND pageid = 'OrderComplete') AS orders
FROM r GROUP BY day, app_version, lib)
"""

TRACE_APP_DAILY_EXACT_SQL = _EXACT_SQL + "SELECT * FROM x"

TRACE_APP_RATIOS_SQL = _EXACT_SQL + """
SELECT day, app_version, lib,
  CASE WHEN uv = 0 THEN NULL ELSE pv / uv END AS views_per_user,
  CASE WHEN uv = 0 THEN NULL ELSE duration / uv END AS duration_per_user,
  CASE WHEN uv = 0 THEN NULL ELSE bounced_users / uv END AS bounce_rate,
  CASE WHEN uv = 0 THEN NULL ELSE order_users / uv END AS order_conversion
FROM x
"""


# Exact statements of the sketch-based reports; the sketches must lie within 10% of them.
TRACE_APP_DAILY_EXACT_COUNTS_SQL = CLEAN_SQL + """
, r AS (SELECT * FROM clean WHERE event IN ('page_view', 'exposure_product', 'view_operate', 'product_search_result'))
SELECT day, app_version, lib,
  count(*) FILTER (WHERE event = 'page_view' AND logtype = '1') AS pv,
  count(DISTINCT userid) AS uv,
  count(DISTINCT device_id) FILTER (WHERE userid IS NULL) AS visitors,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype IN ('0', '1')) AS active_users,
  CAST(sum(pageduration) FILTER (WHERE event = 'page_view') AS BIGINT) AS duration,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype NOT IN ('0', '1', '2', '3')) AS bounced_users,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND pageid = 'OrderComplete') AS order_users,
  count(DISTINCT userid) FILTER (WHERE event = 'exposure_product') AS exposed_users,
  count(DISTINCT userid) FILTER (WHERE event = 'exposure_product' AND pageid = 'ProductList') AS search_exposed_users,
  count(DISTINCT userid) FILTER (WHERE event = 'exposure_product' AND plateviewid IN
      ('productlist_recommend', 'recommend_product_combine_view', 'promotion_calendar_view')) AS rec_exposed_users,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype IN ('0', '2')) AS view_users,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype = '3') AS fav_users,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype = '2') AS cart_users,
  count(dataid) FILTER (WHERE event = 'exposure_product') AS exposures,
  count(dataid) FILTER (WHERE event = 'exposure_product' AND pageid = 'ProductList') AS search_exposures,
  count(dataid) FILTER (WHERE event = 'exposure_product' AND plateviewid IN
      ('productlist_recommend', 'recommend_product_combine_view', 'promotion_calendar_view')) AS rec_exposures,
  count(dataid) FILTER (WHERE event = 'page_view' AND pageid = 'Product') AS product_views,
  count(dataid) FILTER (WHERE event = 'view_operate' AND operatetype = '3') AS favs,
  count(dataid) FILTER (WHERE event = 'view_operate' AND operatetype = '2') AS cart_adds,
  count(dataid) FILTER (WHERE event = 'exposure_product' AND pageid = 'OrderComplete') AS orders
FROM r GROUP BY day, app_version, lib
"""

TRACE_APP_DAILY_ORDERS_EXACT_COUNTS_SQL = _clean_sql(
    "'page_view', 'exposure_product', 'view_operate', 'product_search_result', 'orderSubmit', 'orderSettle'") + """
SELECT day, app_version, lib,
  count(*) FILTER (WHERE event = 'page_view' AND logtype = '1') AS pv,
  count(DISTINCT userid) AS uv,
  count(DISTINCT device_id) FILTER (WHERE userid IS NULL) AS visitors,
  count(DISTINCT userid) FILTER (WHERE (event = 'view_operate' AND operatetype IN ('0', '2', '3'))
                                 OR event = 'exposure_product') AS active_users,
  CAST(sum(pageduration) FILTER (WHERE event = 'page_view' AND logtype = '2') AS BIGINT) AS duration,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype NOT IN ('0', '2', '3')) AS bounced_users,
  count(DISTINCT userid) FILTER (WHERE event = 'orderSubmit') AS submit_users,
  count(DISTINCT userid) FILTER (WHERE event = 'orderSettle') AS settle_users,
  count(DISTINCT userid) FILTER (WHERE event = 'exposure_product') AS exposed_users,
  count(DISTINCT userid) FILTER (WHERE event = 'exposure_product' AND pageid = 'ProductList') AS search_exposed_users,
  count(DISTINCT userid) FILTER (WHERE event = 'exposure_product' AND plateviewid IN
      ('productlist_recommend', 'recommend_product_combine_view', 'promotion_calendar_view')) AS rec_exposed_users,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype IN ('0', '2')) AS view_users,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype = '3') AS fav_users,
  count(DISTINCT userid) FILTER (WHERE event = 'view_operate' AND operatetype = '2') AS cart_users,
  count(DISTINCT userid) FILTER (WHERE event = 'page_view' AND pageid = 'Product') AS product_page_users,
  count(dataid) FILTER (WHERE event = 'exposure_product') AS exposures,
  count(dataid) FILTER (WHERE event = 'exposure_product' AND pageid = 'ProductList') AS search_exposures,
  count(dataid) FILTER (WHERE event = 'exposure_product' AND plateviewid IN
      ('productlist_recommend', 'recommend_product_combine_view', 'promotion_calendar_view')) AS rec_exposures,
  count(dataid) FILTER (WHERE event = 'page_view' AND pageid = 'Product') AS product_views,
  count(dataid) FILTER (WHERE event = 'view_operate' AND operatetype = '3') AS favs,
  count(dataid) FILTER (WHERE event = 'view_operate' AND operatetype = '2') AS cart_adds,
  count(userid) FILTER (WHERE event = 'orderSubmit') AS orders
FROM clean WHERE event IN ('page_view', 'exposure_product', 'view_operate', 'product_search_result', 'orderSubmit', 'orderSettle')
GROUP BY day, app_version, lib
"""


def _user_counts_sql(key: str, user: str, rec: str, sku: str) -> str:
    return CLEAN_SQL + f"""
SELECT {key}, app_id, app_version, {user} AS userid, max(time) AS last_time,
  count(*) FILTER (WHERE event = 'page_view' AND logtype = '1') AS user_pv,
  count(DISTINCT device_id) AS device_cnt,
  count(*) FILTER (WHERE (event = 'view_operate' AND operatetype IN ('0', '2', '3')) OR event = 'exposure_product') AS active_cnt,
  CAST(coalesce(sum(coalesce(pageduration, 0)) FILTER (WHERE event = 'page_view' AND logtype = '2'), 0) AS BIGINT) AS duration,
  count(*) FILTER (WHERE event = 'view_operate' AND operatetype NOT IN ('0', '2', '3')) AS bounce_cnt,
  count(*) FILTER (WHERE event = 'ordersubmit') AS submit_cnt,
  count(*) FILTER (WHERE event = 'ordersettle') AS settle_cnt,
  count(*) FILTER (WHERE event = 'exposure_product') AS exposure_cnt,
  count(*) FILTER (WHERE event = 'exposure_product' AND pageid = 'ProductList') AS search_exposure_cnt,
  count(*) FILTER (WHERE event = 'exposure_product' AND {rec}) AS rec_exposure_cnt,
  count(*) FILTER (WHERE event = 'view_operate' AND operatetype IN ('0', '2', '3') {sku}) AS visit_cnt,
  count(*) FILTER (WHERE event = 'view_operate' AND operatetype = '3' {sku}) AS fav_cnt,
  count(*) FILTER (WHERE event = 'view_operate' AND operatetype = '2' {sku}) AS cart_cnt,
  count(*) FILTER (WHERE event = 'page_view' AND pageid = 'Product') AS product_page_cnt
FROM clean GROUP BY 1, 2, 3, 4
"""


TRACE_USER_DAILY_EXACT_COUNTS_SQL = _user_counts_sql(
    "CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key", "coalesce(userid, '0')",
    "pageid = 'RecommendIndex' AND plateviewid IN ('为你推荐', '猜你喜欢')", "AND datatype = '1'")

TRACE_USER_HOURLY_EXACT_COUNTS_SQL = _user_counts_sql(
    "CAST(strftime(time, '%Y%m%d%H') AS BIGINT) AS hour_key", "userid",
    "(plateviewid = 'productlist_recommend' OR (plateviewid = 'productlist' AND pageid IN "
    "('LeaderBoard', 'FoundGoods', 'NewProduct2', 'NewProduct')))", "")

TRACE_DEVICE_DAILY_EXACT_COUNTS_SQL = CLEAN_SQL + """
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, app_id, app_version, max(time) AS last_time,
       count(DISTINCT device_id) FILTER (WHERE coalesce(userid, '0') <> '0') AS login_devices,
       count(DISTINCT device_id) AS devices
FROM clean GROUP BY 1, 2, 3
"""


def trace_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages that cleaning cannot use, with the reason, kept aside for audit."""
    return C.rejected_messages(read_table(spark, folder, "trace_records"))


TRACE_REJECTED_MESSAGES_SQL = """
SELECT kafka_partition, kafka_offset,
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'not_json_object'
            ELSE 'bad_time' END AS reason
FROM trace_records
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
   OR NOT coalesce(regexp_full_match(json_extract_string(value, '$.time'),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
   OR try_strptime(json_extract_string(value, '$.time'), '%Y-%m-%d %H:%M:%S') IS NULL
"""


def _report_by_stream(spark: SparkSession, folder: str, name: str, build, keys: list[str],
                      events=C.EVENTS, delay: str = "1 day 1 second", bucket: str = "day") -> DataFrame:
    """Run the report ``build(clean)`` as a stream over the topic table; final rows.

    Cleaning carries an event-time watermark of ``delay`` on the ``bucket``
    (day or hour) of each event, so finished buckets leave the state; each
    micro-batch upserts the changed report rows by key and the stream resumes
    from its checkpoint.  Here the stream processes the available input and
    stops; on a live topic run the same plan with
    ``streaming.runner.run_every(writer, "60 seconds")``.
    """
    base = work_dir(spark, name)
    clean = S.trace_clean_stream(stream_table(spark, folder, "trace_records"), events, delay, bucket)
    return current_rows(build(clean), base, keys)


def _named(clean: DataFrame) -> DataFrame:
    return clean.withColumn("userid", F.coalesce(F.col("userid"), F.lit("0")))


def trace_user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of each user, kept in a keyed table by a stream over the topic.

    Messages may come late, repeated or in another order: the stream remembers
    all of them and all users, without a watermark.
    """
    base = work_dir(spark, "trace_user_profile")
    profiles = KeyedTable(f"{base}/profiles", ["userid"], C.PROFILE_SCHEMA)
    clean = C.clean_trace(stream_table(spark, folder, "trace_records"))
    run_available(profiles.keep_updated(C.user_profiles(clean), f"{base}/checkpoint"))
    return profiles.read(spark)


def trace_app_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The daily app report kept by a stream with a one-day watermark, final rows."""
    return _report_by_stream(spark, folder, "trace_app_daily_stream", S.app_daily_stream,
                             ["day", "app_version", "lib"])


def trace_app_daily_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The revised daily app report (camel-case order events) kept by a stream, final rows."""
    def build(clean: DataFrame) -> DataFrame:
        rows = clean.where(F.col("event").isin(list(C.APP_ORDER_EVENTS)))
        return S.report_stream(rows, ["day", "app_version", "lib"],
                               C.measure_tables()["APP_ORDER_MEASURES"])

    return _report_by_stream(spark, folder, "trace_app_daily_orders_stream", build,
                             ["day", "app_version", "lib"], events=C.APP_ORDER_EVENTS)


def trace_sku_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The daily SKU table upserted by key from a stream, final rows."""
    return _report_by_stream(spark, folder, "trace_sku_daily_stream", S.sku_daily_stream,
                             ["date_key", "app_id", "app_version", "sku_id"])


def trace_user_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The daily user table upserted by key from a stream, final rows.

    A stream keeps each user's devices as a sketch that merges across
    batches, where the batch job counts them exactly.
    """
    def build(clean: DataFrame) -> DataFrame:
        keys = [day_key(F.col("day")).alias("date_key"), "app_id", "app_version", "userid"]
        return S.report_stream(_named(clean), keys, C.measure_tables()["USER_DAILY_MEASURES"],
                               last_time=True, small_groups=True)

    return _report_by_stream(spark, folder, "trace_user_daily_stream", build,
                             ["date_key", "app_id", "app_version", "userid"])


def trace_user_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly user report kept by a stream with a watermark of one hour and one
    second on the hour bucket, final rows (devices sketched, as in the daily stream)."""
    def build(clean: DataFrame) -> DataFrame:
        keys = [hour_key(F.col("time")).alias("hour_key"), "app_id", "app_version", "userid"]
        return S.report_stream(clean, keys, C.measure_tables()["USER_HOURLY_MEASURES"],
                               bucket="hour_ts", last_time=True, small_groups=True)

    return _report_by_stream(spark, folder, "trace_user_hourly_stream", build,
                             ["hour_key", "app_id", "app_version", "userid"],
                             delay="1 hour 1 second", bucket="hour")


def trace_app_daily_exact_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The exact daily app report kept by two streams over the topic, final rows.

    One stream keeps the row measures per (day, version, lib); the other makes
    (day, version, lib, measure, user) distinct within the day watermark and
    counts users per measure, so distinct state lives only until the day's
    watermark passes.  Both upsert changed rows per micro-batch and resume from
    their checkpoints; their final rows are joined into the report's columns.
    """
    base = work_dir(spark, "trace_app_daily_exact_stream")
    keys = ["day", "app_version", "lib"]
    clean = S.trace_clean_stream(stream_table(spark, folder, "trace_records"))
    named = clean.where(F.col("event").isin(list(C.APP_EVENTS)) & F.col("userid").isNotNull())
    tables = C.measure_tables()
    counts = S.report_stream(named, keys, tables["APP_EXACT_ROW_MEASURES"])
    rows = current_rows(counts, f"{base}/rows", keys)
    users = S.exact_user_pairs_stream(clean)
    users = current_rows(users, f"{base}/users", [*keys, "measure"])
    names = [name for name, *_ in tables["APP_EXACT_DISTINCT_MEASURES"]]
    pivoted = users.groupBy(*keys).agg(
        *[F.max(F.when(F.col("measure") == n, F.col("users"))).alias(n) for n in names])
    joined = rows.join(pivoted, [rows[k].eqNullSafe(pivoted[k]) for k in keys], "left")
    return joined.select(*[rows[k] for k in keys],
                         *[F.coalesce(pivoted[c], F.lit(0)).cast("bigint").alias(c) if c in names else rows[c]
                           for c in C.APP_EXACT_COLUMNS if c not in keys])


def trace_report_publish_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily SKU report rows published by a stream, final message of each row.

    Each micro-batch publishes the report rows that changed, keyed by SKU with
    the row as JSON, so a row's last message is its current state.  A folder
    of per-batch message files stands in for the topic (a replayed batch
    rewrites its own files, so nothing is published twice); with a broker,
    pass the same messages to ``sources.topics.write_topic(..., output_mode="update")``.
    """
    base = work_dir(spark, "trace_report_publish_stream")
    keys = ["date_key", "app_id", "app_version", "sku_id"]
    clean = S.trace_clean_stream(stream_table(spark, folder, "trace_records"))
    report = S.sku_daily_stream(clean)
    messages = C.report_messages(report, "sku_id", keep=keys)
    run_available(upsert_by_batch(messages, f"{base}/topic", f"{base}/checkpoint", "update"))
    return latest_rows(spark, f"{base}/topic", keys).select("key", "value")


def trace_clean_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trace events appended to a table by a restartable stream.

    The topic table is read as a stream with its declared schema; cleaning
    carries a watermark of one day and one second on the day and drops
    redelivered messages within it; unusable messages go with their reason
    to a rejects table beside it.  The file sinks' commit logs make every
    micro-batch land once, also after a restart.  Returns the clean table.
    """
    base = work_dir(spark, "trace_clean_stream")
    records = stream_table(spark, folder, "trace_records")
    for writer in trace_clean_to_table(records, f"{base}/clean", f"{base}/rejects", f"{base}/checkpoint"):
        run_available(writer)
    schema = C.clean_trace(read_table(spark, folder, "trace_records")).schema
    return spark.read.schema(schema).parquet(f"{base}/clean")
