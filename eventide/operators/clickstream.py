"""Clickstream cleaning and reports over trace messages read from a topic.

Cleaning parses each message's JSON value with a declared schema, drops
broken, test, unlisted-app and unlisted-event rows, clamps client times that
lie in the future and derives the SKU.  Reports are single grouped
aggregations whose measures are declared as data: a name, an aggregate kind
and a condition.  Distinct-user measures use mergeable HyperLogLog++ sketches
(``approx``), or exact distinct pairs counted after a ``distinct`` (``exact``),
which also works on streams where ``countDistinct`` does not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.json import exactly_one, is_object_text, is_one_value
from eventide.functions.timekeys import day_key, hour_key

# Upper-cased app ids the reports cover.
APPS = ("ANDROID", "IOS", "MINI")
# Events kept by cleaning, compared with exact case.
EVENTS = ("page_view", "exposure_product", "view_operate", "product_search_result",
          "ordersubmit", "ordersettle")
# Events of the daily app report.
APP_EVENTS = ("page_view", "exposure_product", "view_operate", "product_search_result")
# Events of the revised daily app report, which spells the order events in camel case.
APP_ORDER_EVENTS = APP_EVENTS + ("orderSubmit", "orderSettle")
# Clock used when none is given: the end of the traced fortnight.
DEFAULT_NOW = dt.datetime(2024, 5, 15, 0, 0, 0)

# Recommendation slots of the app reports.
REC_PLATES = ("productlist_recommend", "recommend_product_combine_view", "promotion_calendar_view")
# Recommendation slots of the daily user and SKU reports, on page RecommendIndex.
REC_INDEX_PLATES = ("为你推荐", "猜你喜欢")
# Pages whose plain product list counts as a recommendation in the hourly reports.
REC_LIST_PAGES = ("LeaderBoard", "FoundGoods", "NewProduct2", "NewProduct")

# Declared layout of one trace message's JSON value; numbers are read as text and cast.
TRACE_VALUE_SCHEMA = (
    "is_test BOOLEAN, time STRING, event STRING, logtype STRING, operatetype STRING, "
    "userid STRING, __device_id STRING, app_id STRING, __app_version STRING, __lib STRING, "
    "pageid STRING, plateviewid STRING, dataid STRING, datatype STRING, page_data_id STRING, "
    "page_data_type STRING, keywords STRING, session_event STRING, sku_id STRING, "
    "pageduration STRING, user_cityid STRING, city_region_id STRING")

CLEAN_COLUMNS = ("time", "day", "event", "logtype", "operatetype", "userid", "device_id", "app_id",
                 "app_version", "lib", "pageid", "plateviewid", "dataid", "datatype",
                 "page_data_id", "page_data_type", "keywords", "sku_id", "session_event",
                 "pageduration", "user_cityid", "city_region_id")

# Reports filter by these columns.  As keys of the de-duplication they let filters pass below it.
FILTER_COLUMNS = ("time", "day", "event", "operatetype", "userid", "keywords")

# Column order of the exact daily app report.
APP_EXACT_COLUMNS = ("day", "app_version", "lib", "pv", "uv", "visitors", "duration", "active_users",
                     "bounced_users", "order_users", "exposed_users", "search_exposed_users",
                     "rec_exposed_users", "view_users", "fav_users", "cart_users", "exposures",
                     "search_exposures", "rec_exposures", "product_views", "favs", "cart_adds",
                     "orders")

_TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_trace(records: DataFrame) -> DataFrame:
    """Parse each message value; adds ``p`` (the parsed struct) and ``event_time``.

    ``event_time`` is null unless the value is a JSON object whose ``time``
    has the layout yyyy-MM-dd HH:mm:ss.
    """
    p = exactly_one(F.col("value"), f"struct<{TRACE_VALUE_SCHEMA}, _end STRING>", '{"_end":"%s"}', lambda x: x["_end"])["value"]
    # The one-row generator parses each value once; a plain column would be
    # inlined into every filter predicate pushed below it and parsed again each time.
    parsed = records.select("*", F.inline(F.array(F.struct(p.alias("p")))))
    t = F.col("p.time")
    event_time = F.when(t.rlike(_TIME_LAYOUT), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
    return parsed.withColumn("event_time", event_time)


def clean_trace(records: DataFrame, now: dt.datetime | Column | None = None,
                apps: Iterable[str] = APPS, events: Iterable[str] = EVENTS,
                dedupe: bool = True, watermark: str | None = None, bucket: str = "day") -> DataFrame:
    """Clean trace messages into one typed row per event.

    Messages with identical value text are one event.  Rows are kept when the
    value parses with a valid time, ``is_test`` is not true, the upper-cased
    (untrimmed) app id is in ``apps`` and the event is in ``events``.  Messages
    are parsed and filtered where they are read.  Repeats are then found by a
    digest of the text, from which all typed columns follow; the text itself is
    not shuffled and not kept as stream state.  Only the columns that are used
    later are shuffled.

    With ``watermark`` (for streams), the output keeps a ``<bucket>_ts``
    column (``day_ts`` by default, or ``hour_ts``), the clamped time truncated
    to the bucket, carrying an event-time watermark of that delay; redelivered
    values are then dropped while within the watermark, and reports grouped by
    the bucket can expire finished buckets.  Clamping first keeps client
    clocks that run ahead from pushing the watermark.
    """
    now_col = F.lit(now or DEFAULT_NOW).cast("timestamp") if not isinstance(now, Column) else now
    if dedupe and not records.isStreaming:
        records = records.select("value")
    parsed = parse_trace(records)
    app = F.upper(F.col("p.app_id"))
    kept = parsed.where(F.col("event_time").isNotNull()
                        & ~F.coalesce(F.col("p.is_test"), F.lit(False))
                        & app.isin(list(apps)) & F.col("p.event").isin(list(events)))
    kept = kept.withColumn("_time", F.when(F.col("event_time") > now_col, now_col)
                           .otherwise(F.col("event_time")))
    if watermark:
        bucket_col = f"{bucket}_ts"
        kept = kept.withColumn(bucket_col, F.date_trunc(bucket, F.col("_time"))).withWatermark(bucket_col, watermark)
    time = F.col("_time")
    event = F.col("p.event")
    sku = F.when(event.isin("exposure_product", "view_operate"), F.col("p.dataid")) \
        .when(event == "page_view", F.col("p.page_data_id")).otherwise(F.col("p.sku_id"))
    userid = F.when(F.col("p.userid") == "", F.lit(None)).otherwise(F.col("p.userid"))
    out = kept.select(
        time.alias("time"), F.to_date(time).alias("day"), event.alias("event"),
        F.col("p.logtype").alias("logtype"), F.col("p.operatetype").alias("operatetype"),
        userid.alias("userid"), F.col("p.__device_id").alias("device_id"), app.alias("app_id"),
        F.col("p.__app_version").alias("app_version"), F.col("p.__lib").alias("lib"),
        F.col("p.pageid").alias("pageid"), F.col("p.plateviewid").alias("plateviewid"),
        F.col("p.dataid").alias("dataid"), F.col("p.datatype").alias("datatype"),
        F.col("p.page_data_id").alias("page_data_id"), F.col("p.page_data_type").alias("page_data_type"),
        F.col("p.keywords").alias("keywords"), sku.alias("sku_id"),
        F.col("p.session_event").alias("session_event"),
        F.col("p.pageduration").try_cast("bigint").alias("pageduration"),
        F.col("p.user_cityid").try_cast("bigint").alias("user_cityid"),
        F.col("p.city_region_id").try_cast("int").alias("city_region_id"),
        *([F.col(f"{bucket}_ts")] if watermark else []), F.unhex(F.md5("value")).alias("_digest"))
    if not dedupe:
        return out.drop("_digest")
    if records.isStreaming:
        once = out.dropDuplicatesWithinWatermark if watermark else out.dropDuplicates
        return once(["_digest"]).drop("_digest")
    # Repeats have the same values, so any of them will do.  Unlike keys, unused aggregates are pruned.
    keys = ["_digest", *FILTER_COLUMNS]
    rows = out.groupBy(*keys).agg(*[F.max(c).alias(c) for c in out.columns if c not in keys])
    return rows.select(*out.drop("_digest").columns)


def rejected_messages(records: DataFrame) -> DataFrame:
    """Messages cleaning cannot use: ``tombstone`` (no value), ``not_json_object``, or
    ``bad_time`` (no time in the layout yyyy-MM-dd HH:mm:ss)."""
    parsed = parse_trace(records)
    is_object = is_one_value(F.col("value")) & is_object_text(F.col("value"))
    reason = F.when(F.col("value").isNull(), "tombstone") \
        .when(~is_object, "not_json_object").when(F.col("event_time").isNull(), "bad_time")
    return parsed.select("kafka_partition", "kafka_offset", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


# ---- conditions -------------------------------------------------------------------------

def ev(name: str) -> Column:
    return F.col("event") == name


def op(*types: str) -> Column:
    """``view_operate`` with operatetype in ``types`` (null operatetype never matches)."""
    return ev("view_operate") & F.col("operatetype").isin(list(types))


def op_not(*types: str) -> Column:
    """``view_operate`` with a set operatetype outside ``types``."""
    return ev("view_operate") & F.col("operatetype").isNotNull() & ~F.col("operatetype").isin(list(types))


def page(name: str) -> Column:
    return F.col("pageid") == name


def plate_in(plates: Sequence[str]) -> Column:
    return F.col("plateviewid").isin(list(plates))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def small_distinct_count(value: Column) -> Column:
    """Approximate distinct count for many groups that mostly have few values each.

    Its sketch starts as a list of a few dozen bytes and grows with the group's
    values, up to 4 KB with an error of about 1.6 %.
    """
    hashed = F.when(value.isNotNull(), F.xxhash64(value))  # sketches would skip empty texts
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(12)))


def measure_columns(measures: Sequence[tuple[str, str, Column, str | None]],
                    rsd: float = 0.02, small_groups: bool = False) -> list[Column]:
    """Aggregate expressions of ``measures`` with approximate distinct counts.

    With ``small_groups`` these take little memory for groups with few values (see :func:`small_distinct_count`).
    """
    out = []
    for name, kind, cond, col in measures:
        c = _true(cond)
        if kind == "rows":
            e = F.count(F.when(c, 1))
        elif kind == "nonnull":
            e = F.count(F.when(c, F.col(col)))
        elif kind == "sum":
            e = F.sum(F.when(c, F.col(col)))
        elif kind == "sum0":
            e = F.coalesce(F.sum(F.when(c, F.coalesce(F.col(col), F.lit(0)))), F.lit(0))
        elif kind == "distinct":
            value = F.when(c, F.col(col))
            e = small_distinct_count(value) if small_groups else F.approx_count_distinct(value, rsd)
        else:
            raise ValueError(f"unknown measure kind {kind!r}")
        out.append(e.cast("bigint").alias(name))
    return out


def _users(name: str, cond: Column) -> tuple[str, str, Column, str]:
    return (name, "distinct", cond, "userid")


def _user_measures(rec: Column, sku_test: bool) -> list:
    PV, EX = ev("page_view"), ev("exposure_product")
    sku = (F.col("datatype") == "1") if sku_test else F.lit(True)
    return [
        ("user_pv", "rows", PV & (F.col("logtype") == "1"), None),
        ("device_cnt", "distinct", F.lit(True), "device_id"),
        ("active_cnt", "rows", op("0", "2", "3") | EX, None),
        ("duration", "sum0", PV & (F.col("logtype") == "2"), "pageduration"),
        ("bounce_cnt", "rows", op_not("0", "2", "3"), None),
        ("submit_cnt", "rows", ev("ordersubmit"), None),
        ("settle_cnt", "rows", ev("ordersettle"), None),
        ("exposure_cnt", "rows", EX, None),
        ("search_exposure_cnt", "rows", EX & page("ProductList"), None),
        ("rec_exposure_cnt", "rows", EX & rec, None),
        ("visit_cnt", "rows", op("0", "2", "3") & sku, None),
        ("fav_cnt", "rows", op("3") & sku, None),
        ("cart_cnt", "rows", op("2") & sku, None),
        ("product_page_cnt", "rows", PV & page("Product"), None),
    ]



def measure_tables() -> dict:
    """Conditions and measure lists of every report, built as Spark columns on demand."""
    PV = ev("page_view")
    EX = ev("exposure_product")


    REC_APP = plate_in(REC_PLATES)
    REC_DAILY = page("RecommendIndex") & plate_in(REC_INDEX_PLATES)
    REC_HOURLY = (F.col("plateviewid") == "productlist_recommend") | \
        ((F.col("plateviewid") == "productlist") & F.col("pageid").isin(list(REC_LIST_PAGES)))
    SKU = F.col("datatype") == "1"


    # ---- measures ---------------------------------------------------------------------------
    # A measure is (name, kind, condition, column): kind "rows" counts rows meeting the
    # condition (0 if none); "nonnull" counts them where column is set; "sum" sums column
    # over them (null if none); "sum0" sums coalesce(column, 0) (0 if none); "users" and
    # "devices" count distinct non-null column values among them.

    APP_DAILY_MEASURES = [
        ("pv", "rows", PV & (F.col("logtype") == "1"), None),
        _users("uv", F.lit(True)),
        ("visitors", "distinct", F.col("userid").isNull(), "device_id"),
        _users("active_users", op("0", "1")),
        ("duration", "sum", PV, "pageduration"),
        _users("bounced_users", op_not("0", "1", "2", "3")),
        _users("order_users", ev("view_operate") & page("OrderComplete")),
        _users("exposed_users", EX),
        _users("search_exposed_users", EX & page("ProductList")),
        _users("rec_exposed_users", EX & REC_APP),
        _users("view_users", op("0", "2")),
        _users("fav_users", op("3")),
        _users("cart_users", op("2")),
        ("exposures", "nonnull", EX, "dataid"),
        ("search_exposures", "nonnull", EX & page("ProductList"), "dataid"),
        ("rec_exposures", "nonnull", EX & REC_APP, "dataid"),
        ("product_views", "nonnull", PV & page("Product"), "dataid"),
        ("favs", "nonnull", op("3"), "dataid"),
        ("cart_adds", "nonnull", op("2"), "dataid"),
        ("orders", "nonnull", EX & page("OrderComplete"), "dataid"),
    ]

    APP_ORDER_MEASURES = [
        ("pv", "rows", PV & (F.col("logtype") == "1"), None),
        _users("uv", F.lit(True)),
        ("visitors", "distinct", F.col("userid").isNull(), "device_id"),
        _users("active_users", op("0", "2", "3") | EX),
        ("duration", "sum", PV & (F.col("logtype") == "2"), "pageduration"),
        _users("bounced_users", op_not("0", "2", "3")),
        _users("submit_users", ev("orderSubmit")),
        _users("settle_users", ev("orderSettle")),
        _users("exposed_users", EX),
        _users("search_exposed_users", EX & page("ProductList")),
        _users("rec_exposed_users", EX & REC_APP),
        _users("view_users", op("0", "2")),
        _users("fav_users", op("3")),
        _users("cart_users", op("2")),
        _users("product_page_users", PV & page("Product")),
        ("exposures", "nonnull", EX, "dataid"),
        ("search_exposures", "nonnull", EX & page("ProductList"), "dataid"),
        ("rec_exposures", "nonnull", EX & REC_APP, "dataid"),
        ("product_views", "nonnull", PV & page("Product"), "dataid"),
        ("favs", "nonnull", op("3"), "dataid"),
        ("cart_adds", "nonnull", op("2"), "dataid"),
        ("orders", "nonnull", ev("orderSubmit"), "userid"),
    ]

    # Exact report: row counts and exact distinct counts (named users only).
    APP_EXACT_ROW_MEASURES = [
        ("pv", "rows", PV, None),
        ("duration", "sum", F.lit(True), "pageduration"),
        ("exposures", "rows", EX, None),
        ("search_exposures", "rows", EX & page("ProductList"), None),
        ("rec_exposures", "rows", EX & REC_APP, None),
        ("product_views", "rows", PV & page("Product"), None),
        ("favs", "rows", op("3"), None),
        ("cart_adds", "rows", op("2"), None),
        ("orders", "rows", EX & page("OrderComplete"), None),
    ]
    APP_EXACT_DISTINCT_MEASURES = [
        ("uv", F.lit(True), "userid"),
        ("visitors", ev("view_operate"), "device_id"),
        ("active_users", op("0", "1"), "userid"),
        ("bounced_users", op_not("0", "1", "2", "3"), "userid"),
        ("order_users", ev("view_operate") & page("OrderComplete"), "userid"),
        ("exposed_users", EX, "userid"),
        ("search_exposed_users", EX & page("ProductList"), "userid"),
        ("rec_exposed_users", EX & REC_APP, "userid"),
        ("view_users", op("0", "2"), "userid"),
        ("fav_users", op("3"), "userid"),
        ("cart_users", op("2"), "userid"),
    ]


    USER_DAILY_MEASURES = _user_measures(REC_DAILY, sku_test=True)
    USER_HOURLY_MEASURES = _user_measures(REC_HOURLY, sku_test=False)

    SKU_DAILY_MEASURES = [
        ("exposure_cnt", "rows", EX, None),
        ("search_exposure_cnt", "rows", EX & page("ProductList"), None),
        ("rec_exposure_cnt", "rows", EX & REC_DAILY, None),
        ("visit_cnt", "rows", op("0", "2", "3") & SKU, None),
        ("fav_cnt", "rows", op("3") & SKU, None),
        ("cart_cnt", "rows", op("2") & SKU, None),
        ("product_page_cnt", "rows", PV & page("Product") & F.col("sku_id").isNotNull(), None),
    ]
    SKU_HOURLY_MEASURES = [
        ("exposure_cnt", "rows", EX, None),
        ("search_exposure_cnt", "rows", EX & page("ProductList"), None),
        ("rec_exposure_cnt", "rows", EX & REC_HOURLY, None),
        ("fav_cnt", "rows", op("3"), None),
        ("cart_cnt", "rows", op("2"), None),
        ("product_page_cnt", "rows", PV & page("Product") & F.col("sku_id").isNotNull(), None),
    ]
    return {"PV": PV, "EX": EX, "REC_APP": REC_APP, "REC_DAILY": REC_DAILY, "REC_HOURLY": REC_HOURLY, "SKU": SKU, "APP_DAILY_MEASURES": APP_DAILY_MEASURES, "APP_ORDER_MEASURES": APP_ORDER_MEASURES, "APP_EXACT_ROW_MEASURES": APP_EXACT_ROW_MEASURES, "APP_EXACT_DISTINCT_MEASURES": APP_EXACT_DISTINCT_MEASURES, "USER_DAILY_MEASURES": USER_DAILY_MEASURES, "USER_HOURLY_MEASURES": USER_HOURLY_MEASURES, "SKU_DAILY_MEASURES": SKU_DAILY_MEASURES, "SKU_HOURLY_MEASURES": SKU_HOURLY_MEASURES}


# ---- reports ----------------------------------------------------------------------------

def _keyed(clean: DataFrame, keys: Sequence[Column | str]) -> tuple[DataFrame, list[str]]:
    """Materialise the grouping keys as columns; returns the table and the key names."""
    named = [k for k in keys if isinstance(k, str)]
    keyed = clean.select(*[F.col(k) if isinstance(k, str) else k for k in keys],
                         *[c for c in clean.columns if c not in named])
    return keyed, keyed.columns[:len(keys)]


def _row_value(kind: str, cond: Column, col: str | None) -> tuple[Column, str]:
    """Per-event contribution of a row measure and how contributions combine."""
    c = _true(cond)
    if kind == "rows":
        return F.when(c, F.lit(1).cast("bigint")), "count"
    if kind == "nonnull":
        return F.when(c & F.col(col).isNotNull(), F.lit(1).cast("bigint")), "count"
    if kind == "sum":
        return F.when(c, F.col(col).cast("bigint")), "sum"
    if kind == "sum0":
        return F.when(c, F.coalesce(F.col(col).cast("bigint"), F.lit(0).cast("bigint"))), "count"
    raise ValueError(f"unknown measure kind {kind!r}")


def report(clean: DataFrame, keys: Sequence[Column | str], measures, last_time: bool = False,
           rsd: float = 0.02, exact: bool = False) -> DataFrame:
    """Grouped aggregation of ``measures`` per key, in one pass over the rows.

    Every row measure's condition is evaluated once per event, before any
    expansion.  Without distinct measures these values are aggregated as they
    are.  Otherwise each event becomes one entry carrying those values
    (``m`` null) and one ``(m, v)`` entry per distinct measure it meets.
    Entries are aggregated per ``(group, m)`` with one HyperLogLog++ sketch
    per distinct measure and folded into one row per group; or (``exact``)
    made distinct per ``(group, m, v)`` and folded straight into one row per
    group that counts each measure's values.  Every level aggregates
    partially, and the input is read and cleaned once.
    """
    keyed, names = _keyed(clean, keys)
    plain = [m for m in measures if m[1] != "distinct"]
    distinct = [m for m in measures if m[1] == "distinct"]
    row_cols, row_rules = [], []
    if last_time:
        row_cols.append(("last_time", F.col("time"), "timestamp"))
        row_rules.append("max")
    for name, kind, cond, col in plain:
        value, rule = _row_value(kind, cond, col)
        row_cols.append((name, value, "bigint"))
        row_rules.append(rule)
    slots = [f"_r{i}" for i in range(len(row_cols))]
    combined = [(F.max if rule == "max" else F.sum)(slot).alias(slot) for rule, slot in zip(row_rules, slots)]
    # The event's own values travel as one array (times as microseconds), so the
    # entries of distinct measures carry a single null field instead of one per value.
    packed = [F.unix_micros(value) if t == "timestamp" else value.cast("bigint") for _, value, t in row_cols]
    own = F.struct(F.lit(None).cast("string").alias("m"), F.lit(None).cast("string").alias("v"),
                   F.array(*packed).alias("r"))
    hits = [F.when(_true(cond), F.struct(F.lit(name).alias("m"), F.col(col).cast("string").alias("v"),
                                         F.lit(None).cast("array<bigint>").alias("r")))
            for name, _, cond, col in distinct]
    own_values = [F.col("_e.r")[i] for i in range(len(row_cols))]
    own_values = [F.timestamp_micros(v) if t == "timestamp" else v
                  for v, (_, _, t) in zip(own_values, row_cols)]
    exploded = keyed.select(*names, F.explode(F.array_compact(F.array(own, *hits))).alias("_e")) \
        .select(*names, F.col("_e.m").alias("m"), F.col("_e.v").alias("v"),
                *[v.alias(slot) for v, slot in zip(own_values, slots)]) \
        .where(F.col("m").isNull() | F.col("v").isNotNull())

    if not distinct:
        values = keyed.select(*names, *[value.alias(slot) for (_, value, _), slot in zip(row_cols, slots)])
        folded = values.groupBy(*names).agg(*combined)
    elif exact:
        # Distinct (group, measure, value) rows; the fold counts each measure's values.
        level1 = exploded.groupBy(*names, "m", "v").agg(*combined)
        folded = level1.groupBy(*names).agg(
            *combined, *[F.count(F.when(F.col("m") == name, F.col("v"))).cast("bigint").alias(name)
                         for name, *_ in distinct])
    else:
        level2 = exploded.groupBy(*names, "m").agg(
            F.approx_count_distinct("v", rsd).alias("_n"), *combined)
        is_own = F.col("m").isNull()
        folded = level2.groupBy(*names).agg(
            *[F.max(F.when(is_own, F.col(slot))).alias(slot) for slot in slots],
            *[F.coalesce(F.max(F.when(F.col("m") == name, F.col("_n"))), F.lit(0)).cast("bigint").alias(name)
              for name, *_ in distinct])
    finals = []
    for (name, _, _), rule, slot in zip(row_cols, row_rules, slots):
        value = F.coalesce(F.col(slot), F.lit(0).cast("bigint")) if rule == "count" else F.col(slot)
        finals.append(value.alias(name))
    return folded.select(*names, *finals, *[name for name, *_ in distinct]) \
        .select(*names, *(["last_time"] if last_time else []), *[name for name, *_ in measures])


def app_daily(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Daily app traffic report per (day, app_version, lib), distinct users sketched."""
    rows = clean.where(F.col("event").isin(list(APP_EVENTS)))
    return report(rows, ["day", "app_version", "lib"], measure_tables()["APP_DAILY_MEASURES"], rsd=rsd)


def app_daily_orders(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Revised daily app report with order submit/settle and product-page users."""
    rows = clean.where(F.col("event").isin(list(APP_ORDER_EVENTS)))
    return report(rows, ["day", "app_version", "lib"], measure_tables()["APP_ORDER_MEASURES"], rsd=rsd)


def app_daily_exact(clean: DataFrame) -> DataFrame:
    """Daily app report with exact distinct counts, named users only.

    Each row is expanded to the distinct measures it meets; ``(group,
    measure, value)`` triples are made distinct and counted, which also works
    on a stream (``dropDuplicates`` then a count) where ``countDistinct``
    does not.
    """
    t = measure_tables()
    rows = clean.where(F.col("event").isin(list(APP_EVENTS)) & F.col("userid").isNotNull())
    measures = t["APP_EXACT_ROW_MEASURES"] + [(name, "distinct", cond, col)
                                              for name, cond, col in t["APP_EXACT_DISTINCT_MEASURES"]]
    out = report(rows, ["day", "app_version", "lib"], measures, exact=True)
    return out.select(*APP_EXACT_COLUMNS)


def app_ratios(exact_report: DataFrame) -> DataFrame:
    """Per-user ratios of the exact daily report; null when uv is 0 or a numerator is null."""
    uv = F.col("uv").cast("double")

    def ratio(col: str) -> Column:
        return F.when(F.col("uv") == 0, F.lit(None).cast("double")) \
            .otherwise(F.try_divide(F.col(col).cast("double"), uv))

    return exact_report.select("day", "app_version", "lib",
                               ratio("pv").alias("views_per_user"),
                               ratio("duration").alias("duration_per_user"),
                               ratio("bounced_users").alias("bounce_rate"),
                               ratio("order_users").alias("order_conversion"))


def _named_user(clean: DataFrame) -> DataFrame:
    return clean.withColumn("userid", F.coalesce(F.col("userid"), F.lit("0")))


def user_daily(clean: DataFrame, rsd: float = 0.02, exact: bool = True) -> DataFrame:
    """Per (day key, app, version, user; null user as '0'): activity counts and last time.

    A user's devices are few, so they are counted exactly by default; a
    sketch per user group would cost more than the set it estimates.
    """
    rows = _named_user(clean)
    keys = [day_key(F.col("day")).alias("date_key"), "app_id", "app_version", "userid"]
    return report(rows, keys, measure_tables()["USER_DAILY_MEASURES"], last_time=True, rsd=rsd,
                  exact=exact)


def sku_daily(clean: DataFrame) -> DataFrame:
    """Per (day key, app, version, SKU): exposures by source, visits, favourites, carts, views."""
    keys = [day_key(F.col("day")).alias("date_key"), "app_id", "app_version", "sku_id"]
    return report(clean, keys, measure_tables()["SKU_DAILY_MEASURES"], last_time=True)


def device_daily(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Logged-in devices and all devices per (day key, app, version), with last time.

    Groups are few and devices many, so the counts are HyperLogLog++ sketches.
    """
    rows = _named_user(clean)
    keys = [day_key(F.col("day")).alias("date_key"), "app_id", "app_version"]
    measures = [("login_devices", "distinct", F.col("userid") != "0", "device_id"),
                ("devices", "distinct", F.lit(True), "device_id")]
    return report(rows, keys, measures, last_time=True, rsd=rsd)


def user_hourly(clean: DataFrame, rsd: float = 0.02, exact: bool = True) -> DataFrame:
    """Hourly per-user activity (null user is its own group), hourly recommendation rule.

    Devices per user and hour are counted exactly by default, as in :func:`user_daily`.
    """
    keys = [hour_key(F.col("time")).alias("hour_key"), "app_id", "app_version", "userid"]
    return report(clean, keys, measure_tables()["USER_HOURLY_MEASURES"], last_time=True, rsd=rsd,
                  exact=exact)


def sku_hourly(clean: DataFrame) -> DataFrame:
    """Hourly per-SKU exposures by source, favourites, cart adds and product-page views."""
    keys = [hour_key(F.col("time")).alias("hour_key"), "app_id", "app_version", "sku_id"]
    return report(clean, keys, measure_tables()["SKU_HOURLY_MEASURES"], last_time=True)


PROFILE_SCHEMA = ("userid STRING, first_time TIMESTAMP, last_time TIMESTAMP, active_days BIGINT, events BIGINT, "
                  "app_id STRING, app_version STRING, lib STRING, user_cityid BIGINT")


def user_profiles(clean: DataFrame) -> DataFrame:
    """One row per named user: first and last time, days and events, and the newest known app and city.

    Each of the last four columns holds its value at the latest time at which it
    is known; of several at that time, the greatest.  Works on tables and streams.
    """
    newest = lambda name: F.max(F.when(F.col(name).isNotNull(), F.struct("time", name)))[name].alias(name)
    return clean.where("userid IS NOT NULL").groupBy("userid").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.size(F.collect_set("day")).cast("bigint").alias("active_days"), F.count(F.lit(1)).alias("events"),
        *map(newest, ("app_id", "app_version", "lib", "user_cityid")))


def user_retention(clean: DataFrame) -> DataFrame:
    """How many users of each first day are active on that day and each number of days later.

    A user's rows become one row with its days, which also tells the first one.
    """
    users = clean.where("userid IS NOT NULL").groupBy("userid").agg(
        F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    active = users.select("first_day", F.explode("days").alias("day"))
    counts = active.groupBy("first_day", F.datediff("day", "first_day").alias("day_no")).agg(F.count(F.lit(1)).alias("users"))
    # One row per pair of days: small, whatever the number of users.
    everyone = F.max(F.when(F.col("day_no") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("retention", F.col("users") / everyone)


FUNNEL_STEPS = ("exposed_users", "click_users", "cart_users", "order_users")


def purchase_funnel(clean: DataFrame) -> DataFrame:
    """Users per day of first exposure that reach each of four steps, at times that do not decrease.

    An hour of a user is first reduced to the step it leads to from each step
    before it, so a busy user's rows never meet: an hour has few distinct times,
    and a user few hours.
    """
    step = F.when(ev("exposure_product"), 1).when(ev("view_operate") & op("0"), 2) \
        .when(ev("view_operate") & op("2"), 3).when(ev("ordersubmit"), 4)
    rows = clean.where("userid IS NOT NULL").select("userid", "day", "time", step.alias("step")).where("step IS NOT NULL")
    hours = rows.groupBy("userid", F.date_trunc("hour", "time").alias("hour")).agg(
        F.array_sort(F.collect_set(F.struct("time", "step"))).alias("seen"),
        F.min(F.when(F.col("step") == 1, F.col("day"))).alias("day"))
    leads_to = F.aggregate("seen", F.array(*map(F.lit, range(5))), lambda steps, row: F.transform(
        steps, lambda k: F.when(k + 1 == row["step"], row["step"]).otherwise(k)))
    users = hours.select("userid", "day", F.struct("hour", leads_to.alias("steps")).alias("hour")).groupBy("userid").agg(
        F.min("day").alias("day"), F.array_sort(F.collect_list("hour")).alias("hours"))
    reached = F.aggregate("hours", F.lit(0), lambda k, hour: F.get(hour["steps"], k))
    return users.where("day IS NOT NULL").select("day", reached.alias("reached")).groupBy("day").agg(
        *(F.count_if(F.col("reached") >= k + 1).alias(name) for k, name in enumerate(FUNNEL_STEPS)))


def event_detail(clean: DataFrame) -> DataFrame:
    """One row per clean event with the SKU it is attributed to and its hour key."""
    attributed = F.when(ev("exposure_product") | op("2", "3"), F.col("dataid")) \
        .when(ev("page_view") & (F.col("page_data_type") == "2"), F.col("page_data_id"))
    return clean.select("time", hour_key(F.col("time")).alias("hour_key"), "app_id", "app_version",
                        "lib", "userid", "device_id", "event", "operatetype", "pageid",
                        "session_event", attributed.alias("attributed_sku"))


def keyword_occurrences(clean: DataFrame) -> DataFrame:
    """One row per keyword occurrence: a JSON array gives its elements, other text itself."""
    rows = clean.where(F.col("keywords").isNotNull())
    items = exactly_one(F.col("keywords"), "array<string>", '["%s"]', lambda x: F.get(x, F.lit(0)))["value"]
    words = F.coalesce(items, F.array(F.col("keywords")))
    return rows.select(F.explode(words).alias("keyword")).where(F.col("keyword").isNotNull())


def search_keywords(clean: DataFrame) -> DataFrame:
    """How often each search keyword occurs, compared exactly."""
    return keyword_occurrences(clean).groupBy("keyword").agg(F.count(F.lit(1)).alias("occurrences"))


def report_messages(report_rows: DataFrame, key_col: str, time_cols: Sequence[str] = ("last_time",),
                    keep: Sequence[str] = ()) -> DataFrame:
    """Topic messages of report rows: ``key`` is ``key_col``, ``value`` the row as JSON.

    Times are written as yyyy-MM-dd HH:mm:ss and nulls kept as JSON null.
    Columns named in ``keep`` are passed through before ``key`` and ``value``.
    """
    cols = [F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss").alias(c) if c in time_cols else F.col(c)
            for c in report_rows.columns]
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return report_rows.select(*keep, F.col(key_col).cast("string").alias("key"), value.alias("value"))
