"""Web captures filtered by dated lists of hosts and address prefixes.

List entries are added and removed over time.  A capture is judged by the entries
that were active when it was fetched, so a filter run gives the same result later,
whatever the list has become by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.joins import broadcast_if_small

#: Intervals and captures meet in equal spans of time, so an entry that was
#: changed very often is no single group.
SPAN_DAYS = 30


def address_parts(address: Column) -> tuple[Column, Column]:
    """Host (lower case, no port) and all parts of an address, without scheme, user, query and empty parts."""
    clean = F.regexp_replace(F.coalesce(address, F.lit("")), r"^\w+://([^/?#@]*@)?|[?#].*$", "")
    parts = F.filter(F.split(clean, "/"), lambda part: part != "")
    return F.regexp_replace(F.lower(F.coalesce(F.get(parts, F.lit(0)), F.lit(""))), r":\d+$", ""), parts


def address_keys(url: str = "url"):
    """Every host suffix and address prefix that an entry for this URL can name.

    ``http://a.b.com/x/y?q`` gives ``com``, ``b.com``, ``a.b.com``, ``a.b.com/x``, ``a.b.com/x/y``.
    """
    host, parts = address_parts(F.col(url))
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    prefixes = F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.concat_ws("/", host, F.array_join(F.slice(parts, F.lit(2), k), "/"))))
    return F.filter(F.array_distinct(F.concat(suffixes, F.coalesce(prefixes, F.array().cast("array<string>")))),
                    lambda key: key != "")


def active_intervals(changes: DataFrame) -> DataFrame:
    """``entry, category, valid_from, valid_to`` from dated list changes ``entry, category, listed, at``.

    A change holds until the next one of the same entry and category; the last
    has no end.  Of several changes at one time the removal counts.  Rows with a
    null are no changes.  An entry may be written as an address with scheme, port
    or a slash at the end.  Case counts in its path, not in its host.
    """
    host, parts = address_parts(F.col("entry"))
    entry = F.when(F.col("entry").isNotNull(), F.concat_ws("/", host, F.slice(parts, F.lit(2), F.greatest(F.size(parts), F.lit(1)))))
    changes = changes.select(entry.alias("entry"), "category", "listed", "at").dropna()
    changes = changes.groupBy("entry", "category", "at").agg(F.min("listed").alias("listed"))
    later = F.lead("at").over(Window.partitionBy("entry", "category").orderBy("at"))
    return changes.withColumn("valid_to", later).where("listed").select(
        "entry", "category", F.col("at").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge ``captures(page_id, url, fetched_at)`` by the entries active at fetch time.

    Adds ``blocked``, and the most specific active ``entry`` with its ``category``
    and ``valid_from`` (ties: the smallest category).  A null URL or time is not
    blocked; repeated captures are judged each.  Other columns are ignored.
    """
    span = lambda time: F.floor(F.unix_timestamp(time) / (86400 * SPAN_DAYS))
    captures = captures.select("page_id", "url", "fetched_at")
    last = F.lit(captures.agg(F.max("fetched_at")).first()[0]).cast("timestamp")
    intervals = active_intervals(changes).where(F.col("valid_from") <= last).withColumn(
        "span", F.explode(F.sequence(span("valid_from"), span(F.least(F.coalesce("valid_to", last), last)))))
    named = captures.where("fetched_at is not null").select("url", "fetched_at").distinct()
    named = named.withColumn("entry", F.explode(address_keys())).withColumn("span", span("fetched_at"))
    hits = named.join(broadcast_if_small(intervals), ["entry", "span"]).where(
        (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    best = hits.groupBy("url", "fetched_at").agg(F.min_by(
        F.struct("entry", "category", "valid_from"), F.struct(-F.length("entry"), "entry", "category")).alias("best"))
    return captures.join(best, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("best").isNotNull().alias("blocked"), "best.entry", "best.category", "best.valid_from")
