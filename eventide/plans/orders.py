"""Order-line, product and order-event jobs.

Bucketed jobs take ``bucket = line_no mod buckets`` in place of a physical
partition number, so their results do not depend on the cluster's layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import arrays as A
from eventide.operators.aggregates import (bucket_max_sum, bucket_summary, fold_all,
                                          group_by_initial, int_avg, register_int_avg)
from eventide.operators.joins import cogroup_lists, latest_per_key, lookup_join
from eventide.operators.ordering import with_positions
from eventide.session import work_dir
from eventide.sources.files import read_tagged_folder
from eventide.sources.tables import read_table

BUCKETS = 4
REFERENCE_AMOUNTS = (1, 2, 2, 3)


def _bucket(buckets: int = BUCKETS):
    return F.pmod(F.col("line_no"), F.lit(buckets)).cast("bigint")


def product_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, ordered quantity and non-null quantity count per product id."""
    lines = read_table(spark, folder, "order_lines")
    return lines.groupBy("pid").agg(F.count(F.lit(1)).alias("lines"),
                                    F.sum(F.col("amount").cast("bigint")).alias("qty"),
                                    F.count("amount").alias("qty_lines"))


PRODUCT_ORDER_TOTALS_SQL = """
SELECT pid, count(*) AS lines, CAST(sum(amount) AS BIGINT) AS qty, count(amount) AS qty_lines
FROM order_lines GROUP BY pid
"""


def product_int_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Truncating integer mean of the ordered quantity per product.

    The same aggregate is registered for SQL as ``int_avg``; this plan uses the
    built-in ``sum div count`` form, which aggregates partially.
    """
    register_int_avg(spark, "int_avg")
    lines = read_table(spark, folder, "order_lines")
    return lines.groupBy("pid").agg(int_avg("amount").alias("avg_qty"))


PRODUCT_INT_AVG_SQL = """
SELECT pid, CASE WHEN count(amount) = 0 THEN NULL
                 ELSE CAST(sign(sum(amount)) * (abs(sum(amount)) // count(amount)) AS BIGINT) END AS avg_qty
FROM order_lines GROUP BY pid
"""


def product_bucket_max_sum(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Per product: greatest quantity in each bucket, then the sum of those maxima."""
    lines = read_table(spark, folder, "order_lines")
    return bucket_max_sum(lines, "pid", _bucket(buckets), "amount")


PRODUCT_BUCKET_MAX_SUM_SQL = """
SELECT pid, CAST(sum(m) AS BIGINT) AS max_sum, count(*) AS buckets FROM (
  SELECT pid, line_no % 4 AS b, max(amount) AS m FROM order_lines
  WHERE amount IS NOT NULL GROUP BY pid, b) GROUP BY pid
"""


def quantity_fold_all(spark: SparkSession, folder: str, buckets: int = BUCKETS,
                      seed: int = 10) -> DataFrame:
    """Fold of all quantities with the seed once per bucket and once at the merge."""
    lines = read_table(spark, folder, "order_lines")
    return fold_all(lines, _bucket(buckets), buckets, "amount", seed)


QUANTITY_FOLD_ALL_SQL = """
SELECT CAST(coalesce(sum(amount), 0) + 10 * (4 + 1) AS BIGINT) AS total FROM order_lines
"""


def quantity_bucket_summary(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Greatest quantity in each bucket and the sum of those maxima."""
    lines = read_table(spark, folder, "order_lines")
    return bucket_summary(lines, _bucket(buckets), "amount")


QUANTITY_BUCKET_SUMMARY_SQL = """
SELECT CAST(bucket AS BIGINT) AS bucket, max_amount,
       CAST(sum(max_amount) OVER () AS BIGINT) AS sum_of_max
FROM (SELECT line_no % 4 AS bucket, max(amount) AS max_amount FROM order_lines
      WHERE amount IS NOT NULL GROUP BY bucket)
"""


def product_name_initials(spark: SparkSession, folder: str) -> DataFrame:
    """Products grouped by the first character of their name, with sorted pid lists."""
    products = read_table(spark, folder, "products")
    return group_by_initial(products, "pname", "pid")


PRODUCT_NAME_INITIALS_SQL = """
SELECT CASE WHEN length(pname) > 0 THEN substring(pname, 1, 1) END AS initial,
       count(*) AS rows, list_sort(list(pid)) AS pids
FROM products GROUP BY initial
"""


def order_amount_lists(lines: DataFrame) -> DataFrame:
    """Per order: the sorted list of its non-null quantities (empty when all are null).

    An order holds a handful of lines, so its list is small.
    """
    return lines.groupBy("order_id").agg(F.sort_array(F.collect_list("amount")).alias("amounts"))


def order_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size, sum, largest, smallest and product of each order's quantities.

    All five are plain aggregates over the order's non-null amounts, combined
    partially before the shuffle, so no order's amounts are gathered into one
    row however many lines it has.
    """
    lines = read_table(spark, folder, "order_lines")
    amount = F.col("amount")
    return lines.groupBy("order_id").agg(
        F.count(amount).cast("int").alias("n"),
        F.coalesce(F.sum(amount.cast("bigint")), F.lit(0)).cast("bigint").alias("total"),
        F.max(amount).alias("max_amount"), F.min(amount).alias("min_amount"),
        F.coalesce(F.product(amount.cast("double")), F.lit(1.0)).alias("product"))


ORDER_AMOUNT_STATS_SQL = """
SELECT order_id, CAST(count(amount) AS INTEGER) AS n, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total,
       max(amount) AS max_amount, min(amount) AS min_amount,
       coalesce(product(CAST(amount AS DOUBLE)), 1.0) AS product
FROM order_lines GROUP BY order_id
"""


def order_amount_sliding_sums(spark: SparkSession, folder: str, size: int = 3,
                              step: int = 1) -> DataFrame:
    """Sums of sliding groups of ``size`` over each order's sorted quantities."""
    lists = order_amount_lists(read_table(spark, folder, "order_lines"))
    return lists.select("order_id", "amounts",
                        A.sliding_group_sums(F.col("amounts"), size, step).alias("group_sums"))


def order_amount_folds(spark: SparkSession, folder: str, scan_seed: int = 5) -> DataFrame:
    """Left and right subtraction folds and the seeded right scan of each order."""
    lists = order_amount_lists(read_table(spark, folder, "order_lines"))
    a = F.col("amounts")
    return lists.select("order_id", A.left_fold_subtract(a).alias("left_fold"),
                        A.right_fold_subtract(a).alias("right_fold"),
                        A.right_scan_subtract(a, scan_seed).alias("right_scan"))


def order_amount_multiset(spark: SparkSession, folder: str,
                          ref: Sequence[int] = REFERENCE_AMOUNTS) -> DataFrame:
    """Multiset intersection and difference of each order's quantities with ``ref``."""
    lists = order_amount_lists(read_table(spark, folder, "order_lines"))
    a = F.col("amounts")
    return lists.select("order_id", A.multiset_intersect(a, ref).alias("common"),
                        A.multiset_except(a, ref).alias("extra"),
                        F.array_distinct(a).alias("distinct_amounts"))


def latest_products(products: DataFrame) -> DataFrame:
    """One product row per pid: the one listed last (greatest line_no)."""
    return latest_per_key(products, ["pid"], ["line_no"], ["pname"]).select("pid", "pname")


def order_product_map_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its product name; unknown products give a null name."""
    lines = read_table(spark, folder, "order_lines")
    dim = latest_products(read_table(spark, folder, "products"))
    joined = lookup_join(lines, dim, ["pid"], "left")
    return joined.select("line_no", "order_id", "pid", "amount", "pname")


ORDER_PRODUCT_MAP_JOIN_SQL = """
SELECT l.line_no, l.order_id, l.pid, l.amount, p.pname FROM order_lines l LEFT JOIN (
  SELECT pid, pname FROM (SELECT pid, pname,
         row_number() OVER (PARTITION BY pid ORDER BY line_no DESC) AS rn FROM products) WHERE rn = 1
) p ON l.pid = p.pid
"""


def product_order_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per product id: its catalogue names and its ordered amounts, each sorted."""
    products = read_table(spark, folder, "products")
    lines = read_table(spark, folder, "order_lines")
    return cogroup_lists(products, lines, "pid", "pname", "amount", "names", "amounts")


PRODUCT_ORDER_COGROUP_SQL = """
WITH k AS (SELECT pid FROM products UNION SELECT pid FROM order_lines),
n AS (SELECT pid, list_sort(list(pname)) AS names FROM products WHERE pname IS NOT NULL GROUP BY pid),
a AS (SELECT pid, list_sort(list(amount)) AS amounts FROM order_lines
      WHERE amount IS NOT NULL GROUP BY pid)
SELECT k.pid, coalesce(n.names, CAST([] AS VARCHAR[])) AS names,
       coalesce(a.amounts, CAST([] AS INTEGER[])) AS amounts
FROM k LEFT JOIN n ON k.pid = n.pid LEFT JOIN a ON k.pid = a.pid
"""


def order_events_sorted(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Order events in one total order by time, written as range-ordered files.

    Each output file holds one contiguous range of the order; ``position`` is
    the 1-based place in the total order.
    """
    events = read_table(spark, folder, "order_events")
    order = [F.col("ts"), F.col("order_id"), F.col("event_type"), F.col("tx_id")]
    ranked = with_positions(events, order, "position")
    ranked = ranked.select("position", "order_id", "event_type", "tx_id", "ts")
    path = out_path or work_dir(spark, "order_events_sorted")
    ranked.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


ORDER_EVENTS_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY ts, order_id, event_type, tx_id) AS position,
       order_id, event_type, tx_id, ts FROM order_events
"""


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence,
                    right_order: Sequence, left_prefix: str = "left_",
                    right_prefix: str = "right_") -> DataFrame:
    """Pair the rows of two equally long tables by their place in each order.

    Each side is numbered with :func:`with_positions` (ranges, no single-task
    window) and the two are joined on the number.  Unequal lengths are an error.
    """
    lp = with_positions(left, left_order, "position")
    rp = with_positions(right, right_order, "position")
    n_left, n_right = lp.count(), rp.count()
    if n_left != n_right:
        raise ValueError(f"cannot zip tables of {n_left} and {n_right} rows")
    lp = lp.select("position", *[F.col(c).alias(left_prefix + c) for c in left.columns])
    rp = rp.select("position", *[F.col(c).alias(right_prefix + c) for c in right.columns])
    return lp.join(rp, "position", "inner")


def order_lines_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines in file order paired by place with order lines by product then file order."""
    lines = read_table(spark, folder, "order_lines").select("line_no", "order_id", "pid", "amount")
    return zip_by_position(lines, lines, [F.col("line_no")], [F.col("pid"), F.col("line_no")])



# Field layouts of the tab-separated order-line and product files of a mixed folder.
ORDER_LINE_FIELDS = ("line_no", "order_id", "pid", "amount")
PRODUCT_FIELDS = ("line_no", "pid", "pname")


def tagged_order_product_join(spark: SparkSession, path: str) -> DataFrame:
    """Join order lines and products read from one folder of tab-separated files.

    A file whose name contains ``order`` holds order lines, any other file
    products; each line is parsed with its file's layout, then the lines are
    joined to the last-listed product of each pid as in the map-side join.
    """
    rule = F.when(F.col("file_name").contains("order"), "order").otherwise("product")
    rows = read_tagged_folder(spark, path, "\t", {"order": ORDER_LINE_FIELDS, "product": PRODUCT_FIELDS},
                              rule)
    lines = rows.where(F.col("layout") == "order").select(
        F.col("line_no").cast("bigint"), "order_id", "pid", F.col("amount").cast("int"))
    products = rows.where(F.col("layout") == "product").select(
        F.col("line_no").cast("bigint"), "pid", "pname")
    joined = lookup_join(lines, latest_products(products), ["pid"], "left")
    return joined.select("line_no", "order_id", "pid", "amount", "pname")
