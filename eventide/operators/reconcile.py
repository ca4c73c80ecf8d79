"""Payment reconciliation: pair order payments with provider receipts by transaction id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARLIEST = -5   # a receipt up to 5 s before its payment still matches
LATEST = 10     # and up to 10 s after it


def payments_of(order_events: DataFrame) -> DataFrame:
    """Distinct payment rows: event type exactly ``pay`` and a non-empty transaction id."""
    pays = order_events.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
    # Partitioned by transaction once: the de-duplication and the join both use it.
    return pays.select("tx_id", "order_id", F.col("ts").alias("pay_ts")).repartition("tx_id").distinct()


def receipts_of(receipts: DataFrame) -> DataFrame:
    """Distinct receipt rows."""
    return receipts.select("tx_id", "channel", F.col("ts").alias("receipt_ts")).repartition("tx_id").distinct()


def reconcile_status(pay_ts: Column, receipt_ts: Column, earliest: int, latest: int) -> Column:
    """``matched``, ``matched_late``, ``pay_only`` or ``receipt_only``, by the two times."""
    return F.when(receipt_ts.isNull(), "pay_only").when(pay_ts.isNull(), "receipt_only") \
        .when((receipt_ts - pay_ts).between(earliest, latest), "matched").otherwise("matched_late")


def reconcile(order_events: DataFrame, receipts: DataFrame, earliest: int = EARLIEST,
              latest: int = LATEST) -> DataFrame:
    """Every payment/receipt pair with a status, plus unpaired rows of either side.

    ``matched`` when receipt time minus payment time is in [earliest, latest],
    ``matched_late`` outside it, ``pay_only`` and ``receipt_only`` for rows
    without a counterpart.  A full outer join on the transaction id.
    """
    pays, recs = payments_of(order_events), receipts_of(receipts)
    joined = pays.join(recs, "tx_id", "full")
    status = reconcile_status(F.col("pay_ts"), F.col("receipt_ts"), earliest, latest)
    return joined.select("tx_id", "order_id", "pay_ts", "channel", "receipt_ts", status.alias("status"))


def reconcile_alerts(order_events: DataFrame, receipts: DataFrame, pay_wait: int = LATEST,
                     receipt_wait: int = -EARLIEST) -> DataFrame:
    """Alerts a streaming reconciler raises at event-time deadlines.

    ``receipt_late`` for a payment when no receipt of its transaction has a
    time at or before payment time + ``pay_wait``; ``pay_late`` for a receipt
    when no payment has a time at or before receipt time + ``receipt_wait``.
    The deadline is that bound.  Both sides are reduced to the earliest time
    per transaction first, so the join is one row per transaction.
    """
    pays, recs = payments_of(order_events), receipts_of(receipts)
    first_receipt = recs.groupBy("tx_id").agg(F.min("receipt_ts").alias("first_receipt"))
    first_pay = pays.groupBy("tx_id").agg(F.min("pay_ts").alias("first_pay"))
    pay_deadline = (F.col("pay_ts") + pay_wait).cast("bigint")
    late_receipts = pays.join(first_receipt, "tx_id", "left") \
        .where(F.col("first_receipt").isNull() | (F.col("first_receipt") > pay_deadline)) \
        .select("tx_id", F.lit("receipt_late").alias("alert"), pay_deadline.alias("deadline"))
    receipt_deadline = (F.col("receipt_ts") + receipt_wait).cast("bigint")
    late_pays = recs.join(first_pay, "tx_id", "left") \
        .where(F.col("first_pay").isNull() | (F.col("first_pay") > receipt_deadline)) \
        .select("tx_id", F.lit("pay_late").alias("alert"), receipt_deadline.alias("deadline"))
    return late_receipts.unionByName(late_pays).distinct()


def daily_settlement(reconciled: DataFrame) -> DataFrame:
    """Rows of each status and mean wait per day and channel (trimmed, lower case).

    The day is that of the payment, or of the receipt where there is no payment.
    """
    count = lambda status: F.count_if(F.col("status") == status).alias(status)
    day = F.to_date(F.timestamp_seconds(F.coalesce("pay_ts", "receipt_ts")))
    return reconciled.groupBy(day.alias("day"), F.lower(F.trim("channel")).alias("channel")).agg(
        *map(count, ("matched", "matched_late", "pay_only", "receipt_only")),
        F.avg(F.col("receipt_ts") - F.col("pay_ts")).alias("mean_wait"))
