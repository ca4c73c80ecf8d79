"""Payment reconciliation jobs over order events and provider receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.reconcile import daily_settlement, reconcile, reconcile_alerts
from eventide.sources.tables import read_table


def payment_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Payments matched with receipts and classified by how far apart they arrived."""
    return reconcile(read_table(spark, folder, "order_events"), read_table(spark, folder, "receipts"))


PAYMENT_RECONCILE_SQL = """
WITH p AS (SELECT DISTINCT tx_id, order_id, ts AS pay_ts FROM order_events WHERE event_type = 'pay' AND tx_id <> ''),
r AS (SELECT DISTINCT tx_id, channel, ts AS receipt_ts FROM receipts)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, order_id, pay_ts, channel, receipt_ts,
       CASE WHEN receipt_ts IS NULL THEN 'pay_only' WHEN pay_ts IS NULL THEN 'receipt_only'
            WHEN receipt_ts - pay_ts BETWEEN -5 AND 10 THEN 'matched' ELSE 'matched_late' END AS status
FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id
"""


def payment_reconcile_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily settlement report per payment channel."""
    return daily_settlement(payment_reconcile(spark, folder))


PAYMENT_RECONCILE_DAILY_SQL = f"""
SELECT CAST(to_timestamp(coalesce(pay_ts, receipt_ts)) AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(channel)) AS channel,
       count(*) FILTER (status = 'matched') AS matched, count(*) FILTER (status = 'matched_late') AS matched_late,
       count(*) FILTER (status = 'pay_only') AS pay_only, count(*) FILTER (status = 'receipt_only') AS receipt_only,
       avg(receipt_ts - pay_ts) AS mean_wait
FROM ({PAYMENT_RECONCILE_SQL}) GROUP BY 1, 2
"""


def payment_reconcile_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Final alerts of the streaming reconciler: late receipts and late payments."""
    return reconcile_alerts(read_table(spark, folder, "order_events"),
                            read_table(spark, folder, "receipts"))


PAYMENT_RECONCILE_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT tx_id, ts FROM order_events WHERE event_type = 'pay' AND tx_id <> ''),
r AS (SELECT DISTINCT tx_id, ts FROM receipts)
SELECT DISTINCT tx_id, 'receipt_late' AS alert, ts + 10 AS deadline FROM p
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tx_id = p.tx_id AND r.ts <= p.ts + 10)
UNION
SELECT DISTINCT tx_id, 'pay_late' AS alert, ts + 5 AS deadline FROM r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.tx_id = r.tx_id AND p.ts <= r.ts + 5)
"""
