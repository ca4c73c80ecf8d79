"""Restartable cleaning streams that keep their rejects and counts beside the clean rows.

Each micro-batch is written under its own batch folder (overwritten when a
batch is replayed after a restart), so rows are neither lost nor repeated;
the counts of kept and dropped rows per batch are written the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.operators import clickstream as C
from eventide.operators.logs import body_text, clean_log_events, is_single_json
from eventide.sources.topics import decode_csv
from eventide.streaming.runner import batch_folder


def log_etl_stream(events: DataFrame, out: str, dropped: str, counts: str,
                   checkpoint: str) -> DataStreamWriter:
    """Clean agent log events on a stream: kept events to ``out``, invalid ones to
    ``dropped``, per-batch kept/dropped counts to ``counts``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_ok", is_single_json(body_text(F.col("body")))).persist()
        try:
            clean_log_events(flagged.where("_ok").drop("_ok")) \
                .write.mode("overwrite").parquet(batch_folder(out, batch_id))
            flagged.where("NOT _ok").drop("_ok").write.mode("overwrite").parquet(batch_folder(dropped, batch_id))
            flagged.groupBy().agg(F.count(F.when(F.col("_ok"), 1)).alias("kept"),
                                  F.count(F.when(~F.col("_ok"), 1)).alias("dropped")) \
                .withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
                .write.mode("overwrite").parquet(batch_folder(counts, batch_id))
        finally:
            flagged.unpersist()

    return events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def trace_clean_to_table(records: DataFrame, out: str, rejects: str, checkpoint: str,
                         delay: str = "1 day 1 second") -> list[DataStreamWriter]:
    """Two streams over the same topic: cleaned events appended to ``out`` (a file sink
    with exactly-once commits) and unusable messages with their reason to ``rejects``."""
    clean = C.clean_trace(records, watermark=delay).drop("day_ts")
    rejected = C.rejected_messages(records)
    return [clean.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", f"{checkpoint}/clean").outputMode("append"),
            rejected.writeStream.format("parquet").option("path", rejects)
            .option("checkpointLocation", f"{checkpoint}/rejects").outputMode("append")]


def decode_topic(messages: DataFrame, schema: str, out: str, misfits: str, checkpoint: str) -> DataStreamWriter:
    """Decode a topic's CSV messages by ``schema`` into ``out``; those that do not fit go to ``misfits`` unchanged."""
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.withColumn("_row", decode_csv(F.col("value"), schema)).persist()
        try:
            decoded.where("_row IS NOT NULL").select("_row.*").write.mode("overwrite").parquet(batch_folder(out, batch_id))
            decoded.where("_row IS NULL").drop("_row").write.mode("overwrite").parquet(batch_folder(misfits, batch_id))
        finally:
            decoded.unpersist()

    return messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
