"""Running streams and sinks that survive restarts.

Every sink here is idempotent per micro-batch: a batch replayed after a crash
(same batch id from the checkpoint) overwrites or skips what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.sources import jdbc

BATCH_COL = "_batch"


def run_available(writer: DataStreamWriter, name: str | None = None) -> StreamingQuery:
    """Process everything available now in as many batches as the source allows, then stop.

    Calling it again with the same checkpoint resumes where the last run ended.
    """
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def run_every(writer: DataStreamWriter, interval: str, name: str | None = None) -> StreamingQuery:
    """Start a stream with a processing-time trigger (for example ``"60 seconds"``)."""
    if name:
        writer = writer.queryName(name)
    return writer.trigger(processingTime=interval).start()


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"


def upsert_by_batch(stream: DataFrame, path: str, checkpoint: str,
                    output_mode: str = "update") -> DataStreamWriter:
    """Write each micro-batch's changed rows to their own folder, keyed by batch id.

    Rewriting a replayed batch overwrites the same folder, so nothing is
    repeated; :func:`latest_rows` reads the newest version of every key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return stream.writeStream.outputMode(output_mode).foreachBatch(write) \
        .option("checkpointLocation", checkpoint)


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest written version of each key of an upserted folder.

    A partial aggregation per key on the batch id, so the compaction scales
    with the number of versions, not with one key.
    """
    versions = spark.read.parquet(path)
    values = [c for c in versions.columns if c not in keys and c != BATCH_COL]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL))
    out = versions.groupBy(*keys).agg(latest.alias("_v"))
    return out.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def per_batch(stream: DataFrame, path: str, checkpoint: str,
              transform: Callable[[DataFrame], DataFrame]) -> DataStreamWriter:
    """Apply a batch ``transform`` to each micro-batch alone (no state carried over) and
    write its result with the batch id, idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def append_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None,
                 partition_by: Sequence[str] = ()) -> DataStreamWriter:
    """Append a stream to files; the file sink's commit log makes every batch land once."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def append_jdbc_once(stream: DataFrame, url: str, table: str, checkpoint: str,
                     column_types: str | None = None,
                     driver: str = jdbc.DERBY_DRIVER) -> DataStreamWriter:
    """Append each micro-batch to a keyless database table exactly once.

    The batch is first written in parallel to a staging table (overwritten on
    replay); one database transaction then moves it into ``table`` together
    with a commit marker, and skips the move when the marker exists.
    """
    marker = f"{table}_COMMITS"
    stage = f"{table}_STAGE"
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        if not jdbc.table_exists(spark, url, marker):
            jdbc.execute(spark, url, [f"CREATE TABLE {marker} (batch_id BIGINT PRIMARY KEY)"])
        if not jdbc.table_exists(spark, url, table):
            jdbc.write_table(batch.limit(0), url, table, "append", column_types, driver)
        jdbc.write_table(batch, url, stage, "overwrite", column_types, driver)
        done = jdbc.query_value(spark, url, f"SELECT COUNT(*) FROM {marker} WHERE batch_id = {batch_id}")
        if not done:
            jdbc.execute(spark, url, [f"INSERT INTO {table} SELECT * FROM {stage}",
                                      f"INSERT INTO {marker} VALUES ({batch_id})"])

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
