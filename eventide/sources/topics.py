"""Message topics: Kafka source and sink options, and message encodings.

Kafka needs the ``spark-sql-kafka`` connector on the cluster's class path.
Where it is absent (as in the tests) a folder of parquet files with the same
``key``/``value`` columns stands in for a topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructType

# A CSV field: text in double quotes, inner ones doubled, or plain text without quotes and commas.
_FIELD = r'("(?:[^"]++|"")*+"|[^",\r\n]*+)'


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream; ``starting`` is latest, earliest or a JSON offset map.

    Group offsets are not used: progress is kept in the query's checkpoint.
    Each batch is read as at least ``min_partitions`` tasks (default: the
    session's parallelism); the offset ranges of busy topic partitions are
    split without a shuffle, so a topic with few partitions, or one hot
    partition, still keeps every core busy.
    """
    tasks = min_partitions or spark.sparkContext.defaultParallelism
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("subscribe", topic).option("startingOffsets", starting) \
        .option("minPartitions", str(tasks))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def topic_as_trace_records(kafka_rows: DataFrame) -> DataFrame:
    """Kafka records in the layout of the trace table (value as UTF-8 text)."""
    return kafka_rows.select(F.col("partition").alias("kafka_partition"),
                             F.col("offset").alias("kafka_offset"),
                             F.col("timestamp").alias("kafka_ts"), "topic",
                             F.col("key").cast("string").alias("msg_key"),
                             F.col("value").cast("string").alias("value"))


def csv_value(cols: Sequence[str]) -> Column:
    """Fields joined by commas with no quoting; a null field is empty."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def quoted_csv_value(df: DataFrame) -> Column:
    """All columns as one CSV record: text that needs it, or is empty, in double quotes; null as an empty field."""
    fields = []
    for field in df.schema:
        text = F.col(field.name).cast("string")
        needs = (text == "") | text.rlike(r'[",\r\n]')
        fields.append(F.coalesce(F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))
                                 .otherwise(text), F.lit("")))
    return F.concat_ws(",", *fields)


def decode_csv(value: Column, schema: str) -> Column:
    """A message that is one CSV record, as a struct of ``schema``; null if it has other fields or types.

    Text comes back as it was, with quotes, commas, line breaks and spaces: an empty
    field is null and one of two quotes is empty text.  Numbers are not quoted.
    """
    text, fields = value.cast("string"), StructType.fromDDL(schema).fields
    pattern = r"\A" + ",".join([_FIELD] * len(fields)) + r"\z"
    fits, found = text.rlike(pattern), []
    for k, field in enumerate(fields, 1):
        raw = F.nullif(F.regexp_extract(text, pattern, k), F.lit(""))
        if field.dataType == StringType():
            inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
            typed = F.when(raw.startswith('"'), inner).otherwise(raw)
        else:
            typed = raw.try_cast(field.dataType)
            fits = fits & (raw.isNull() | typed.isNotNull())
        found.append(typed.alias(field.name))
    return F.when(fits, F.struct(*found))


def write_topic(stream: DataFrame, servers: str, topic: str, checkpoint: str,
                output_mode: str = "append") -> DataStreamWriter:
    """Publish ``key``/``value`` rows of a stream to a Kafka topic.

    ``output_mode="update"`` publishes the rows of an aggregation that changed
    in each micro-batch.
    """
    return stream.select(F.col("key").cast("string"), F.col("value").cast("string")) \
        .writeStream.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("topic", topic).option("checkpointLocation", checkpoint).outputMode(output_mode)


def write_topic_folder(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append ``key``/``value`` rows of a stream to a folder that stands in for a topic.

    The file sink commits each batch once, so a restart never repeats a message.
    """
    return stream.select(F.col("key").cast("string"), F.col("value").cast("string")) \
        .writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
