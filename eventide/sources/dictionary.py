"""A dictionary file watched for changes and published as versioned snapshots.

Each poll reads the file with Spark and computes a fingerprint with an
aggregation (row count and sums of line hashes), so the file is never
gathered on the driver.  When the fingerprint differs from the last published
one, the file is written as the next snapshot version.  A missing file is
skipped until it appears.  Publishing a version overwrites that version's own
folder, so a poll repeated after a failure does not publish twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SNAPSHOT_COL = "version"


def _fingerprint(lines: DataFrame) -> tuple[int, int, int]:
    # Hashes are reduced modulo a prime before summing so the sums cannot overflow.
    prime = F.lit(2147483647)
    row = lines.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.pmod(F.xxhash64("value"), prime)), F.lit(0)).alias("h"),
                    F.coalesce(F.sum(F.pmod(F.xxhash64("line_no", "value"), prime)), F.lit(0)).alias("o")
                    ).first()
    return int(row["n"]), int(row["h"]), int(row["o"])


def _read_lines(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        raw = spark.read.text(path)
        raw.schema  # resolves the path
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return raw.select(F.monotonically_increasing_id().alias("line_no"), "value")


def published(spark: SparkSession, out: str) -> DataFrame | None:
    """All published snapshots (``version``, ``line_no``, ``value``, fingerprint columns)."""
    try:
        return spark.read.parquet(out)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def poll_dictionary(spark: SparkSession, path: str, out: str) -> int | None:
    """Publish the file as a new snapshot if it changed; returns the new version or None."""
    lines = _read_lines(spark, path)
    if lines is None:
        return None
    n, h, o = _fingerprint(lines)
    snaps = published(spark, out)
    last = None
    if snaps is not None:
        last = snaps.groupBy(SNAPSHOT_COL).agg(F.first("fp_n").alias("n"), F.first("fp_h").alias("h"),
                                               F.first("fp_o").alias("o")) \
            .orderBy(F.desc(SNAPSHOT_COL)).limit(1).first()
    if last is not None and (last["n"], last["h"], last["o"]) == (n, h, o):
        return None
    version = 1 if last is None else last[SNAPSHOT_COL] + 1
    lines.withColumn("fp_n", F.lit(n).cast("bigint")).withColumn("fp_h", F.lit(h).cast("bigint")) \
        .withColumn("fp_o", F.lit(o).cast("bigint")) \
        .write.mode("overwrite").parquet(f"{out.rstrip('/')}/{SNAPSHOT_COL}={version}")
    return version


def watch_dictionary(spark: SparkSession, path: str, out: str, checkpoint: str,
                     every: str = "10 seconds") -> StreamingQuery:
    """Poll ``path`` every ``every`` and publish changed content to ``out``.

    A one-row-per-second rate stream drives the polls; each micro-batch runs
    one :func:`poll_dictionary`.  Stop the returned query to end the watch.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def poll(batch: DataFrame, batch_id: int) -> None:
        poll_dictionary(spark, path, out)

    return ticks.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint) \
        .trigger(processingTime=every).start()


def snapshots(spark: SparkSession, out: str) -> DataFrame:
    """Published snapshot lines: ``version``, ``line_no`` (file order within the version), ``value``."""
    snaps = spark.read.parquet(out)
    return snaps.select(F.col(SNAPSHOT_COL).cast("int"), "line_no", "value")
