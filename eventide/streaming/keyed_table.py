"""A stored table with one current row per key, kept up to date by a stream.

Rows are divided into parts by a hash of their key.  A batch writes new versions
of the parts that it changes, then commits them all at once by writing one small
file that says which version of each part is current.  Readers open just the
current parts; versions that were replaced are not read again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from eventide.streaming.runner import run_available

PART, VERSION = "_part", "_version"


@dataclass(frozen=True)
class KeyedTable:
    """``schema`` names the columns, keys included.  Choose ``parts`` so that one fits a task; it stays fixed."""

    path: str
    keys: Sequence[str]
    schema: str | StructType
    parts: int = 32

    def current(self, spark: SparkSession) -> tuple[int, dict[int, int]]:
        """The last committed version (-1 for none) and, for each part, the version that holds it."""
        try:
            commits = spark.read.schema(f"{PART} INT, written BIGINT, {VERSION} BIGINT").parquet(f"{self.path}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, {}
        last = commits.agg(F.max(VERSION)).first()[0]
        rows = commits.where(F.col(VERSION) == last).collect()
        return last, {row[PART]: row["written"] for row in rows}

    def _open(self, spark: SparkSession, parts: dict[int, int]) -> DataFrame:
        paths = [f"{self.path}/rows/{VERSION}={version}/{PART}={part}" for part, version in sorted(parts.items())]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the last commit."""
        return self._open(spark, self.current(spark)[1])

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Replace or add the rows of ``changes`` (one per key).

        ``version`` grows from batch to batch.  One that is committed already, as
        after a restart, changes nothing; one that was broken off is written anew.
        """
        spark = changes.sparkSession
        last, parts = self.current(spark)
        if version <= last:
            return
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        changes = changes.select(*self._open(spark, {}).columns).persist()
        try:
            touched = [row[0] for row in changes.select(part).distinct().collect()]
            same = [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys]
            old = self._open(spark, {k: parts[k] for k in touched if k in parts}).alias("old")
            kept = old.join(changes.select(*self.keys).alias("new"), same, "left_anti")
            kept.unionByName(changes).withColumn(PART, part).repartition(PART).write.partitionBy(PART).mode(
                "overwrite").parquet(f"{self.path}/rows/{VERSION}={version}")
        finally:
            changes.unpersist()
        rows = [(k, version) for k in touched] + [(k, at) for k, at in parts.items() if k not in touched]
        if rows:
            spark.createDataFrame(rows, f"{PART} INT, written BIGINT").coalesce(1).write.mode("overwrite").parquet(
                f"{self.path}/commits/{VERSION}={version}")

    def keep_updated(self, stream: DataFrame, checkpoint: str, output_mode: str = "update") -> DataStreamWriter:
        """Upsert the rows that each micro-batch of ``stream`` changes."""
        return stream.writeStream.outputMode(output_mode).foreachBatch(self.upsert).option("checkpointLocation", checkpoint)


def current_rows(stream: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Keep a table under ``path`` with all that ``stream`` has to give now, and read it."""
    table = KeyedTable(f"{path}/table", keys, stream.schema)
    run_available(table.keep_updated(stream, f"{path}/checkpoint"))
    return table.read(stream.sparkSession)
