"""File readers and writers: text lines, delimited files, JSON lines, tagged folders."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_text(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line (column ``value``), as a table or as a stream of new files."""
    return spark.readStream.text(path) if streaming else spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   header: bool = False, streaming: bool = False) -> DataFrame:
    """A delimited file with a declared schema, as a table or a stream.

    Malformed fields become null rather than failing the job.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).option("sep", sep).option("header", header) \
        .option("mode", "PERMISSIVE").csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred only when none is given (never for streams)."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(path)


def from_rows(spark: SparkSession, rows: Sequence, schema: str) -> DataFrame:
    """A small local collection as a table with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def write_text_lines(df: DataFrame, path: str, columns: Sequence[str], sep: str = "\t",
                     mode: str = "overwrite") -> None:
    """Write each row as one text line of its columns joined by ``sep`` (nulls as empty)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_text_fields(spark: SparkSession, path: str, schema: str, sep: str = "\t") -> DataFrame:
    """Text lines split at ``sep`` into typed columns, with no quoting: the inverse of
    ``write_text_lines`` for fields that hold neither ``sep`` nor a line break."""
    fields = F.split("value", re.escape(sep), -1)
    names = StructType.fromDDL(schema)
    return spark.read.text(path).select(*[fields[k].cast(field.dataType).alias(field.name) for k, field in enumerate(names)])


def read_tagged_folder(spark: SparkSession, path: str, sep: str,
                       layouts: Mapping[str, Sequence[str]], rule: Column) -> DataFrame:
    """Read every text file of a folder, choosing each line's layout from its file name.

    ``rule`` is an expression over ``file_name`` that yields a layout name;
    ``layouts`` maps layout names to field names.  The result has a ``layout``
    column and one string column per field name of any layout (null where the
    line's layout lacks it); empty fields become null.
    """
    lines = spark.read.text(path).select(
        F.col("value"), F.col("_metadata.file_name").alias("file_name"))
    tagged = lines.withColumn("layout", rule).withColumn("_f", F.split("value", sep, -1))
    names = list(dict.fromkeys(n for fields in layouts.values() for n in fields))
    cols = []
    for name in names:
        expr = None
        for layout, fields in layouts.items():
            if name in fields:
                pos = fields.index(name) + 1
                value = F.try_element_at(F.col("_f"), F.lit(pos))
                value = F.when(value == "", F.lit(None)).otherwise(value)
                cond = F.col("layout") == layout
                expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        cols.append(expr.alias(name))
    return tagged.select("layout", *cols)
