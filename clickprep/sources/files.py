"""Flat-file sinks and the quality-results store.

Sinks write folders of part files (one per task), never a single file through one
task. CSV cannot hold structs, so nested fields are written as JSON text; white space
is kept as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickprep.functions.parsing import null_if_missing
from clickprep.schemas import QUALITY_SCHEMA
from clickprep.sources.headed import read_headed_csv


def flatten_nested(df: DataFrame) -> DataFrame:
    """Struct, array and map columns as JSON text; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c, {"ignoreNullFields": "false"})
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrites a headered CSV folder; nested fields become JSON text, spaces are kept."""
    (flatten_nested(df).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, optional: Sequence[str] = ()) -> DataFrame:
    """Reads a headered CSV folder written by ``write_csv`` into the types of ``schema``.

    Text comes back exactly, and times to the microsecond. Columns are found by each file's
    header, in any order; a missing one is null if ``optional``, else the read fails and names it.
    """
    text = read_headed_csv(spark, path, schema.fieldNames(), optional)
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_validated_csv(spark: SparkSession, path: str, schema: T.StructType, optional: Sequence[str] = ()) -> DataFrame:
    """Like ``read_csv``, with the texts that stand for a missing value read as null."""
    rows = read_csv(spark, path, schema, optional)
    return rows.select(*[null_if_missing(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in schema.fields])


def write_users_json(users: DataFrame, path: str) -> None:
    """Overwrites a folder of JSON Lines documents, null fields written as ``null``."""
    users.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_users_json(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Reads user documents with the declared nested schema (JSON Lines unless ``multi_line``)."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def users_as_json(users: DataFrame, exclude: tuple[str, ...] = ("snapshot_date",)) -> DataFrame:
    """One JSON object per row holding every column, nulls kept, structs nested."""
    cols = [F.col(f"`{c}`") for c in users.columns if c not in exclude]
    return users.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


def save_quality_results(results: DataFrame, path: str) -> None:
    """Stores quality results as JSON, one line per ``(section, table, metric, value)``."""
    results.coalesce(1).write.mode("overwrite").json(path)


def load_quality_results(spark: SparkSession, path: str) -> DataFrame:
    """Reads stored quality results with their declared schema."""
    return spark.read.schema(QUALITY_SCHEMA).json(path)
