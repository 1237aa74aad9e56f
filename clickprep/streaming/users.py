"""Incremental user refresh: one synthetic profile for each user id not seen before.

The set of seen ids is the state of a streaming ``dropDuplicates`` on the id, kept
in the checkpoint's state store across restarts; it grows with the number of users,
not with the number of events. Profiles depend only on ``(seed, id)``, so each row
equals what the batch job builds for the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickprep.functions.parsing import parse_long
from clickprep.functions.profiles import synthesize_user_profiles
from clickprep.schemas import USER_SCHEMA
from clickprep.streaming.ingest import read_landing


def new_user_profiles(lines: DataFrame, seed: int, as_of) -> DataFrame:
    """Profiles of the first appearance of each valid user id in a stream of lines."""
    ids = lines.select(parse_long("user_id").alias("user_id")).filter(F.col("user_id").isNotNull())
    return synthesize_user_profiles(ids.dropDuplicates(["user_id"]), seed, as_of)


def start_user_refresh(spark: SparkSession, landing: str, output: str, checkpoint: str, seed: int, as_of,
                       fmt: str = "parquet", files_per_batch: int = 64,
                       available_now: bool = True) -> StreamingQuery:
    """Appends new profiles to the Parquet folder ``output``, exactly once per id."""
    profiles = new_user_profiles(read_landing(spark, landing, fmt, files_per_batch), seed, as_of)
    writer = (profiles.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def read_profiles(spark: SparkSession, output: str) -> DataFrame:
    """The profiles appended so far by the user refresh stream."""
    return spark.read.schema(USER_SCHEMA).parquet(output)
