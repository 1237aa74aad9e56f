"""Running data-quality counts over arriving event lines.

A streaming global aggregate: each micro-batch pre-aggregates its lines on the
executors and the state store holds one running row. Each batch writes the full
running result under its own batch id, so readers take the newest complete one and
a replayed batch only rewrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickprep.functions.parsing import is_missing_text, parse_decimal, parse_event_time, parse_long, utc_instant
from clickprep.operators.cleaning import ALLOWED_EVENT_TYPES
from clickprep.streaming.ingest import read_landing

QUALITY_METRICS = ("lines", "bad_price", "bad_time", "invalid_type", "empty_session", "bad_user_id")


def quality_counts(lines: DataFrame, as_of) -> DataFrame:
    """One row of running counts; a line may count under several metrics."""
    price = parse_decimal("price")
    t = parse_event_time("event_time")
    session = F.col("user_session")
    return lines.agg(
        F.count("*").alias("lines"),
        F.count_if(~F.coalesce(price > 0, F.lit(False))).alias("bad_price"),
        F.count_if(~F.coalesce(t <= utc_instant(as_of), F.lit(False))).alias("bad_time"),
        F.count_if(~F.coalesce(F.col("event_type").isin(*ALLOWED_EVENT_TYPES), F.lit(False))).alias("invalid_type"),
        F.count_if(is_missing_text(session) | (session == "")).alias("empty_session"),
        F.count_if(~is_missing_text("user_id") & parse_long("user_id").isNull()).alias("bad_user_id"),
    )


class _SnapshotWriter:
    def __init__(self, output: str):
        self.output = output.rstrip("/")

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df.coalesce(1).write.mode("overwrite").parquet(f"{self.output}/batch={batch_id}")


def start_quality_counts(spark: SparkSession, landing: str, output: str, checkpoint: str, as_of,
                         fmt: str = "parquet", files_per_batch: int = 64,
                         available_now: bool = True) -> StreamingQuery:
    """Starts the running quality counts over ``landing``; results go to ``output`` per batch."""
    counts = quality_counts(read_landing(spark, landing, fmt, files_per_batch), as_of)
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_SnapshotWriter(output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quality_counts(spark: SparkSession, output: str) -> DataFrame:
    """``(metric, value)`` from the newest batch's running counts."""
    snaps = spark.read.parquet(output)
    newest = snaps.select(F.max("batch")).scalar()
    wide = snaps.filter(F.col("batch") == newest).drop("batch")
    return wide.unpivot([], list(QUALITY_METRICS), "metric", "value").select(
        "metric", F.col("value").cast("bigint").alias("value"))
