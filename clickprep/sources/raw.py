"""Delivered event lines: reading them with a declared schema and typing their text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickprep.functions.parsing import (
    null_if_missing, parse_decimal, parse_event_time, parse_long,
)
from clickprep.schemas import EVENT_COLUMNS, RAW_EVENT_SCHEMA
from clickprep.sources.headed import read_headed_csv

_TEXT_COLUMNS = ["event_type", "product_id", "category_id", "category_code", "brand", "user_session"]

def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Delivered event lines stored as Parquet, every event field as text."""
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Event CSV files as delivered, all fields as text, found by each file's own header.

    Text keeps its spaces and line breaks, so ``parse_raw_events`` sees exactly what was sent.
    An event column that a file lacks is null there; other columns are left out.
    """
    return read_headed_csv(spark, path, EVENT_COLUMNS, optional=EVENT_COLUMNS).select(*EVENT_COLUMNS)


def parse_raw_events(raw: DataFrame) -> DataFrame:
    """Types the text of delivered lines; one output row per input line.

    Missing-value tokens become null in every text column, other text is kept
    exactly. ``price`` and ``user_id`` must be plain numbers after trimming, and
    ``event_time`` an ISO date and clock with an optional zone; anything else is null.
    Extra columns (``source_file``, ``arrived_at``) pass through.
    """
    typed = {
        "event_time": parse_event_time("event_time"),
        "price": parse_decimal("price"),
        "user_id": parse_long("user_id"),
    }
    for c in _TEXT_COLUMNS:
        typed[c] = null_if_missing(c)
    cols = [typed[c].alias(c) for c in EVENT_COLUMNS]
    extra = [c for c in raw.columns if c not in EVENT_COLUMNS]
    return raw.select(*cols, *extra)
