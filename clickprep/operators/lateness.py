"""Lateness of delivered lines measured on arrival order, in batch.

A line that passes the ingestion rules is late when its event time is more than the
lateness bound before the greatest passing event time among lines that arrived
strictly earlier. The incremental ingestion applies this rule batch by batch; here it
is computed over a whole table at once, which serves as a report on slow deliveries.

The running maximum over arrival times is a two-level scan, so no task sees every
delivered file: a window within each arrival day, and a window over the per-day
maxima (one row per day).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickprep.operators.cleaning import first_failed_rule, ingestion_rules
from clickprep.sources.raw import parse_raw_events

LATENESS = _dt.timedelta(hours=24)


def arrival_bounds(passing: DataFrame) -> DataFrame:
    """``(arrived_at, prior)``: per arrival time, the greatest event time that arrived before it."""
    groups = (passing.groupBy("arrived_at").agg(F.max("event_time").alias("gmax"))
              .withColumn("_day", F.to_date("arrived_at")))
    within = Window.partitionBy("_day").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    days = groups.groupBy("_day").agg(F.max("gmax").alias("dmax"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day_prior = days.select("_day", F.max("dmax").over(earlier_days).alias("dprior"))
    return (groups.withColumn("wprior", F.max("gmax").over(within))
            .join(day_prior, "_day")
            .select("arrived_at", F.greatest("wprior", "dprior").alias("prior")))


def with_lateness(raw: DataFrame, as_of, lateness: _dt.timedelta = LATENESS) -> DataFrame:
    """Parsed lines with ``reason``: ``price``, ``time``, ``late`` or null when kept for de-duplication."""
    parsed = parse_raw_events(raw).withColumn("reason", first_failed_rule(ingestion_rules(as_of)))
    bounds = arrival_bounds(parsed.filter(F.col("reason").isNull()))
    limit_us = int(lateness / _dt.timedelta(microseconds=1))
    late = F.unix_micros("event_time") < F.unix_micros("prior") - F.lit(limit_us)
    return (parsed.join(bounds, "arrived_at", "left")
            .withColumn("reason", F.coalesce(F.col("reason"), F.when(late, F.lit("late")))))


def late_lines_by_file(raw: DataFrame, as_of, lateness: _dt.timedelta = LATENESS) -> DataFrame:
    """Per delivered file: lines, lines passing the rules, lines dropped as late, and the
    event-time bound below which a line of that file counted as late."""
    lines = with_lateness(raw, as_of, lateness)
    bound = F.col("prior") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness.total_seconds()))
    return lines.groupBy("source_file").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count("*").alias("lines"),
        F.count_if(F.col("reason").isNull() | (F.col("reason") == "late")).alias("passed_rules"),
        F.count_if(F.col("reason") == "late").alias("late"),
        F.max(bound).alias("late_before"),
    )
