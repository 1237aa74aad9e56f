"""The lake publishing, validation and feature jobs.

Each job takes DataFrames and output paths, writes its tables, and returns what it
wrote read back from storage, which also cuts the lineage for whatever runs next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickprep.operators.cleaning import apply_rules, clean_users, drop_partition_columns, validation_event_rules
from clickprep.operators.dimensions import build_products
from clickprep.operators.features import prepare_features
from clickprep.operators.quality import event_groups, quality_results
from clickprep.schemas import EVENT_SCHEMA, PRODUCT_SCHEMA
from clickprep.sources.files import load_quality_results, read_csv, read_validated_csv, save_quality_results, write_csv
from clickprep.sources.lake import (
    append_new_days, day_list, days_written_since, snapshot_path, write_user_snapshot,
)


def publish_lake(events: DataFrame, users: DataFrame, lake_root: str, users_root: str, as_of) -> DataFrame:
    """Writes events into day partitions (skipping days already there) and the users
    into the snapshot of ``as_of`` (unless it exists); reports what was newly written.

    Returns ``(table, partitions, rows)`` for ``events``, ``users`` and ``total``. A
    second identical run writes nothing and reports zeros.
    """
    spark = events.sparkSession
    before = day_list(spark, lake_root)
    append_new_days(events, lake_root)
    days = days_written_since(spark, lake_root, before)
    wrote = write_user_snapshot(users, users_root, as_of)
    user_rows = spark.read.parquet(snapshot_path(users_root, as_of)).count() if wrote else 0
    return write_summary(days, 1 if wrote else 0, user_rows)


def write_summary(event_days: DataFrame, user_partitions: int, user_rows: int) -> DataFrame:
    """``(table, partitions, rows)`` for events, users and the total.

    ``event_days`` holds one row per day partition newly written with its ``rows``;
    days and snapshots that were skipped count 0.
    """
    spark = event_days.sparkSession
    ev = event_days.agg(F.count("*").cast("bigint").alias("partitions"),
                        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))
    us = spark.createDataFrame([("users", user_partitions, user_rows)], "table string, partitions bigint, rows bigint")
    parts = ev.select(F.lit("events").alias("table"), "partitions", "rows").unionByName(us)
    total = parts.agg(F.lit("total").alias("table"), F.sum("partitions").cast("bigint").alias("partitions"),
                      F.sum("rows").cast("bigint").alias("rows"))
    return parts.unionByName(total)


def run_validation(events: DataFrame, users: DataFrame, as_of, output: str) -> DataFrame:
    """Profiles, cleans and saves events, users and products; returns the quality results.

    Products are derived from the events before cleaning, so a rejected event can
    still set a product's attributes. Validated tables go to ``output/events``,
    ``output/users`` and ``output/products`` as CSV (nested user fields as JSON
    text); the results go to ``output/quality_results`` as JSON.

    The events are grouped by all their columns once and the distinct rows, with
    their counts, are written to ``output/_event_groups``: the products, every event
    metric and the cleaned events are all read from that table, so the event table
    is read and shuffled once, and a lost executor costs a re-read, not a recompute.
    """
    spark = events.sparkSession
    events = drop_partition_columns(events)
    event_groups(events).write.mode("overwrite").parquet(f"{output}/_event_groups")
    groups = spark.read.parquet(f"{output}/_event_groups")
    products = build_products(groups)
    write_csv(products, f"{output}/products")
    results = quality_results(events, users, as_of, products=products, groups=groups)
    save_quality_results(results, f"{output}/quality_results")
    clean = apply_rules(groups, validation_event_rules(as_of)).select(*events.columns)
    write_csv(clean, f"{output}/events")
    write_csv(clean_users(users), f"{output}/users")
    return load_quality_results(spark, f"{output}/quality_results")


def read_validated(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The validated events and products stored as CSV in ``folder``, typed, where feature preparation starts.

    Fails and names the column if a file lacks the user, product, time or type of an event, or
    any column of a product.
    """
    optional = [c for c in EVENT_SCHEMA.fieldNames() if c not in ("user_id", "product_id", "event_time", "event_type")]
    return (read_validated_csv(spark, f"{folder}/events", EVENT_SCHEMA, optional), read_validated_csv(spark, f"{folder}/products", PRODUCT_SCHEMA))


def write_features(events: DataFrame, products: DataFrame, output: str, fmt: str = "parquet") -> DataFrame:
    """Prepares features and replaces the table at ``output``; returns it read back."""
    feats = prepare_features(events, products)
    if fmt == "csv":
        write_csv(feats, output)
        return read_csv(feats.sparkSession, output, feats.schema)
    feats.write.mode("overwrite").parquet(output)
    return events.sparkSession.read.parquet(output)
