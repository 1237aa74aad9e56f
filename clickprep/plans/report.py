"""The data-quality report: stored results, their findings, and one readable document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickprep.operators.features import PRODUCT_REQUIRED
from clickprep.operators.quality import quality_findings, quality_summary
from clickprep.schemas import EVENT_COLUMNS, USER_COLUMNS
from clickprep.sources.files import load_quality_results, save_quality_results

# Per table: its columns in order, and each reported check with its result.
_COLUMNS = {"events": EVENT_COLUMNS, "users": [*USER_COLUMNS, "city_from_address"], "products": PRODUCT_REQUIRED}
_CHECKS = {
    "events": {
        "Fully duplicate rows found": "events_full_duplicates",
        "- Invalid event types": "invalid_event_type_count",
        "- Price not numeric": "price_not_numeric",
        "- Price <= 0": "invalid_price_count",
        "- Future event_time": "future_event_count",
        "- Empty user_session": "empty_session_count",
    },
    "users": {
        "Duplicate user IDs found": "users_duplicate_ids",
        "- Age not numeric": "age_not_numeric",
        "- Age outside 0-100 range": "invalid_age_count",
    },
    "products": {"Duplicate product IDs found": "products_duplicate_ids"},
}


def _percent(part: int, whole: int) -> str:
    """To one decimal, halves up."""
    tenths = (2000 * part + whole) // (2 * whole) if whole else 0
    return f"{tenths // 10}.{tenths % 10}%"


def report_document(results: DataFrame) -> str:
    """The report's text: per table its rows, missing values and checks, then the summary.

    ``results`` has one row per metric, a few dozen whatever the size of the tables.
    """
    values = {(r.table, r.metric): r.value for r in results.collect()}
    findings = {(r.table, r.metric): r.finding for r in quality_findings(results).collect()}
    summary = {r.table: r for r in quality_summary(results).collect()}
    lines = []
    for table, columns in _COLUMNS.items():
        lines.append(f"{table.capitalize()} Dataset")
        if rows := summary.get(table):
            lines += [f"Total rows read: {rows.original}", f"Rows after cleaning: {rows.cleaned}", f"Rows dropped: {rows.dropped}"]
        else:
            lines.append(f"Total unique products: {values[table, 'products']}")
        lines.append(f"Missing Values in {table.capitalize()}")
        lines += [f"{c}: {values[table, c]}" for c in columns if values.get((table, c))]
        for title, metric in _CHECKS[table].items():
            lines.append(f"{title}: {(findings if title.startswith('-') else values)[table, metric]}")
    lines.append("Summary")
    for table in ("events", "users", "total"):
        rows = summary[table]
        lines.append(f"{table}: {rows.original} read, {rows.dropped} dropped ({_percent(rows.dropped, rows.original)})")
    return "\n".join(lines)


def write_quality_report(results: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Stores the quality results, their findings and the document; returns the last two read back.

    The tables are profiled once: findings and document come from the stored results.
    """
    spark = results.sparkSession
    save_quality_results(results, f"{output}/quality_results")
    stored = load_quality_results(spark, f"{output}/quality_results")
    quality_findings(stored).write.mode("overwrite").parquet(f"{output}/findings")
    document = spark.createDataFrame([(report_document(stored),)], "document string")
    document.coalesce(1).write.mode("overwrite").text(f"{output}/report")
    text = spark.read.text(f"{output}/report", wholetext=True).select(F.rtrim("value", F.lit("\n")).alias("document"))
    return spark.read.parquet(f"{output}/findings"), text
