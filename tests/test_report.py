from pyspark.sql import functions as F

from clickprep.operators import features
from clickprep.plans import ingestion, report


def test_report_text(spark, tmp_path):
    rows = [("row_counts", "events", "events_original", 16), ("row_counts", "events", "events_cleaned", 15),
            ("row_counts", "users", "users_original", 0), ("row_counts", "users", "users_cleaned", 0),
            ("row_counts", "products", "products", 3), ("missing_values", "events", "brand", 2),
            ("missing_values", "events", "event_type", 1), ("missing_values", "events", "price", 0),
            ("missing_values", "users", "city_from_address", 4), ("missing_values", "users", "age", 5)]
    rows += [("range_issues", table, metric, int(metric == "price_not_numeric") or 7 * (metric == "future_event_count"))
             for table, checks in report._CHECKS.items() for metric in checks.values()]
    results = spark.createDataFrame(rows, "section string, table string, metric string, value long")
    findings, document = report.write_quality_report(results, str(tmp_path / "report"))
    assert findings.count() == 14
    assert [r.document for r in document.collect()] == ["""Events Dataset
Total rows read: 16
Rows after cleaning: 15
Rows dropped: 1
Missing Values in Events
event_type: 1
brand: 2
Fully duplicate rows found: 0
- Invalid event types: None found
- Price not numeric: Yes
- Price <= 0: None found
- Future event_time: 7
- Empty user_session: None found
Users Dataset
Total rows read: 0
Rows after cleaning: 0
Rows dropped: 0
Missing Values in Users
age: 5
city_from_address: 4
Duplicate user IDs found: 0
- Age not numeric: No
- Age outside 0-100 range: None found
Products Dataset
Total unique products: 3
Missing Values in Products
Duplicate product IDs found: 0
Summary
events: 16 read, 1 dropped (6.3%)
users: 0 read, 0 dropped (0.0%)
total: 16 read, 1 dropped (6.3%)"""]


def test_recorded_funnel(spark, tmp_path):
    line = ("2024-05-01 10:00:00", "click", "prod_1", "1", "a.b", "x", "5.00", "1", "s1", "f1", None)
    price, time = (*line[:6], "0", *line[7:]), ("2025-01-01 00:00:00", *line[1:])
    both = (*time[:6], "none", *time[7:])
    columns = "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, source_file"
    schema = ", ".join(f"{c} string" for c in columns.split(", ")) + ", arrived_at timestamp"
    raw = spark.createDataFrame([line, line, line, price, time, time, both], schema)
    events, funnel = ingestion.ingest_events(raw, str(tmp_path / "events"), "2024-09-16")
    assert events.count() == 1
    assert {r.reason: r["rows"] for r in funnel.collect()} == {"price": 2, "time": 2, "duplicate": 2, "kept": 1}


def test_join_splits_a_hot_product(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    events = spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("user_id"), F.concat(F.lit("prod_"), F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id") % 500)).alias("product_id"),
        F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("event_time"), F.lit("click").alias("event_type"))
    products = spark.range(500).select(F.concat(F.lit("prod_"), "id").alias("product_id"), F.lit("a").alias("category_code"),
                                       F.lit("b").alias("brand"), F.col("id").cast("double").alias("price"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = features.prepared_rows(events, products).select("user_id", "price")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
