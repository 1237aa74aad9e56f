"""Values at the edge of what the parsers, readers and comparisons accept."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickprep.functions.parsing import parse_decimal, parse_event_time, parse_long
from clickprep.operators.approx import approx_distinct_users_daily
from clickprep.operators.cleaning import dedup_by_key
from clickprep.operators.dimensions import snapshot_user_changes
from clickprep.plans import pipelines
from clickprep.schemas import EVENT_COLUMNS, EVENT_SCHEMA, PRODUCT_SCHEMA
from clickprep.sources import files, lake, raw


def test_line_breaks_after_a_value_are_rejected(spark):
    row = spark.createDataFrame([("12.00\n", "42\r", "2024-01-01 00:00:00\n")], "p string, u string, t string")
    assert tuple(row.select(parse_decimal("p"), parse_long("u"), parse_event_time("t")).first()) == (None, None, None)


def test_value_that_moves_to_the_next_column_is_a_change(spark):
    users = spark.createDataFrame([(1, "X", None, "a"), (1, None, "X", "b"), (2, "Y", None, "a"), (2, "Y", None, "b"), (3, "Z", None, "b"), (4, "Z", None, "a")],
                                  "id long, first string, last string, snapshot_date string")
    assert {tuple(r) for r in snapshot_user_changes(users).collect()} == {(1, "changed"), (3, "added"), (4, "removed")}


def test_distinct_users_within_five_percent(spark):
    days = spark.createDataFrame([(1, 0), (2, 8), (3, 5000), (4, 100_000)], "day int, n int")
    rows = days.withColumn("user_id", F.explode_outer(F.when(F.col("n") > 0, F.sequence(F.lit(1), F.col("n"))))).select(
        F.lit(2024).alias("year"), F.lit(1).alias("month"), "day", F.col("user_id").cast("long").alias("user_id"), "n")
    got = {r.day: r.users for r in approx_distinct_users_daily(rows.union(rows)).collect()}
    assert got[1] == 0 and all(abs(got[d] - n) <= 0.05 * n for d, n in ((2, 8), (3, 5000), (4, 100_000)))


def test_keep_first_or_last(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 3), ("a", 2)], "k string, v int")
    assert [dedup_by_key(rows, ["k"], ["v"], keep=k).first().v for k in ("first", "last")] == [1, 3]


def test_csv(spark, tmp_path):
    text = spark.createDataFrame([("a\nb", 1), (' "q" ', 2)], "t string, n int")
    files.write_csv(text, f"{tmp_path}/t")
    assert sorted(map(tuple, files.read_csv(spark, f"{tmp_path}/t", text.schema).collect())) == sorted(map(tuple, text.collect()))
    for name, columns in (("a", EVENT_COLUMNS), ("b", EVENT_COLUMNS[::-1])):
        (tmp_path / f"{name}.csv").write_text(",".join(columns) + "\n" + ",".join(columns) + "\n")
    both = raw.read_events_csv(spark, [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"]).collect()
    assert [r.asDict() for r in both] == [{c: c for c in EVENT_COLUMNS}] * 2


def test_validated_csv_comes_back_exactly(spark, tmp_path):
    # Made-up values that CSV files often lose.
    texts = ["plain", " outer  ", "\t", 'a "quoted" one', '"', "back\\slash\\", '\\"', "a,b;c", "two\nlines", "windows\r\nlines", "\r", "naïve 漢字 🎉", "#comment", "'", "NAN", "\u00a0"]
    missing = ["NA", "", "null", None]
    time = dt.datetime(2024, 3, 31, 2, 30, 0, 123457, tzinfo=dt.timezone.utc)
    rows = [(time, "click", t, "1", t, t, 0.1 + i * 1e17, 2**62 + i, t) for i, t in enumerate(texts + missing)]
    events = spark.createDataFrame(rows * 2, EVENT_SCHEMA).repartition(3)
    files.write_csv(events, f"{tmp_path}/events")
    files.write_csv(spark.createDataFrame([("p", "a.b", None, 1e-7)], PRODUCT_SCHEMA), f"{tmp_path}/products")
    back, products = pipelines.read_validated(spark, str(tmp_path))
    expected = events.replace(["NA", "", "null"], None)
    assert back.schema == events.schema and back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()
    assert [tuple(r) for r in products.collect()] == [("p", "a.b", None, 1e-7)]
    files.write_csv(events.drop("user_id", "event_type"), f"{tmp_path}/events")
    with pytest.raises(Exception, match="event_type, user_id"):
        pipelines.read_validated(spark, str(tmp_path))[0].collect()


def test_empty_load_into_a_new_lake(spark, tmp_path):
    events = spark.createDataFrame([], "event_time timestamp, event_type string")
    assert lake.append_new_days(events, f"{tmp_path}/lake").count() == 0
