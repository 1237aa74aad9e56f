"""Hand-made rows covering the cleaning, product and feature edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickprep.functions.parsing import parse_decimal, parse_event_time, parse_long
from clickprep.operators import cleaning, dimensions, features, quality
from clickprep.schemas import EVENT_SCHEMA

AS_OF = "2024-06-01 00:00:00"


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


# Twelve made-up events: (time, type, product, category, brand, price, user, session).
EVENTS = [
    ("2024-01-01 10:00:00", "page_view", "prod_1", "phones", "A", 100.0, 1, "s1"),
    ("2024-01-01 10:00:00", "page_view", "prod_1", "phones", "A", 100.0, 1, "s1"),
    ("2024-01-02 23:00:00", "purchase", "prod_1", "phones", None, 120.0, 1, "s1"),
    ("2024-01-02 00:00:00", "add_to_cart", "prod_2", None, "B", 50.0, 2, "s2"),
    ("2024-01-03 09:00:00", "click", "prod_2", None, "B", -5.0, 2, "s2"),
    ("2024-01-03 09:00:00", "click", "prod_3", "tablets", "C", None, 3, "s3"),
    ("2024-01-04 12:00:00", "view", "prod_3", "tablets", "C", 80.0, 3, "s3"),
    ("2030-01-01 00:00:00", "click", "prod_3", "tablets", "D", 90.0, 3, "s3"),
    (None, "click", "prod_4", "laptops", "E", 10.0, 4, "s4"),
    ("2024-01-05 08:00:00", "search", "prod_4", "laptops", "F", 20.0, 4, ""),
    ("2024-01-05 08:00:00", None, "prod_4", "laptops", "F", 20.0, 4, None),
    ("2024-06-01 00:00:00", "login", None, None, None, 30.0, 5, "s5"),
]


@pytest.fixture()
def events(spark):
    rows = [(ts(t), ty, p, "c", cat, b, pr, u, s) for t, ty, p, cat, b, pr, u, s in EVENTS]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def funnel(df):
    return {r["reason"]: r["rows"] for r in df.collect()}


def test_validation_funnel(events):
    got = funnel(cleaning.clean_events_funnel(events, AS_OF))
    assert got == {"type": 2, "price": 2, "time": 2, "session": 1, "duplicate": 1, "kept": 4}
    assert sum(got.values()) == len(EVENTS)


def test_clean_events_keeps_expected_rows(events):
    kept = cleaning.clean_events(events, AS_OF).collect()
    assert sorted((r.event_type, r.product_id) for r in kept) == sorted(
        [("page_view", "prod_1"), ("purchase", "prod_1"), ("add_to_cart", "prod_2"), ("login", None)])


def test_cleaning_twice_changes_nothing(events):
    once = cleaning.clean_events(events, AS_OF)
    assert once.subtract(cleaning.clean_events(once, AS_OF)).count() == 0


def test_ingestion_funnel(events):
    got = funnel(cleaning.drop_funnel(events, cleaning.ingestion_rules(AS_OF)))
    assert got == {"price": 2, "time": 2, "duplicate": 1, "kept": 7}


def test_build_products_picks_latest_present_values(events):
    got = {r.product_id: (r.category_code, r.brand, r.price) for r in dimensions.build_products(events).collect()}
    assert got == {
        "prod_1": ("phones", "A", 120.0),
        "prod_2": (None, "B", -5.0),
        "prod_3": ("tablets", "D", 90.0),
        "prod_4": ("laptops", "E", 10.0),
    }


def test_profile_counts(events, spark):
    users = spark.createDataFrame([(1, 5)], "id bigint, age bigint")
    got = {r.metric: r.value for r in quality.profile_ranges(events, users, AS_OF).collect()}
    assert got["invalid_price_count"] == 1
    assert got["future_event_count"] == 1
    assert got["empty_session_count"] == 2
    inv = {r.event_type: r.rows for r in quality.invalid_event_types(events).collect()}
    assert inv == {"view": 1, None: 1}


def test_prepared_features(events):
    clean = cleaning.clean_events(events, AS_OF)
    products = dimensions.build_products(events)
    rows = features.select_features(features.prepared_rows(clean, products)).collect()
    got = sorted((r.event_weight, r.category_code, r.category_code_encoded, r.brand, r.brand_encoded,
                  r.price, r.price_normalized, r.hour_of_day) for r in rows)
    assert got == sorted([
        (1, "phones", 0.5, "A", 0.5, 120.0, 1.0, 10),
        (3, "phones", 0.5, "A", 0.5, 120.0, 1.0, 23),
        (2, "unknown", 0.5, "B", 0.25, -5.0, 0.0, 0),
        (1, "unknown", 0.5, "unknown", 0.25, 120.0, 1.0, 0),
    ])
    for r in rows:
        flags = [r[c] for c in r.asDict() if c.startswith("day_of_week_")]
        assert sum(flags) == 1


def test_prepare_features_needs_a_price(spark, events):
    no_price = events.withColumn("price", F.lit(None).cast("double"))
    products = dimensions.build_products(no_price)
    with pytest.raises(ValueError):
        features.prepared_rows(no_price, products)


def test_prepare_features_names_missing_columns(events):
    with pytest.raises(ValueError, match="event_type"):
        features.prepared_rows(events.drop("event_type"), dimensions.build_products(events))


def test_clean_users(spark):
    from clickprep.schemas import ADDRESS
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("age", T.LongType()),
                           T.StructField("gender", T.StringType()), T.StructField("address", ADDRESS)])

    def addr(city):
        return (None, city, None, None, None, None, None)

    rows = [(1, 0, "female", addr("Oslo")), (1, 100, None, None), (2, 30, "male", addr(None)),
            (3, 30, "male", addr("")), (4, 101, "male", addr("Oslo")), (5, None, "male", addr("Oslo")),
            (None, -1, "male", addr("Oslo"))]
    users = spark.createDataFrame(rows, schema)
    got = sorted((r.id, r.age, r.gender, r.city) for r in cleaning.clean_users(users).collect())
    assert got == [(1, 0, "female", "Oslo"), (1, 100, "unknown", "unknown"), (2, 30, "male", None), (3, 30, "male", "")]
    assert funnel(cleaning.clean_users_funnel(users)) == {"id": 1, "age": 2, "kept": 4}
    ranges = quality.user_quality(users).filter(F.col("metric") == "invalid_age_count").first()
    assert ranges.value == 2


def test_parsing_of_delivered_text(spark):
    rows = [("2024-01-01 10:00:00 UTC", " 12.50 ", " 42"), ("2024-01-01T12:00:00+02:00", "NaN", "guest"),
            ("2024-02-30 10:00:00", "$12.00", "NA"), ("12:00:00", "1,299.00", "-"),
            ("2024-01-01T10:00:00.5Z", "0", "99999999999999999999"), ("junk", "abc", "")]
    df = spark.createDataFrame(rows, "t string, p string, u string")
    got = df.select(parse_event_time("t").alias("t"), parse_decimal("p").alias("p"), parse_long("u").alias("u")).collect()
    assert got[0].t == dt.datetime(2024, 1, 1, 10) and got[0].p == 12.5 and got[0].u == 42
    assert got[1].t == dt.datetime(2024, 1, 1, 10) and got[1].p is None and got[1].u is None
    assert got[2].t is None and got[2].p is None and got[2].u is None
    assert got[3].t is None and got[3].p is None
    assert got[4].t == dt.datetime(2024, 1, 1, 10, 0, 0, 500000) and got[4].p == 0.0 and got[4].u is None
    assert got[5].t is None and got[5].p is None and got[5].u is None
