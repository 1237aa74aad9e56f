"""Sessions, activity and history on hand-made rows, and against brute force."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from clickprep.operators import dimensions, eda, sessions
from clickprep.plans import jobs
from tests.conftest import data_dir

AS_OF = "2024-09-16 00:00:00"
SCHEMA = "event_time timestamp, event_type string, product_id string, user_session string, price double"


def at(hour, minute=0, day=1):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def most_alike(held, k):
    """Brute force over all pairs of products."""
    found = defaultdict(set)
    for session, product in held:
        found[product].add(session)
    rows = set()
    for a, mine in found.items():
        ranked = sorted((-len(mine & theirs) / len(mine | theirs), b, len(mine & theirs)) for b, theirs in found.items() if a != b and mine & theirs)
        rows |= {(a, i + 1, b, n, -s) for i, (s, b, n) in enumerate(ranked[:k])}
    return rows


def test_related_products_equal_all_pairs(spark):
    rng = random.Random(1)
    held = [(f"s{rng.randrange(40)}", f"p{min(rng.randrange(60), rng.randrange(60))}") for _ in range(400)]
    # One session with many products, most of them found nowhere else.
    held += [("long", f"p{i}") for i in range(150)]
    rows = [(at(1), "page_view", p, s, 1.0) for s, p in held] + [(at(1), "page_view", p, "  ", 1.0) for p in ("p1", "p2")] + [(at(1), "click", None, "s1", 1.0)]
    events = spark.createDataFrame(rows, SCHEMA)
    for k, part in ((10, 256), (3, 7)):
        got = sessions.related_products(events, AS_OF, k, part).collect()
        assert {tuple(r) for r in got} == most_alike(held, k) and len(got) == len(set(got))


def test_session_steps(spark):
    steps = {
        "in order": [("page_view", at(1)), ("add_to_cart", at(1)), ("purchase", at(1))],
        "past midnight": [("page_view", at(23)), ("add_to_cart", at(23, 59)), ("purchase", at(0, 5, day=2))],
        "bought before the cart": [("page_view", at(1)), ("purchase", at(2)), ("add_to_cart", at(3))],
        "cart before the view": [("add_to_cart", at(1)), ("page_view", at(2)), ("purchase", at(3))],
        "second cart counts": [("add_to_cart", at(1)), ("page_view", at(2)), ("add_to_cart", at(3)), ("purchase", at(4))],
        "no view": [("add_to_cart", at(1)), ("purchase", at(3))],
        "  ": [("page_view", at(1))],
    }
    events = spark.createDataFrame([(t, kind, "p", s, 2.0) for s, found in steps.items() for kind, t in found], SCHEMA)
    got = sessions.session_funnel_daily(events, AS_OF).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 3, 1), 6, 5, 4, 3, 0.5)]


def test_profile_history(spark):
    days = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
    held = {(1, "a"): [0, 1, 3], (1, "b"): [2], (2, None): [0, 1, 2, 3], (None, "x"): [0], (3, "c"): [3], (3, "d"): [1]}
    users = spark.createDataFrame([(i, name, days[d]) for (i, name), found in held.items() for d in found for _ in range(2)], "id long, name string, snapshot_date date")
    got = {(r.id, r.name, r.valid_from.month, r.valid_to and r.valid_to.month) for r in dimensions.user_profile_history(users).collect()}
    assert got == {(1, "a", 1, 3), (1, "a", 4, None), (1, "b", 3, 4), (2, None, 1, None), (3, "c", 4, None), (3, "d", 2, 3)}
    assert dimensions.user_profile_history(users.limit(0)).count() == 0


def test_history_gives_back_every_snapshot(spark):
    for scale in ("sf0.01", "odd"):
        users = jobs.table(spark, data_dir(scale), "user_snapshots")
        history = jobs.user_profile_history(spark, data_dir(scale)).cache()
        for (day,) in users.select("snapshot_date").distinct().collect():
            then = users.where((F.col("snapshot_date") == day) & F.col("id").isNotNull()).select(*jobs.USER_COLUMNS).distinct()
            held = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).drop("valid_from", "valid_to")
            assert then.exceptAll(held).isEmpty() and held.exceptAll(then).isEmpty()


def test_constant_columns_have_no_correlation(spark):
    rows = spark.range(147).select(F.lit(0.1).alias("a"), F.col("id").cast("double").alias("b")).repartition(5)
    assert {(r.a, r.b): r.r for r in eda.correlation_matrix(rows, ["a", "b"]).collect()} == {("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): 1.0}
