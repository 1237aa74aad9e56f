"""Rebuilt sessions, linked accounts and monthly drift on hand-made rows, and against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from clickprep.operators import accounts, drift, pauses
from clickprep.plans import jobs
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_sessions_end_after_a_pause(spark):
    begin = dt.datetime(2024, 3, 1, 22, 50, tzinfo=UTC)
    # Minutes after the first event; exactly 30 minutes continue a session, also past midnight.
    minutes = {1: [0, 30, 60, 60, 90, 120.5, 121, 400, 430], 2: [5], None: [0, 1]}
    starts = {1: [0, 0, 0, 0, 0, 120.5, 120.5, 400, 400], 2: [5], None: [None, None]}
    rows = [(begin + dt.timedelta(minutes=m), user, "old") for user, found in minutes.items() for m in found]
    events = spark.createDataFrame(rows, "event_time timestamp, user_id long, user_session string").repartition(4)
    got = pauses.rebuild_sessions(events).collect()
    expected = Counter((begin + dt.timedelta(minutes=m), user, s if s is None else begin + dt.timedelta(minutes=s))
                       for user in minutes for m, s in zip(minutes[user], starts[user]))
    aware = lambda t: t and t.astimezone(UTC)
    assert Counter((aware(r.event_time), r.user_id, aware(r.session_start)) for r in got) == expected
    assert len({r.user_session for r in got if r.user_id}) == len({(r.user_id, r.session_start) for r in got if r.user_id}) == 4
    assert all((r.user_session is None) == (r.user_id is None) for r in got)
    assert pauses.rebuild_sessions(events.limit(0)).count() == 0


def grouped(rows):
    """Brute force: merges the ids of each number until nothing changes."""
    group, by_number = {i: i for i, _ in rows if i is not None}, defaultdict(set)
    for i, number in rows:
        if i is not None and number and number.strip():
            by_number[number].add(i)
    changed = True
    while changed:
        changed = False
        for ids in by_number.values():
            least = min(group[i] for i in ids)
            changed |= any(group[i] != least for i in ids)
            group.update(dict.fromkeys(ids, least))
    sizes = Counter(group.values())
    return sorted((i, g, sizes[g]) for i, g in group.items())


def test_linked_ids_equal_brute_force(spark):
    rng = random.Random(5)
    # Made-up numbers: a long chain, one that many ids share, blank ones, and random ones.
    rows = [(i + d, f"chain{i}") for i in range(100, 140) for d in (0, 1)] + [(i, "shared") for i in range(300, 700)]
    rows += [(i, blank) for i, blank in zip(range(20), [None, "", "  ", " \t"] * 5)] + [(None, "chain100"), (None, None)]
    rows += [(rng.randrange(1000, 1200), f"r{rng.randrange(150)}") for _ in range(200)]
    users = spark.createDataFrame(rows + rows[:50], "id long, ssn string")
    assert sorted(map(tuple, accounts.linked_user_ids(users).collect())) == grouped(rows)
    assert accounts.linked_user_ids(users.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linked_ids_of_the_snapshots(spark, scale):
    rows = [tuple(r) for r in jobs.table(spark, data_dir(scale), "user_snapshots").select("id", "ssn").collect()]
    assert sorted(map(tuple, jobs.linked_user_ids(spark, data_dir(scale)).collect())) == grouped(rows)


def test_drift_of_hand_made_months(spark):
    row = lambda month, kind, price: (dt.datetime(2024, month, 3, 5, tzinfo=UTC), kind, None, "b", price)
    rows = [row(1, "click", 1.0), row(1, "click", 2.5), row(2, "click", 2.25), row(2, "view", 9.0), row(2, None, 9.0), row(2, None, 1.0), row(4, "click", 1.0)]
    events = spark.createDataFrame(rows, "event_time timestamp, event_type string, category_code string, brand string, price double")
    got = {(r.month.month, r.feature): (r.rows, r.distance) for r in drift.monthly_drift(events).collect()}
    assert got == {(2, "event_type"): (4, 0.75), (2, "category_code"): (4, 0.0), (2, "brand"): (4, 0.0), (2, "hour_of_day"): (4, 0.0), (2, "price"): (4, 0.5)}
