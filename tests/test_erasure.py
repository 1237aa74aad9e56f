"""Erasure of departed users: what goes, what stays untouched, and recovery midway."""

import datetime as dt
from pathlib import Path

import pytest

from clickprep.sources import erasure, lake

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


def lakes(spark, folder):
    """Made-up lakes: users 1 and 2 stay, 3 leaves after the first snapshot, 9 never had a profile."""
    users = [(1, "a", DAYS[0]), (3, "c", DAYS[0]), (3, "c", DAYS[0]), (None, "x", DAYS[0]), (1, "a", DAYS[1]), (2, "b", DAYS[1])]
    lake.stage_user_lake(spark.createDataFrame(users, "id long, name string, snapshot_date date"), f"{folder}/users")
    events = [(1, 1, "k"), (1, 3, "k"), (1, 3, "k"), (2, 1, "k"), (2, None, "k"), (2, 9, "k"), (3, 3, "only"), (4, 9, "k")]
    frame = spark.createDataFrame([(2024, 1, d, u, t) for d, u, t in events], "year int, month int, day int, user_id long, event_type string")
    lake.stage_event_lake(frame, f"{folder}/events")
    return f"{folder}/events", f"{folder}/users"


REPORT = {("event_lake", "year=2024/month=01/day=01", 2, 1), ("event_lake", "year=2024/month=01/day=03", 1, 0), ("user_snapshots", "snapshot_date=2024-01-01", 2, 2)}


def left(spark, events, users):
    return (sorted((r.day, r.user_id or 0) for r in spark.read.parquet(events).collect()),
            sorted((r.snapshot_date.day, r.id or 0) for r in spark.read.parquet(users).collect()))


LEFT = ([(1, 1), (2, 0), (2, 1), (2, 9), (4, 9)], [(1, 0), (1, 1), (2, 1), (2, 2)])


def test_only_partitions_with_departed_users_change(spark, tmp_path):
    events, users = lakes(spark, tmp_path)
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(tmp_path).rglob("part-*") if "_erasure" not in str(p)}
    before = files()
    assert {tuple(r) for r in erasure.erase_departed_users(spark, events, users).collect()} == REPORT
    assert left(spark, events, users) == LEFT
    after = files()
    assert {p for p in before if after.get(p) != before[p]} == {p for p in before if any(part in str(p) for _, part, _, _ in REPORT)}
    assert erasure.erase_departed_users(spark, events, users).count() == 0 and files() == after


@pytest.mark.parametrize("step", range(5))
def test_a_failure_midway_loses_nothing(spark, tmp_path, monkeypatch, step):
    events, users = lakes(spark, tmp_path)
    replace, finish, calls = erasure._replace_partitions, erasure._finish, []

    def failing(run):
        def call(*args):
            calls.append(run)
            if len(calls) > step:
                if run is replace:
                    replace(*args[:2], args[2][:1])
                raise OSError("stopped")
            run(*args)
        return call

    monkeypatch.setattr(erasure, "_replace_partitions", failing(replace))
    monkeypatch.setattr(erasure, "_finish", failing(finish))
    if step < 4:
        with pytest.raises(OSError):
            erasure.erase_departed_users(spark, events, users)
    monkeypatch.undo()
    erasure.erase_departed_users(spark, events, users)
    assert left(spark, events, users) == LEFT
