"""Incremental ingestion of delivered CSV files, which hold the event columns only."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from clickprep.schemas import EVENT_COLUMNS
from clickprep.session import new_run_dir
from clickprep.streaming import ingest


def deliver(folder: str, name: str, arrived: int, times: list[str], columns=EVENT_COLUMNS) -> None:
    """A made-up delivery with one event for each time."""
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write(",".join(columns) + "\n")
        out.writelines(f"{t},click,prod_1,c1,a.b,acme,5.00,7,s1\n" for t in times)
    os.utime(path, (arrived, arrived))


def ingest_all(spark, run: str) -> dict[str, int]:
    ingest.start_event_ingestion(spark, f"{run}/landing", f"{run}/out", f"{run}/progress", dt.datetime(2024, 6, 1), fmt="csv").awaitTermination()
    return {r.reason: r.rows for r in ingest.stream_funnel(spark, f"{run}/out").collect()}


def test_lateness_follows_the_arrival_of_files_across_a_restart(spark):
    run = new_run_dir(spark, "csv_stream")
    os.makedirs(f"{run}/landing")
    deliver(f"{run}/landing", "a.csv", 1_700_000_000, ["2024-01-01 10:00:00 UTC", "2024-01-05 10:00:00 UTC"])
    assert ingest_all(spark, run) == {"price": 0, "time": 0, "late": 0, "duplicate": 0, "kept": 2}
    deliver(f"{run}/landing", "b.csv", 1_700_000_100, ["2024-01-03 10:00:00 UTC", "2024-01-05 10:00:00 UTC", "2024-01-05 09:00:00 UTC"])
    assert ingest_all(spark, run) == {"price": 0, "time": 0, "late": 1, "duplicate": 1, "kept": 3}
    hours = sorted((r.event_time.day, r.event_time.hour) for r in ingest.stream_events(spark, f"{run}/out").collect())
    assert hours == [(1, 10), (5, 9), (5, 10)]


def test_columns_follow_each_header_across_a_restart(spark):
    run = new_run_dir(spark, "csv_stream_header")
    os.makedirs(f"{run}/landing")
    first = {"event_time": "2024-01-01 10:00:00 UTC", "event_type": "click", "product_id": "prod_1", "category_id": "c1", "category_code": "a.b",
             "brand": '"two\nlines, ""quoted"""', "price": "5.00", "user_id": "7", "user_session": "s1"}
    # The second file has its columns the other way round, and repeats the first one's event.
    for number, (name, columns) in enumerate((("b.csv", EVENT_COLUMNS), ("a.csv", EVENT_COLUMNS[::-1]))):
        lines = [columns, [first[c] for c in columns], [(first | {"price": f"{number + 1}"})[c] for c in columns]]
        path = f"{run}/landing/{name}"
        with open(path, "w") as out:
            out.writelines(",".join(line) + "\n" for line in lines)
        os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))
        ingest_all(spark, run)
    got = ingest.delivered_events(spark, f"{run}/out").collect()
    assert {(r.price, r.source_file) for r in got} == {(5.0, "b.csv"), (1.0, "b.csv"), (2.0, "a.csv")} and len(got) == 3
    assert {(r.brand, r.user_id, r.event_time.hour) for r in got} == {('two\nlines, "quoted"', 7, 10)}


def test_a_file_without_prices_fails(spark):
    run = new_run_dir(spark, "csv_stream_columns")
    os.makedirs(f"{run}/landing")
    deliver(f"{run}/landing", "a.csv", 1_700_000_000, ["2024-01-01 10:00:00 UTC"], columns=["cost" if c == "price" else c for c in EVENT_COLUMNS])
    with pytest.raises(StreamingQueryException):
        ingest_all(spark, run)


def test_repeats_of_kept_events_are_found_without_a_join(spark, capsys):
    columns = "event_time timestamp, event_type string, product_id string, category_id string, category_code string, brand string, price double, user_id bigint, user_session string"
    event = (dt.datetime(2024, 1, 1, 10), "click", "prod_1", None, None, None, 5.0, 7, "s1")
    other = (*event[:7], None, "s2")
    lines = [(*event, "b.csv", dt.datetime(2024, 1, 2)), (*other, "c.csv", dt.datetime(2024, 1, 3)), (*other, "d.csv", dt.datetime(2024, 1, 2))]
    found = ingest.new_events(spark.createDataFrame(lines, columns + ", source_file string, arrived_at timestamp"), spark.createDataFrame([event], columns))
    assert [(r.user_session, r.source_file) for r in found.collect()] == [("s2", "d.csv")]
    found.explain()
    assert "Join" not in capsys.readouterr().out


def test_small_deliveries_share_a_batch_by_their_size(spark):
    run = new_run_dir(spark, "csv_stream_small")
    os.makedirs(f"{run}/landing")
    for i in range(70):
        deliver(f"{run}/landing", f"{i:02d}.csv", 1_700_000_000 + i, [f"2024-01-01 10:00:{i % 60:02d} UTC"])
    ingest.start_event_ingestion(spark, f"{run}/landing", f"{run}/out", f"{run}/progress", dt.datetime(2024, 6, 1), fmt="csv", bytes_per_batch=1 << 20).awaitTermination()
    assert [d for d in os.listdir(f"{run}/out/_state") if d.startswith("batch=")] == ["batch=0"]
    assert {r.reason: r.rows for r in ingest.stream_funnel(spark, f"{run}/out").collect()} == {"price": 0, "time": 0, "late": 0, "duplicate": 10, "kept": 60}


def two_deliveries(spark, job: str) -> str:
    """The output after a delivery and a later one that repeats an event and adds another to its hour."""
    run = new_run_dir(spark, job)
    os.makedirs(f"{run}/landing")
    for i, times in enumerate((["2024-01-01 10:00:00 UTC", "2024-01-01 11:00:00 UTC"], ["2024-01-01 10:00:00 UTC", "2024-01-01 10:30:00 UTC"])):
        deliver(f"{run}/landing", f"{i}.csv", 1_700_000_000 + i, times)
        ingest_all(spark, run)
    return f"{run}/out"


def test_hours_count_a_repeated_event_once(spark):
    counts = ingest.stream_hourly_event_types(spark, two_deliveries(spark, "csv_stream_hours")).collect()
    assert sorted((r.window_start.hour, r.event_type, r.events) for r in counts) == [(10, "click", 2), (11, "click", 1)]


def test_a_later_delivery_adds_to_a_day_already_written(spark):
    assert [tuple(r) for r in ingest.stream_day_counts(spark, two_deliveries(spark, "csv_stream_days")).collect()] == [(2024, 1, 1, 3)]


def test_a_small_batch_takes_few_tasks_however_many_partitions_are_set(spark):
    run = new_run_dir(spark, "csv_stream_tasks")
    os.makedirs(f"{run}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        for i in range(2):
            deliver(f"{run}/landing", f"{i}.csv", 1_700_000_000 + i, ["2024-01-01 10:00:00 UTC", f"2024-01-01 11:00:0{i} UTC"])
            query = ingest.start_event_ingestion(spark, f"{run}/landing", f"{run}/out", f"{run}/progress", dt.datetime(2024, 6, 1), fmt="csv")
            query.awaitTermination()
            tracker = spark.sparkContext.statusTracker()
            stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
            assert 0 < max(s.numCompletedTasks for s in stages if s) < 60
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.reason: r.rows for r in ingest.stream_funnel(spark, f"{run}/out").collect()} == {"price": 0, "time": 0, "late": 0, "duplicate": 1, "kept": 3}


def test_a_batch_that_runs_again_replaces_its_own_rows(spark):
    run = new_run_dir(spark, "csv_stream_again")
    columns = ", ".join(f"{c} string" for c in EVENT_COLUMNS) + ", source_file string, arrived_at timestamp"
    writer = ingest.EventBatchWriter(f"{run}/out", dt.datetime(2024, 6, 1), dt.timedelta(hours=24))
    for number, hours in ((0, (10, 11)), (1, (10, 12)), (1, (10, 12))):
        lines = [(f"2024-01-01 {h}:00:00", "click", "prod_1", "c1", "a.b", "acme", "5.00", "7", "s1", f"{number}.csv", dt.datetime(2024, 1, 2 + number)) for h in hours]
        writer(spark.createDataFrame(lines, columns), number)
    assert [tuple(r) for r in ingest.stream_day_counts(spark, f"{run}/out").collect()] == [(2024, 1, 1, 3)]
    assert sorted((r.window_start.hour, r.events) for r in ingest.stream_hourly_event_types(spark, f"{run}/out").collect()) == [(10, 1), (11, 1), (12, 1)]
    assert {r.reason: r.rows for r in ingest.stream_funnel(spark, f"{run}/out").collect()} == {"price": 0, "time": 0, "late": 0, "duplicate": 1, "kept": 3}
