"""Single operators, lake scans and the shape of their physical plans."""

import datetime as dt

from pyspark.sql import functions as F

from clickprep.operators import cleaning
from clickprep.plans import jobs
from clickprep.session import new_run_dir
from clickprep.sources import lake

from .conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _find_scan(node):
    name = node.getClass().getSimpleName()
    if name == "FileSourceScanExec":
        return node
    if name == "AdaptiveSparkPlanExec":
        return _find_scan(node.executedPlan())
    if name.endswith("QueryStageExec"):
        return _find_scan(node.plan())
    children = node.children()
    for i in range(children.size()):
        found = _find_scan(children.apply(i))
        if found is not None:
            return found
    return None


def scan_partitions(df):
    """Partitions read by the file scan of an executed single-table query."""
    scan = _find_scan(df._jdf.queryExecution().executedPlan())
    assert scan is not None, "no file scan in plan"
    return scan.metrics().apply("numPartitions").value()


def test_single_rule_filters(spark):
    rows = [(1.0, dt.datetime(2024, 1, 1), "click", "s", 1, 30), (None, None, "view", "", None, 101),
            (float("nan"), dt.datetime(2031, 1, 1), None, None, 2, None), (-1.0, dt.datetime(2024, 6, 1), "login", " ", 3, 0)]
    df = spark.createDataFrame(rows, "price double, event_time timestamp, event_type string, user_session string, id bigint, age bigint")
    as_of = "2024-06-01"
    assert cleaning.filter_valid_price(df).count() == 1
    assert cleaning.filter_valid_time(df).count() == 3
    assert cleaning.filter_not_future(df, as_of).count() == 2
    assert cleaning.filter_event_types(df).count() == 2
    assert cleaning.filter_nonempty_session(df).count() == 2
    assert cleaning.filter_id_present(df).count() == 3
    assert cleaning.filter_age_range(df).count() == 2


def test_dedup_by_key_keeps_first_in_order(spark):
    rows = [("p1", 1, "a"), ("p1", 2, "b"), ("p2", 5, None), ("p2", 5, "z"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {r.k: (r.t, r.v) for r in cleaning.dedup_by_key(df, ["k"], [F.col("t"), F.col("v")]).collect()}
    assert got == {"p1": (1, "a"), "p2": (5, None), None: (1, "n")}


def test_day_range_scan_prunes_lake_folders(spark):
    root = f"{new_run_dir(spark, 'scan_test')}/events"
    lake.stage_event_lake(jobs.table(spark, data_dir("sf0.001"), "event_lake"), root)
    scanned = lake.scan_event_partitions(spark, root, "2024-03-01", "2024-03-31")
    rows = scanned.collect()
    march_days = {(r.year, r.month, r.day) for r in rows}
    assert scan_partitions(scanned) == len(march_days)
    assert len(rows) == jobs.scan_event_days(spark, data_dir("sf0.001")).count()


def test_latest_snapshot_reads_one_folder(spark):
    root = f"{new_run_dir(spark, 'snap_test')}/users"
    snaps = jobs.table(spark, data_dir("sf0.001"), "user_snapshots")
    lake.stage_user_lake(snaps, root)
    latest = lake.scan_latest_snapshot(spark, root)
    assert "snapshot_date" not in latest.columns
    rows = latest.collect()
    assert len(rows) == jobs.latest_user_snapshot(spark, data_dir("sf0.001")).count()
    assert scan_partitions(latest) == 1


def test_no_python_udfs_in_plans(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.parse_raw_events, jobs.clean_events_drop_counts, jobs.build_products,
                jobs.enrich_with_products, jobs.daily_quality_counts, jobs.distinct_user_ids):
        text = plan_text(job(spark, folder))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_reprocess_overwrites_only_present_days(spark):
    root = f"{new_run_dir(spark, 'reprocess_test')}/events"
    base = jobs.table(spark, data_dir("sf0.001"), "event_lake")
    lake.stage_event_lake(base, root)
    one_day = base.filter((F.col("year") == 2024) & (F.col("month") == 3) & (F.col("day") == 5)).limit(1)
    lake.write_event_partitions(one_day.drop("year", "month", "day"), root, reprocess=True)
    after = spark.read.parquet(root)
    assert after.filter((F.col("year") == 2024) & (F.col("month") == 3) & (F.col("day") == 5)).count() == 1
    others = base.filter(~((F.col("year") == 2024) & (F.col("month") == 3) & (F.col("day") == 5))).count()
    assert after.count() == others + 1


def test_named_feature_steps(spark):
    from clickprep.operators import features

    df = spark.createDataFrame([("1.5", 10), ("abc", 23), (None, 0), ("NaN", 5)], "price string, hour_of_day int")
    coerced = features.coerce_numeric(df, "price")
    assert [r.price for r in coerced.collect()] == [1.5, None, None, None]
    filled = features.impute_median(coerced, "price", 2.0)
    assert [r.price for r in filled.collect()] == [1.5, 2.0, 2.0, 2.0]
    scaled = features.minmax_scale(filled, "price", 1.5, 2.0)
    assert [r.price_normalized for r in scaled.collect()] == [0.0, 1.0, 1.0, 1.0]
    constant = features.minmax_scale(filled, "price", 2.0, 2.0)
    assert {r.price_normalized for r in constant.collect()} == {0.0}
    hours = features.fixed_range_scale(df, "hour_of_day", 23.0, "hour_normalized")
    assert [r.hour_normalized for r in hours.collect()] == [10 / 23, 1.0, 0.0, 5 / 23]
    weights = features.encode_event_weight(spark.createDataFrame([("purchase",), ("cart",), (None,)], "event_type string"))
    assert [r.event_weight for r in weights.collect()] == [3, 2, 1]


def test_named_profiles(spark):
    from clickprep.operators import quality

    users = jobs.latest_user_snapshot(spark, data_dir("odd"))
    city = quality.profile_missing_city(users).first()[0]
    assert city == dict((r.column, r.missing) for r in jobs.profile_missing_users(spark, data_dir("odd")).collect())[
        "city_from_address"]
    flags = {r.column: r.not_numeric for r in quality.profile_numeric_types(users, ["age", "gender"]).collect()}
    assert flags == {"age": 0, "gender": 1}
    lake_events = jobs.table(spark, data_dir("odd"), "event_lake")
    assert quality.profile_invalid_types(lake_events).first()[0] == sum(
        r.rows for r in jobs.invalid_event_types(spark, data_dir("odd")).collect())
