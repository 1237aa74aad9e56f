"""Properties that must hold on the standard tables whatever the data."""

from pyspark.sql import functions as F

from clickprep.operators import cleaning, dimensions
from clickprep.plans import jobs
from clickprep.sources import raw

from .conftest import data_dir


def counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_ingest_funnel_sums_to_lines_and_kept_matches(spark):
    folder = data_dir("odd")
    funnel = counts(jobs.ingest_drop_counts(spark, folder))
    lines = spark.read.parquet(f"{folder}/raw_events.parquet").count()
    assert sum(funnel.values()) == lines
    assert funnel["kept"] == jobs.ingest_events(spark, folder).count()
    by_file = jobs.ingest_drop_counts_by_file(spark, folder).agg(F.sum("bad_price"), F.sum("bad_time")).first()
    assert (by_file[0], by_file[1]) == (funnel["price"], funnel["time"])


def test_validation_funnel_matches_clean_events(spark):
    folder = data_dir("odd")
    funnel = counts(jobs.clean_events_drop_counts(spark, folder))
    assert sum(funnel.values()) == spark.read.parquet(f"{folder}/event_lake.parquet").count()
    assert funnel["kept"] == jobs.clean_events(spark, folder).count()


def test_enrichment_keeps_rows_and_features_are_bounded(spark):
    folder = data_dir("sf0.01")
    lake = jobs.table(spark, folder, "event_lake")
    assert jobs.enrich_with_products(spark, folder).count() == lake.count()
    prepared = jobs._prepared(spark, folder)
    flags = [c for c in prepared.columns if c.startswith("day_of_week_")]
    bad = prepared.filter((sum(F.col(c).cast("int") for c in flags) != 1)
                          | ~F.col("price_normalized").between(0.0, 1.0)
                          | ~F.col("hour_normalized").between(0.0, 1.0)).count()
    assert bad == 0
    shares = jobs.frequency_encoding(spark, folder).groupBy("feature").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    lake = jobs.table(spark, folder, "event_lake")
    a = dimensions.build_products(lake)
    b = dimensions.build_products(lake.repartition(13, "user_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    r = raw.read_raw_events(spark, f"{folder}/raw_events.parquet")
    ids = dimensions.distinct_user_ids(r)
    p1 = jobs.ingestion.user_profiles(r, 7, jobs.AS_OF)
    p2 = jobs.ingestion.user_profiles(r.repartition(5), 7, jobs.AS_OF)
    assert p1.exceptAll(p2).count() == 0 and p1.count() == ids.count()


def test_user_profiles_obey_field_rules(spark):
    folder = data_dir("sf0.01")
    p = jobs.ingestion.user_profiles(raw.read_raw_events(spark, f"{folder}/raw_events.parquet"), 3, jobs.AS_OF)
    bad = p.filter(
        ~F.col("username").startswith(F.lower(F.concat("firstName", "lastName")))
        | ~F.col("height").between(150, 200) | ~F.col("weight").between(45, 120)
        | ~F.col("address.postalCode").rlike("^[0-9]{5}$")
        | ~F.col("bank.cardNumber").rlike("^[0-9]{16}$")
        | ~F.col("bank.cardExpire").rlike("^(0[1-9]|1[0-2])/(2[4-9]|3[0-5])$")
        | (F.col("address.stateCode") != F.upper(F.substring("address.state", 1, 2)))
        | (F.col("maidenName") != "") | (F.col("userAgent") != "")
        | (F.col("age") != F.floor(F.datediff(F.lit("2024-09-16").cast("date"), F.to_date("birthDate")) / 365))
        | ~F.col("age").between(18, 80)
    ).count()
    assert bad == 0
    nulls = p.select([F.count_if(F.col(c).isNull()).alias(c) for c in p.columns]).first()
    assert sum(nulls) == 0


def test_cleaning_is_idempotent_on_lake(spark):
    folder = data_dir("odd")
    once = cleaning.clean_events(jobs.table(spark, folder, "event_lake"), jobs.AS_OF)
    twice = cleaning.clean_events(once, jobs.AS_OF)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_users_json_reads_back_to_the_source_rows(spark):
    from clickprep.schemas import USER_SCHEMA

    folder = data_dir("odd")
    docs = jobs.export_users_json(spark, folder)
    back = docs.select(F.from_json("json", USER_SCHEMA).alias("u")).select("u.*")
    source = jobs.latest_user_snapshot(spark, folder)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    assert docs.filter(F.col("json").contains('"maidenName"')).count() == docs.count()


def test_quarantine_matches_funnel(spark):
    folder = data_dir("odd")
    funnel = counts(jobs.ingest_drop_counts(spark, folder))
    q = counts(jobs.quarantined_raw_events(spark, folder).groupBy("reason").count())
    assert q == {"price": funnel["price"], "time": funnel["time"]}
    raw_cols = spark.read.parquet(f"{folder}/raw_events.parquet").columns
    assert jobs.quarantined_raw_events(spark, folder).columns == [*raw_cols, "reason"]


def test_validation_results_agree_with_the_single_profiles(spark):
    folder = data_dir("odd")
    res = {(r.section, r.table, r.metric): r.value for r in jobs.run_validation(spark, folder).collect()}
    lake_missing = counts(jobs.profile_missing_events(spark, folder))
    for c in ["event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price",
              "user_id", "user_session"]:
        assert res[("missing_values", "events", c)] == lake_missing[c]
    for c, v in counts(jobs.profile_missing_users(spark, folder)).items():
        assert res[("missing_values", "users", c)] == v
    ranges = {(r.table, r.metric): r.value for r in jobs.profile_ranges(spark, folder).collect()}
    for (t, m), v in ranges.items():
        assert res[("range_issues", t, m)] == v
    dups = counts(jobs.profile_duplicates(spark, folder))
    assert res[("duplicates", "users", "users_duplicate_ids")] == dups["users_duplicate_ids"]
    lake = jobs.table(spark, folder, "event_lake").drop("year", "month", "day")
    assert res[("duplicates", "events", "events_full_duplicates")] == lake.count() - lake.distinct().count()
    assert res[("schema_issues", "events", "invalid_event_type_count")] == sum(
        counts(jobs.invalid_event_types(spark, folder)).values())
    assert res[("row_counts", "events", "events_cleaned")] == jobs.clean_events(spark, folder).count()
    assert res[("row_counts", "users", "users_cleaned")] == jobs.clean_users(spark, folder).count()
    assert res[("row_counts", "products", "products")] == jobs.build_products(spark, folder).count()
    assert res[("schema_issues", "events", "price_not_numeric")] == 0
    findings = {(r.section, r.table, r.metric): r.finding for r in jobs.quality_findings(spark, folder).collect()}
    for key, value in res.items():
        if key[0] == "row_counts" or (key[0] == "missing_values" and value == 0):
            assert key not in findings
        elif key[2] in ("price_not_numeric", "age_not_numeric"):
            assert findings[key] == ("Yes" if value == 1 else "No")
        else:
            assert findings[key] == ("None found" if value == 0 else str(value))
