"""Each query with an exact answer is compared with its reference SQL run by DuckDB."""

import pytest

from clickprep.operators import activity, cleaning, dimensions, drift, features, pauses, quality, sessions
from clickprep.plans import ingestion, jobs

from .conftest import data_dir
from .helpers import duck_rows, rows_of

CASES = [
    ("clean_events_drop_counts", jobs.clean_events_drop_counts, cleaning.CLEAN_EVENTS_DROP_COUNTS_SQL),
    ("clean_users_drop_counts", jobs.clean_users_drop_counts, cleaning.CLEAN_USERS_DROP_COUNTS_SQL),
    ("build_products", jobs.build_products, dimensions.BUILD_PRODUCTS_SQL),
    ("distinct_user_ids", jobs.distinct_user_ids, dimensions.DISTINCT_USER_IDS_SQL),
    ("duplicate_user_ids", jobs.duplicate_user_ids, dimensions.DUPLICATE_USER_IDS_SQL),
    ("profile_missing_events", jobs.profile_missing_events, quality.PROFILE_MISSING_EVENTS_SQL),
    ("profile_duplicates", jobs.profile_duplicates, quality.PROFILE_DUPLICATES_SQL),
    ("invalid_event_types", jobs.invalid_event_types, quality.INVALID_EVENT_TYPES_SQL),
    ("profile_ranges", jobs.profile_ranges, quality.PROFILE_RANGES_SQL),
    ("daily_quality_counts", jobs.daily_quality_counts, quality.DAILY_QUALITY_COUNTS_SQL),
    ("lake_day_counts", jobs.lake_day_counts, quality.LAKE_DAY_COUNTS_SQL),
    ("raw_numeric_type_check", jobs.raw_numeric_type_check, quality.RAW_NUMERIC_TYPE_CHECK_SQL),
    ("quality_summary", jobs.quality_summary, quality.QUALITY_SUMMARY_SQL),
    ("ingest_drop_counts", jobs.ingest_drop_counts, ingestion.INGEST_DROP_COUNTS_SQL),
    ("parse_raw_events", jobs.parse_raw_events, ingestion.PARSED_RAW_EVENTS_SQL),
    ("new_user_ids", jobs.new_user_ids, dimensions.NEW_USER_IDS_SQL),
    ("snapshot_user_changes", jobs.snapshot_user_changes, dimensions.SNAPSHOT_USER_CHANGES_SQL),
    ("snapshot_growth", jobs.snapshot_growth, dimensions.SNAPSHOT_GROWTH_SQL),
    ("top_categories_valid_events", jobs.top_categories_valid_events, jobs.TOP_CATEGORIES_VALID_EVENTS_SQL),
    ("ingest_drop_counts_by_file", jobs.ingest_drop_counts_by_file, jobs.INGEST_DROP_COUNTS_BY_FILE_SQL),
    ("frequency_encoding", jobs.frequency_encoding, features.FREQUENCY_ENCODING_SQL),
    ("feature_scaling_parameters", jobs.feature_scaling_parameters, features.FEATURE_SCALING_PARAMETERS_SQL),
    ("hourly_activity", jobs.hourly_activity, features.PREPARED_HOURLY_ACTIVITY_SQL),
    ("event_type_counts", jobs.event_type_counts, features.PREPARED_EVENT_TYPE_COUNTS_SQL),
    ("top_categories", jobs.top_categories, features.PREPARED_TOP_CATEGORIES_SQL),
    ("clean_events", jobs.clean_events, cleaning.CLEAN_EVENTS_SQL),
    ("distinct_events", jobs.distinct_events, cleaning.DISTINCT_EVENTS_SQL),
    ("profile_missing_users", jobs.profile_missing_users, quality.PROFILE_MISSING_USERS_SQL),
    ("enrich_with_products", jobs.enrich_with_products, features.ENRICH_WITH_PRODUCTS_SQL),
    ("unmatched_product_events", jobs.unmatched_product_events, features.UNMATCHED_PRODUCT_EVENTS_SQL),
    ("prepare_features", jobs.prepare_features, features.PREPARE_FEATURES_SQL),
    ("ingest_events", jobs.ingest_events, ingestion.INGEST_EVENTS_SQL),
    ("quarantined_raw_events", jobs.quarantined_raw_events, ingestion.QUARANTINED_RAW_EVENTS_SQL),
    ("skipped_late_rows", jobs.skipped_late_rows, jobs.SKIPPED_LATE_ROWS_SQL),
    ("scan_event_days", jobs.scan_event_days, jobs.SCAN_EVENT_DAYS_SQL),
    ("latest_catalog_products", jobs.latest_catalog_products, jobs.LATEST_CATALOG_PRODUCTS_SQL),
    ("related_products", jobs.related_products, sessions.RELATED_PRODUCTS_SQL),
    ("session_funnel_daily", jobs.session_funnel_daily, sessions.SESSION_FUNNEL_DAILY_SQL),
    ("user_activity_profile", jobs.user_activity_profile, activity.USER_ACTIVITY_PROFILE_SQL),
    ("catalog_relistings", jobs.catalog_relistings, dimensions.CATALOG_RELISTINGS_SQL),
    ("rebuild_sessions", jobs.rebuild_sessions, pauses.REBUILD_SESSIONS_SQL),
    ("monthly_drift", jobs.monthly_drift, drift.MONTHLY_DRIFT_SQL),
    ("validated_features", jobs.validated_features, jobs.VALIDATED_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    df = job(spark, folder)
    assert rows_of(df.collect()) == duck_rows(sql, folder, df.columns)
