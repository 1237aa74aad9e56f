"""Jobs over a folder of the standard input tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
dataset per table: ``raw_events`` (delivered lines, all text), ``event_lake`` (typed
lake events with ``year, month, day``), ``user_snapshots`` (nested profiles with a
``snapshot_date``) and ``product_catalog`` (listings with ``listed_at``). Jobs that
store tables write them below the session's shared folder (``spark.checkpoint.dir``)
in a fresh folder per run, and return what they wrote read back.

The run date is fixed to the day after the tables' last full delivery week, and the
profile seed is fixed, so repeated runs over the same tables give the same answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickprep.operators import approx, eda
from clickprep.operators.cleaning import (
    clean_events_funnel, clean_users_funnel, drop_partition_columns,
)
from clickprep.operators import accounts, activity, cleaning, dimensions, drift, features, lateness, pauses, quality, sessions
from clickprep.plans import ingestion, pipelines, recommender
from clickprep.plans.report import write_quality_report
from clickprep.schemas import EVENT_COLUMNS, USER_COLUMNS
from clickprep.session import ensure_utc, new_run_dir
from clickprep.sources import files, lake, raw
from clickprep.sources.headed import EXACT_TEXT

# The run date of the standard jobs (UTC midnight).
AS_OF = "2024-09-16 00:00:00"
# Seed of the synthetic user profiles.
PROFILE_SEED = 20240916
# Day range read by the partition-scan job.
SCAN_START, SCAN_END = "2024-03-01", "2024-03-31"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``; fails when it is missing. Pins the session to UTC."""
    ensure_utc(spark)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    ingestion.require_inputs(spark, [path])
    return spark.read.parquet(path)


def _raw(spark, data_dir):
    path = f"{data_dir.rstrip('/')}/raw_events.parquet"
    ensure_utc(spark)
    ingestion.require_inputs(spark, [path])
    return raw.read_raw_events(spark, path)


def _lake(spark, data_dir):
    return table(spark, data_dir, "event_lake")


def _lake_events(spark, data_dir):
    return drop_partition_columns(_lake(spark, data_dir))


def _latest_users(spark, data_dir):
    return lake.latest_snapshot(table(spark, data_dir, "user_snapshots"))


def _listings(spark, data_dir):
    return dimensions.latest_listings(table(spark, data_dir, "product_catalog"))


def _ingested(spark, data_dir):
    return ingestion.clean_ingested(raw.parse_raw_events(_raw(spark, data_dir)), AS_OF)


def _prepared(spark, data_dir):
    return features.prepared_rows(_lake_events(spark, data_dir), _listings(spark, data_dir))


# ---- approximate statistics -------------------------------------------------------

def approx_distinct_users_daily(spark, data_dir):
    """Distinct users per lake day from one sketch per day."""
    return approx.approx_distinct_users_daily(_lake(spark, data_dir))


def approx_price_quantiles(spark, data_dir):
    """Approximate price quantiles of valid lake events (1/5/25/50/75/95/99%)."""
    return approx.approx_price_quantiles(_lake(spark, data_dir))


def approx_top_products(spark, data_dir):
    """The twenty products with most lake events."""
    return approx.approx_top_products(_lake(spark, data_dir))


# ---- feature preparation and its statistics ---------------------------------------

def feature_summary_stats(spark, data_dir):
    """Min, max and mean of raw and scaled price and hour over the prepared rows."""
    return eda.summary_stats(_prepared(spark, data_dir))


def price_histogram(spark, data_dir):
    """Fifty equal-width bins of prepared prices, empty bins included."""
    return eda.histogram(features.fit_products(_lake_events(spark, data_dir), _listings(spark, data_dir)), "price", 50, "rows")


def price_density(spark, data_dir):
    """Gaussian kernel density of prepared prices on 200 points, with its histogram overlay."""
    return eda.kde(features.fit_products(_lake_events(spark, data_dir), _listings(spark, data_dir)), "price", 200, 50, "rows")


def _timed_events(spark, data_dir):
    return _lake_events(spark, data_dir).filter(F.col("event_time").isNotNull())


def hourly_activity(spark, data_dir):
    """Prepared events per UTC hour, all 24 hours present."""
    return eda.hourly_activity(features.add_time_features(_timed_events(spark, data_dir)))


def event_type_counts(spark, data_dir):
    """Prepared events per normalised event type."""
    return eda.event_type_counts(features.normalize_event_type(_timed_events(spark, data_dir)))


def top_categories(spark, data_dir):
    """The ten most frequent categories of the prepared rows."""
    counts = features.count_by_product(_lake_events(spark, data_dir), _listings(spark, data_dir))
    return eda.top_categories(counts, 10, weight="rows")


def feature_correlations(spark, data_dir):
    """Pearson correlations between five prepared numeric features, long form."""
    return eda.correlation_matrix(_prepared(spark, data_dir))


def top_missing_feature_columns(spark, data_dir):
    """The ten feature columns with most missing values in the final features."""
    feats = features.prepare_features(_lake_events(spark, data_dir), _listings(spark, data_dir))
    return eda.top_missing_columns(feats, 10)


def prepare_features(spark, data_dir):
    """Writes the feature table for the recommender and returns it."""
    out = new_run_dir(spark, "features")
    return pipelines.write_features(_lake_events(spark, data_dir), _listings(spark, data_dir), out)


def enrich_with_products(spark, data_dir):
    """Lake events with category, brand and price taken from their current listing."""
    return features.enrich_with_products(_lake(spark, data_dir), _listings(spark, data_dir))


def latest_catalog_products(spark, data_dir):
    """The current listing of each catalogued product."""
    return _listings(spark, data_dir)


def frequency_encoding(spark, data_dir):
    """Each category and brand value's share of the prepared rows."""
    out = new_run_dir(spark, "product_counts")
    features.count_by_product(_lake_events(spark, data_dir), _listings(spark, data_dir)).write.parquet(out)
    return features.frequency_tables(spark.read.parquet(out), weight="rows")


def feature_scaling_parameters(spark, data_dir):
    """The fitted median, minimum and maximum of the feature preparation."""
    return features.scaling_parameters(_lake_events(spark, data_dir), _listings(spark, data_dir))


def top_categories_valid_events(spark, data_dir):
    """Categories drawing the most validated events, by the products derived from events."""
    events = _lake_events(spark, data_dir)
    products = dimensions.build_products(events)
    counts = features.count_by_product(cleaning.clean_events(events, AS_OF), products)
    return eda.top_values(counts, "category_code", 10, "events", weight="rows")


def validated_features(spark, data_dir):
    """Writes features built from validated events and derived products, and returns them."""
    events = _lake_events(spark, data_dir)
    run = new_run_dir(spark, "validated_features")
    cleaning.clean_events(events, AS_OF).write.parquet(f"{run}/events")
    dimensions.build_products(events).write.parquet(f"{run}/products")
    return pipelines.write_features(spark.read.parquet(f"{run}/events"), spark.read.parquet(f"{run}/products"), f"{run}/features")


# ---- ingestion -------------------------------------------------------------------

def parse_raw_events(spark, data_dir):
    """Delivered lines with their text typed and missing tokens nulled."""
    return raw.parse_raw_events(_raw(spark, data_dir))


def ingest_events(spark, data_dir):
    """Cleans delivered lines, writes the events table with its funnel, returns the events."""
    run = new_run_dir(spark, "ingest_events")
    events, _ = ingestion.ingest_events(_raw(spark, data_dir), f"{run}/events", AS_OF,
                                        funnel_output=f"{run}/funnel")
    return events


def ingest_drop_counts(spark, data_dir):
    """Delivered lines per first failed ingestion rule, surplus repeats and kept lines."""
    return ingestion.ingest_funnel(raw.parse_raw_events(_raw(spark, data_dir)), AS_OF)


def quarantined_raw_events(spark, data_dir):
    """Writes and returns the delivered lines rejected for price or time, verbatim."""
    out = new_run_dir(spark, "quarantine")
    ingestion.quarantine(_raw(spark, data_dir), AS_OF).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def distinct_user_ids(spark, data_dir):
    """Valid user ids of the delivered lines, before any cleaning."""
    return dimensions.distinct_user_ids(_raw(spark, data_dir))


def ingest_users(spark, data_dir):
    """Writes one synthetic profile per delivered user id as JSON and returns them."""
    out = new_run_dir(spark, "users")
    return ingestion.ingest_users(_raw(spark, data_dir), out, PROFILE_SEED, AS_OF)


def raw_numeric_type_check(spark, data_dir):
    """Delivered lines whose price or user id text is present but not a number."""
    return quality.raw_numeric_type_check(_raw(spark, data_dir))


def ingest_drop_counts_by_file(spark, data_dir):
    """Per delivered file: lines and lines failing the price or time rule."""
    return ingestion.funnel_by_file(_raw(spark, data_dir), AS_OF)


def late_lines_by_file(spark, data_dir):
    """Per delivered file: lines dropped as late under the arrival-order bound."""
    return lateness.late_lines_by_file(_raw(spark, data_dir), AS_OF)


def new_user_ids(spark, data_dir):
    """Delivered user ids without a profile in any snapshot, with line counts."""
    return dimensions.new_user_ids(_raw(spark, data_dir), table(spark, data_dir, "user_snapshots"))


def export_users_json(spark, data_dir):
    """Writes the newest users as JSON documents (nulls kept) and returns them."""
    out = new_run_dir(spark, "users_json")
    files.users_as_json(_latest_users(spark, data_dir)).write.mode("overwrite").text(out)
    return spark.read.text(out).withColumnRenamed("value", "json")


# ---- the lake --------------------------------------------------------------------

def publish_lake(spark, data_dir):
    """Publishes cleaned events by day and users as a dated snapshot; reports what was written."""
    run = new_run_dir(spark, "publish_lake")
    return pipelines.publish_lake(_ingested(spark, data_dir), _latest_users(spark, data_dir),
                                  f"{run}/events", f"{run}/users", AS_OF)


def skipped_late_rows(spark, data_dir):
    """Cleaned rows a skip-existing lake load loses, per day already held."""
    return lake.skipped_rows(_ingested(spark, data_dir), _lake(spark, data_dir))


def latest_user_snapshot(spark, data_dir):
    """The rows of the newest user snapshot."""
    return _latest_users(spark, data_dir).select(*USER_COLUMNS)


def scan_event_days(spark, data_dir):
    """Lake events of March 2024, read through the day columns."""
    return lake.filter_days(_lake(spark, data_dir), SCAN_START, SCAN_END)


def lake_day_counts(spark, data_dir):
    """Per lake day: rows, distinct users and distinct sessions."""
    return quality.lake_day_counts(_lake(spark, data_dir))


def snapshot_growth(spark, data_dir):
    """Per snapshot date: users present, added and removed since the previous date."""
    return dimensions.snapshot_growth(table(spark, data_dir, "user_snapshots"))


def snapshot_user_changes(spark, data_dir):
    """Ids added, removed or changed between the two newest snapshots."""
    return dimensions.snapshot_user_changes(table(spark, data_dir, "user_snapshots"))


def export_validated_csv(spark, data_dir):
    """Writes the validated events, users and products as CSV folders; returns their row counts."""
    run = new_run_dir(spark, "validated_csv")
    pipelines.run_validation(_lake_events(spark, data_dir), _latest_users(spark, data_dir), AS_OF, run)
    tables = [spark.read.options(header=True, **EXACT_TEXT).csv(f"{run}/{name}").select(F.count("*").alias("rows"), F.lit(name).alias("table"))
              for name in ("events", "users", "products")]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def read_validated_csv(spark, data_dir):
    """Writes the validated events and products as CSV and returns the events read back with their types."""
    events, run = _lake_events(spark, data_dir), new_run_dir(spark, "validated_csv")
    files.write_csv(cleaning.clean_events(events, AS_OF), f"{run}/events")
    files.write_csv(dimensions.build_products(events), f"{run}/products")
    return pipelines.read_validated(spark, run)[0]


# ---- profiling and validation -----------------------------------------------------

def profile_missing_events(spark, data_dir):
    """Missing values per lake column."""
    return quality.profile_missing(_lake(spark, data_dir))


def profile_missing_users(spark, data_dir):
    """Missing values per column of the newest users, plus unusable cities."""
    return quality.profile_missing_users(_latest_users(spark, data_dir))


def profile_duplicates(spark, data_dir):
    """Surplus repeated event rows, user ids and catalogue product ids."""
    return quality.profile_duplicates(_lake(spark, data_dir), _latest_users(spark, data_dir),
                                      table(spark, data_dir, "product_catalog"))


def invalid_event_types(spark, data_dir):
    """Event type values outside the allowed set, with their row counts."""
    return quality.invalid_event_types(_lake(spark, data_dir))


def profile_ranges(spark, data_dir):
    """Non-positive prices, impossible ages, future events and empty sessions."""
    return quality.profile_ranges(_lake(spark, data_dir), _latest_users(spark, data_dir), AS_OF)


def daily_quality_counts(spark, data_dir):
    """Per lake day: rows, rule failures and surplus repeats."""
    return quality.daily_quality_counts(_lake(spark, data_dir), AS_OF)


def unmatched_product_events(spark, data_dir):
    """Lake events left without a price by the product join."""
    return features.unmatched_product_events(_lake(spark, data_dir), _listings(spark, data_dir))


def run_validation(spark, data_dir):
    """Profiles, cleans and saves events, users and products; returns the quality results."""
    run = new_run_dir(spark, "validation")
    return pipelines.run_validation(_lake_events(spark, data_dir), _latest_users(spark, data_dir), AS_OF, run)


def _results(spark, data_dir):
    return quality.quality_results(_lake_events(spark, data_dir), _latest_users(spark, data_dir), AS_OF)


def clean_events(spark, data_dir):
    """Validation-cleaned lake events."""
    return cleaning.clean_events(_lake(spark, data_dir), AS_OF).select(*EVENT_COLUMNS)


def clean_events_drop_counts(spark, data_dir):
    """Lake events per first failed validation rule, surplus repeats and kept rows."""
    return clean_events_funnel(_lake(spark, data_dir), AS_OF)


def clean_users(spark, data_dir):
    """Validation-cleaned newest users with their city."""
    return cleaning.clean_users(_latest_users(spark, data_dir))


def clean_users_drop_counts(spark, data_dir):
    """Newest users per first failed rule and kept rows."""
    return clean_users_funnel(_latest_users(spark, data_dir))


def build_products(spark, data_dir):
    """The product dimension derived from all lake events."""
    return dimensions.build_products(_lake(spark, data_dir))


def distinct_events(spark, data_dir):
    """Lake events without exact repeats."""
    return cleaning.dedup_rows(_lake(spark, data_dir))


def quality_summary(spark, data_dir):
    """Rows read, kept and dropped for events, users and both."""
    counts = quality.row_counts(_lake_events(spark, data_dir), _latest_users(spark, data_dir), AS_OF)
    return quality.quality_summary(counts)


def quality_findings(spark, data_dir):
    """Writes the quality report and returns its findings."""
    return write_quality_report(_results(spark, data_dir), new_run_dir(spark, "quality_report"))[0]


def quality_report_document(spark, data_dir):
    """Writes the quality report and returns its text, summary and findings in one document."""
    return write_quality_report(_results(spark, data_dir), new_run_dir(spark, "quality_report"))[1]


def duplicate_user_ids(spark, data_dir):
    """Ids on several rows of the newest snapshot, with their count of distinct profiles."""
    return dimensions.duplicate_user_ids(_latest_users(spark, data_dir))


# ---- sessions, users and listings over time -----------------------------------------

def related_products(spark, data_dir):
    """For each product, the ten most alike in the sessions that touch them."""
    return sessions.related_products(_lake_events(spark, data_dir), AS_OF)


def session_funnel_daily(spark, data_dir):
    """Sessions per day that viewed, then filled the cart, then bought."""
    return sessions.session_funnel_daily(_lake_events(spark, data_dir), AS_OF)


def user_activity_profile(spark, data_dir):
    """Every valid user with what they did in the shop."""
    events = cleaning.clean_events(_lake_events(spark, data_dir), AS_OF)
    return activity.user_activity_profile(cleaning.clean_users(_latest_users(spark, data_dir)), events)


def train_recommender(spark, data_dir):
    """Learns and writes embeddings of users and products from the valid events."""
    events = cleaning.clean_events(_lake_events(spark, data_dir), AS_OF)
    return recommender.train_recommender(events, f"{new_run_dir(spark, 'embeddings')}/table")


def user_profile_history(spark, data_dir):
    """Profile versions with the dates between which they held."""
    return dimensions.user_profile_history(table(spark, data_dir, "user_snapshots").select(*USER_COLUMNS, "snapshot_date"))


def catalog_relistings(spark, data_dir):
    """First and latest listing of products that were listed more than once."""
    return dimensions.catalog_relistings(table(spark, data_dir, "product_catalog"))


# Reference SQL (DuckDB) for the categories drawing the most valid events: products
# from all lake events, valid events from validation cleaning, ties by category.
TOP_CATEGORIES_VALID_EVENTS_SQL = """
WITH p AS ({products}),
c AS (SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
      FROM event_lake
      WHERE event_type IN ('page_view','click','purchase','add_to_cart','search','login','logout','signup')
        AND price > 0 AND NOT isnan(price) AND event_time <= TIMESTAMPTZ '2024-09-16 00:00:00+00'
        AND user_session <> '')
SELECT coalesce(p.category_code, 'unknown') AS category_code, CAST(count(*) AS BIGINT) AS events
FROM c LEFT JOIN p ON c.product_id = p.product_id
GROUP BY 1 ORDER BY events DESC, category_code LIMIT 10
""".format(products=dimensions.BUILD_PRODUCTS_SQL)

# Reference SQL for the per-file ingestion counts.
INGEST_DROP_COUNTS_BY_FILE_SQL = """
WITH p AS ({parsed})
SELECT source_file, max(arrived_at) AS arrived_at, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE price IS NULL OR price <= 0) AS BIGINT) AS bad_price,
       CAST(count(*) FILTER (WHERE NOT (price IS NULL OR price <= 0)
                               AND (event_time IS NULL OR event_time > TIMESTAMP '2024-09-16 00:00:00')) AS BIGINT) AS bad_time,
       CAST(count(*) FILTER (WHERE price > 0 AND event_time <= TIMESTAMP '2024-09-16 00:00:00') AS BIGINT) AS passed
FROM p GROUP BY source_file
""".format(parsed=ingestion.PARSED_RAW_EVENTS_SQL)

# Reference SQL for cleaned rows of days the lake already holds, per day.
SKIPPED_LATE_ROWS_SQL = """
WITH i AS ({ingested}),
d AS (SELECT DISTINCT year, month, day FROM event_lake)
SELECT CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       CAST(day(event_time) AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS rows
FROM i WHERE (year(event_time), month(event_time), day(event_time)) IN (SELECT (year, month, day) FROM d)
GROUP BY 1, 2, 3
""".format(ingested=ingestion.INGEST_EVENTS_SQL)

# Reference SQL for the March 2024 partition scan.
SCAN_EVENT_DAYS_SQL = """
SELECT * FROM event_lake WHERE make_date(year, month, day) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

# Reference SQL for the current listing per product (greatest listed_at, then
# greatest values with null lowest).
LATEST_CATALOG_PRODUCTS_SQL = """
SELECT product_id, k.c AS category_code, k.b AS brand, k.p AS price, k.t AS listed_at FROM (
  SELECT product_id, max({t: listed_at, cn: category_code IS NOT NULL, c: category_code,
                          bn: brand IS NOT NULL, b: brand, pn: price IS NOT NULL, p: price}) AS k
  FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id)
"""

# Reference SQL for features from validated events and the products derived from events.
VALIDATED_FEATURES_SQL = features.PREPARE_FEATURES_SQL.replace(
    "FROM event_lake e LEFT JOIN l ON e.product_id = l.product_id",
    "FROM ({clean}) e LEFT JOIN l ON e.product_id = l.product_id".format(clean=cleaning.CLEAN_EVENTS_SQL),
).replace(
    features.FEATURE_BASE_SQL[features.FEATURE_BASE_SQL.index("WITH l AS ("):features.FEATURE_BASE_SQL.index(")\nSELECT e.user_id") + 1],
    "WITH l AS ({products})".format(products=dimensions.BUILD_PRODUCTS_SQL),
)


def rebuild_sessions(spark, data_dir):
    """All lake events with sessions made from each user's pauses."""
    return pauses.rebuild_sessions(_lake_events(spark, data_dir))


def linked_user_ids(spark, data_dir):
    """Groups of user ids that share a social security number, over all snapshots."""
    return accounts.linked_user_ids(table(spark, data_dir, "user_snapshots"))


def monthly_drift(spark, data_dir):
    """How far the valid events of each month differ from those of the month before."""
    return drift.monthly_drift(cleaning.clean_events(_lake_events(spark, data_dir), AS_OF))
