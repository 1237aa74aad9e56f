"""Data-quality profiling of events, users and products, and the quality report tables.

Profiles are independent counts over uncleaned tables, so a row can be counted by
several checks. They treat missing values differently from the cleaning rules on
purpose: a range check skips null prices, ages and times, which cleaning drops.

Event profiling runs as one aggregation: rows are first grouped by all their
columns (which the duplicate count needs anyway), and every other count is a sum
over those groups weighted by the group size. Products are derived from the same
groups, so the event table is shuffled once for the whole profile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickprep.functions.parsing import is_missing_text, parse_decimal, parse_long, utc_instant
from clickprep.operators.cleaning import (
    ALLOWED_EVENT_TYPES, drop_partition_columns, validation_event_rules, user_rules,
)
from clickprep.operators.dimensions import build_products
from clickprep.schemas import DATE_PART_COLUMNS

_N = "_n"


# Columns where a NaN counts as missing, like a null.
NAN_MISSING_COLUMNS = ("price",)


def _missing(field: T.StructField) -> Column:
    """Null; for a price column also NaN. A struct counts only when it is null as a whole."""
    c = F.col(f"`{field.name}`")
    if field.name in NAN_MISSING_COLUMNS and isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _long(wide: DataFrame, entries: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """One-row ``wide`` frame to ``(section, table, metric, value)`` rows."""
    rows = [F.struct(F.lit(s).alias("section"), F.lit(t).alias("table"), F.lit(m).alias("metric"),
                     F.coalesce(F.col(f"`{c}`").cast("bigint"), F.lit(0).cast("bigint")).alias("value"))
            for s, t, m, c in entries]
    return wide.select(F.inline(F.array(*rows)))


def _invalid_type(allowed: Sequence[str]) -> Column:
    return ~F.coalesce(F.col("event_type").isin(*allowed), F.lit(False))


def _bad_range_price() -> Column:
    return F.col("price") <= 0


def _empty_session() -> Column:
    return F.coalesce(F.col("user_session") == "", F.lit(True))


def event_groups(events: DataFrame) -> DataFrame:
    """Distinct event rows with their multiplicity ``_n`` (nulls and NaN compare equal)."""
    return events.groupBy(*events.columns).agg(F.count("*").alias(_N))


def event_quality(events: DataFrame, as_of, allowed: Sequence[str] = ALLOWED_EVENT_TYPES,
                  table: str = "events", groups: DataFrame | None = None) -> DataFrame:
    """Event metrics of the quality results, from one grouping of the events.

    ``groups`` may pass a grouping already made by ``event_groups`` of ``events``.
    """
    events = drop_partition_columns(events)
    g = event_groups(events) if groups is None else groups
    n = F.col(_N)
    keep = F.lit(True)
    for _, k in validation_event_rules(as_of, allowed):
        keep = keep & k
    aggs, entries = [], []
    for f in events.schema.fields:
        aggs.append(F.sum(F.when(_missing(f), n).otherwise(0)).alias(f"miss_{f.name}"))
        entries.append(("missing_values", table, f.name, f"miss_{f.name}"))
    aggs += [
        F.sum(n).alias("rows"), F.count("*").alias("distinct"), F.count_if(keep).alias("cleaned"),
        F.sum(F.when(_invalid_type(allowed), n).otherwise(0)).alias("invalid_type"),
        F.sum(F.when(_bad_range_price(), n).otherwise(0)).alias("invalid_price"),
        F.sum(F.when(F.col("event_time") > utc_instant(as_of), n).otherwise(0)).alias("future"),
        F.sum(F.when(_empty_session(), n).otherwise(0)).alias("empty_session"),
    ]
    price_type = events.schema["price"].dataType
    numeric = 0 if isinstance(price_type, T.NumericType) else 1
    wide = g.agg(*aggs).withColumns({
        "full_duplicates": F.col("rows") - F.col("distinct"),
        "price_not_numeric": F.lit(numeric),
    })
    entries += [
        ("duplicates", table, "events_full_duplicates", "full_duplicates"),
        ("schema_issues", table, "invalid_event_type_count", "invalid_type"),
        ("schema_issues", table, "price_not_numeric", "price_not_numeric"),
        ("range_issues", table, "invalid_price_count", "invalid_price"),
        ("range_issues", table, "future_event_count", "future"),
        ("range_issues", table, "empty_session_count", "empty_session"),
        ("row_counts", table, "events_original", "rows"),
        ("row_counts", table, "events_cleaned", "cleaned"),
    ]
    return _long(wide, entries)


def city_from_address_missing() -> Column:
    """The address is absent, or its city is null or empty text."""
    return F.coalesce(F.col("address.city"), F.lit("")) == ""


def user_quality(users: DataFrame, lo: int = 0, hi: int = 100, table: str = "users") -> DataFrame:
    """User metrics of the quality results, in one aggregate over the users."""
    keep = F.lit(True)
    for _, k in user_rules(lo, hi):
        keep = keep & k
    aggs, entries = [], []
    for f in users.schema.fields:
        aggs.append(F.count_if(_missing(f)).alias(f"miss_{f.name}"))
        entries.append(("missing_values", table, f.name, f"miss_{f.name}"))
    age = F.col("age")
    aggs += [
        F.count_if(city_from_address_missing()).alias("city"),
        F.count("*").alias("rows"),
        F.count_distinct(F.struct("id")).alias("ids"),
        F.count_if(keep).alias("cleaned"),
        F.count_if((age < lo) | (age > hi)).alias("invalid_age"),
    ]
    numeric = 0 if isinstance(users.schema["age"].dataType, T.NumericType) else 1
    wide = users.agg(*aggs).withColumns({"dup_ids": F.col("rows") - F.col("ids"), "age_not_numeric": F.lit(numeric)})
    entries += [
        ("missing_values", table, "city_from_address", "city"),
        ("duplicates", table, "users_duplicate_ids", "dup_ids"),
        ("schema_issues", table, "age_not_numeric", "age_not_numeric"),
        ("range_issues", table, "invalid_age_count", "invalid_age"),
        ("row_counts", table, "users_original", "rows"),
        ("row_counts", table, "users_cleaned", "cleaned"),
    ]
    return _long(wide, entries)


def product_quality(products: DataFrame, table: str = "products") -> DataFrame:
    """Product metrics of the quality results: missing values, repeated ids, row count."""
    aggs, entries = [], []
    for f in products.schema.fields:
        aggs.append(F.count_if(_missing(f)).alias(f"miss_{f.name}"))
        entries.append(("missing_values", table, f.name, f"miss_{f.name}"))
    aggs += [F.count("*").alias("rows"), F.count_distinct(F.struct("product_id")).alias("ids")]
    wide = products.agg(*aggs).withColumn("dup_ids", F.col("rows") - F.col("ids"))
    entries += [
        ("duplicates", table, "products_duplicate_ids", "dup_ids"),
        ("row_counts", table, "products", "rows"),
    ]
    return _long(wide, entries)


def quality_results(events: DataFrame, users: DataFrame, as_of, products: DataFrame | None = None,
                    allowed: Sequence[str] = ALLOWED_EVENT_TYPES, groups: DataFrame | None = None) -> DataFrame:
    """All quality results as ``(section, table, metric, value)``.

    Products default to ``build_products`` over the uncleaned events, derived from the
    same grouping of the events that the event profile uses (``groups``, made here
    when not given).
    """
    events = drop_partition_columns(events)
    g = event_groups(events) if groups is None else groups
    if products is None:
        products = build_products(g)
    return (event_quality(events, as_of, allowed, groups=g)
            .unionByName(user_quality(users))
            .unionByName(product_quality(products)))


def row_counts(events: DataFrame, users: DataFrame, as_of,
               allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Only the ``row_counts`` section for events and users, without the full profile.

    Events: all rows, and distinct rows passing the validation rules; users: all rows
    of the given snapshot and those with an id and a plausible age.
    """
    events = drop_partition_columns(events)
    keep = F.lit(True)
    for _, k in validation_event_rules(as_of, allowed):
        keep = keep & k
    distinct_kept = F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in events.columns]))
    ev = events.agg(F.count("*").alias("o")).withColumn(
        "c", events.filter(keep).select(distinct_kept).scalar())
    ukeep = F.lit(True)
    for _, k in user_rules():
        ukeep = ukeep & k
    us = users.agg(F.count("*").alias("o"), F.count_if(ukeep).alias("c"))
    return (_long(ev, [("row_counts", "events", "events_original", "o"), ("row_counts", "events", "events_cleaned", "c")])
            .unionByName(_long(us, [("row_counts", "users", "users_original", "o"),
                                    ("row_counts", "users", "users_cleaned", "c")])))


def quality_summary(results: DataFrame) -> DataFrame:
    """Rows read, kept and dropped for events, users and both, with the drop percentage."""
    rc = results.filter(F.col("section") == "row_counts")

    def pick(metric: str) -> Column:
        return F.sum(F.when(F.col("metric") == metric, F.col("value")).otherwise(0)).cast("bigint")

    wide = rc.agg(pick("events_original").alias("eo"), pick("events_cleaned").alias("ec"),
                  pick("users_original").alias("uo"), pick("users_cleaned").alias("uc"))
    rows = F.array(
        F.struct(F.lit("events").alias("table"), F.col("eo").alias("original"), F.col("ec").alias("cleaned")),
        F.struct(F.lit("users").alias("table"), F.col("uo").alias("original"), F.col("uc").alias("cleaned")),
        F.struct(F.lit("total").alias("table"), (F.col("eo") + F.col("uo")).alias("original"),
                 (F.col("ec") + F.col("uc")).alias("cleaned")),
    )
    out = wide.select(F.inline(rows)).withColumn("dropped", F.col("original") - F.col("cleaned"))
    pct = F.coalesce(F.try_divide(F.col("dropped") * 100.0, F.col("original").cast("double")), F.lit(0.0))
    return out.withColumn("drop_pct", F.when(F.col("original") == 0, F.lit(0.0)).otherwise(pct))


def quality_findings(results: DataFrame) -> DataFrame:
    """The report's findings: missing-value results above 0, and every duplicate,
    schema and range result, as ``Yes``/``No`` flags, ``None found`` or the count."""
    keep = ((F.col("section") == "missing_values") & (F.col("value") > 0)) | \
        F.col("section").isin("duplicates", "schema_issues", "range_issues")
    flag = F.col("metric").isin("price_not_numeric", "age_not_numeric")
    finding = (F.when(flag, F.when(F.col("value") == 1, "Yes").otherwise("No"))
               .when(F.col("value") == 0, "None found")
               .otherwise(F.col("value").cast("string")))
    return results.filter(keep).select("section", "table", "metric", finding.alias("finding"))


def profile_missing(df: DataFrame) -> DataFrame:
    """``(column, missing)``: nulls per top-level column; a NaN price counts too."""
    aggs = [F.count_if(_missing(f)).alias(f.name) for f in df.schema.fields]
    return df.agg(*aggs).unpivot([], [f"`{f.name}`" for f in df.schema.fields], "column", "missing")


def profile_missing_users(users: DataFrame) -> DataFrame:
    """Missing values per user column, plus ``city_from_address``."""
    aggs = [F.count_if(_missing(f)).alias(f.name) for f in users.schema.fields]
    aggs.append(F.count_if(city_from_address_missing()).alias("city_from_address"))
    names = [f"`{f.name}`" for f in users.schema.fields] + ["city_from_address"]
    return users.agg(*aggs).unpivot([], names, "column", "missing")


def profile_missing_city(users: DataFrame) -> DataFrame:
    """One row: users whose address is absent or whose city is null or empty text."""
    return users.agg(F.count_if(city_from_address_missing()).alias("city_from_address"))


def profile_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: surplus copies of whole rows (three equal rows count 2); nulls compare equal."""
    every = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.agg((F.count("*") - F.count_distinct(every)).alias("duplicates"))


def profile_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: surplus rows per key value; a null key is a value like any other."""
    return df.agg((F.count("*") - F.count_distinct(F.struct(*keys))).alias("duplicates"))


def profile_invalid_types(events: DataFrame, allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """One row: events whose type is not exactly an allowed one, null included."""
    return events.agg(F.count_if(_invalid_type(allowed)).alias("invalid_event_type_count"))


def profile_numeric_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, not_numeric)``: 1 when the column's declared type is not numeric."""
    rows = [(c, 0 if isinstance(df.schema[c].dataType, T.NumericType) else 1) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column string, not_numeric int")


def profile_duplicates(events: DataFrame, users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Surplus copies: whole event rows, user ids and catalogue product ids (null is a key)."""
    parts = [("events_full_duplicates", profile_duplicate_rows(events)),
             ("users_duplicate_ids", profile_duplicate_keys(users, ["id"])),
             ("products_duplicate_ids", profile_duplicate_keys(catalog, ["product_id"]))]
    out = None
    for name, w in parts:
        row = w.select(F.lit(name).alias("metric"), F.col("duplicates").cast("bigint").alias("value"))
        out = row if out is None else out.unionByName(row)
    return out


def invalid_event_types(events: DataFrame, allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Each event type value outside ``allowed`` (null included) with its row count."""
    return events.filter(_invalid_type(allowed)).groupBy("event_type").agg(F.count("*").alias("rows"))


def profile_ranges(events: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Range checks: prices at or below 0, ages outside 0-100, future events, empty sessions.

    Null or NaN prices, null ages and null times are not counted.
    """
    ev = events.agg(
        F.count_if(_bad_range_price()).alias("invalid_price_count"),
        F.count_if(F.col("event_time") > utc_instant(as_of)).alias("future_event_count"),
        F.count_if(_empty_session()).alias("empty_session_count"))
    us = users.agg(F.count_if((F.col("age") < 0) | (F.col("age") > 100)).alias("invalid_age_count"))
    e_rows = _long(ev, [("", "events", m, m) for m in ("invalid_price_count", "future_event_count", "empty_session_count")])
    u_rows = _long(us, [("", "users", "invalid_age_count", "invalid_age_count")])
    return e_rows.unionByName(u_rows).drop("section")


def daily_quality_counts(lake: DataFrame, as_of, allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Per lake day: rows, rows failing each check, and surplus repeated rows.

    One grouping by day and all columns gives both the repeat count and, weighted
    by group size, every check count.
    """
    g = event_groups(lake)
    n = F.col(_N)
    p = F.col("price")
    bad_price = p.isNull() | F.isnan(p) | (p <= 0)
    return g.groupBy(*DATE_PART_COLUMNS).agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(_invalid_type(allowed), n).otherwise(0)).alias("invalid_type"),
        F.sum(F.when(bad_price, n).otherwise(0)).alias("bad_price"),
        F.sum(F.when(F.col("event_time") > utc_instant(as_of), n).otherwise(0)).alias("future"),
        F.sum(F.when(_empty_session(), n).otherwise(0)).alias("empty_session"),
        (F.sum(n) - F.count("*")).alias("duplicates"),
    ).select(*DATE_PART_COLUMNS, *[F.col(c).cast("bigint") for c in
                                   ("rows", "invalid_type", "bad_price", "future", "empty_session", "duplicates")])


def lake_day_counts(lake: DataFrame) -> DataFrame:
    """Per lake day: rows, distinct non-null users and distinct non-null sessions."""
    return lake.groupBy(*DATE_PART_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_session").alias("sessions"))


def raw_numeric_type_check(raw: DataFrame) -> DataFrame:
    """Delivered lines whose price or user id text is present but not a number.

    ``raw`` holds the delivered text; the parsed values are recomputed from it.
    """
    bad_price = ~is_missing_text("price") & parse_decimal("price").isNull()
    bad_id = ~is_missing_text("user_id") & parse_long("user_id").isNull()
    wide = raw.agg(F.count_if(bad_price).alias("p"), F.count_if(bad_id).alias("u"))
    rows = F.array(
        F.struct(F.lit("price_not_numeric").alias("metric"), (F.col("p") > 0).cast("int").alias("flag"), F.col("p").alias("bad_rows")),
        F.struct(F.lit("user_id_not_integer").alias("metric"), (F.col("u") > 0).cast("int").alias("flag"), F.col("u").alias("bad_rows")),
    )
    return wide.select(F.inline(rows))



# Reference SQL (DuckDB) for missing values per lake column (NaN price counts).
PROFILE_MISSING_EVENTS_SQL = """
SELECT * FROM (
  SELECT CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT) AS event_time,
         CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) AS event_type,
         CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS product_id,
         CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS category_id,
         CAST(count(*) FILTER (WHERE category_code IS NULL) AS BIGINT) AS category_code,
         CAST(count(*) FILTER (WHERE brand IS NULL) AS BIGINT) AS brand,
         CAST(count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS BIGINT) AS price,
         CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS user_id,
         CAST(count(*) FILTER (WHERE user_session IS NULL) AS BIGINT) AS user_session,
         CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS year,
         CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS month,
         CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) AS day
  FROM event_lake
) UNPIVOT (missing FOR "column" IN (COLUMNS(*)))
"""

# Reference SQL for surplus copies in the three tables.
PROFILE_DUPLICATES_SQL = """
SELECT 'events_full_duplicates' AS metric,
       CAST((SELECT count(*) FROM event_lake) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_lake)) AS BIGINT) AS value
UNION ALL
SELECT 'users_duplicate_ids',
       CAST(count(*) - count(DISTINCT coalesce(CAST(id AS VARCHAR), '<null>')) AS BIGINT)
FROM user_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_snapshots)
UNION ALL
SELECT 'products_duplicate_ids', CAST(count(*) - count(DISTINCT product_id) AS BIGINT) FROM product_catalog
"""

# Reference SQL for event types outside the allowed set.
INVALID_EVENT_TYPES_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS rows FROM event_lake
WHERE event_type IS NULL OR event_type NOT IN
      ('page_view','click','purchase','add_to_cart','search','login','logout','signup')
GROUP BY event_type
"""

# Reference SQL for the four range checks at the standard run date.
PROFILE_RANGES_SQL = """
SELECT 'events' AS "table", 'invalid_price_count' AS metric,
       CAST(count(*) FILTER (WHERE price <= 0 AND NOT isnan(price)) AS BIGINT) AS value FROM event_lake
UNION ALL SELECT 'events', 'future_event_count',
       CAST(count(*) FILTER (WHERE event_time > TIMESTAMPTZ '2024-09-16 00:00:00+00') AS BIGINT) FROM event_lake
UNION ALL SELECT 'events', 'empty_session_count',
       CAST(count(*) FILTER (WHERE user_session IS NULL OR user_session = '') AS BIGINT) FROM event_lake
UNION ALL SELECT 'users', 'invalid_age_count', CAST(count(*) FILTER (WHERE age < 0 OR age > 100) AS BIGINT)
FROM user_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_snapshots)
"""

# Reference SQL for per-day quality counts.
DAILY_QUALITY_COUNTS_SQL = """
WITH g AS (SELECT year, month, day, event_type, price, event_time, user_session, count(*) AS n
           FROM event_lake GROUP BY ALL)
SELECT year, month, day,
  CAST(sum(n) AS BIGINT) AS rows,
  CAST(coalesce(sum(n) FILTER (WHERE event_type IS NULL OR event_type NOT IN
       ('page_view','click','purchase','add_to_cart','search','login','logout','signup')), 0) AS BIGINT) AS invalid_type,
  CAST(coalesce(sum(n) FILTER (WHERE price IS NULL OR isnan(price) OR price <= 0), 0) AS BIGINT) AS bad_price,
  CAST(coalesce(sum(n) FILTER (WHERE event_time > TIMESTAMPTZ '2024-09-16 00:00:00+00'), 0) AS BIGINT) AS future,
  CAST(coalesce(sum(n) FILTER (WHERE user_session IS NULL OR user_session = ''), 0) AS BIGINT) AS empty_session,
  CAST((SELECT count(*) FROM event_lake x WHERE x.year = g.year AND x.month = g.month AND x.day = g.day)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_lake x
                                WHERE x.year = g.year AND x.month = g.month AND x.day = g.day)) AS BIGINT) AS duplicates
FROM g GROUP BY year, month, day
"""

# Reference SQL for per-day volumes.
LAKE_DAY_COUNTS_SQL = """
SELECT year, month, day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT user_session) AS BIGINT) AS sessions
FROM event_lake GROUP BY year, month, day
"""

# Reference SQL for the raw numeric-type check.
RAW_NUMERIC_TYPE_CHECK_SQL = """
WITH m AS (
  SELECT
    price IS NOT NULL AND price NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS p_present,
    regexp_full_match(trim(price), '-?[0-9]+(\\.[0-9]+)?') AS p_ok,
    user_id IS NOT NULL AND user_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS u_present,
    regexp_full_match(trim(user_id), '-?[0-9]+') AND try_cast(trim(user_id) AS BIGINT) IS NOT NULL AS u_ok
  FROM raw_events
),
c AS (SELECT count(*) FILTER (WHERE p_present AND NOT p_ok) AS p, count(*) FILTER (WHERE u_present AND NOT u_ok) AS u FROM m)
SELECT 'price_not_numeric' AS metric, CAST(p > 0 AS INTEGER) AS flag, CAST(p AS BIGINT) AS bad_rows FROM c
UNION ALL SELECT 'user_id_not_integer', CAST(u > 0 AS INTEGER), CAST(u AS BIGINT) FROM c
"""

# Reference SQL for the report headline: rows read, kept and dropped, at the standard run date.
QUALITY_SUMMARY_SQL = """
WITH ev AS (
  SELECT (SELECT count(*) FROM event_lake) AS original,
         (SELECT count(*) FROM (SELECT DISTINCT event_time, event_type, product_id, category_id, category_code,
                                       brand, price, user_id, user_session FROM event_lake
                                WHERE event_type IN ('page_view','click','purchase','add_to_cart','search','login','logout','signup')
                                  AND price > 0 AND NOT isnan(price)
                                  AND event_time <= TIMESTAMPTZ '2024-09-16 00:00:00+00'
                                  AND user_session <> '')) AS cleaned
),
u AS (
  SELECT count(*) AS original, count(*) FILTER (WHERE id IS NOT NULL AND age BETWEEN 0 AND 100) AS cleaned
  FROM user_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_snapshots)
),
t AS (
  SELECT 'events' AS "table", original, cleaned FROM ev
  UNION ALL SELECT 'users', original, cleaned FROM u
  UNION ALL SELECT 'total', (SELECT original FROM ev) + (SELECT original FROM u), (SELECT cleaned FROM ev) + (SELECT cleaned FROM u)
)
SELECT "table", CAST(original AS BIGINT) AS original, CAST(cleaned AS BIGINT) AS cleaned,
       CAST(original - cleaned AS BIGINT) AS dropped,
       CASE WHEN original = 0 THEN 0.0 ELSE 100.0 * (original - cleaned) / original END AS drop_pct
FROM t
"""


def _missing_users_sql() -> str:
    """Missing values per user column of the newest snapshot, from the declared schema."""
    from clickprep.schemas import USER_SCHEMA

    parts = []
    for f in USER_SCHEMA.fields:
        cond = f'"{f.name}" IS NULL'
        parts.append(f"SELECT '{f.name}' AS \"column\", CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS missing FROM u")
    parts.append("SELECT 'city_from_address', CAST(count(*) FILTER (WHERE coalesce(address.city, '') = '') AS BIGINT) FROM u")
    latest = "u AS (SELECT * FROM user_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_snapshots))"
    return f"WITH {latest}\n" + "\nUNION ALL ".join(parts)


# Reference SQL for missing values per column of the newest users.
PROFILE_MISSING_USERS_SQL = _missing_users_sql()
