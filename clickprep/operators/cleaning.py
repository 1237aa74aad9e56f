"""Cleaning rules, filters, de-duplication and drop funnels.

A rule is a name and a keep-predicate. Keep-predicates are null-safe: a value the
predicate cannot judge (null price, null time...) fails the rule, which is how the
cleaning steps treat missing values. Filters and funnels share the same rule lists,
so the counts in a funnel always describe exactly what the filter removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickprep.functions.parsing import utc_instant
from clickprep.schemas import DATE_PART_COLUMNS

# Event types accepted by validation, compared exactly (case and spaces matter).
ALLOWED_EVENT_TYPES = (
    "page_view", "click", "purchase", "add_to_cart", "search", "login", "logout", "signup",
)

Rule = tuple[str, Column]


def _keep(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def price_rule(name: str = "price", column: str = "price") -> Rule:
    """Keeps prices above 0; null and NaN fail (Spark orders NaN above every number)."""
    p = F.col(column)
    return name, _keep(~F.isnan(p) & (p > 0))


def time_rule(as_of, name: str = "time", column: str = "event_time") -> Rule:
    """Keeps non-null times not after ``as_of`` (equal is kept)."""
    return name, _keep(F.col(column) <= utc_instant(as_of))


def event_type_rule(allowed: Sequence[str] = ALLOWED_EVENT_TYPES, name: str = "type",
                    column: str = "event_type") -> Rule:
    """Keeps event types exactly in ``allowed``; null fails."""
    return name, _keep(F.col(column).isin(*allowed))


def session_rule(name: str = "session", column: str = "user_session") -> Rule:
    """Keeps sessions that are neither null nor empty text; blank text passes."""
    return name, _keep(F.col(column) != "")


def id_rule(name: str = "id", column: str = "id") -> Rule:
    """Keeps rows with a non-null id."""
    return name, F.col(column).isNotNull()


def age_rule(lo: int = 0, hi: int = 100, name: str = "age", column: str = "age") -> Rule:
    """Keeps ages in ``[lo, hi]``; null fails."""
    return name, _keep(F.col(column).between(lo, hi))


def ingestion_rules(as_of) -> list[Rule]:
    """Batch ingestion of delivered lines: price, then time."""
    return [price_rule(), time_rule(as_of)]


def validation_event_rules(as_of, allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> list[Rule]:
    """Validation of lake events: type, price, time, session."""
    return [event_type_rule(allowed), price_rule(), time_rule(as_of), session_rule()]


def user_rules(lo: int = 0, hi: int = 100) -> list[Rule]:
    """Validation of users: id present, then age in range."""
    return [id_rule(), age_rule(lo, hi)]


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keeps the rows that pass every rule, as one fused filter."""
    cond = F.lit(True)
    for _, keep in rules:
        cond = cond & keep
    return df.filter(cond)


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """The name of the first rule a row fails, or null when it passes all of them."""
    expr = None
    for name, keep in reversed(list(rules)):
        expr = F.when(~keep, F.lit(name)) if expr is None else F.when(~keep, F.lit(name)).otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("string")


def filter_valid_price(df: DataFrame) -> DataFrame:
    """Keeps prices above 0; null and NaN are dropped."""
    return apply_rules(df, [price_rule()])


def filter_valid_time(df: DataFrame, column: str = "event_time") -> DataFrame:
    """Drops rows whose time is missing or did not parse."""
    return df.filter(F.col(column).isNotNull())


def filter_not_future(df: DataFrame, as_of) -> DataFrame:
    """Keeps times not after ``as_of``; null times are dropped."""
    return apply_rules(df, [time_rule(as_of)])


def filter_event_types(df: DataFrame, allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Keeps allowed event types, compared exactly; null is dropped."""
    return apply_rules(df, [event_type_rule(allowed)])


def filter_nonempty_session(df: DataFrame) -> DataFrame:
    """Drops null and empty sessions; blank text stays."""
    return apply_rules(df, [session_rule()])


def filter_id_present(df: DataFrame) -> DataFrame:
    """Drops users without an id."""
    return df.dropna(subset=["id"])


def filter_age_range(df: DataFrame, lo: int = 0, hi: int = 100) -> DataFrame:
    """Keeps ages in ``[lo, hi]``; null ages are dropped."""
    return apply_rules(df, [age_rule(lo, hi)])


def drop_partition_columns(df: DataFrame) -> DataFrame:
    """Removes the lake's ``year, month, day`` columns when present."""
    return df.drop(*[c for c in DATE_PART_COLUMNS if c in df.columns])


def require_columns(df: DataFrame, names: Sequence[str], what: str = "input") -> DataFrame:
    """Fails naming every missing column; no Spark job runs."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls compare equal and so does NaN."""
    return df.dropDuplicates()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], keep: str = "first") -> DataFrame:
    """One row per key: the first row in ``order_by`` order, or the last with ``keep="last"``.

    Expressed as ``min_by`` or ``max_by`` over a struct of the remaining columns rather than a
    window, so the key shuffle carries partial aggregates instead of every row.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(list(keys))
    rank = F.struct(*[o for o in order_by])
    picked = {"first": F.min_by, "last": F.max_by}[keep](F.struct(*others), rank).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def drop_funnel(df: DataFrame, rules: Sequence[Rule], dedup_columns: Sequence[str] | None = None,
                duplicate_reason: str = "duplicate", kept_reason: str = "kept") -> DataFrame:
    """Rows charged to the first rule they fail, surplus copies among survivors, and kept rows.

    One aggregation does it all: rows are grouped by their failed rule and, for
    survivors only, by their values; rejected rows have their values nulled first, so
    map-side combining collapses them to one group per rule. Returns ``(reason, rows)``
    with one row per rule, then ``duplicate`` and ``kept``, zeros included.
    """
    if dedup_columns is None:
        dedup_columns = list(df.columns)
    reasoned = df.select(first_failed_rule(rules).alias("_reason"), *[F.col(f"`{c}`") for c in dedup_columns])
    keys = [F.when(F.col("_reason").isNull(), F.col(f"`{c}`")).alias(f"_k{i}") for i, c in enumerate(dedup_columns)]
    groups = (reasoned.select("_reason", *keys)
              .groupBy("_reason", *[f"_k{i}" for i in range(len(dedup_columns))]).count())
    names = [name for name, _ in rules]
    aggs = [F.sum(F.when(F.col("_reason") == n, F.col("count")).otherwise(0)).alias(n) for n in names]
    aggs.append(F.sum(F.when(F.col("_reason").isNull(), F.col("count") - 1).otherwise(0)).alias(duplicate_reason))
    aggs.append(F.count_if(F.col("_reason").isNull()).alias(kept_reason))
    wide = groups.agg(*aggs)
    return long_counts(wide, [*names, duplicate_reason, kept_reason], "reason", "rows")


def rule_funnel(df: DataFrame, rules: Sequence[Rule], kept_reason: str = "kept") -> DataFrame:
    """Rows charged to the first failed rule and rows kept, without de-duplication."""
    reason = first_failed_rule(rules)
    names = [name for name, _ in rules]
    aggs = [F.count_if(reason == n).alias(n) for n in names]
    aggs.append(F.count_if(reason.isNull()).alias(kept_reason))
    return long_counts(df.agg(*aggs), [*names, kept_reason], "reason", "rows")


def long_counts(wide: DataFrame, names: Sequence[str], key: str, value: str) -> DataFrame:
    """Turns a one-row frame of counts into ``(key, value)`` rows in ``names`` order, nulls as 0."""
    cols = [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    return wide.select(*cols).unpivot([], list(names), key, value)


def clean_events(events: DataFrame, as_of, allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Validation cleaning of lake events: type, price, time, session, then exact repeats."""
    events = drop_partition_columns(events)
    return dedup_rows(apply_rules(events, validation_event_rules(as_of, allowed)))


def clean_events_funnel(events: DataFrame, as_of, allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Validation funnel of lake events: type, price, time, session, duplicate, kept."""
    events = drop_partition_columns(events)
    return drop_funnel(events, validation_event_rules(as_of, allowed))


def extract_city(users: DataFrame, unknown: str = "unknown") -> DataFrame:
    """Adds ``city``: ``unknown`` when the address is absent, else the address's city as it is."""
    if "address" not in users.columns:
        return users.withColumn("city", F.lit(unknown))
    return users.withColumn(
        "city", F.when(F.col("address").isNull(), F.lit(unknown)).otherwise(F.col("address.city")))


def fill_unknown(df: DataFrame, columns: Sequence[str], value: str = "unknown") -> DataFrame:
    """Fills nulls of the given text columns (those present) with ``value``."""
    present = [c for c in columns if c in df.columns]
    return df.fillna(value, subset=present) if present else df


def clean_users(users: DataFrame, lo: int = 0, hi: int = 100) -> DataFrame:
    """Validation cleaning of users: id present, age in range, city lifted, gender filled.

    Repeated ids and repeated rows are kept.
    """
    users = apply_rules(users, user_rules(lo, hi))
    return fill_unknown(extract_city(users), ["gender"])


def clean_users_funnel(users: DataFrame, lo: int = 0, hi: int = 100) -> DataFrame:
    """User funnel: rows without id, rows with an implausible age, kept rows."""
    return rule_funnel(users, user_rules(lo, hi))


# Reference SQL (DuckDB, tables as views) for the validation funnel over ``event_lake``
# at the standard run date: the first failed rule per row, then surplus repeats.
CLEAN_EVENTS_DROP_COUNTS_SQL = """
WITH e AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
         CASE
           WHEN event_type IS NULL OR event_type NOT IN
                ('page_view','click','purchase','add_to_cart','search','login','logout','signup') THEN 'type'
           WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'price'
           WHEN event_time > TIMESTAMPTZ '2024-09-16 00:00:00+00' THEN 'time'
           WHEN user_session IS NULL OR user_session = '' THEN 'session'
         END AS reason
  FROM event_lake
),
g AS (
  SELECT reason, count(*) AS n FROM e
  GROUP BY reason, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
),
r AS (
  SELECT coalesce(reason, 'kept') AS reason, sum(CASE WHEN reason IS NULL THEN 1 ELSE n END) AS rows FROM g GROUP BY 1
  UNION ALL
  SELECT 'duplicate', sum(n - 1) FROM g WHERE reason IS NULL
)
SELECT k.reason, CAST(coalesce(sum(r.rows), 0) AS BIGINT) AS rows
FROM (VALUES ('type'), ('price'), ('time'), ('session'), ('duplicate'), ('kept')) k(reason)
LEFT JOIN r USING (reason) GROUP BY k.reason
"""

# Reference SQL for the user funnel over the newest snapshot.
CLEAN_USERS_DROP_COUNTS_SQL = """
WITH u AS (SELECT * FROM user_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_snapshots)),
r AS (
  SELECT CASE WHEN id IS NULL THEN 'id' WHEN age IS NULL OR age < 0 OR age > 100 THEN 'age' ELSE 'kept' END AS reason
  FROM u
)
SELECT k.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM (VALUES ('id'), ('age'), ('kept')) k(reason) LEFT JOIN r USING (reason) GROUP BY k.reason
"""

# Reference SQL for the validation-cleaned lake events.
CLEAN_EVENTS_SQL = """
SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM event_lake
WHERE event_type IN ('page_view','click','purchase','add_to_cart','search','login','logout','signup')
  AND price > 0 AND NOT isnan(price) AND event_time <= TIMESTAMPTZ '2024-09-16 00:00:00+00'
  AND user_session <> ''
"""

# Reference SQL for the lake events without exact repeats.
DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM event_lake"
