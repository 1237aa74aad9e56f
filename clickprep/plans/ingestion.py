"""Batch ingestion of delivered event files and of the user dimension.

Cleaning order is price, then time, then exact repeats. The recorded funnel is counted
from data: the rules from the prices and times of the delivered lines, the kept rows from
the written table. A task that runs again after a lost executor cannot count twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickprep.functions.parsing import parse_decimal, parse_event_time, utc_instant
from clickprep.functions.profiles import synthesize_user_profiles
from clickprep.operators.cleaning import (
    apply_rules, drop_funnel, first_failed_rule, ingestion_rules,
)
from clickprep.operators.dimensions import distinct_user_ids
from clickprep.schemas import EVENT_COLUMNS, USER_SCHEMA
from clickprep.session import path_exists
from clickprep.sources.files import read_users_json, write_users_json
from clickprep.sources.raw import parse_raw_events


def clean_ingested(parsed: DataFrame, as_of) -> DataFrame:
    """Parsed lines kept by the price and time rules, one row per distinct event.

    Delivery metadata plays no part, so a line delivered twice yields one row.
    """
    return apply_rules(parsed.select(*EVENT_COLUMNS), ingestion_rules(as_of)).dropDuplicates()


def ingest_funnel(parsed: DataFrame, as_of) -> DataFrame:
    """``(reason, rows)`` for price, time, duplicate and kept, in one aggregation."""
    return drop_funnel(parsed.select(*EVENT_COLUMNS), ingestion_rules(as_of), EVENT_COLUMNS)


def funnel_by_file(raw: DataFrame, as_of) -> DataFrame:
    """Per delivered file: lines, lines failing price, other lines failing time, and the rest."""
    parsed = parse_raw_events(raw)
    reason = first_failed_rule(ingestion_rules(as_of))
    return (parsed.groupBy("source_file").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count("*").alias("lines"),
        F.count_if(reason == "price").alias("bad_price"),
        F.count_if(reason == "time").alias("bad_time"))
        .withColumn("passed", F.col("lines") - F.col("bad_price") - F.col("bad_time")))


def quarantine(raw: DataFrame, as_of) -> DataFrame:
    """Delivered lines failing the price or time rule, verbatim, with the first failed rule."""
    price = parse_decimal("price")
    t = parse_event_time("event_time")
    reason = (F.when(~F.coalesce(price > 0, F.lit(False)), F.lit("price"))
              .when(~F.coalesce(t <= utc_instant(as_of), F.lit(False)), F.lit("time")))
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def ingest_events(raw: DataFrame, output: str, as_of, funnel_output: str | None = None,
                  quarantine_output: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Cleans delivered lines and replaces the table at ``output``.

    ``kept`` is the written row count and ``duplicate`` the rest of the lines that passed
    both rules. Returns the written events (read back) and the
    funnel, which is also written as JSON to ``funnel_output`` when given. Rejected
    lines go to ``quarantine_output`` verbatim.
    """
    spark = raw.sparkSession
    reason = first_failed_rule(ingestion_rules(as_of))
    parsed = parse_raw_events(raw).select(*EVENT_COLUMNS)
    apply_rules(parsed, ingestion_rules(as_of)).dropDuplicates().write.mode("overwrite").parquet(output)
    counts = parsed.agg(F.count_if(reason == "price").alias("price"), F.count_if(reason == "time").alias("time"),
                        F.count_if(reason.isNull()).alias("passed")).first()
    written = spark.read.parquet(output)
    kept = written.count()
    rows = [("price", counts["price"]), ("time", counts["time"]),
            ("duplicate", counts["passed"] - kept), ("kept", kept)]
    funnel = spark.createDataFrame(rows, "reason string, rows bigint")
    if funnel_output:
        funnel.coalesce(1).write.mode("overwrite").json(funnel_output)
    if quarantine_output:
        quarantine(raw, as_of).write.mode("overwrite").parquet(quarantine_output)
    return written, funnel


def user_profiles(raw: DataFrame, seed: int, as_of) -> DataFrame:
    """One synthetic profile per distinct valid user id of the delivered lines."""
    return synthesize_user_profiles(distinct_user_ids(raw), seed, as_of)


def ingest_users(raw: DataFrame, output: str, seed: int, as_of) -> DataFrame:
    """Writes the user dimension as JSON Lines with null fields kept, replacing ``output``."""
    write_users_json(user_profiles(raw, seed, as_of), output)
    return read_users_json(raw.sparkSession, output, USER_SCHEMA)


def require_inputs(spark, paths: Sequence[str]) -> None:
    """Fails when an input is missing, instead of reporting an empty success."""
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")


# Reference SQL (DuckDB) for the batch-ingestion funnel at the standard run date. The
# delivered text is parsed as in ``parse_raw_events``: missing tokens are null, numbers
# must be plain after trimming, times are ISO with an optional zone and read as UTC.
_MISSING_SQL = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
                "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")
PARSED_RAW_EVENTS_SQL = f"""
WITH s AS (
  SELECT *,
    CASE WHEN event_time IS NULL OR event_time IN ({_MISSING_SQL}) THEN NULL ELSE trim(event_time) END AS t_txt,
    CASE WHEN price IS NULL OR price IN ({_MISSING_SQL}) THEN NULL ELSE trim(price) END AS p_txt,
    CASE WHEN user_id IS NULL OR user_id IN ({_MISSING_SQL}) THEN NULL ELSE trim(user_id) END AS u_txt
  FROM raw_events
),
m AS (
  SELECT *, regexp_extract(t_txt,
      '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[ T]([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})(\\.([0-9]{{1,6}}))?(Z| UTC|[+-][0-9]{{2}}:[0-9]{{2}})?$',
      ['d', 'c', 'f0', 'f', 'z']) AS tm
  FROM s
),
z AS (
  SELECT *,
    CASE WHEN tm.d = '' THEN NULL
         ELSE try_strptime(tm.d || ' ' || tm.c, '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(rpad(tm.f, 6, '0') AS BIGINT)) END AS local_t,
    CASE WHEN tm.z IN ('', 'Z', ' UTC') THEN 0
         ELSE (CASE WHEN tm.z[1] = '-' THEN -1 ELSE 1 END)
              * (CAST(tm.z[2:3] AS INTEGER) * 60 + CAST(tm.z[5:6] AS INTEGER)) END AS off_min
  FROM m
)
SELECT local_t - to_minutes(off_min) AS event_time,
  CASE WHEN event_type IN ({_MISSING_SQL}) THEN NULL ELSE event_type END AS event_type,
  CASE WHEN product_id IN ({_MISSING_SQL}) THEN NULL ELSE product_id END AS product_id,
  CASE WHEN category_id IN ({_MISSING_SQL}) THEN NULL ELSE category_id END AS category_id,
  CASE WHEN category_code IN ({_MISSING_SQL}) THEN NULL ELSE category_code END AS category_code,
  CASE WHEN brand IN ({_MISSING_SQL}) THEN NULL ELSE brand END AS brand,
  CASE WHEN regexp_full_match(p_txt, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(p_txt AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(u_txt, '-?[0-9]+') THEN try_cast(u_txt AS BIGINT) END AS user_id,
  CASE WHEN user_session IN ({_MISSING_SQL}) THEN NULL ELSE user_session END AS user_session,
  source_file, arrived_at
FROM z
"""

INGEST_DROP_COUNTS_SQL = f"""
WITH p AS ({PARSED_RAW_EVENTS_SQL}),
r AS (
  SELECT *, CASE WHEN price IS NULL OR price <= 0 THEN 'price'
                 WHEN event_time IS NULL OR event_time > TIMESTAMP '2024-09-16 00:00:00' THEN 'time' END AS reason
  FROM p
),
g AS (
  SELECT reason, count(*) AS n FROM r
  GROUP BY reason, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
),
c AS (
  SELECT coalesce(reason, 'kept') AS reason, sum(CASE WHEN reason IS NULL THEN 1 ELSE n END) AS rows FROM g GROUP BY 1
  UNION ALL SELECT 'duplicate', sum(n - 1) FROM g WHERE reason IS NULL
)
SELECT k.reason, CAST(coalesce(sum(c.rows), 0) AS BIGINT) AS rows
FROM (VALUES ('price'), ('time'), ('duplicate'), ('kept')) k(reason) LEFT JOIN c USING (reason) GROUP BY k.reason
"""

# Reference SQL for the cleaned delivered events (price, time, then distinct rows).
INGEST_EVENTS_SQL = f"""
SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM ({PARSED_RAW_EVENTS_SQL})
WHERE price > 0 AND event_time <= TIMESTAMP '2024-09-16 00:00:00'
"""

# Reference SQL for the quarantined lines: raw text kept, first failed rule as reason.
QUARANTINED_RAW_EVENTS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rn, * FROM ({PARSED_RAW_EVENTS_SQL})),
r AS (SELECT row_number() OVER () AS rn, * FROM raw_events)
SELECT r.event_time, r.event_type, r.product_id, r.category_id, r.category_code, r.brand, r.price, r.user_id,
       r.user_session, r.source_file, r.arrived_at,
       CASE WHEN p.price IS NULL OR p.price <= 0 THEN 'price' ELSE 'time' END AS reason
FROM r JOIN p USING (rn)
WHERE p.price IS NULL OR p.price <= 0 OR p.event_time IS NULL OR p.event_time > TIMESTAMP '2024-09-16 00:00:00'
"""
