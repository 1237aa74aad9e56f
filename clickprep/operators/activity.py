"""One row per user: who they are and what they did in the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickprep.operators.cleaning import CLEAN_EVENTS_SQL


def user_activity_profile(users: DataFrame, events: DataFrame) -> DataFrame:
    """Cleaned ``users`` with the counts, spending, times and main category of their cleaned ``events``.

    Repeated users stay. Events are first counted per user, session and category, so that a very
    active user is spread over many groups and no task lists their sessions or categories.
    ``top_category`` is the most frequent one, the smallest among equals.
    """
    bought = F.col("event_type") == "purchase"
    small = events.where(F.col("user_id").isNotNull()).groupBy("user_id", "user_session", "category_code").agg(
        F.count("*").alias("events"), F.count_if(bought).alias("purchases"), F.sum(F.when(bought, F.col("price"))).alias("spend"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))
    totals = [F.sum(c).alias(c) for c in ("events", "purchases", "spend")] + [F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event")]
    sessions = small.groupBy("user_id", "user_session").agg(*totals).groupBy("user_id").agg(F.count("*").alias("sessions"), *totals)
    liked = (small.where(F.col("category_code").isNotNull()).groupBy("user_id", "category_code").agg(F.sum("events").alias("n"))
             .groupBy("user_id").agg(F.min(F.struct(-F.col("n"), "category_code"))["category_code"].alias("top_category")))
    done = sessions.join(liked, "user_id", "left")
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return (users.select("id", "age", "gender", "city").join(done, F.col("id") == F.col("user_id"), "left")
            .select("id", "age", "gender", "city", zero("events", "long"), zero("sessions", "long"), zero("purchases", "long"),
                    zero("spend", "double"), "first_event", "last_event", "top_category"))


# Reference SQL (DuckDB) for the newest valid users and their valid events.
USER_ACTIVITY_PROFILE_SQL = f"""
WITH e AS ({CLEAN_EVENTS_SQL}),
a AS (SELECT user_id, count(*) AS events, count(DISTINCT user_session) AS sessions, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS spend, min(event_time) AS first_event, max(event_time) AS last_event
      FROM e GROUP BY 1),
t AS (SELECT user_id, category_code FROM e WHERE category_code IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_code) = 1)
SELECT u.id, u.age, coalesce(u.gender, 'unknown') AS gender, CASE WHEN u.address IS NULL THEN 'unknown' ELSE u.address.city END AS city,
       coalesce(events, 0) AS events, coalesce(sessions, 0) AS sessions, coalesce(purchases, 0) AS purchases, coalesce(spend, 0) AS spend,
       first_event, last_event, t.category_code AS top_category
FROM user_snapshots u LEFT JOIN a ON a.user_id = u.id LEFT JOIN t ON t.user_id = u.id
WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_snapshots) AND u.id IS NOT NULL AND u.age BETWEEN 0 AND 100
"""
