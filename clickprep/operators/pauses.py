"""Sessions from the pauses between a user's events, for clickstreams without usable session keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 30


def rebuild_sessions(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Replaces ``user_session`` and adds ``session_start``, the time of the session's first event.

    A session ends when its user pauses for more than ``pause_minutes``. Its key is made of the user
    and its start, so it is the same on every run. Rows without a user or a time have no session.

    The rows of a user are ordered hour by hour, and only one row per hour is carried from one hour to
    the next, so that no task has to order all events of a very active user.
    """
    pause = F.expr(f"INTERVAL {int(pause_minutes)} MINUTES")
    known = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    hour = ["user_id", "_hour"]
    in_hour = Window.partitionBy(*hour).orderBy("event_time")
    before = F.lag("event_time").over(in_hour)
    rows = (events.where(known).withColumn("_hour", F.date_trunc("hour", "event_time"))
            .withColumn("_opened", F.when(F.col("event_time") > before + pause, F.col("event_time"))))

    by_hour = Window.partitionBy("user_id").orderBy("_hour")
    hours = (rows.groupBy(*hour).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.max("_opened").alias("opened"))
             .withColumn("previous", F.lag("last").over(by_hour))
             .withColumn("begins", F.when(F.col("previous").isNull() | (F.col("first") > F.col("previous") + pause), F.col("first")))
             .withColumn("running", F.last(F.coalesce("opened", "begins"), ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)))
             .select(*hour, F.coalesce("begins", "running").alias("_carried")))

    so_far = in_hour.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(F.max("_opened").over(so_far), "_carried")
    others = [c for c in events.columns if c not in ("user_session", "session_start")]
    placed = rows.join(hours, hour).withColumn("session_start", start)
    key = F.concat_ws("-", "user_id", F.unix_micros("session_start")).alias("user_session")
    order = [c for c in events.columns if c != "session_start"] + ["session_start"]
    return (placed.select(*others, key, "session_start").select(*order)
            .unionByName(events.where(~known).select(*others, F.lit(None).cast("string").alias("user_session"),
                                                     F.lit(None).cast("timestamp").alias("session_start")).select(*order)))


# Reference SQL (DuckDB) for all events of the lake and pauses of 30 minutes.
REBUILD_SESSIONS_SQL = """
WITH marked AS (
  SELECT * EXCLUDE (user_session, year, month, day),
         coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS opens
  FROM event_lake WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
placed AS (
  SELECT * EXCLUDE (opens), CASE WHEN user_id IS NOT NULL THEN
           max(CASE WHEN opens THEN event_time END) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) END AS session_start
  FROM marked)
SELECT *, user_id || '-' || epoch_us(session_start) AS user_session FROM placed
"""
