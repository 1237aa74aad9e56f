"""How far the events of one month differ from those of the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickprep.operators.cleaning import CLEAN_EVENTS_SQL

CATEGORICAL = ("event_type", "category_code", "brand", "hour_of_day")


def _beside_previous(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per month and keys as ``now``, with those of the month before as ``before``."""
    now = counts.select("month", *keys, F.col("n").alias("now"), F.lit(0).cast("long").alias("before"))
    later = counts.select(F.add_months("month", 1).alias("month"), *keys, F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))
    return now.union(later).groupBy("month", *keys).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))


def monthly_drift(events: DataFrame) -> DataFrame:
    """Per month and feature, the ``distance`` to the month before: 0 is alike, 1 has nothing in common.

    For categories it is half the sum of the differences between the shares of each value, null
    included; for prices the greatest difference between the two distributions. Months that do not
    follow on another one are left out. Events are counted per value first; everything after that
    works on the counts.
    """
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value"), F.lit(None).cast("double").alias("price"))
                       for name in CATEGORICAL],
                     F.struct(F.lit("price").alias("feature"), F.lit(None).cast("string").alias("value"), F.col("price").cast("double").alias("price")))
    counts = (events.withColumn("hour_of_day", F.hour("event_time"))
              .select(F.trunc("event_time", "month").alias("month"), F.explode(values).alias("v")).select("month", "v.*")
              .groupBy("month", "feature", "value", "price").agg(F.count("*").alias("n")))
    both = _beside_previous(counts, ["feature", "value", "price"])
    totals = (both.where("feature = 'price'").groupBy("month").agg(F.sum("now").alias("rows"), F.sum("before").alias("rows_before"))
              .where("rows > 0 and rows_before > 0"))
    apart = lambda now, before: F.abs(now / F.col("rows") - before / F.col("rows_before"))
    categories = (both.where("feature != 'price'").join(totals, "month")
                  .groupBy("month", "feature", "rows").agg((F.sum(apart(F.col("now"), F.col("before"))) / 2).alias("distance")))

    # Running counts over prices: inside each whole unit of price, on top of those of the units below.
    prices = both.where("feature = 'price'").withColumn("unit", F.floor("price"))
    below = Window.partitionBy("month").orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    units = (prices.groupBy("month", "unit").agg(F.sum("now").alias("n"), F.sum("before").alias("b"))
             .select("month", "unit", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("n", "b")]))
    inside = Window.partitionBy("month", "unit").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    running = (prices.join(units, ["month", "unit"])
               .select("month", (F.sum("now").over(inside) + F.col("n_below")).alias("now"), (F.sum("before").over(inside) + F.col("b_below")).alias("before")))
    price = (running.join(totals, "month").groupBy("month", "rows").agg(F.max(apart(F.col("now"), F.col("before"))).alias("distance"))
             .select("month", F.lit("price").alias("feature"), "rows", "distance"))
    return categories.select("month", "feature", "rows", "distance").union(price)


# Reference SQL (DuckDB) for the valid events of the lake.
MONTHLY_DRIFT_SQL = f"""
WITH e AS (SELECT date_trunc('month', event_time)::DATE AS month, event_type, category_code, brand, hour(event_time)::VARCHAR AS hour_of_day, price FROM ({CLEAN_EVENTS_SQL})),
total AS (SELECT month, count(*) AS n FROM e GROUP BY 1),
pair AS (SELECT a.month, b.month AS earlier, a.n, b.n AS m FROM total a JOIN total b ON b.month = a.month - INTERVAL 1 MONTH),
v AS (SELECT month, f.feature, f.value, count(*) AS n FROM (SELECT month, unnest([{{'feature': 'event_type', 'value': event_type}}, {{'feature': 'category_code', 'value': category_code}},
      {{'feature': 'brand', 'value': brand}}, {{'feature': 'hour_of_day', 'value': hour_of_day}}]) AS f FROM e) GROUP BY ALL),
sides AS (SELECT p.month, p.n AS rows, feature, value, v.n / p.n AS share FROM pair p JOIN v ON v.month = p.month
          UNION ALL SELECT p.month, p.n, feature, value, -v.n / p.m FROM pair p JOIN v ON v.month = p.earlier),
prices AS (SELECT p.month, p.n AS rows, price, 1 / p.n AS share FROM pair p JOIN e ON e.month = p.month
           UNION ALL SELECT p.month, p.n, price, -1 / p.m FROM pair p JOIN e ON e.month = p.earlier)
SELECT month, feature, rows, sum(abs(share)) / 2 AS distance FROM (SELECT month, feature, rows, value, sum(share) AS share FROM sides GROUP BY ALL) GROUP BY ALL
UNION ALL
SELECT month, 'price', rows, max(abs(apart)) FROM (SELECT month, rows, sum(share) OVER (PARTITION BY month ORDER BY price) AS apart FROM prices) GROUP BY ALL
"""
