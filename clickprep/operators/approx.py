"""Sketch-based statistics over the event lake, for volumes where exact answers cost a full sort.

* distinct users per day: one HyperLogLog sketch per day;
* price quantiles: Greenwald-Khanna (``percentile_approx``) with rank error 1/accuracy;
* heaviest products: per-product counts with map-side combining, then a top-k that
  keeps only ``k`` rows per task; counts are exact, hence within any error bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickprep.schemas import DATE_PART_COLUMNS

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct_users_daily(lake: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null ``user_id`` per lake day (0 for a day without ids).

    One HyperLogLog sketch per day with ``2**lg_k`` registers: small days come out exact or
    nearly so, large ones within about 2%.
    """
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k))
    return lake.groupBy(*DATE_PART_COLUMNS).agg(F.coalesce(users, F.lit(0)).cast("bigint").alias("users"))


def approx_price_quantiles(lake: DataFrame, quantiles: Sequence[float] = QUANTILES,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of valid prices (present, not NaN, above 0), one row per q."""
    p = F.col("price")
    valid = lake.filter(p.isNotNull() & ~F.isnan(p) & (p > 0))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = valid.agg(F.percentile_approx(p, qs, accuracy).alias("v"))
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("price"))))


def approx_top_products(lake: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with most lake rows, with their row counts; ties by product id."""
    return (lake.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count("*").alias("events")).orderBy(F.desc("events"), F.asc("product_id")).limit(k))
