"""Exploratory statistics over prepared features: the tables behind the usual charts.

Everything is an aggregate. Distributions are first reduced to distinct values with
counts, so the density curve costs ``points x distinct values`` rather than
``points x rows``, and the fixed-size grids (50 bins, 200 points, 24 hours) are
generated with ``range`` or ``sequence`` rather than joined against the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_COLUMNS = ("price", "price_normalized", "hour_of_day", "hour_normalized")
CORRELATION_COLUMNS = ("price", "event_weight", "hour_of_day", "category_code_encoded", "brand_encoded")


def summary_stats(df: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """``(column, min, max, mean)`` per column, in one pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__min").alias("min"),
                              F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"))
                     for c in columns])
    return wide.select(F.inline(rows))


def _weight(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1)


def _range_stats(df: DataFrame, column: str, weight: str | None) -> dict:
    """Minimum, maximum, count and sample standard deviation: one row to the driver."""
    x = F.col(column).cast("double")
    w = F.when(x.isNotNull(), _weight(weight))
    st = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.sum(w).alias("n"), (F.sum(w * x) / F.sum(w)).alias("mean")).first().asDict()
    if st["n"] and st["n"] > 1:
        away = x - F.lit(st["mean"])
        st["s"] = (df.agg(F.sum(w * away * away)).first()[0] / (st["n"] - 1)) ** 0.5
    return st


def histogram(df: DataFrame, column: str = "price", bins: int = 50, weight: str | None = None) -> DataFrame:
    """Equal-width bins from min to max, the last bin closed; empty bins included.

    A constant column gets bins spanning ``value - 0.5`` to ``value + 0.5``. ``weight``
    names a column that says how many rows each row stands for.
    """
    spark = df.sparkSession
    x = F.col(column).cast("double")
    st = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if st["lo"] is None:
        lo_v, hi_v = 0.0, 1.0
    elif st["hi"] == st["lo"]:
        lo_v, hi_v = st["lo"] - 0.5, st["hi"] + 0.5
    else:
        lo_v, hi_v = st["lo"], st["hi"]
    lo, hi = F.lit(float(lo_v)), F.lit(float(hi_v))
    b = F.least(F.floor((x - lo) * bins / (hi - lo)), F.lit(bins - 1)).cast("int")
    counts = df.filter(x.isNotNull()).select(b.alias("bin"), _weight(weight).alias("rows")).groupBy("bin").agg(F.sum("rows").alias("rows"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    width = (hi - lo) / bins
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + F.col("bin") * width).alias("lower"),
                    (lo + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def kde(df: DataFrame, column: str = "price", points: int = 200, bins: int = 50,
        weight: str | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced from min to max.

    Bandwidth is Scott's rule, ``stddev * n^(-1/5)``. ``overlay`` rescales the density
    to the count scale of a ``bins``-bin histogram. A constant column has no curve.
    ``weight`` names a column that says how many rows each row stands for.
    """
    spark = df.sparkSession
    st = _range_stats(df, column, weight)
    schema = "point int, x double, density double, overlay double"
    if st["lo"] is None or st["hi"] == st["lo"] or not st.get("s"):
        return spark.createDataFrame([], schema)
    lo_v, hi_v, n_v = float(st["lo"]), float(st["hi"]), float(st["n"])
    h_v = float(st["s"]) * n_v ** -0.2
    step_v = (hi_v - lo_v) / (points - 1)
    x = F.col(column).cast("double")
    values = df.filter(x.isNotNull()).groupBy(x.alias("p")).agg(F.sum(_weight(weight)).alias("c"))
    grid = values.select("p", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    z = (F.lit(lo_v) + F.col("point") * F.lit(step_v) - F.col("p")) / F.lit(h_v)
    sums = grid.groupBy("point").agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("k"))
    density = F.col("k") / F.lit(math.sqrt(2.0 * math.pi) * n_v * h_v)
    return sums.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(lo_v) + F.col("point") * F.lit(step_v)).alias("x"),
        density.alias("density"),
        (density * F.lit(n_v * (hi_v - lo_v) / bins)).alias("overlay"),
    )


def hourly_activity(df: DataFrame, column: str = "hour_of_day") -> DataFrame:
    """Rows per hour 0-23, always 24 rows, zeros included."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(column).cast("int").alias("hour")).agg(F.count("*").alias("events"))
    grid = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return grid.join(counts, "hour", "left").select(
        "hour", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"))


def value_counts(df: DataFrame, column: str, name: str = "rows", keep_null: bool = False, weight: str | None = None) -> DataFrame:
    """Rows per value of ``column``; nulls left out unless ``keep_null``.

    ``weight`` names a column that says how many rows each row stands for.
    """
    src = df if keep_null else df.filter(F.col(column).isNotNull())
    return src.groupBy(column).agg((F.sum(weight) if weight else F.count("*")).alias(name))


def event_type_counts(df: DataFrame) -> DataFrame:
    """Rows per non-null event type."""
    return value_counts(df, "event_type")


def top_values(df: DataFrame, column: str, k: int = 10, name: str = "rows", weight: str | None = None) -> DataFrame:
    """The ``k`` most frequent values; ties at the cut go to the smaller value."""
    return value_counts(df, column, name, keep_null=True, weight=weight).orderBy(F.desc(name), F.asc(column)).limit(k)


def top_categories(df: DataFrame, k: int = 10, weight: str | None = None) -> DataFrame:
    """The ``k`` most frequent categories, ties by category."""
    return top_values(df, "category_code", k, weight=weight)


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson ``r`` for every ordered pair, in long form ``(a, b, r)``.

    Each unordered pair is one ``covar_samp`` in a single aggregate; ``r`` is null when
    either column is constant, 1 on the diagonal otherwise.
    """
    cols = list(columns)
    x = {c: F.col(c).cast("double") for c in cols}
    aggs = [F.stddev_samp(x[c]).alias(f"sd_{i}") for i, c in enumerate(cols)]
    # A merged deviation of equal values may miss 0 by rounding; their extremes do not.
    aggs += [(F.min(x[c]) < F.max(x[c])).alias(f"varies_{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(x[cols[i]], x[cols[j]]).alias(f"cv_{i}_{j}"))
    wide = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            sd_a, sd_b = F.col(f"sd_{i}"), F.col(f"sd_{j}")
            valid = F.col(f"varies_{i}") & F.col(f"varies_{j}")
            if i == j:
                r = F.when(valid, F.lit(1.0))
            else:
                cv = F.col(f"cv_{min(i, j)}_{max(i, j)}")
                r = F.when(valid, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cv / (sd_a * sd_b))))
            entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.cast("double").alias("r")))
    return wide.select(F.inline(F.array(*entries)))


def missing_counts(df: DataFrame) -> DataFrame:
    """``(column, missing)`` per top-level column: nulls, and NaN for floating columns."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        miss = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], [f"`{n}`" for n in df.columns], "column", "missing")


def top_missing_columns(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` columns with most missing values, zeros included; ties by column name."""
    return missing_counts(df).orderBy(F.desc("missing"), F.asc("column")).limit(k)
