"""Feature preparation for the recommender.

An event's category, brand and price are those of its product. So the timed events are
counted per product once, and everything that is fitted (the shares of categories and
brands, the median, minimum and maximum price) comes from that small table. The products
are encoded, imputed and scaled there, and the events join them once. Weekday, hour and
weight come from the event itself. Exact repeats are dropped last; the fitted statistics
describe the rows before that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickprep.functions.parsing import strip_unicode
from clickprep.operators.cleaning import drop_partition_columns, fill_unknown, require_columns
from clickprep.schemas import EVENT_COLUMNS
from clickprep.session import new_run_dir

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
# Interaction weights: purchases count three times, cart additions twice, the rest once.
EVENT_WEIGHTS = {"purchase": 3, "add_to_cart": 2, "cart": 2}
ENCODED_COLUMNS = ("category_code", "brand")
CLICKSTREAM_REQUIRED = ("user_id", "product_id", "event_time", "event_type")
PRODUCT_REQUIRED = ("product_id", "category_code", "brand", "price")
HOUR_SCALE = 23.0

FEATURE_COLUMNS = [
    "user_id", "product_id", "event_time", "event_type", "event_weight",
    "category_code", "category_code_encoded", "brand", "brand_encoded",
    "price", "price_normalized", "hour_of_day", "hour_normalized",
]


def enrich_with_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """Many-to-one left join on ``product_id``; the product's attributes replace the event's.

    ``products`` must hold one row per ``product_id``. Events without a product, or
    with a null id, get null attributes; the event row count is unchanged.
    """
    require_columns(products, PRODUCT_REQUIRED, "products")
    ev = drop_partition_columns(events)
    attrs = products.select(*PRODUCT_REQUIRED)
    joined = ev.drop("category_code", "brand", "price").join(attrs, "product_id", "left")
    order = [c for c in EVENT_COLUMNS if c in joined.columns]
    return joined.select(*order, *[c for c in joined.columns if c not in order])


def unmatched_product_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Event rows left without price by the product join: unlisted and listed-without-price."""
    listed = products.select("product_id", F.lit(True).alias("_listed"),
                             (F.col("price").isNull() | F.isnan("price")).alias("_no_price"))
    counts = events.groupBy("product_id").agg(F.count("*").alias("_rows")).join(listed, "product_id", "left")

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("_rows"))), F.lit(0))

    return counts.agg(
        rows(F.lit(True)).alias("rows"),
        rows(F.col("_listed").isNull()).alias("unlisted"),
        rows(F.col("_listed") & F.col("_no_price")).alias("null_price"),
    ).withColumn("missing_price", F.col("unlisted") + F.col("null_price"))


def normalize_event_type(df: DataFrame, column: str = "event_type") -> DataFrame:
    """Removes outer Unicode white space and lower-cases; null stays null."""
    return df.withColumn(column, F.lower(strip_unicode(F.col(column))))


def event_weight(column: str = "event_type", weights: dict[str, int] | None = None, default: int = 1) -> Column:
    """Interaction weight per event type as ``tinyint``; unlisted and null types get ``default``."""
    weights = EVENT_WEIGHTS if weights is None else weights
    expr = F.lit(default)
    by_weight: dict[int, list[str]] = {}
    for k, v in weights.items():
        by_weight.setdefault(v, []).append(k)
    for w, names in sorted(by_weight.items()):
        expr = F.when(F.col(column).isin(*names), F.lit(w)).otherwise(expr)
    return expr.cast("tinyint")


def encode_event_weight(df: DataFrame, column: str = "event_type", weights: dict[str, int] | None = None,
                        default: int = 1) -> DataFrame:
    """Adds ``event_weight`` from the event type (purchase 3, cart additions 2, else 1)."""
    return df.withColumn("event_weight", event_weight(column, weights, default))


def add_time_features(df: DataFrame, column: str = "event_time") -> DataFrame:
    """Full English weekday name and hour 0-23, in the session zone (UTC)."""
    return df.withColumns({
        "day_of_week": F.date_format(F.col(column), "EEEE"),
        "hour_of_day": F.hour(F.col(column)).cast("tinyint"),
    })


def one_hot(df: DataFrame, column: str, categories: Sequence[str], prefix: str | None = None) -> DataFrame:
    """One 0/1 ``tinyint`` column per category, ``<prefix>_<category>``; none is dropped."""
    prefix = prefix or column
    return df.withColumns({f"{prefix}_{v}": (F.col(column) == v).cast("tinyint") for v in categories})


def frequency_counts(df: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS, weight: str | None = None) -> DataFrame:
    """``(feature, value, rows)`` for every column, in one pass with grouping sets.

    ``weight`` names a column that says how many rows each row stands for.
    """
    sets = [[F.col(c)] for c in columns]
    flags = [F.grouping(c).alias(f"_g_{c}") for c in columns]
    rows = F.sum(weight) if weight else F.count("*")
    counts = df.groupingSets(sets, *columns).agg(rows.alias("_rows"), *flags)
    feature = F.coalesce(*[F.when(F.col(f"_g_{c}") == 0, F.lit(c)) for c in columns])
    value = F.coalesce(*[F.when(F.col(f"_g_{c}") == 0, F.col(c)) for c in columns])
    return counts.select(feature.alias("feature"), value.alias("value"), F.col("_rows").alias("rows"))


def frequency_tables(df: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS, total: int | None = None,
                     weight: str | None = None) -> DataFrame:
    """``(feature, value, rows, share)``: each value's share of all rows, per column.

    ``total`` is the row count of ``df``; it is counted when not given.
    """
    if total is None:
        total = df.agg(F.sum(weight) if weight else F.count("*")).first()[0]
    share = F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return frequency_counts(df, columns, weight).withColumn("share", share)


def frequency_encode(df: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS, total: int | None = None,
                     weight: str | None = None) -> DataFrame:
    """Adds ``<col>_encoded``: the share of rows carrying the row's value (0.0 for no match).

    Null values never match; fill them first when they should count as a value.
    """
    table = frequency_tables(df, columns, total, weight)
    out = df
    for c in columns:
        enc = table.filter(F.col("feature") == c).select(F.col("value").alias(c), F.col("share").alias(f"{c}_encoded"))
        out = (out.join(enc, c, "left")
               .withColumn(f"{c}_encoded", F.coalesce(F.col(f"{c}_encoded"), F.lit(0.0))))
    return out


def price_statistics(df: DataFrame, column: str = "price", weight: str | None = None) -> DataFrame:
    """One row: rows, imputed (null prices), exact median of present prices, and the
    minimum and maximum after nulls are filled with that median."""
    p = F.col(column)
    w = F.col(weight) if weight else F.lit(1).cast("long")
    base = df.agg(
        F.coalesce(F.sum(w), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(p.isNull(), w)), F.lit(0)).alias("imputed"),
        F.percentile(p, F.lit(0.5), w).alias("price_median"),
        F.min(p).alias("_min"),
        F.max(p).alias("_max"),
    )
    # The median lies between the extremes, so filling nulls with it moves neither.
    return base.select("rows", "imputed", "price_median", F.col("_min").alias("price_min"), F.col("_max").alias("price_max"))


def count_by_product(events: DataFrame, products: DataFrame) -> DataFrame:
    """The products of the timed events, each with the number of its events in ``rows``.

    Unknown categories and brands are filled. Unlisted products and events without a
    product id have rows of their own, with a null price.
    """
    require_columns(events, CLICKSTREAM_REQUIRED, "clickstream")
    require_columns(products, PRODUCT_REQUIRED, "products")
    rows = events.filter(F.col("event_time").isNotNull()).groupBy("product_id").agg(F.count("*").alias("rows"))
    joined = rows.join(products.select(*PRODUCT_REQUIRED), "product_id", "left")
    return coerce_numeric(fill_unknown(joined, list(ENCODED_COLUMNS)), "price")


def fit_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """``count_by_product`` with encoded categories and brands, and imputed and scaled prices.

    The table is written below the shared folder, so its size is known when the events
    join it. Fails when no valid price remains.
    """
    spark = events.sparkSession
    folder = new_run_dir(spark, "feature_fit")
    count_by_product(events, products).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    fit = price_statistics(counts, weight="rows").first()
    if fit["price_median"] is None:
        raise ValueError("no valid price remains to impute missing prices")
    fitted = frequency_encode(counts, total=fit["rows"], weight="rows")
    fitted = minmax_scale(impute_median(fitted, "price", fit["price_median"]), "price", fit["price_min"], fit["price_max"])
    fitted.write.parquet(f"{folder}/products")
    return spark.read.parquet(f"{folder}/products")


def coerce_numeric(df: DataFrame, column: str = "price") -> DataFrame:
    """The column as a double; text that is not a number becomes null (NaN too)."""
    c = F.col(column).try_cast("double")
    return df.withColumn(column, F.when(~F.isnan(c), c))


def impute_median(df: DataFrame, column: str, median: float) -> DataFrame:
    """Fills nulls of ``column`` with a fitted median."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(median).cast("double")))


def minmax_scale(df: DataFrame, column: str, lo: float | None, hi: float | None,
                 output: str | None = None) -> DataFrame:
    """``(x - lo) / (hi - lo)`` into ``output`` (default ``<column>_normalized``); a
    constant column (``hi == lo``) scales to 0."""
    output = output or f"{column}_normalized"
    if lo is None or hi is None or hi == lo:
        return df.withColumn(output, F.lit(0.0))
    return df.withColumn(output, (F.col(column) - F.lit(float(lo))) / F.lit(float(hi) - float(lo)))


def fixed_range_scale(df: DataFrame, column: str, hi: float = HOUR_SCALE, output: str | None = None) -> DataFrame:
    """``x / hi`` into ``output``: a fixed range, whatever values occur."""
    output = output or column.replace("_of_day", "") + "_normalized"
    return df.withColumn(output, F.col(column) / F.lit(float(hi)))


def prepared_rows(events: DataFrame, products: DataFrame) -> DataFrame:
    """All feature columns, before the final de-duplication, plus ``day_of_week``.

    This is the frame the fitted statistics and the exploratory tables describe. The
    products are fitted first; the result stays lazy.
    """
    fitted = fit_products(events, products).drop("rows").withColumnRenamed("product_id", "_product")
    timed = drop_partition_columns(events).drop(*fitted.columns).filter(F.col("event_time").isNotNull())
    df = timed.join(fitted, F.col("product_id").eqNullSafe(F.col("_product")), "left").drop("_product")
    df = encode_event_weight(add_time_features(normalize_event_type(df)))
    df = fixed_range_scale(df, "hour_of_day", HOUR_SCALE, "hour_normalized")
    return one_hot(df, "day_of_week", WEEKDAYS)


def feature_columns(df: DataFrame) -> list[str]:
    """The 13 fixed columns, ``user_session`` when present, then weekday flags by name."""
    cols = list(FEATURE_COLUMNS)
    if "user_session" in df.columns:
        cols.append("user_session")
    cols += sorted(c for c in df.columns if c.startswith("day_of_week_"))
    return cols


def select_features(df: DataFrame) -> DataFrame:
    """Projects the feature columns in their fixed order."""
    return df.select(*feature_columns(df))


def prepare_features(events: DataFrame, products: DataFrame) -> DataFrame:
    """Feature rows: prepared, projected, then one row per distinct output row."""
    return select_features(prepared_rows(events, products)).dropDuplicates()


def scaling_parameters(events: DataFrame, products: DataFrame) -> DataFrame:
    """The fitted imputation and scaling parameters: rows, imputed, median, min and max."""
    return price_statistics(count_by_product(events, products), weight="rows")


# Reference SQL (DuckDB) for the prepared rows before imputation: lake events joined
# to the latest listing (greatest listed_at, then greatest values with null lowest),
# null times dropped,
# types trimmed of Unicode white space and lower-cased, unknowns filled, NaN prices null.
FEATURE_BASE_SQL = """
WITH l AS (
  SELECT product_id, k.c AS category_code, k.b AS brand, k.p AS price FROM (
    SELECT product_id, max({t: listed_at, cn: category_code IS NOT NULL, c: category_code,
                            bn: brand IS NOT NULL, b: brand, pn: price IS NOT NULL, p: price}) AS k
    FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id)
)
SELECT e.user_id, e.product_id, e.event_time, e.user_session,
       lower(regexp_replace(e.event_type, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')) AS event_type,
       coalesce(l.category_code, 'unknown') AS category_code, coalesce(l.brand, 'unknown') AS brand,
       CASE WHEN isnan(l.price) THEN NULL ELSE l.price END AS price,
       hour(e.event_time) AS hour_of_day
FROM event_lake e LEFT JOIN l ON e.product_id = l.product_id
WHERE e.event_time IS NOT NULL
"""

# Reference SQL for the frequency tables behind the encodings.
FREQUENCY_ENCODING_SQL = """
WITH b AS ({base}), n AS (SELECT count(*) AS total FROM b)
SELECT 'category_code' AS feature, category_code AS value, CAST(count(*) AS BIGINT) AS rows,
       count(*) / (SELECT total FROM n) AS share FROM b GROUP BY category_code
UNION ALL
SELECT 'brand', brand, CAST(count(*) AS BIGINT), count(*) / (SELECT total FROM n) FROM b GROUP BY brand
""".replace("{base}", FEATURE_BASE_SQL)

# Reference SQL for the fitted imputation and scaling parameters.
FEATURE_SCALING_PARAMETERS_SQL = """
WITH b AS ({base}), m AS (SELECT median(price) AS med FROM b)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS imputed,
       (SELECT med FROM m) AS price_median,
       min(coalesce(price, (SELECT med FROM m))) AS price_min, max(coalesce(price, (SELECT med FROM m))) AS price_max
FROM b
""".replace("{base}", FEATURE_BASE_SQL)

# Reference SQL for prepared events per hour, all 24 hours present.
PREPARED_HOURLY_ACTIVITY_SQL = """
WITH b AS ({base})
SELECT CAST(h.hour AS INTEGER) AS hour, CAST(count(b.hour_of_day) AS BIGINT) AS events
FROM range(24) h(hour) LEFT JOIN b ON b.hour_of_day = h.hour GROUP BY h.hour
""".replace("{base}", FEATURE_BASE_SQL)

# Reference SQL for prepared events per normalised type.
PREPARED_EVENT_TYPE_COUNTS_SQL = """
WITH b AS ({base})
SELECT event_type, CAST(count(*) AS BIGINT) AS rows FROM b WHERE event_type IS NOT NULL GROUP BY event_type
""".replace("{base}", FEATURE_BASE_SQL)

# Reference SQL for the ten most frequent prepared categories, ties by category.
PREPARED_TOP_CATEGORIES_SQL = """
WITH b AS ({base})
SELECT category_code, CAST(count(*) AS BIGINT) AS rows FROM b GROUP BY category_code
ORDER BY rows DESC, category_code LIMIT 10
""".replace("{base}", FEATURE_BASE_SQL)

# Reference SQL for lake events joined to their latest listing (row count unchanged).
ENRICH_WITH_PRODUCTS_SQL = """
WITH l AS (
  SELECT product_id, k.c AS category_code, k.b AS brand, k.p AS price FROM (
    SELECT product_id, max({t: listed_at, cn: category_code IS NOT NULL, c: category_code,
                            bn: brand IS NOT NULL, b: brand, pn: price IS NOT NULL, p: price}) AS k
    FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id)
)
SELECT e.event_time, e.event_type, e.product_id, e.category_id, l.category_code, l.brand, l.price,
       e.user_id, e.user_session
FROM event_lake e LEFT JOIN l ON e.product_id = l.product_id
"""

# Reference SQL for lake events left without a price by the product join.
UNMATCHED_PRODUCT_EVENTS_SQL = """
WITH j AS ({enriched_listing_flags})
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NOT listed) AS BIGINT) AS unlisted,
       CAST(count(*) FILTER (WHERE listed AND (price IS NULL OR isnan(price))) AS BIGINT) AS null_price,
       CAST(count(*) FILTER (WHERE NOT listed OR price IS NULL OR isnan(price)) AS BIGINT) AS missing_price
FROM j
""".replace("{enriched_listing_flags}", """
  SELECT e.product_id, l.product_id IS NOT NULL AS listed, l.price
  FROM event_lake e LEFT JOIN (
    SELECT product_id, max({t: listed_at, cn: category_code IS NOT NULL, c: category_code,
                            bn: brand IS NOT NULL, b: brand, pn: price IS NOT NULL, p: price}).p AS price
    FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id) l ON e.product_id = l.product_id
""")

# Reference SQL for the final feature rows: encodings are shares of the prepared rows,
# missing prices take the exact median, prices are min-max scaled over filled values,
# and exact repeats are dropped last.
PREPARE_FEATURES_SQL = """
WITH b AS ({base}),
n AS (SELECT count(*) AS total, median(price) AS med FROM b),
fc AS (SELECT category_code, count(*) / (SELECT total FROM n) AS enc FROM b GROUP BY category_code),
fb AS (SELECT brand, count(*) / (SELECT total FROM n) AS enc FROM b GROUP BY brand),
p AS (SELECT b.*, coalesce(b.price, (SELECT med FROM n)) AS filled FROM b),
mm AS (SELECT min(filled) AS lo, max(filled) AS hi FROM p)
SELECT DISTINCT p.user_id, p.product_id, timezone('UTC', p.event_time) AS event_time, p.event_type,
       CAST(CASE WHEN p.event_type = 'purchase' THEN 3 WHEN p.event_type IN ('add_to_cart', 'cart') THEN 2 ELSE 1 END
            AS TINYINT) AS event_weight,
       p.category_code, fc.enc AS category_code_encoded, p.brand, fb.enc AS brand_encoded,
       p.filled AS price,
       CASE WHEN (SELECT hi FROM mm) = (SELECT lo FROM mm) THEN 0.0
            ELSE (p.filled - (SELECT lo FROM mm)) / ((SELECT hi FROM mm) - (SELECT lo FROM mm)) END AS price_normalized,
       CAST(p.hour_of_day AS TINYINT) AS hour_of_day, p.hour_of_day / 23.0 AS hour_normalized, p.user_session,
       CAST(dayname(p.event_time) = 'Friday' AS TINYINT) AS day_of_week_Friday,
       CAST(dayname(p.event_time) = 'Monday' AS TINYINT) AS day_of_week_Monday,
       CAST(dayname(p.event_time) = 'Saturday' AS TINYINT) AS day_of_week_Saturday,
       CAST(dayname(p.event_time) = 'Sunday' AS TINYINT) AS day_of_week_Sunday,
       CAST(dayname(p.event_time) = 'Thursday' AS TINYINT) AS day_of_week_Thursday,
       CAST(dayname(p.event_time) = 'Tuesday' AS TINYINT) AS day_of_week_Tuesday,
       CAST(dayname(p.event_time) = 'Wednesday' AS TINYINT) AS day_of_week_Wednesday
FROM p JOIN fc ON p.category_code = fc.category_code JOIN fb ON p.brand = fb.brand
""".replace("{base}", FEATURE_BASE_SQL)
