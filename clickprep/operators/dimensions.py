"""Dimensions derived from events and listings: products, current listings and user ids.

Per-key "latest value" selections are aggregates (``max`` of a struct whose first
field is the ordering key) rather than sorts or windows: each task pre-aggregates
its rows, so a product on a tenth of all events costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickprep.functions.parsing import parse_long

PRODUCT_ATTRIBUTES = ("category_code", "brand", "price")


def _present(column: str):
    c = F.col(column)
    if column == "price":
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def build_products(events: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Per non-null product id, the latest known category, brand and price.

    Each attribute is chosen on its own among the product's rows where it is present
    (a NaN price counts as absent): the value on the row with the latest time, and
    the greatest value when several rows share that time. A null time sorts after
    every time. An attribute absent on all rows stays null.

    Two aggregation steps: rows first collapse to distinct (product, attributes)
    combinations with their latest time, a hash aggregate with a fixed-width buffer;
    the per-attribute choice then runs over those few combinations.
    """
    t = F.col(time_column)
    order = F.when(t.isNull(), F.lit(2 ** 63 - 1)).otherwise(F.unix_micros(t))
    combos = (events.filter(F.col("product_id").isNotNull())
              .groupBy("product_id", *PRODUCT_ATTRIBUTES).agg(F.max(order).alias("_t")))
    picks = []
    for a in PRODUCT_ATTRIBUTES:
        key = F.struct(F.col("_t").alias("t"), F.col(a).alias("v"))
        picks.append(F.max(F.when(_present(a), key))["v"].alias(a))
    return combos.groupBy("product_id").agg(*picks)


def latest_listings(catalog: DataFrame) -> DataFrame:
    """One current listing per product: the row with the greatest ``listed_at``.

    Among rows sharing that time the greatest remaining values win, which makes the
    choice deterministic; exact repeats never matter.
    """
    others = [c for c in catalog.columns if c not in ("product_id", "listed_at")]
    row = F.max(F.struct("listed_at", *others)).alias("_r")
    return (catalog.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(row)
            .select("product_id", *[F.col(f"_r.{c}").alias(c) for c in others], F.col("_r.listed_at").alias("listed_at")))


def distinct_user_ids(raw_events: DataFrame, column: str = "user_id") -> DataFrame:
    """Distinct valid user ids of delivered lines, before any cleaning."""
    return (raw_events.select(parse_long(column).alias("user_id"))
            .filter(F.col("user_id").isNotNull()).distinct())


def new_user_ids(raw_events: DataFrame, users: DataFrame) -> DataFrame:
    """Valid delivered ids that no user row, in any snapshot, carries.

    Per id: how many lines carry it and when the first of them arrived. Lines are
    pre-aggregated per id before the anti join, so very active accounts add one
    partial row per task.
    """
    per_id = (raw_events.select(parse_long("user_id").alias("user_id"), "arrived_at")
              .filter(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count("*").alias("lines"), F.min("arrived_at").alias("first_arrived")))
    known = users.select(F.col("id").alias("user_id")).filter(F.col("user_id").isNotNull()).distinct()
    return per_id.join(known, "user_id", "left_anti")


def duplicate_user_ids(users: DataFrame) -> DataFrame:
    """Ids on two or more rows, with their row count and count of distinct profiles."""
    cols = users.columns
    per_profile = users.filter(F.col("id").isNotNull()).groupBy(*cols).agg(F.count("*").alias("_n"))
    return (per_profile.groupBy("id").agg(F.sum("_n").cast("bigint").alias("rows"), F.count("*").alias("profiles"))
            .filter(F.col("rows") >= 2))


def snapshot_user_changes(users: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Ids added, removed or changed between the two newest snapshots.

    An id has changed if any of its distinct rows is in one of the snapshots only. Rows are
    compared by all their values, in one aggregation by row and one by id.
    """
    # The two newest snapshot dates: two values to the driver.
    top = [r[0] for r in users.select(column).distinct().orderBy(F.desc(column)).limit(2).collect()]
    newest = F.lit(top[0]) if top else F.lit(None)
    second = F.lit(top[1]) if len(top) > 1 else F.lit(None).cast(users.schema[column].dataType)
    body = [c for c in users.columns if c != column]
    two = users.filter(F.col("id").isNotNull() & ((F.col(column) == newest) | (F.col(column) == second)))
    is_new = F.col(column) == newest
    rows = two.groupBy(*body).agg(F.max(is_new).alias("_new"), F.max(~is_new).alias("_old"))
    ids = rows.groupBy("id").agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"), F.max(F.col("_new") != F.col("_old")).alias("_differs"))
    change = F.when(~F.col("_old"), "added").when(~F.col("_new"), "removed").when(F.col("_differs"), "changed")
    return ids.select("id", change.alias("change")).filter(F.col("change").isNotNull())


def snapshot_growth(users: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Per snapshot date: users present, ids added and ids removed since the previous date.

    Rows with a null id are ignored. Works on distinct ``(id, date)`` pairs: each
    date is paired with its predecessor (one row per date), and the pairs present at
    one date but not the other are found with anti joins on ``(id, date)``.
    """
    pairs = users.filter(F.col("id").isNotNull()).select("id", F.col(column).alias("d")).distinct()
    dates = users.select(F.col(column).alias("d")).distinct()
    order = Window.orderBy("d")
    steps = dates.select("d", F.lag("d").over(order).alias("prev"))
    present = pairs.groupBy("d").agg(F.count("*").alias("users"))
    # Pairs of the current date whose id was absent at the previous date, and the reverse.
    cur = pairs.join(steps, "d").filter(F.col("prev").isNotNull())
    prev_pairs = pairs.select("id", F.col("d").alias("prev"))
    added = (cur.join(prev_pairs, ["id", "prev"], "left_anti").groupBy("d").agg(F.count("*").alias("added")))
    old = pairs.join(steps.select(F.col("prev").alias("d"), F.col("d").alias("next")), "d")
    next_pairs = pairs.select("id", F.col("d").alias("next"))
    removed = (old.join(next_pairs, ["id", "next"], "left_anti").groupBy("next")
               .agg(F.count("*").alias("removed")).withColumnRenamed("next", "d"))
    return (steps.join(present, "d", "left").join(added, "d", "left").join(removed, "d", "left")
            .select(F.col("d").alias(column), F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    F.coalesce("added", F.when(F.col("prev").isNull(), F.col("users")).otherwise(0)).cast("bigint").alias("added"),
                    F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed")))


def user_profile_history(users: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Each distinct profile with the dates between which the snapshots hold it.

    ``valid_from`` is the first snapshot of an unbroken run, ``valid_to`` the next one after
    it, or null while the newest snapshot holds the profile. One that vanishes and returns has
    several rows. Rows without an id are left out, but their snapshots count. One aggregation
    by profile gathers its snapshot numbers, at most one for each date there is.
    """
    # One value per snapshot date, on the driver as in every partitioned read of the lake.
    dates = sorted(r[0] for r in users.select(column).distinct().collect())
    all_dates = F.array(*map(F.lit, dates)) if dates else F.array().cast("array<date>")
    body = [c for c in users.columns if c != column]
    held = (users.where(F.col("id").isNotNull()).groupBy(*body)
            .agg(F.collect_set(F.array_position(all_dates, F.col(column)).cast("int")).alias("_held")))
    first = F.sort_array(F.filter("_held", lambda i: ~F.array_contains("_held", i - 1)))
    last = F.sort_array(F.filter("_held", lambda i: ~F.array_contains("_held", i + 1)))
    runs = held.select(*body, F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("_run"))
    return runs.select(*body, F.try_element_at(all_dates, F.col("_run.first")).alias("valid_from"),
                       F.try_element_at(all_dates, F.col("_run.last") + 1).alias("valid_to"))


def catalog_relistings(catalog: DataFrame) -> DataFrame:
    """First and latest listing of every product with at least two different listings.

    Among listings of one time, the one with the greatest price counts, then the greatest
    category, null being least. A NaN price is read as null.
    """
    price = F.when(~F.isnan("price"), F.col("price"))
    rows = catalog.withColumn("price", price).distinct()
    listing = F.struct("price", "category_code", "listed_at")
    latest = F.max_by(listing, F.struct("listed_at", "price", "category_code"))
    # The first listing is the greatest row of the least time: times count down.
    earliest = F.max_by(listing, F.struct(-F.unix_micros("listed_at"), "price", "category_code"))
    ends = rows.groupBy("product_id").agg(F.count("*").alias("listings"), earliest.alias("first"), latest.alias("last")).where("listings > 1")
    return ends.select("product_id", "listings", *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last")
                                                   for c in ("listed_at", "category_code", "price")])


# Reference SQL (DuckDB) for products listed more than once, first and latest listing.
CATALOG_RELISTINGS_SQL = """
WITH c AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(price) THEN NULL ELSE price END AS price) FROM product_catalog),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY listed_at, price DESC NULLS LAST, category_code DESC NULLS LAST) AS up,
             row_number() OVER (PARTITION BY product_id ORDER BY listed_at DESC, price DESC NULLS LAST, category_code DESC NULLS LAST) AS down,
             count(*) OVER (PARTITION BY product_id) AS listings FROM c)
SELECT a.product_id, a.listings, a.listed_at AS first_listed_at, a.category_code AS first_category_code, a.price AS first_price,
       b.listed_at AS last_listed_at, b.category_code AS last_category_code, b.price AS last_price
FROM r a JOIN r b USING (product_id) WHERE a.up = 1 AND b.down = 1 AND a.listings > 1
"""

# Reference SQL (DuckDB) for the product dimension derived from all lake events:
# per attribute, the present value on the latest row, the greatest value on ties.
BUILD_PRODUCTS_SQL = """
WITH e AS (SELECT product_id, event_time, category_code, brand,
                  CASE WHEN isnan(price) THEN NULL ELSE price END AS price
           FROM event_lake WHERE product_id IS NOT NULL)
SELECT product_id,
       arg_max(category_code, (event_time, category_code)) FILTER (WHERE category_code IS NOT NULL) AS category_code,
       arg_max(brand, (event_time, brand)) FILTER (WHERE brand IS NOT NULL) AS brand,
       arg_max(price, (event_time, price)) FILTER (WHERE price IS NOT NULL) AS price
FROM e GROUP BY product_id
"""

# Reference SQL for distinct valid user ids of the delivered lines.
DISTINCT_USER_IDS_SQL = """
SELECT DISTINCT CAST(trim(user_id) AS BIGINT) AS user_id
FROM raw_events
WHERE regexp_full_match(trim(user_id), '-?[0-9]+') AND try_cast(trim(user_id) AS BIGINT) IS NOT NULL
  AND user_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                      '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
"""

# Reference SQL for ids on several rows of the newest snapshot.
DUPLICATE_USER_IDS_SQL = """
WITH u AS (SELECT * EXCLUDE (snapshot_date) FROM user_snapshots
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_snapshots) AND id IS NOT NULL),
r AS (SELECT id, count(*) AS rows FROM u GROUP BY id HAVING count(*) >= 2),
p AS (SELECT id, count(*) AS profiles FROM (SELECT DISTINCT * FROM u) GROUP BY id)
SELECT id, CAST(rows AS BIGINT) AS rows, CAST(profiles AS BIGINT) AS profiles FROM r JOIN p USING (id)
"""

# Reference SQL for valid delivered ids that no user snapshot carries.
NEW_USER_IDS_SQL = """
WITH r AS (
  SELECT CASE WHEN user_id IS NULL OR user_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
              '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE trim(user_id) END AS u, arrived_at
  FROM raw_events
),
v AS (SELECT try_cast(u AS BIGINT) AS user_id, arrived_at FROM r
      WHERE regexp_full_match(u, '-?[0-9]+') AND try_cast(u AS BIGINT) IS NOT NULL)
SELECT user_id, CAST(count(*) AS BIGINT) AS lines, min(arrived_at) AS first_arrived FROM v
WHERE user_id NOT IN (SELECT id FROM user_snapshots WHERE id IS NOT NULL)
GROUP BY user_id
"""

# Reference SQL for ids added, removed or changed between the two newest snapshots.
SNAPSHOT_USER_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM user_snapshots ORDER BY 1 DESC LIMIT 2),
nw AS (SELECT DISTINCT * EXCLUDE (snapshot_date) FROM user_snapshots
       WHERE id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM d)),
od AS (SELECT DISTINCT * EXCLUDE (snapshot_date) FROM user_snapshots
       WHERE id IS NOT NULL AND snapshot_date = (SELECT min(snapshot_date) FROM d)),
diff AS (SELECT id FROM (SELECT * FROM nw EXCEPT SELECT * FROM od)
         UNION SELECT id FROM (SELECT * FROM od EXCEPT SELECT * FROM nw))
SELECT id, CASE WHEN id NOT IN (SELECT id FROM od) THEN 'added'
                WHEN id NOT IN (SELECT id FROM nw) THEN 'removed' ELSE 'changed' END AS change
FROM diff
"""

# Reference SQL for users present, added and removed at each snapshot date.
SNAPSHOT_GROWTH_SQL = """
WITH p AS (SELECT DISTINCT id, snapshot_date AS d FROM user_snapshots WHERE id IS NOT NULL),
s AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT snapshot_date AS d FROM user_snapshots))
SELECT s.d AS snapshot_date,
       CAST((SELECT count(*) FROM p WHERE p.d = s.d) AS BIGINT) AS users,
       CAST((SELECT count(*) FROM p WHERE p.d = s.d
             AND (s.prev IS NULL OR p.id NOT IN (SELECT id FROM p q WHERE q.d = s.prev))) AS BIGINT) AS added,
       CAST(CASE WHEN s.prev IS NULL THEN 0 ELSE
            (SELECT count(*) FROM p WHERE p.d = s.prev AND p.id NOT IN (SELECT id FROM p q WHERE q.d = s.d)) END
            AS BIGINT) AS removed
FROM s
"""
