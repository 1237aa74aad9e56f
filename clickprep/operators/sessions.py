"""What belongs together in a session: related products, and the way from a view to a purchase.

A session is all valid events with the same ``user_session``. Blank sessions are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickprep.functions.parsing import strip_unicode
from clickprep.operators.cleaning import CLEAN_EVENTS_SQL, apply_rules, validation_event_rules

# Products of one session that are paired in one task.
PART_PRODUCTS = 256


def session_events(events: DataFrame, as_of) -> DataFrame:
    """Valid events that belong to a session. Repeats stay, as no result here depends on them."""
    return apply_rules(events, validation_event_rules(as_of)).where(strip_unicode("user_session") != "")


def _kinds(held: DataFrame, k: int) -> DataFrame:
    """Products found in exactly the same sessions form one kind, named by the smallest of them.

    A kind is recognised by the number of its sessions and two hashes over them, which every
    task adds up on its own. ``first_members`` are the ``k + 1`` smallest products.
    """
    marks = [F.bit_xor(F.xxhash64("user_session", F.lit(seed))).alias(f"_mark{seed}") for seed in (1, 2)]
    products = held.groupBy("product_id").agg(F.count("*").alias("n"), *marks)
    ordered = Window.partitionBy("n", "_mark1", "_mark2").orderBy("product_id")
    whole = Window.partitionBy("n", "_mark1", "_mark2")
    placed = products.withColumn("_place", F.row_number().over(ordered)).withColumn("kind", F.min("product_id").over(whole))
    first = F.sort_array(F.collect_list(F.when(F.col("_place") <= k + 1, F.col("product_id"))).over(whole))
    return placed.select("product_id", "n", "kind", first.alias("first_members"))


def _shared_sessions(held: DataFrame, part_products: int) -> DataFrame:
    """``(a, b, sessions)`` for each two kinds ``a < b`` that meet in a session.

    The kinds of a large session are dealt into parts, and every two parts meet in a group of
    their own, so that no task pairs all of them.
    """
    parts = F.greatest(F.ceil(F.count("*").over(Window.partitionBy("user_session")) / part_products), F.lit(1)).cast("int")
    placed = (held.withColumn("_parts", parts).withColumn("part", F.pmod(F.xxhash64("kind"), F.col("_parts")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
              .select("user_session", "kind", "part", F.least("part", "_other").alias("low"), F.greatest("part", "_other").alias("high")))
    group = ["user_session", "low", "high"]
    a = placed.select(*group, F.col("kind").alias("a"), F.col("part").alias("part_a"))
    b = placed.select(*group, F.col("kind").alias("b"), F.col("part").alias("part_b"))
    # Two kinds of one part meet in each of its groups, but count in the part's own.
    return (a.join(b, group).where("a < b and (part_a != part_b or low = high)")
            .groupBy("a", "b").agg(F.count("*").alias("sessions")))


def related_products(events: DataFrame, as_of, k: int = 10, part_products: int = PART_PRODUCTS) -> DataFrame:
    """The ``k`` products most alike to each product, by the sessions that hold them.

    ``similarity`` is the number of sessions with both over the number with at least one. Equal
    similarities are ordered by product id, also at the cut. Products of the same sessions are
    compared once, as one kind: what one very long session alone holds makes no pairs.
    """
    held = (session_events(events, as_of).where(F.col("product_id").isNotNull()).select("user_session", "product_id").distinct())
    kinds = _kinds(held, k)
    named = kinds.where("product_id = kind").select("kind", "n", "first_members")
    in_session = held.join(named.select("kind"), F.col("product_id") == F.col("kind")).select("user_session", "kind")
    pairs = _shared_sessions(in_session, part_products)
    both = pairs.select("a", "b", "sessions").union(pairs.select("b", "a", "sessions")).toDF("kind", "other", "sessions")
    others = named.select(F.col("kind").alias("other"), F.col("n").alias("other_n"), "first_members")
    alike = (both.join(named.select("kind", "n"), "kind").join(others, "other")
             .withColumn("similarity", F.col("sessions") / (F.col("n") + F.col("other_n") - F.col("sessions"))))
    # The best k products lie in the best k kinds: each kind before another offers a product that goes first.
    best = Window.partitionBy("kind").orderBy(F.desc("similarity"), "other")
    row = F.struct(F.lit(-1.0) * F.col("similarity"), F.col("product"), "sessions", "similarity")
    lists = (alike.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k)
             .withColumn("product", F.explode(F.slice("first_members", 1, k)))
             .groupBy("kind").agg(F.slice(F.sort_array(F.collect_list(row)), 1, k).alias("others")))
    own = F.transform(F.filter("first_members", lambda p: p != F.col("product_id")),
                      lambda p: F.struct(p.alias("product"), F.col("n").alias("sessions"), F.lit(1.0).alias("similarity")))
    other = F.transform(F.coalesce("others", F.array().cast(lists.schema["others"].dataType)), lambda o: F.struct(o["product"], o["sessions"], o["similarity"]))
    ranked = kinds.join(lists, "kind", "left").select("product_id", F.posexplode(F.slice(F.concat(own, other), 1, k)).alias("place", "found"))
    return ranked.select("product_id", (F.col("place") + 1).alias("rank"), F.col("found.product").alias("related_product_id"),
                         F.col("found.sessions").alias("sessions"), F.col("found.similarity").alias("similarity"))


def session_funnel_daily(events: DataFrame, as_of) -> DataFrame:
    """Per day, the sessions that viewed a page, then filled the cart, then bought.

    A session counts on the UTC day of its first event. Equal times are in order. No session's
    events are collected: a first aggregate finds the first view and the last purchase, a
    second one, over the cart events alone, the first cart after that view.
    """
    valid = session_events(events, as_of)
    time_of = lambda kind: F.when(F.col("event_type") == kind, F.col("event_time"))
    sessions = valid.groupBy("user_session").agg(F.min("event_time").alias("began"), F.min(time_of("page_view")).alias("viewed"),
                                                 F.max(time_of("purchase")).alias("bought"))
    carts = (valid.where("event_type = 'add_to_cart'").select("user_session", "event_time").distinct()
             .join(sessions.where("viewed is not null").select("user_session", "viewed"), "user_session").where("event_time >= viewed")
             .groupBy("user_session").agg(F.min("event_time").alias("carted")))
    steps = sessions.join(carts, "user_session", "left")
    return steps.groupBy(F.to_date("began").alias("day")).agg(
        F.count("*").alias("sessions"), F.count("viewed").alias("viewed"), F.count("carted").alias("carted"),
        F.count_if(F.col("bought") >= F.col("carted")).alias("purchased")).withColumn("conversion", F.col("purchased") / F.col("sessions"))


_SESSION_EVENTS_SQL = f"SELECT * FROM ({CLEAN_EVENTS_SQL}) WHERE NOT regexp_full_match(user_session, '[\\s\\x{{85}}\\p{{Z}}]*')"

# Reference SQL (DuckDB): all pairs of products in a session, and the ten most alike of each.
RELATED_PRODUCTS_SQL = f"""
WITH h AS (SELECT DISTINCT user_session, product_id FROM ({_SESSION_EVENTS_SQL}) WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS sessions
      FROM h a JOIN h b ON a.user_session = b.user_session AND a.product_id <> b.product_id GROUP BY 1, 2),
s AS (SELECT a, b, sessions, sessions / (x.n + y.n - sessions) AS similarity FROM p JOIN n x ON x.product_id = a JOIN n y ON y.product_id = b)
SELECT a AS product_id, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INTEGER) AS rank,
       b AS related_product_id, sessions, similarity
FROM s QUALIFY rank <= 10
"""

# Reference SQL for the sessions of each day that take the three steps in order.
SESSION_FUNNEL_DAILY_SQL = f"""
WITH e AS ({_SESSION_EVENTS_SQL}),
s AS (SELECT user_session, min(event_time) AS began, min(event_time) FILTER (WHERE event_type = 'page_view') AS viewed FROM e GROUP BY 1),
c AS (SELECT s.*, (SELECT min(e.event_time) FROM e WHERE e.user_session = s.user_session AND e.event_type = 'add_to_cart'
                   AND e.event_time >= s.viewed) AS carted FROM s),
b AS (SELECT c.*, (SELECT count(*) FROM e WHERE e.user_session = c.user_session AND e.event_type = 'purchase' AND e.event_time >= c.carted) > 0 AS bought FROM c)
SELECT CAST(began AS DATE) AS day, count(*) AS sessions, count(viewed) AS viewed, count(carted) AS carted,
       count(*) FILTER (WHERE bought) AS purchased, count(*) FILTER (WHERE bought) / count(*) AS conversion
FROM b GROUP BY 1
"""
