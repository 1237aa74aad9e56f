"""Embeddings of users and products, learned from weighted interactions."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickprep.operators.features import encode_event_weight
from clickprep.session import new_run_dir, shared_dir

RANK, ROUNDS, CONFIDENCE, PENALTY = 16, 8, 10.0, 0.05


def _numbered(values: DataFrame, folder: str) -> DataFrame:
    """The distinct values of a column with numbers from 0 on, stored so that they never change."""
    name = values.columns[0]
    values.distinct().withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    stored = values.sparkSession.read.parquet(folder)
    # The high bits are the number of the writing task: one count for each of them.
    part = F.shiftright("_place", 33).cast("int")
    sizes = stored.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts, total = [], 0
    for row in sizes:
        starts += (F.lit(row["part"]), F.lit(total))
        total += row["count"]
    start = F.create_map(*starts)[part] if starts else F.lit(0)
    return stored.select(name, (start + F.col("_place").bitwiseAND((1 << 33) - 1)).cast("int").alias("number"))


def train_recommender(events: DataFrame, output: str, rank: int = RANK, seed: int = 11) -> DataFrame:
    """Learns embeddings by factorising who interacted with what, and replaces the table at ``output``.

    A pair of user and product counts by its summed event weights. Returns ``(entity, id,
    embedding)``; the dot product of a user and a product tells how well they fit. Rows without
    a user or product are left out.
    """
    spark = events.sparkSession
    shared_dir(spark)
    run = new_run_dir(spark, "recommender")
    known = encode_event_weight(events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()))
    known.groupBy("user_id", "product_id").agg(F.sum("event_weight").alias("weight")).write.parquet(f"{run}/pairs")
    pairs = spark.read.parquet(f"{run}/pairs")
    users, products = [_numbered(pairs.select(c), f"{run}/{c}") for c in ("user_id", "product_id")]
    rated = (pairs.join(users.withColumnRenamed("number", "user"), "user_id").join(products.withColumnRenamed("number", "item"), "product_id")
             .select("user", "item", F.col("weight").cast("float").alias("weight")))
    found = [frame.select(F.lit(entity).alias("entity"), F.col(c).cast("string").alias("id"), "number")
             for entity, c, frame in (("user", "user_id", users), ("product", "product_id", products))]
    if pairs.isEmpty():
        embeddings = found[0].select("entity", "id", F.array().cast("array<float>").alias("embedding"))
    else:
        model = ALS(rank=rank, maxIter=ROUNDS, regParam=PENALTY, alpha=CONFIDENCE, implicitPrefs=True, userCol="user", itemCol="item",
                    ratingCol="weight", seed=seed).fit(rated)
        sides = [names.join(factors, F.col("number") == F.col("id_of")).select("entity", "id", F.col("features").alias("embedding"))
                 for names, factors in zip(found, (model.userFactors.withColumnRenamed("id", "id_of"), model.itemFactors.withColumnRenamed("id", "id_of")))]
        embeddings = sides[0].union(sides[1])
    embeddings.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
