"""User ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickprep.functions.parsing import strip_unicode
from clickprep.operators.components import connected_components


def linked_user_ids(users: DataFrame, shared: str = "ssn") -> DataFrame:
    """Groups of ids whose profiles have the same ``shared`` value, directly or through other ids.

    Returns one row per id with its ``group_id``, the smallest id of the group, and the group's size.
    All profiles of an id count; a blank value links nothing. Each id is linked to the smallest one
    with its value, so a value that very many ids share makes one link per id, not one per pair.
    """
    held = users.where(F.col("id").isNotNull()).select("id", F.col(shared).alias("value")).distinct()
    told = held.where(strip_unicode("value") != "")
    least = told.groupBy("value").agg(F.min("id").alias("b"), F.count("*").alias("ids")).where("ids > 1")
    links = told.join(least, "value").where("id != b").select(F.col("id").alias("a"), "b")
    groups = connected_components(links).toDF("id", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (held.select("id").distinct().join(groups.join(sizes, "group_id"), "id", "left")
            .select("id", F.coalesce("group_id", "id").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")))
