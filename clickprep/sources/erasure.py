"""Erasing rows of given keys from a partitioned lake, rewriting only the partitions that hold them.

An erasure first stores what is to remain of the touched partitions, and then their list, in
``_erasure`` below the lake, which reads of the lake skip. Only then are partitions replaced.
If the job stops before the list is stored, the lake is as it was; if it stops later, the next
erasure of the lake first completes the replacement. No other job may write to the lake meanwhile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickprep.session import ensure_utc, path_exists
from clickprep.sources.lake import DAY

REPORT = "partition string, erased bigint, kept bigint"


def departed_users(users: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Ids that some snapshot holds, but not the newest one."""
    newest = users.select(F.max(column)).scalar()
    known = users.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(column).alias("last"))
    return known.where(F.col("last") < newest).select("id")


def _folder(columns: Sequence[str]) -> Column:
    """A row's partition as its path: ``year=2024/month=02/day=01``."""
    text = [F.lpad(F.col(c).cast("string"), 2, "0") if c in ("month", "day") else F.col(c).cast("string") for c in columns]
    return F.concat_ws("/", *[F.concat(F.lit(f"{c}="), t) for c, t in zip(columns, text)])


def _replace_partitions(spark: SparkSession, root: str, report: list) -> None:
    """Puts the stored rows in place of the listed partitions. Doing it again changes nothing."""
    stored = spark.read.parquet(f"{root}/_erasure/rows")
    for partition, _, kept in report:
        rows = stored.where(F.col("_partition") == partition).drop("_partition") if kept else stored.drop("_partition").limit(0)
        # Spark writes the new files in full before it drops the old ones.
        rows.write.mode("overwrite").option("maxRecordsPerFile", 5_000_000).parquet(f"{root}/{partition}")


def complete_erasure(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """Completes an interrupted erasure of the lake, if there is one, and returns its partitions."""
    ensure_utc(spark)
    root = root.rstrip("/")
    if not path_exists(spark, f"{root}/_erasure/partitions/_SUCCESS"):
        return []
    report = [tuple(r) for r in spark.read.schema(REPORT).parquet(f"{root}/_erasure/partitions").collect()]
    if report:
        _replace_partitions(spark, root, report)
        _finish(spark, root)
    return report


def erase_keys(spark: SparkSession, root: str, key: str, ids: DataFrame, partitioned_by: Sequence[str] = DAY) -> list[tuple[str, int, int]]:
    """Erases the rows of the lake at ``root`` whose ``key`` is in ``ids (id)``.

    Returns ``(partition, erased, kept)`` for each partition rewritten. Other partitions keep
    their files, and rows without a key stay. An interrupted erasure must be completed first.
    """
    ensure_utc(spark)
    root = root.rstrip("/")
    lake = spark.read.parquet(root)
    leaving = ids.select(F.col("id").alias(key)).distinct().withColumn("_leaves", F.lit(True))
    counted = lake.groupBy(*partitioned_by, key).agg(F.count("*").alias("n")).join(leaving, key, "left")
    # One row for each partition that is rewritten, bounded by the lake's calendar.
    touched = [tuple(r) for r in counted.groupBy(_folder(partitioned_by).alias("partition")).agg(
        F.sum(F.when(F.col("_leaves"), F.col("n")).otherwise(0)).alias("erased"),
        F.sum(F.when(F.col("_leaves"), 0).otherwise(F.col("n"))).alias("kept")).where("erased > 0").collect()]
    if touched:
        marked = lake.withColumn("_partition", _folder(partitioned_by))
        staying = marked.where(F.col("_partition").isin([t[0] for t in touched])).join(leaving, key, "left_anti")
        (staying.select(*[c for c in lake.columns if c not in partitioned_by], "_partition").hint("rebalance", "_partition")
         .write.mode("overwrite").partitionBy("_partition").parquet(f"{root}/_erasure/rows"))
        spark.createDataFrame(touched, REPORT).coalesce(1).write.mode("overwrite").parquet(f"{root}/_erasure/partitions")
        _replace_partitions(spark, root, touched)
        _finish(spark, root)
    return touched


def _finish(spark: SparkSession, root: str) -> None:
    """Marks the erasure as complete and empties its stored rows."""
    for name in ("partitions", "rows"):
        spark.createDataFrame([], REPORT).write.mode("overwrite").parquet(f"{root}/_erasure/{name}")


def erase_departed_users(spark: SparkSession, event_root: str, user_root: str) -> DataFrame:
    """Erases the events and old profiles of users who are gone from the newest snapshot.

    Profiles go last, as they tell who has left: a run that stops midway is completed by the
    next one. Returns ``(table, partition, erased, kept)`` for each partition rewritten, those
    of an interrupted run included.
    """
    lakes = {"event_lake": (event_root, "user_id", DAY), "user_snapshots": (user_root, "id", ["snapshot_date"])}
    done = [(table, *part) for table, (root, _, _) in lakes.items() for part in complete_erasure(spark, root)]
    gone = departed_users(spark.read.parquet(user_root))
    for table, (root, key, partitioned_by) in lakes.items():
        done += [(table, *part) for part in erase_keys(spark, root, key, gone, partitioned_by)]
    return spark.createDataFrame(done, f"table string, {REPORT}")
