"""The event lake (Parquet under ``year=YYYY/month=MM/day=DD``) and the versioned user lake
(Parquet under ``snapshot_date=YYYY-MM-DD``).

Reads rely on Spark's partition discovery, so filters on the date parts become
``PartitionFilters`` and skip whole folders. Writes cluster rows by day with a
rebalance hint, which lets adaptive execution split a heavy day over several tasks
and merge light ones, instead of one task (and one file) per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickprep.functions.parsing import as_date
from clickprep.schemas import DATE_PART_COLUMNS
from clickprep.session import ensure_utc, path_exists

DAY = DATE_PART_COLUMNS


def add_date_parts(df: DataFrame, column: str = "event_time") -> DataFrame:
    """Adds integer ``year``, ``month``, ``day`` of the (UTC) event time."""
    t = F.col(column)
    return df.withColumns({"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t)})


def day_date() -> Column:
    """The date made of the ``year``, ``month`` and ``day`` columns."""
    return F.make_date(F.col("year"), F.col("month"), F.col("day"))


def filter_days(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose ``year/month/day`` date lies in ``[start, end]`` (either bound optional).

    Besides the exact date test, bounds on ``year`` alone are added: they are simple
    comparisons, so they reach the Parquet reader even for an unpartitioned file,
    while on a partitioned lake the whole predicate prunes folders.
    """
    cond = F.lit(True)
    if start is not None:
        s = as_date(start)
        cond = cond & (F.col("year") >= s.year) & (day_date() >= F.lit(s))
    if end is not None:
        e = as_date(end)
        cond = cond & (F.col("year") <= e.year) & (day_date() <= F.lit(e))
    return df.filter(cond)


def scan_event_partitions(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Reads the lake's events for the days in ``[start, end]``, all columns unchanged."""
    return filter_days(spark.read.parquet(root), start, end)


def latest_snapshot(users: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """The rows of the greatest snapshot date, without the date column.

    The greatest date is a scalar subquery of the same plan; on a partitioned user
    lake Spark evaluates it first and reads only that snapshot's folder.
    """
    newest = users.select(F.max(column)).scalar()
    return users.filter(F.col(column) == newest).drop(column)


def scan_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Reads only the newest snapshot of a user lake, without its date column."""
    return latest_snapshot(spark.read.parquet(root))


def _path_parts(df: DataFrame) -> DataFrame:
    """Date parts as zero-padded text, so folders read ``month=03/day=07``."""
    return df.withColumns({
        "year": F.col("year").cast("string"),
        "month": F.lpad(F.col("month").cast("string"), 2, "0"),
        "day": F.lpad(F.col("day").cast("string"), 2, "0"),
    })


def _write_days(df: DataFrame, root: str, mode: str, dynamic: bool = False) -> None:
    ensure_utc(df.sparkSession)
    w = (_path_parts(df).hint("rebalance", *DAY).write.mode(mode)
         .option("maxRecordsPerFile", 5_000_000))
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy(*DAY).parquet(root)


def day_list(spark: SparkSession, root: str, part: str | None = None) -> list[tuple[int, int, int]]:
    """The ``(year, month, day)`` folders of the lake, from a directory listing.

    With ``part``, only those of days that hold a folder of this name.

    Only folder names are read (one entry per day held, like Spark's own partition
    discovery), so the cost does not grow with the files inside each day.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/year=*/month=*/day=*{f'/{part}' if part else ''}")
    statuses = pattern.getFileSystem(conf).globStatus(pattern) or []
    days = set()
    for st in statuses:
        if not st.isDirectory():
            continue
        path = st.getPath().getParent() if part else st.getPath()
        d, m, y = path.getName(), path.getParent().getName(), path.getParent().getParent().getName()
        days.add((int(y.split("=", 1)[1]), int(m.split("=", 1)[1]), int(d.split("=", 1)[1])))
    return sorted(days)


def lake_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(year, month, day)`` already in the lake; empty when there is no lake."""
    return _days_frame(spark, day_list(spark, root))


def _days_frame(spark: SparkSession, days: list[tuple[int, int, int]]) -> DataFrame:
    return spark.createDataFrame(days, "year int, month int, day int")


def _day_key() -> Column:
    return F.col("year") * 10000 + F.col("month") * 100 + F.col("day")


def append_new_days(events: DataFrame, root: str) -> DataFrame:
    """Appends the events of days the lake lacks; days it already holds are skipped whole.

    A late row for a day already written is therefore not stored (see ``skipped_rows``).
    Creates the lake on the first run. Returns ``(year, month, day, rows)`` for the
    days this call wrote, read back from the lake. Assumes a single writer.
    """
    spark = events.sparkSession
    before = day_list(spark, root)
    dated = add_date_parts(events) if "year" not in events.columns else events
    # One row per calendar day held: a small table whose size is bounded by the calendar.
    existing = F.broadcast(_days_frame(spark, before))
    fresh = dated.join(existing, DAY, "left_anti")
    _write_days(fresh, root, "append")
    return days_written_since(spark, root, before)


def days_written_since(spark: SparkSession, root: str, before: list[tuple[int, int, int]]) -> DataFrame:
    """Rows per day of the days that were not in ``before``.

    The day test is a partition filter, so only the new day folders are opened.
    """
    if not day_list(spark, root):
        return spark.createDataFrame([], "year int, month int, day int, rows bigint")
    lake = spark.read.parquet(root)
    if before:
        lake = lake.filter(~_day_key().isin([y * 10000 + m * 100 + d for y, m, d in before]))
    return lake.groupBy(*[F.col(c).cast("int").alias(c) for c in DAY]).agg(F.count("*").alias("rows"))


def skipped_rows(events: DataFrame, lake: DataFrame) -> DataFrame:
    """Per existing lake day, the new event rows a skip-existing load discards."""
    days = lake.select(*DAY).distinct()
    dated = add_date_parts(events)
    return dated.join(days, DAY, "left_semi").groupBy(*DAY).agg(F.count("*").alias("rows"))


def reprocess_days(events: DataFrame, root: str) -> None:
    """Replaces exactly the lake days present in ``events``; other days stay as they are."""
    dated = add_date_parts(events) if "year" not in events.columns else events
    _write_days(dated, root, "overwrite", dynamic=True)


def reprocess_report(events: DataFrame, root: str) -> DataFrame:
    """Overwrites the days present in ``events``, then reports every lake day:
    ``(year, month, day, rows, source)`` with ``source`` = ``new`` for replaced days."""
    spark = events.sparkSession
    dated = add_date_parts(events) if "year" not in events.columns else events
    reprocess_days(dated, root)
    touched = dated.select(*DAY).distinct().withColumn("_new", F.lit(True))
    lake = spark.read.parquet(root).select(*[F.col(c).cast("int").alias(c) for c in DAY])
    days = lake.groupBy(*DAY).agg(F.count("*").alias("rows"))
    return (days.join(touched, DAY, "left")
            .select(*DAY, "rows", F.when(F.col("_new"), "new").otherwise("kept").alias("source")))


def write_event_partitions(events: DataFrame, root: str, reprocess: bool = False) -> DataFrame | None:
    """Skip-existing append by default; with ``reprocess`` days present are overwritten."""
    if reprocess:
        reprocess_days(events, root)
        return None
    return append_new_days(events, root)


def snapshot_path(root: str, as_of) -> str:
    """The folder of the snapshot dated ``as_of`` below ``root``."""
    return f"{root.rstrip('/')}/snapshot_date={as_date(as_of).isoformat()}"


def write_user_snapshot(users: DataFrame, root: str, as_of) -> bool:
    """Writes all users under ``snapshot_date=<as_of>`` unless that snapshot exists.

    Returns whether anything was written; an existing snapshot is never modified.
    """
    spark = users.sparkSession
    path = snapshot_path(root, as_of)
    if path_exists(spark, path):
        return False
    ensure_utc(spark)
    users.drop("snapshot_date").write.mode("errorifexists").parquet(path)
    return True


def snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per snapshot date in the user lake."""
    return spark.read.parquet(root).groupBy("snapshot_date").agg(F.count("*").alias("rows"))


def stage_user_lake(users: DataFrame, root: str) -> None:
    """Writes a table carrying ``snapshot_date`` as a user lake, one folder per date."""
    users.write.mode("overwrite").partitionBy("snapshot_date").parquet(root)


def stage_event_lake(events: DataFrame, root: str) -> None:
    """Writes a table carrying ``year, month, day`` as an event lake."""
    _write_days(events, root, "overwrite")
