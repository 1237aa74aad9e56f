"""Incremental event ingestion with a lateness bound measured on arrival order.

A delivered line passes when its price and time pass the batch-ingestion rules. A
passing line is *late*, and dropped, when its event time is more than ``lateness``
before the greatest event time among passing lines that arrived strictly earlier
(``arrived_at``). Surviving lines are appended once: a later copy of a kept row adds
nothing.

Spark's own watermark advances once per micro-batch, so its result would depend on
how files are grouped into batches. Here the bound is computed from ``arrived_at``
itself, which makes the output identical for any batching and across restarts:

* the carried state is three timestamps per batch (last arrival time, greatest
  event time at it, greatest event time before it), stored per batch id;
* within a batch, each arrival time's bound is a running maximum over the batch's
  arrival times (one value per delivered file group, bounded by the trigger size);
* repeats are removed against the rows kept earlier for the days of the batch's own new
  rows, as equal rows fall on one day. Nothing is carried along: what a batch writes
  depends on its own rows alone. New and kept rows meet in one grouping, so neither is
  ever sent whole to the driver or to every executor.

Every write is keyed by the batch id (overwrite of that batch's folders), so a batch
replayed after a failure replaces its own output instead of duplicating it.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickprep.functions.parsing import strip_unicode
from clickprep.operators.cleaning import first_failed_rule, ingestion_rules
from clickprep.schemas import DATE_PART_COLUMNS, EVENT_COLUMNS, RAW_EVENT_SCHEMA
from clickprep.session import path_exists
from clickprep.sources.headed import read_headed_csv
from clickprep.sources.lake import day_list
from clickprep.sources.raw import parse_raw_events

STREAM_REASONS = ("price", "time", "late", "duplicate", "kept")


def read_landing(spark: SparkSession, landing: str, fmt: str = "parquet", files_per_batch: int = 64,
                 bytes_per_batch: int | None = None) -> DataFrame:
    """New delivered files in ``landing`` as a stream, oldest first, with the raw schema.

    ``bytes_per_batch`` bounds a micro-batch by the size of its files instead of their number,
    so that many small deliveries share one and few large ones don't.

    CSV files hold the event columns in an order of their own, named by their headers; one
    without a price or a time column makes the stream fail. Their name and modification time
    stand for ``source_file`` and ``arrived_at``.
    """
    bound = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {"maxFilesPerTrigger": files_per_batch}
    reader = spark.readStream.options(**bound).option("latestFirst", False)
    if fmt == "csv":
        optional = [c for c in EVENT_COLUMNS if c not in ("price", "event_time")]
        return read_headed_csv(spark, landing, EVENT_COLUMNS, optional, reader, width=len(EVENT_COLUMNS))
    return reader.schema(RAW_EVENT_SCHEMA).format(fmt).load(landing)


def new_events(passing: DataFrame, kept: DataFrame | None) -> DataFrame:
    """The distinct events of ``passing`` that ``kept`` lacks, nulls equal, with the file that first delivered each.

    Both sides are grouped together by the event columns, so the work is spread over the
    executors however many rows are kept.
    """
    first = F.struct(F.unix_micros("arrived_at").alias("arrived"), "source_file").alias("_first")
    rows = passing.select(*EVENT_COLUMNS, first, F.lit(False).alias("_kept"))
    if kept is not None:
        rows = rows.unionByName(kept.select(*EVENT_COLUMNS, F.lit(True).alias("_kept")), allowMissingColumns=True)
    return (rows.groupBy(*EVENT_COLUMNS).agg(F.min("_first")["source_file"].alias("source_file"), F.max("_kept").alias("_kept"))
            .filter(~F.col("_kept")).drop("_kept"))


class EventBatchWriter:
    """``foreachBatch`` handler doing the cleaning, lateness, de-duplication and writes.

    Per batch id it writes: the new rows into ``events`` (partitioned by day and batch, with
    the file that first delivered each), the funnel counts, hourly partial counts and the
    carried bound state. Nothing reads the whole output.
    """

    def __init__(self, output: str, as_of, lateness: _dt.timedelta):
        self.output = output.rstrip("/")
        self.as_of = as_of
        self.lateness = lateness
        self.lateness_us = int(lateness / _dt.timedelta(microseconds=1))

    @property
    def events_dir(self):
        return f"{self.output}/events"

    def _batch_dir(self, kind: str, batch_id: int) -> str:
        return f"{self.output}/_{kind}/batch={batch_id}"

    def _previous(self, spark: SparkSession, batch_id: int):
        """The state row of the latest earlier batch.

        Micro-batch ids are consecutive, so the previous batch's folder is read
        directly; only when it is missing are the state folders listed.
        """
        if batch_id == 0:
            return None
        direct = self._batch_dir("state", batch_id - 1)
        if path_exists(spark, direct):
            return spark.read.parquet(direct).first()
        root = f"{self.output}/_state"
        if not path_exists(spark, root):
            return None
        return spark.read.parquet(root).filter(F.col("batch") < batch_id).orderBy(F.desc("batch")).first()

    def _day_dir(self, year: int, month: int, day: int) -> str:
        return f"{self.events_dir}/year={year}/month={month:02d}/day={day:02d}"

    def _kept_before(self, spark: SparkSession, days: set[tuple[int, int, int]], batch_id: int) -> DataFrame | None:
        """The rows that earlier batches kept for ``days``."""
        held = set(day_list(spark, self.events_dir)) if batch_id else set()
        paths = [self._day_dir(*day) for day in sorted(held & days)]
        if not paths:
            return None
        return spark.read.option("basePath", self.events_dir).parquet(*paths).where(F.col("batch") < batch_id).select(*EVENT_COLUMNS)

    def _written(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Time and type of the events that this batch has written."""
        schema, part = "event_time timestamp, event_type string", f"batch={batch_id}"
        paths = [f"{self._day_dir(*day)}/{part}" for day in day_list(spark, self.events_dir, part)]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reason = first_failed_rule(ingestion_rules(self.as_of))
        parsed = parse_raw_events(batch).withColumn("_reason", reason).persist()
        try:
            self._process(spark, parsed, batch_id)
        finally:
            parsed.unpersist()

    def _process(self, spark: SparkSession, parsed: DataFrame, batch_id: int) -> None:
        prev = self._previous(spark, batch_id)
        before = prev["max_before"] if prev is not None else None

        # Greatest passing event time per arrival time in this batch, plus the carried
        # last group: one row per delivered file group, bounded by the trigger size.
        # Times are carried as microseconds since 1970, which no time zone can shift.
        groups = {r["arrived"]: r["gmax"] for r in parsed.filter(F.col("_reason").isNull())
                  .groupBy(F.unix_micros("arrived_at").alias("arrived")).agg(F.max(F.unix_micros("event_time")).alias("gmax")).collect()}
        if prev is not None and prev["last_arrived"] is not None:
            last = prev["last_arrived"]
            groups[last] = max(v for v in (groups.get(last), prev["max_at_last"]) if v is not None)
        bounds, running = [], before
        for arrived in sorted(groups):
            bounds.append((arrived, running))
            running = groups[arrived] if running is None else max(running, groups[arrived])

        # Lateness per line.
        bound_rows = spark.createDataFrame(bounds, "_arrived bigint, _prior bigint")
        lines = parsed.join(F.broadcast(bound_rows), F.unix_micros("arrived_at") == F.col("_arrived"), "left")
        late = F.unix_micros("event_time") < F.col("_prior") - F.lit(self.lateness_us)
        lines = lines.withColumn("_reason", F.coalesce(F.col("_reason"), F.when(late, F.lit("late"))))
        # One row for each reason, and for each day among the passing lines.
        counts, days = Counter(), set()
        passes = F.col("_reason").isNull()
        for reason, *day, n in lines.groupBy("_reason", *[F.when(passes, part("event_time")) for part in (F.year, F.month, F.dayofmonth)]).count().collect():
            counts[reason] += n
            if reason is None:
                days.add(tuple(day))

        dated = new_events(lines.filter(passes), self._kept_before(spark, days, batch_id)).withColumns({
            "year": F.year("event_time").cast("string"),
            "month": F.lpad(F.month("event_time").cast("string"), 2, "0"),
            "day": F.lpad(F.dayofmonth("event_time").cast("string"), 2, "0"),
            "batch": F.lit(batch_id),
        })
        (dated.hint("rebalance", *DATE_PART_COLUMNS)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*DATE_PART_COLUMNS, "batch").parquet(self.events_dir))

        # The new events are counted where they were written, so they are found only once.
        written = self._written(spark, batch_id)
        kept_n = written.count()
        funnel = [*[(reason, counts[reason]) for reason in ("price", "time", "late")],
                  ("duplicate", counts[None] - kept_n), ("kept", kept_n)]
        (spark.createDataFrame(funnel, "reason string, rows bigint").coalesce(1)
         .write.mode("overwrite").parquet(self._batch_dir("funnel", batch_id)))
        (written.select(F.date_trunc("hour", "event_time").alias("window_start"),
                        F.lower(strip_unicode("event_type")).alias("event_type"))
         .filter(F.col("event_type").isNotNull())
         .groupBy("window_start", "event_type").agg(F.count("*").alias("events"))
         .write.mode("overwrite").parquet(self._batch_dir("hourly", batch_id)))

        # The state carried to the next batch.
        if groups:
            last = max(groups)
            older = [v for k, v in groups.items() if k < last] + ([before] if before is not None else [])
            state = (last, groups[last], max(older) if older else None)
        else:
            state = (prev["last_arrived"], prev["max_at_last"], before) if prev is not None else (None, None, None)
        (spark.createDataFrame([state], "last_arrived bigint, max_at_last bigint, max_before bigint")
         .coalesce(1).write.mode("overwrite").parquet(self._batch_dir("state", batch_id)))


def start_event_ingestion(spark: SparkSession, landing: str, output: str, checkpoint: str, as_of,
                          lateness: _dt.timedelta = _dt.timedelta(hours=24), fmt: str = "parquet",
                          files_per_batch: int = 64, available_now: bool = True,
                          processing_time: str | None = None, bytes_per_batch: int | None = None) -> StreamingQuery:
    """Starts the incremental ingestion of ``landing`` into ``output``.

    With ``available_now`` the stream processes every file present, then stops;
    otherwise it polls on ``processing_time``. A micro-batch takes ``files_per_batch`` files,
    or ``bytes_per_batch`` bytes of files when given.
    """
    writer = (read_landing(spark, landing, fmt, files_per_batch, bytes_per_batch).writeStream
              .foreachBatch(EventBatchWriter(output, as_of, lateness))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def stream_events(spark: SparkSession, output: str) -> DataFrame:
    """The cleaned rows written so far, in the nine event columns."""
    return spark.read.parquet(f"{output.rstrip('/')}/events").select(*EVENT_COLUMNS)


def delivered_events(spark: SparkSession, output: str) -> DataFrame:
    """The cleaned rows written so far, with the file that first delivered each.

    Among files that arrive together in one micro-batch, the smallest name counts.
    """
    return spark.read.parquet(f"{output.rstrip('/')}/events").select(*EVENT_COLUMNS, "source_file")


def stream_day_counts(spark: SparkSession, output: str) -> DataFrame:
    """Rows per lake day written by the stream."""
    lake = spark.read.parquet(f"{output.rstrip('/')}/events")
    return lake.groupBy(*[F.col(c).cast("int").alias(c) for c in DATE_PART_COLUMNS]).agg(F.count("*").alias("rows"))


def stream_funnel(spark: SparkSession, output: str) -> DataFrame:
    """Lines per reason over all batches: price, time, late, duplicate, kept."""
    per_batch = spark.read.parquet(f"{output.rstrip('/')}/_funnel")
    totals = per_batch.groupBy("reason").agg(F.sum("rows").alias("rows"))
    names = spark.createDataFrame([(r, i) for i, r in enumerate(STREAM_REASONS)], "reason string, _o int")
    return (names.join(totals, "reason", "left")
            .select("reason", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def stream_hourly_event_types(spark: SparkSession, output: str) -> DataFrame:
    """Events per hour window and normalised type over the cleaned rows of all batches."""
    partials = spark.read.parquet(f"{output.rstrip('/')}/_hourly")
    return (partials.groupBy("window_start", "event_type")
            .agg(F.sum("events").cast("bigint").alias("events")))
