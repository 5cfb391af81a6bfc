"""The trickle feed of newer flight lines: validation, exactly-once ingest, streamed statistics.

Feed rows are ``msg_id bigint, received_at timestamp_ntz, value string``.
Messages arrive at least once: a redelivered message repeats its ``msg_id``
with the same ``value`` and a later ``received_at``.  A message is one of:

* a header (value exactly the flight header): neither data nor a fault;
* a fault (null value or a line the report would reject), quarantined;
* a flight line, parsed into the flights-table columns.

Batch forms (:func:`feed_flights`, :func:`feed_faults`) keep the first copy
of each message.  :func:`start_feed_ingest` runs as a Structured Streaming query
with a checkpoint, so a stopped query resumes where it stopped.  Each
micro-batch becomes one numbered write (see :mod:`punctuality.sources.numbered`)
of three parts: new flights, new faults, and the route statistics of the new
flights.  The earliest copy of a message inside a micro-batch is kept, and
messages that earlier micro-batches stored are dropped by an anti-join with
their ids.  A replayed micro-batch that finished before is skipped.  Partial
statistics merge when they are read, so they are current after every
micro-batch.  No watermark is set: lines dated long before their receipt count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctuality.functions.checks import line_message, require
from punctuality.functions.fields import FLIGHT_HEADER, flight_date_of, flight_fault, split_once
from punctuality.operators.flights import FLIGHT_COLUMNS, flight_columns
from punctuality.operators.stats import merge_route_stats, route_stats
from punctuality.sources.numbered import NumberedWrites
from punctuality.sources.paths import is_file

FEED_SCHEMA = "msg_id bigint, received_at timestamp_ntz, value string"
# All parts of an ingested micro-batch; each part fills its own columns.
INGESTED_SCHEMA = (
    "msg_id bigint, received_at timestamp_ntz, origin_id int, dest_id int, delay double, "
    "is_cancelled boolean, is_delayed boolean, value string, fault string, "
    "max_delay double, n_flights bigint, n_delayed bigint, n_cancelled bigint, part string"
)
# Data below this size is rewritten when small files are gathered.
LARGE_BYTES = 64 << 30

FLIGHT_TABLE_COLUMNS = ("msg_id", "received_at", *FLIGHT_COLUMNS)
QUARANTINE_COLUMNS = ("msg_id", "received_at", "value", "fault")


def classify(messages: DataFrame) -> DataFrame:
    """Add ``kind`` (``header``, ``fault`` or ``data``), ``fault`` and the split ``fields``."""
    with_fields = messages.select("*", split_once("value").alias("fields"))
    fault = flight_fault("value", "fields")
    is_header = F.col("value").eqNullSafe(F.lit(FLIGHT_HEADER))
    return with_fields.select(
        "*",
        F.when(is_header, F.lit("header"))
        .when(fault.isNotNull(), F.lit("fault"))
        .otherwise(F.lit("data"))
        .alias("kind"),
        F.when(is_header, F.lit(None).cast("string")).otherwise(fault).alias("fault"),
    )


def first_flights(classified: DataFrame, **more: Column) -> DataFrame:
    """Well-formed flight messages of classified feed rows, one row per ``msg_id``.

    ``more`` names further columns, computed from the split line ``fields``.

    Copies of a message carry the same value, so they parse alike and the
    minimum of each column is the message's value.  Every typed column
    is fixed-width, so Spark runs a hash aggregation with partial
    aggregation, and the shuffle carries a few dozen bytes per message
    instead of the line text.
    """
    data = classified.where(F.col("kind") == "data").select(
        "msg_id", "received_at", *(c.alias(name) for name, c in more.items()), *flight_columns("fields")
    )
    return data.groupBy("msg_id").agg(
        F.min("received_at").alias("received_at"),
        *[F.min(c).alias(c) for c in (*more, *FLIGHT_COLUMNS)],
    )


def first_faults(classified: DataFrame) -> DataFrame:
    """Rejected messages of classified feed rows, one row per ``msg_id``, with their text."""
    faults = classified.where(F.col("kind") == "fault")
    return faults.groupBy("msg_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("value", "received_at").alias("value"),
        F.min_by("fault", "received_at").alias("fault"),
    )


def feed_flights(feed: DataFrame) -> DataFrame:
    """The feed's well-formed flight messages, each once at its earliest receipt."""
    return first_flights(classify(feed))


def feed_faults(feed: DataFrame) -> DataFrame:
    """The feed's rejected messages, each once, with the first fault that applies."""
    return first_faults(classify(feed))


def feed_fault_summary(feed: DataFrame) -> DataFrame:
    """Quarantined messages per receipt day and fault, each message once at its earliest receipt."""
    faults = feed_faults(feed)
    return faults.groupBy(F.to_date("received_at").alias("received_date"), "fault").agg(
        F.count(F.lit(1)).alias("n_messages")
    )


def late_feed_flights(feed: DataFrame, days: int = 2) -> DataFrame:
    """Per receipt day: flights, flights received more than ``days`` after their date, largest lag.

    The lag is the receipt date minus the flight date (field 5) in whole
    days; it is negative when the flight date lies after the receipt.  A
    flight date that is not a valid ``yyyy-MM-dd`` date fails the job.
    """
    data = classify(feed).where(F.col("kind") == "data")
    dated = data.select("msg_id", "value", "received_at", flight_date_of("fields").alias("flight_date"))
    checked = require(
        dated,
        F.col("flight_date").isNotNull(),
        line_message("flight", F.lit("bad_flight_date"), F.col("value")),
    )
    firsts = checked.groupBy("msg_id").agg(
        F.min("received_at").alias("received_at"), F.min("flight_date").alias("flight_date")
    )
    lagged = firsts.select(
        F.to_date("received_at").alias("received_date"),
        F.datediff(F.to_date("received_at"), F.col("flight_date")).alias("lag_days"),
    )
    return lagged.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("lag_days") > days).alias("n_late"),
        F.max("lag_days").alias("max_lag_days"),
    )


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed as a stream of Parquet files under ``path`` (a folder, or a single file).

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


class IngestedFeed:
    """The flights, rejected lines and route statistics ingested below ``table_dir``."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")
        self.writes = NumberedWrites(spark, f"{self.table_dir}/batches", INGESTED_SCHEMA)

    def _part(self, name: str) -> DataFrame:
        return self.writes.read().where(F.col("part") == name)

    def flights(self) -> DataFrame:
        """Each well-formed flight message once."""
        return self._part("flights").select(*FLIGHT_TABLE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Each rejected message once, with its text and fault."""
        return self._part("quarantine").select(*QUARANTINE_COLUMNS)

    def messages(self) -> DataFrame:
        """The rows of both tables, told apart by ``table_name``; columns of the other table are null."""
        rows = self.writes.read().where("part <> 'stats'")
        return rows.select(
            "msg_id", F.col("part").alias("table_name"), "received_at", *FLIGHT_COLUMNS, "value", "fault"
        )

    def route_stats(self) -> DataFrame:
        """The route statistics over all flights ingested so far."""
        return merge_route_stats(self._part("stats"))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the new messages of one micro-batch, exactly once; ids ascend from 0."""
        if batch_id <= self.writes.last():
            return
        classified = classify(batch)
        messages = (
            first_flights(classified)
            .withColumn("part", F.lit("flights"))
            .unionByName(first_faults(classified).withColumn("part", F.lit("quarantine")), allowMissingColumns=True)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            low, high = messages.agg(F.min("msg_id"), F.max("msg_id")).first()
            # The id range reaches the Parquet scan, which skips row groups outside it.
            # The stored ids are many and the batch's few, so those that matter are found first.
            stored = self.writes.read().where(F.col("msg_id").between(low, high)).select("msg_id")
            seen = stored.join(messages.select("msg_id"), "msg_id", "left_semi")
            new = messages.join(seen, "msg_id", "left_anti")
            self._write(new, route_stats(new.where("part = 'flights'")), batch_id, batch_id)
        finally:
            messages.unpersist()

    def _write(self, messages: DataFrame, stats: DataFrame, first: int, last: int) -> None:
        rows = messages.unionByName(stats.withColumn("part", F.lit("stats")), allowMissingColumns=True)
        self.writes.write(rows, first, last, partition_by=("part",))

    def compact(self, large_bytes: int = LARGE_BYTES) -> None:
        """Rewrite the small files of many micro-batches into few.

        Writes of ``large_bytes`` or more stay as they are, with all before them,
        so the work follows the data that is new.  What the tables hold does not
        change.  The stream may run meanwhile and goes on afterwards.  The old
        files stay for readers at work; :meth:`superseded` names them.
        """
        small = self.writes.small_tail(large_bytes)
        if len(small) < 2:
            return
        rows = self.writes.read(small)
        # Sorted ids keep the ranges of row groups narrow; adaptive execution sizes the files.
        messages = rows.where("part <> 'stats'").repartitionByRange("part", "msg_id").sortWithinPartitions("part", "msg_id")
        self._write(messages, merge_route_stats(rows.where("part = 'stats'")), small[0].first, small[-1].last)

    def superseded(self) -> list[str]:
        """Folders that compaction has replaced and that may be deleted once their readers are done."""
        return self.writes.superseded()


def start_feed_ingest(
    spark: SparkSession,
    feed_path: str,
    table_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that ingests the feed into the tables below ``table_dir``.

    With ``available_now`` the query processes what is there and stops;
    otherwise it runs every ``processing_time``.  The checkpoint lies with the
    tables, whose micro-batches it numbers, so starting again resumes.
    """
    target = IngestedFeed(spark, table_dir)
    writer = (
        read_feed_stream(spark, feed_path, max_files_per_trigger)
        .writeStream.foreachBatch(target.apply_batch)
        .option("checkpointLocation", f"{target.table_dir}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
