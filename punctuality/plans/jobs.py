"""Whole jobs over a folder of tables, one function per job.

Every function takes the session and the tables folder (see
:mod:`punctuality.sources.tables`) and returns a DataFrame.  Jobs that store
a table take the folder to write as an argument; when it is omitted they
write to a fresh folder below the session's work area (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.fields import carrier_of
from punctuality.operators import airports as airport_ops
from punctuality.operators import audit, carriers, flights as flight_ops, named_columns, risk, stats
from punctuality.plans import report
from punctuality.plans.current import CurrentFlights
from punctuality.plans.deliveries import DeliveredFlights
from punctuality.plans.store import RouteStatsStore
from punctuality.sources import lines as line_io
from punctuality.sources import tables
from punctuality.sources.sinks import fresh_folder, write_table, write_text_lines
from punctuality.streaming import feed as feed_ops

FLIGHTS_TABLE_COLUMNS = ("line_id", "origin_id", "dest_id", "delay", "is_cancelled", "is_delayed")


# ---------------------------------------------------------------- inputs


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_ops.parse_flights(tables.flight_lines(spark, tables_dir))


def _airport_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_ops.parse_airports(tables.airport_lines(spark, tables_dir), order="line_no")


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_ops.airport_lookup(_airport_rows(spark, tables_dir), order="line_no")


def _route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.route_stats(_flights(spark, tables_dir))


def _rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.route_rates(_route_stats(spark, tables_dir))


def _flights_with_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_ops.parse_flights(tables.flight_lines(spark, tables_dir), keep=(), carrier=carrier_of("fields"))


def _named(rows: DataFrame, lookup: DataFrame, *measures: str) -> DataFrame:
    """Route rows with each airport's name beside its id."""
    both = airport_ops.join_dest_name(airport_ops.join_origin_name(rows, lookup), lookup)
    return both.select("origin_id", "origin_name", "dest_id", "dest_name", *measures)


def _out(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return output_dir if output_dir else fresh_folder(spark, job)


# ---------------------------------------------------------------- line readers


def scan_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight lines as unparsed text, every line kept."""
    return line_io.scan_flight_lines(tables.flight_lines(spark, tables_dir))


def scan_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport lines as unparsed text with their order ``seq``."""
    return line_io.scan_airport_lines(tables.airport_lines(spark, tables_dir))


def drop_flight_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight lines without exact header lines."""
    lines = tables.flight_lines(spark, tables_dir)
    return line_io.drop_flight_header(lines).select("line_id", "value")


def drop_airport_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport lines without exact header lines."""
    lines = tables.airport_lines(spark, tables_dir)
    return line_io.drop_airport_header(lines).select("line_no", "value")


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight data line split into its fields."""
    return flight_ops.split_flight_fields(tables.flight_lines(spark, tables_dir))


def route_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directed route of each flight line."""
    return flight_ops.route_key(tables.flight_lines(spark, tables_dir))


def delay_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrival delay of each flight line, empty meaning zero."""
    return flight_ops.delay_or_zero(tables.flight_lines(spark, tables_dir))


def cancelled_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cancellation flag of each flight line."""
    return flight_ops.cancelled_flag(tables.flight_lines(spark, tables_dir))


def delayed_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late flag of each flight line."""
    return flight_ops.delayed_flag(tables.flight_lines(spark, tables_dir))


def parse_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport line as ``(line_no, airport_id, name)``, duplicates kept."""
    return _airport_rows(spark, tables_dir)


# ---------------------------------------------------------------- loads


def load_flights(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse and store the typed flights table; any malformed line fails the load."""
    path = _out(spark, "flights", output_dir)
    write_table(_flights(spark, tables_dir).select(*FLIGHTS_TABLE_COLUMNS), path)
    return spark.read.parquet(path)


def load_flights_by_header(spark: SparkSession, lines: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Parse and store flights from ``lines`` of files that each name their own columns."""
    path = _out(spark, "flights", output_dir)
    # Stored first, the files' columns have a known size, by which Spark chooses how to join them.
    write_table(named_columns.file_columns(lines), f"{path}/columns")
    columns = spark.read.parquet(f"{path}/columns")
    write_table(named_columns.parse_flights_by_header(lines, columns), f"{path}/flights")
    return spark.read.parquet(f"{path}/flights")


def load_airports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Resolve and store the airport dimension, one name per id."""
    path = _out(spark, "airports", output_dir)
    write_table(_lookup(spark, tables_dir), path)
    return spark.read.parquet(path)


def airport_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per airport id, the last line winning."""
    return _lookup(spark, tables_dir)


# ---------------------------------------------------------------- route statistics


def route_max_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest arrival delay per directed route (empty delays count as 0, negatives kept)."""
    return stats.route_max_delay(_flights(spark, tables_dir))


def route_flight_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per directed route, cancelled and repeated lines included."""
    return stats.route_flight_count(_flights(spark, tables_dir))


def route_delayed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late flights (delay above zero) per directed route."""
    return stats.route_delayed_count(_flights(spark, tables_dir))


def route_cancelled_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights (field 19 not exactly 0.00) per directed route."""
    return stats.route_cancelled_count(_flights(spark, tables_dir))


def route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four route statistics in one aggregation."""
    return _route_stats(spark, tables_dir)


def route_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of late and cancelled flights per route, over all its flights."""
    return _rates(spark, tables_dir)


def route_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route shares in percent (share first, then times 100)."""
    return stats.route_percentages(_rates(spark, tables_dir))


def join_origin_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route rates with the origin airport's name, null when unknown."""
    return airport_ops.join_origin_name(_rates(spark, tables_dir), _lookup(spark, tables_dir))


def join_dest_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route rates with both airports' names, null when unknown."""
    lookup = _lookup(spark, tables_dir)
    with_origin = airport_ops.join_origin_name(_rates(spark, tables_dir), lookup)
    return airport_ops.join_dest_name(with_origin, lookup)


def monthly_route_stats(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Route statistics per flight month, stored partitioned by year and month."""
    flights = flight_ops.parse_flights_with_month(tables.flight_lines(spark, tables_dir))
    monthly = stats.route_stats(flights, by=("year", "month", *stats.ROUTE))
    path = _out(spark, "monthly_route_stats", output_dir)
    # One row per route and month: small, so one task per month writes one file.
    write_table(monthly.repartition("year", "month"), path, partition_by=("year", "month"))
    stored = spark.read.parquet(path)
    return stored.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        *stats.ROUTE,
        *stats.STATS_COLUMNS,
    )


def monthly_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named route report per flight month, to compare months with each other."""
    flights = flight_ops.parse_flights_with_month(tables.flight_lines(spark, tables_dir))
    return report.monthly_report_rows(flights, _lookup(spark, tables_dir))


def merge_route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored partial statistic merged into one row per route."""
    return stats.merge_route_stats(tables.stats_batches(spark, tables_dir))


def merge_stats_with_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Statistics of the on-time lines merged with the stored batches, and stored."""
    merged = stats.merge_route_stats(_route_stats(spark, tables_dir), tables.stats_batches(spark, tables_dir))
    path = _out(spark, "merged_route_stats", output_dir)
    write_table(merged, path)
    return spark.read.parquet(path)


def upsert_route_stats(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the stored batches to a route statistics store, each batch once."""
    store = RouteStatsStore(spark, _out(spark, "route_stats_store", store_dir))
    store.apply(tables.stats_batches(spark, tables_dir))
    return store.table()


def withdraw_stats_batch(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, batch_id: int | None = None
) -> DataFrame:
    """Apply the stored batches, then take one back out: ``batch_id``, or else the one loaded last."""
    batches = tables.stats_batches(spark, tables_dir)
    store = RouteStatsStore(spark, _out(spark, "route_stats_store", store_dir))
    store.apply(batches)
    if batch_id is None:
        batch_id = batches.agg(F.max(F.struct("loaded_at", "batch_id"))["batch_id"]).first()[0]
    if batch_id is not None:
        store.withdraw(batch_id)
    return store.table()


def route_stats_store_versions(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the batches month by month of their loading, then all again, and list the store's versions."""
    batches = tables.stats_batches(spark, tables_dir)
    store = RouteStatsStore(spark, _out(spark, "route_stats_store", store_dir))
    month = F.date_trunc("month", "loaded_at")
    for row in batches.select(month.alias("month")).distinct().orderBy("month").collect():
        store.apply(batches.where(month == row.month))
    store.apply(batches)
    return store.versions().select("version", "batch_ids", "n_rows")


def route_typical_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delays that 50, 90 and 99 percent of each route's flights stay within."""
    levels = stats.route_delay_levels(_flights(spark, tables_dir))
    return _named(levels, _lookup(spark, tables_dir), "n_flights", "p50_delay", "p90_delay", "p99_delay")


def route_service_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unbroken periods of months in which each route was flown."""
    flights = flight_ops.parse_flights_with_month(tables.flight_lines(spark, tables_dir), keep=())
    monthly = flights.groupBy("year", "month", *stats.ROUTE).agg(F.count(F.lit(1)).alias("n_flights"))
    periods = stats.route_service_periods(monthly)
    return _named(periods, _lookup(spark, tables_dir), "first_month", "last_month", "n_flights")


def route_carrier_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's airlines, ranked by their share of flights neither late nor cancelled."""
    ranked = carriers.route_carrier_ranking(_flights_with_carrier(spark, tables_dir))
    measures = ("carrier", "rank", "n_flights", "ontime_pct", "delayed_pct", "cancelled_pct")
    return _named(ranked, _lookup(spark, tables_dir), *measures)


def carrier_expected_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airline's late and cancelled flights against what is usual on the routes it flies."""
    return carriers.carrier_expected_delays(_flights_with_carrier(spark, tables_dir))


# ---------------------------------------------------------------- the report


def route_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named route report as rows."""
    return report.route_report_rows(_flights(spark, tables_dir), _lookup(spark, tables_dir))


def format_report(spark: SparkSession, tables_dir: str, sep: str = ".") -> DataFrame:
    """The report's text lines."""
    return report.report_lines(route_report_rows(spark, tables_dir), sep)


def write_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, sep: str = "."
) -> DataFrame:
    """Write the report lines as text part files into a new folder; return them read back."""
    path = _out(spark, "report", output_dir)
    write_text_lines(format_report(spark, tables_dir, sep), path)
    return spark.read.text(path)


def route_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, sep: str = "."
) -> DataFrame:
    """The whole report job from the raw line tables to a folder of text lines."""
    flights = flight_ops.parse_flights(
        line_io.scan_flight_lines(tables.flight_lines(spark, tables_dir)), keep=()
    )
    lookup = airport_ops.airport_lookup(
        airport_ops.parse_airports(line_io.scan_airport_lines(tables.airport_lines(spark, tables_dir)))
    )
    path = _out(spark, "report", output_dir)
    write_text_lines(report.report_lines(report.route_report_rows(flights, lookup), sep), path)
    return spark.read.text(path)


def report_per_delivery(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store each delivery's flights once and return the report as it stood after each."""
    delivered = DeliveredFlights(spark, _out(spark, "delivered_flights", store_dir))
    delivered.take_in(tables.flight_lines(spark, tables_dir))
    return delivered.reports(_lookup(spark, tables_dir))


def worst_routes_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k routes with the largest worst-case delay."""
    return stats.worst_routes(route_report_rows(spark, tables_dir), k)


# ---------------------------------------------------------------- airports and pairs


def _airport_side(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    key = f"{side}_id"
    per_airport = stats.airport_stats(_route_stats(spark, tables_dir), side)
    named = airport_ops.attach_name(per_airport, _lookup(spark, tables_dir), key, "name")
    return named.select(key, "name", "n_routes", "n_flights", "max_delay", "delayed_pct", "cancelled_pct")


def origin_airport_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuality of all departures per origin airport."""
    return _airport_side(spark, tables_dir, "origin")


def dest_airport_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuality of all arrivals per destination airport."""
    return _airport_side(spark, tables_dir, "dest")


def reverse_route_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both directions of every airport pair flown both ways."""
    return stats.reverse_route_pairs(_flights(spark, tables_dir))


def unnamed_airport_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report routes with an origin or destination id missing from the airport lines."""
    counts = stats.route_flight_count(_flights(spark, tables_dir))
    return audit.unnamed_airport_routes(counts, _lookup(spark, tables_dir))


def renamed_airport_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport ids on several lines with their first and final names."""
    return airport_ops.renamed_airport_ids(_airport_rows(spark, tables_dir), order="line_no")


# ---------------------------------------------------------------- audits


def file_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, headers, flights, cancellations, other-month flights."""
    return audit.file_line_summary(tables.flight_lines(spark, tables_dir))


def repeated_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight lines delivered more than once."""
    return audit.repeated_flight_lines(tables.flight_lines(spark, tables_dir))


def suspect_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight lines with doubtful delay or cancellation fields that the report takes at face value."""
    return audit.suspect_flight_lines(tables.flight_lines(spark, tables_dir))


# ---------------------------------------------------------------- the feed


def _feed_path(tables_dir: str) -> str:
    return tables.table_path(tables_dir, tables.FEED)


def feed_line_check(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine the feed messages that the report would reject."""
    path = _out(spark, "feed_quarantine", output_dir)
    write_table(feed_ops.feed_faults(tables.feed(spark, tables_dir)), path)
    return spark.read.parquet(path)


def _ingested(spark: SparkSession, tables_dir: str, output_dir: str | None) -> feed_ops.IngestedFeed:
    """The feed's tables after the stream has taken in all there is."""
    base = _out(spark, "feed_ingest", output_dir)
    feed_ops.start_feed_ingest(spark, _feed_path(tables_dir), base).awaitTermination()
    return feed_ops.IngestedFeed(spark, base)


def ingest_feed_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the feed into the typed flights table and return the ingested flights."""
    return _ingested(spark, tables_dir, output_dir).flights()


def streaming_route_stats(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep route statistics current from the feed stream and return the current table."""
    return _ingested(spark, tables_dir, output_dir).route_stats()


def compact_feed_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Take the feed in by weeks of receipt, rewrite the small files, and return both tables' rows."""
    feed = tables.feed(spark, tables_dir)
    ingested = feed_ops.IngestedFeed(spark, _out(spark, "feed_ingest", output_dir))
    week = F.date_trunc("week", "received_at")
    for number, row in enumerate(feed.select(week.alias("week")).distinct().orderBy("week").collect()):
        ingested.apply_batch(feed.where(week == row.week), number)
    ingested.compact()
    return ingested.messages()


def feed_fault_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined feed messages per receipt day and fault, to watch the feed's quality."""
    return feed_ops.feed_fault_summary(tables.feed(spark, tables_dir))


def late_feed_flights(spark: SparkSession, tables_dir: str, days: int = 2) -> DataFrame:
    """How late feed lines arrive, per receipt day."""
    return feed_ops.late_feed_flights(tables.feed(spark, tables_dir), days)


def route_report_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named route report over the on-time lines and the feed's flights together.

    The two flight sets are unioned before the one route aggregation, so the
    plan still shuffles only per-task partial statistics.
    """
    base = _flights(spark, tables_dir).select(*flight_ops.FLIGHT_COLUMNS)
    fed = feed_ops.feed_flights(tables.feed(spark, tables_dir)).select(*flight_ops.FLIGHT_COLUMNS)
    return report.route_report_rows(base.unionByName(fed), _lookup(spark, tables_dir))


def current_flights(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep each flight of the files and the feed once, as its latest line has it."""
    current = CurrentFlights(spark, _out(spark, "current_flights", store_dir))
    current.take_in_files(tables.flight_lines(spark, tables_dir))
    current.take_in_feed(tables.feed(spark, tables_dir))
    return current.table()


def late_flight_risk(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Learn late shares from the on-time lines and rate the feed's flights by them; store both."""
    path = _out(spark, "late_flight_risk", output_dir)
    known = risk.known_before_departure("fields")
    past = flight_ops.parse_flights(tables.flight_lines(spark, tables_dir), keep=(), **known)
    write_table(risk.late_shares(past), f"{path}/late_shares")
    coming = feed_ops.first_flights(feed_ops.classify(tables.feed(spark, tables_dir)), **known)
    rated = risk.late_probability(coming, spark.read.parquet(f"{path}/late_shares"))
    write_table(rated.select("msg_id", "origin_id", "dest_id", "late_probability"), f"{path}/flights")
    return spark.read.parquet(f"{path}/flights")
