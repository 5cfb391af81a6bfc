"""The route punctuality report: flights and airports to named route rows and text lines.

The plan is one lazy chain.  Flight lines are parsed and checked in the scan
stage, aggregated per route (partial aggregation, one exchange), turned into
shares and percentages, and only then joined twice to the small airport
dimension.  Both joins read the same dimension, which Spark broadcasts once
and reuses.  No row passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.checks import line_message, require
from punctuality.functions.report_format import report_line, report_line_fields
from punctuality.operators.airports import airport_lookup, join_dest_name, join_origin_name, parse_airports
from punctuality.operators.flights import parse_flights
from punctuality.operators.stats import ROUTE, route_percentages, route_rates, route_stats
from punctuality.sources.lines import read_ordered_text_lines, read_text_lines
from punctuality.sources.sinks import write_text_lines

REPORT_COLUMNS = (
    "max_delay",
    "delayed_pct",
    "cancelled_pct",
    "origin_id",
    "origin_name",
    "dest_id",
    "dest_name",
)


def named_rates(stats: DataFrame, lookup: DataFrame, by: tuple[str, ...] = ROUTE) -> DataFrame:
    """Statistics per route (or per ``by`` group) to percentages with both airports' names."""
    pct = route_percentages(route_rates(stats, by), by)
    return join_dest_name(join_origin_name(pct, lookup), lookup)


def monthly_report_rows(monthly_flights: DataFrame, lookup: DataFrame) -> DataFrame:
    """The named route report per flight month (``year``, ``month`` of the flight)."""
    by = ("year", "month", *ROUTE)
    rows = named_rates(route_stats(monthly_flights, by=by), lookup, by)
    return rows.select("year", "month", *REPORT_COLUMNS)


def route_report_rows(flights: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per directed route: worst delay, late and cancelled percent, both names."""
    return named_rates(route_stats(flights), lookup).select(*REPORT_COLUMNS)


def report_lines(rows: DataFrame, sep: str = ".") -> DataFrame:
    """The report's text lines (``value``), one per named route row."""
    return rows.select(report_line(sep).alias("value"))


def report_from_text_files(
    spark: SparkSession,
    flight_paths: Sequence[str],
    airport_paths: Sequence[str],
    sep: str = ".",
) -> DataFrame:
    """The report lines computed from flight and airport text files."""
    flights = parse_flights(read_text_lines(spark, *flight_paths), keep=())
    lookup = airport_lookup(parse_airports(read_ordered_text_lines(spark, *airport_paths)))
    return report_lines(route_report_rows(flights, lookup), sep)


def write_report_from_text_files(
    spark: SparkSession,
    flight_paths: Sequence[str],
    airport_paths: Sequence[str],
    output_dir: str,
    sep: str = ".",
) -> None:
    """The whole report job from files to files.

    Writes headerless text part files to ``output_dir``, which must not exist.
    Malformed input fails the job before any part file is committed.
    """
    lines = report_from_text_files(spark, flight_paths, airport_paths, sep)
    write_text_lines(lines, output_dir)


MEASURES = ("max_delay", "delayed_pct", "cancelled_pct")


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """A saved report's lines (``value``) as typed rows: both ids and the measures as printed.

    A point and a comma both serve as decimal mark.  A line of another layout
    fails the job.
    """
    # Exploding keeps the check and the projection from matching the line twice.
    parsed = F.struct(*(c.alias(n) for n, c in report_line_fields("value").items()))
    rows = lines.select("value", F.explode(F.array(parsed)).alias("parsed"))
    complete = F.lit(True)
    for name in (*ROUTE, *MEASURES):
        complete &= F.col(f"parsed.{name}").isNotNull()
    return require(rows, complete, line_message("report", F.lit("unknown_layout"), F.col("value"))).select("parsed.*")


def report_changes(saved: DataFrame, current: DataFrame) -> DataFrame:
    """Routes whose printed figures differ between two sets of report lines, or that only one has.

    ``change`` is ``new`` (only in the current report), ``gone`` (only in the
    saved one) or ``changed``.  Routes match by their ids, so a new name alone is
    no change.
    """
    old, new = (parse_report_lines(lines).alias(side) for lines, side in ((saved, "old"), (current, "new")))
    both = old.join(new, list(ROUTE), "full")
    differs = F.lit(False)
    for name in MEASURES:
        differs |= ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    change = (
        F.when(F.col("old.max_delay").isNull(), F.lit("new"))
        .when(F.col("new.max_delay").isNull(), F.lit("gone"))
        .otherwise(F.lit("changed"))
    )
    return both.where(differs).select(
        *ROUTE, change.alias("change"), *(F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in MEASURES for side in ("old", "new"))
    )
