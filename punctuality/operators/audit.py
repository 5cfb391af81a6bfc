"""Audits of the delivered data: files, re-sent lines and unknown airports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.checks import line_message, require
from punctuality.functions.fields import (
    CANCELLED_FIELD,
    DELAY_FIELD,
    FLIGHT_HEADER,
    NOT_CANCELLED_TEXT,
    SIGNED_DELAY_FIELD,
    cancelled_of,
    field,
    flight_fault,
    month_of,
    split_once,
    text_of,
    year_of,
)
from punctuality.operators.airports import attach_name
from punctuality.sources.lines import drop_flight_header

# Delivered flight files are named ontime_YYYYMM_NNNN.csv: delivery year and
# month, then a chunk number.
DELIVERY_FILE_PATTERN = r"^ontime_(\d{4})(\d{2})_\d+\.csv$"


def file_line_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, headers, flights, cancellations, flights of another month.

    One pass and one aggregation keyed by ``src_file``.  A flight counts as of
    another month when its year (field 0) and month (field 2) differ from the
    delivery month in the file name (or the name carries none).  A malformed
    data line fails the job.
    """
    is_header = F.col("value").eqNullSafe(F.lit(FLIGHT_HEADER))
    with_fields = lines.select(
        "src_file",
        "value",
        is_header.alias("is_header"),
        split_once("value").alias("fields"),
    )
    fault = (
        F.when(F.col("is_header"), F.lit(None))
        .when(flight_fault("value", "fields").isNotNull(), flight_fault("value", "fields"))
        .when(year_of("fields").isNull(), F.lit("bad_year"))
        .when(month_of("fields").isNull(), F.lit("bad_month"))
    )
    checked = require(with_fields, fault.isNull(), line_message("flight", fault, F.col("value")))
    file_year = F.regexp_extract("src_file", DELIVERY_FILE_PATTERN, 1).try_cast("int")
    file_month = F.regexp_extract("src_file", DELIVERY_FILE_PATTERN, 2).try_cast("int")
    flight = ~F.col("is_header")
    other_month = ~(year_of("fields").eqNullSafe(file_year) & month_of("fields").eqNullSafe(file_month))
    return checked.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_header")).alias("n_headers"),
        F.count_if(flight).alias("n_flights"),
        F.count_if(flight & cancelled_of("fields")).alias("n_cancelled"),
        F.count_if(flight & other_month).alias("n_other_month"),
    )


def repeated_flight_lines(lines: DataFrame) -> DataFrame:
    """Non-header line texts delivered two or more times, compared as exact text.

    ``n_copies`` counts the rows, ``first_line_id`` is the smallest line id and
    ``n_files`` the number of distinct source files among them.

    Grouping by the text would shuffle every line.  A first aggregation over a
    64-bit hash of each line shuffles 16 bytes per line and finds the hashes
    seen twice or more.  Only lines with such a hash reach the grouping by hash
    and text, which stays exact: lines that merely share a hash fall apart
    there.  When Spark does not broadcast the hashes, the grouping reuses the
    partitioning of the join, so texts are shuffled once.
    """
    data = drop_flight_header(lines).select(
        "line_id", "src_file", "value", F.xxhash64("value").alias("line_hash")
    )
    candidates = (
        data.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("line_hash")
    )
    return (
        data.join(candidates, "line_hash", "left_semi")
        .groupBy("line_hash", "value")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("line_id").alias("first_line_id"),
            F.count_distinct("src_file").alias("n_files"),
        )
        .where(F.col("n_copies") >= 2)
        .drop("line_hash")
    )


def suspect_flight_lines(lines: DataFrame) -> DataFrame:
    """Flight lines that the report takes at face value although a field is doubtful.

    One row per line and ``fault``:

    * ``cancelled_zero``: the cancellation field is some way of writing zero other
      than ``0.00``, so the flight counts as cancelled;
    * ``delay_mismatch``: the delay differs from the signed delay with early
      arrivals set to zero.  Both fields must be numbers; they compare by value.

    A malformed line fails the job, as it fails the report.
    """
    data = drop_flight_header(lines).select("line_id", "src_file", "line_no", "value", split_once("value").alias("fields"))
    fault = flight_fault("value", "fields")
    checked = require(data, fault.isNull(), line_message("flight", fault, F.col("value")))
    zero = text_of("fields", CANCELLED_FIELD).try_cast("double") == 0
    signed = field("fields", SIGNED_DELAY_FIELD).try_cast("double")
    delay = field("fields", DELAY_FIELD).try_cast("double")
    faults = F.array(
        F.when(zero & (field("fields", CANCELLED_FIELD) != NOT_CANCELLED_TEXT), F.lit("cancelled_zero")),
        F.when(signed.isNotNull() & (delay != F.greatest(signed, F.lit(0.0))), F.lit("delay_mismatch")),
    )
    return checked.select("line_id", F.explode(F.array_compact(faults)).alias("fault"), "src_file", "line_no")


def unnamed_airport_routes(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Routes whose origin or destination id has no airport line.

    ``counts`` holds ``origin_id, dest_id, n_flights``.  ``missing`` is
    ``origin``, ``dest`` or ``both``.  An empty name still counts as known.
    """
    known = lookup.select("airport_id", F.lit(True).alias("known"))
    with_origin = attach_name(counts, known.withColumnRenamed("known", "name"), "origin_id", "origin_known")
    both = attach_name(with_origin, known.withColumnRenamed("known", "name"), "dest_id", "dest_known")
    no_origin = F.col("origin_known").isNull()
    no_dest = F.col("dest_known").isNull()
    return both.where(no_origin | no_dest).select(
        "origin_id",
        "dest_id",
        F.when(no_origin & no_dest, F.lit("both"))
        .when(no_origin, F.lit("origin"))
        .otherwise(F.lit("dest"))
        .alias("missing"),
        "n_flights",
    )
