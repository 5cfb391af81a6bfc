"""Flight lines to typed flight rows.

The input is a DataFrame of flight lines with a ``value`` column (and any id
columns to carry along, such as ``line_id``).  Header lines are dropped by
exact equality; every other line is a flight, repeated lines included.

:func:`parse_flights` rejects the whole load on any malformed line (fewer
than 20 fields, an id or a delay that is not a number): the check is a filter
inside the scan's stage, so the failure surfaces from the tasks and a write
under way commits nothing.  The single-field readers (:func:`route_key`,
:func:`delay_or_zero`, :func:`cancelled_flag`) check only what they read.

The output schema of :func:`parse_flights` is the flights table:
``origin_id int, dest_id int, delay double, is_cancelled boolean,
is_delayed boolean``; every statistic in :mod:`punctuality.operators.stats`
takes it, whatever the source of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.checks import line_message, require
from punctuality.functions.fields import (
    CANCELLED_FIELD,
    DELAY_FIELD,
    DEST_FIELD,
    cancelled_of,
    delay_of,
    delayed_of,
    dest_of,
    field,
    flight_fault,
    month_of,
    origin_of,
    split_fields,
    split_once,
    year_of,
)
from punctuality.sources.lines import drop_flight_header

FLIGHT_COLUMNS = ("origin_id", "dest_id", "delay", "is_cancelled", "is_delayed")


def _present(df: DataFrame, keep: Sequence[str]) -> list[str]:
    return [c for c in keep if c in df.columns]


def split_flight_fields(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Non-header flight lines as ``fields array<string>``, the way the report reads them."""
    data = drop_flight_header(lines)
    return data.select(*_present(data, keep), split_fields("value").alias("fields"))


def _checked(lines: DataFrame, fault: Column) -> DataFrame:
    return require(lines, fault.isNull(), line_message("flight", fault, F.col("value")))


def parse_flights(lines: DataFrame, keep: Sequence[str] = ("line_id",), **more: Column) -> DataFrame:
    """Typed flight rows from flight lines; any malformed data line fails the job.

    ``more`` names further columns, computed from the split line ``fields``.
    """
    data = drop_flight_header(lines)
    with_fields = data.select(*_present(data, keep), "value", split_once("value").alias("fields"))
    checked = _checked(with_fields, flight_fault("value", "fields"))
    return checked.select(
        *_present(data, keep), *(column.alias(name) for name, column in more.items()), *flight_columns("fields")
    )


def flight_columns(fields: str = "fields") -> list[Column]:
    """The flights-table columns computed from a split, already validated line."""
    delay = delay_of(fields)
    return [
        origin_of(fields).alias("origin_id"),
        dest_of(fields).alias("dest_id"),
        delay.alias("delay"),
        cancelled_of(fields).alias("is_cancelled"),
        delayed_of(delay).alias("is_delayed"),
    ]


def parse_flights_with_month(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Typed flight rows plus ``year`` (field 0) and ``month`` (field 2) of the flight.

    A year or month that is not an integer fails the job, like any other
    malformed line.
    """
    data = drop_flight_header(lines)
    with_fields = data.select(*_present(data, keep), "value", split_once("value").alias("fields"))
    fault = flight_fault("value", "fields")
    fault = (
        F.when(fault.isNotNull(), fault)
        .when(year_of("fields").isNull(), F.lit("bad_year"))
        .when(month_of("fields").isNull(), F.lit("bad_month"))
    )
    checked = _checked(with_fields, fault)
    return checked.select(
        *_present(data, keep),
        year_of("fields").alias("year"),
        month_of("fields").alias("month"),
        *flight_columns("fields"),
    )


def _field_check(lines: DataFrame, keep: Sequence[str], ok: Column, fault: str) -> DataFrame:
    data = drop_flight_header(lines)
    with_fields = data.select(*_present(data, keep), "value", split_once("value").alias("fields"))
    return require(with_fields, ok, line_message("flight", F.lit(fault), F.col("value")))


def route_key(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The directed route of each flight line: ``origin_id``, ``dest_id``.

    Fails on a line with fewer than 15 fields, or either id not an integer.
    """
    ok = (
        (F.size("fields") > DEST_FIELD)
        & origin_of("fields").isNotNull()
        & dest_of("fields").isNotNull()
    )
    checked = _field_check(lines, keep, ok, "bad_route")
    return checked.select(
        *_present(checked, keep),
        origin_of("fields").alias("origin_id"),
        dest_of("fields").alias("dest_id"),
    )


def delay_or_zero(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The arrival delay of each flight line (field 18); empty means 0.0, negatives kept.

    Fails on a line with fewer than 19 fields or a delay that is not a number.
    """
    text = field("fields", DELAY_FIELD)
    ok = (F.size("fields") > DELAY_FIELD) & ((text == "") | text.try_cast("double").isNotNull())
    checked = _field_check(lines, keep, ok, "bad_delay")
    return checked.select(*_present(checked, keep), delay_of("fields").alias("delay"))


def cancelled_flag(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Whether each flight line is cancelled: field 19 is not exactly ``0.00``.

    Fails on a line with fewer than 20 fields.
    """
    ok = F.size("fields") > CANCELLED_FIELD
    checked = _field_check(lines, keep, ok, "too_short")
    return checked.select(*_present(checked, keep), cancelled_of("fields").alias("is_cancelled"))


def delayed_flag(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Whether each flight line is late: delay above zero, NaN not late."""
    delays = delay_or_zero(lines, keep)
    return delays.select(*_present(delays, keep), delayed_of("delay").alias("is_delayed"))


__all__ = [
    "FLIGHT_COLUMNS",
    "cancelled_flag",
    "delay_or_zero",
    "delayed_flag",
    "flight_columns",
    "parse_flights",
    "parse_flights_with_month",
    "route_key",
    "split_flight_fields",
]
