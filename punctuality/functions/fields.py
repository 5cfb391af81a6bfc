"""The line grammar of the flight and airport files, as Spark column expressions.

A flight file is comma-separated text whose first line is a fixed header of
23 quoted names, each followed by a comma.  Lines are split at every comma,
quotes included (a quoted comma therefore shifts the later fields), and
trailing empty fields are dropped, so the trailing comma of every data line
adds no field.  Only a handful of fields are read, by zero-based position.

An airport file has the header ``Code,Description``; field 0 is the id and
field 1 the name, both with every double quote removed.  Because the split
ignores quotes, the name is the description up to its first comma.

Every expression here is a built-in Spark expression: nothing leaves the JVM
and whole-stage code generation covers it.  Field access uses ``get``, which
yields null past the end of the array, and numbers use ``try_cast``, which
yields null for text that is not a number, so these expressions never raise
by themselves.  Failing a load on a malformed line is an explicit step
(:func:`punctuality.functions.checks.require`) that callers apply where the
job demands it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact flight file header: these 23 names, each double-quoted and each
# followed by a comma (the last one too).  A line equal to it is a header.
FLIGHT_HEADER_NAMES = (
    "YEAR", "QUARTER", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "FL_DATE",
    "UNIQUE_CARRIER", "AIRLINE_ID", "CARRIER", "TAIL_NUM", "FL_NUM",
    "ORIGIN_AIRPORT_ID", "ORIGIN_AIRPORT_SEQ_ID", "ORIGIN_CITY_MARKET_ID",
    "DEST_AIRPORT_ID", "WHEELS_ON", "ARR_TIME", "ARR_DELAY", "ARR_DELAY_NEW",
    "CANCELLED", "CANCELLATION_CODE", "AIR_TIME", "DISTANCE",
)
FLIGHT_HEADER = "".join(f'"{name}",' for name in FLIGHT_HEADER_NAMES)

# The exact airport file header.
AIRPORT_HEADER = "Code,Description"

# Zero-based positions of the fields that are read from a flight line.
YEAR_FIELD = 0
MONTH_FIELD = 2
WEEKDAY_FIELD = 4
FL_DATE_FIELD = 5
CARRIER_FIELD = 6
FLIGHT_NUMBER_FIELD = 10
ORIGIN_FIELD = 11
DEST_FIELD = 14
SIGNED_DELAY_FIELD = 17   # ARR_DELAY, negative for early arrivals
DELAY_FIELD = 18          # ARR_DELAY_NEW, the delay that counts
CANCELLED_FIELD = 19

# Fewest fields a flight line needs: the cancellation flag is the last one read.
MIN_FLIGHT_FIELDS = CANCELLED_FIELD + 1

# The cancellation field's text for a flight that was not cancelled.  The
# comparison is on text: 0, 0.0, a quoted "0.00" or an empty field all mean
# cancelled.
NOT_CANCELLED_TEXT = "0.00"

# Zero-based positions in an airport line.
AIRPORT_ID_FIELD = 0
AIRPORT_NAME_FIELD = 1
MIN_AIRPORT_FIELDS = AIRPORT_NAME_FIELD + 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str = "value") -> Column:
    """Split a line at every comma and drop trailing empty fields.

    Quotes get no special meaning.  Leading and inner empty fields stay as
    empty strings.  An empty line gives a single empty field.
    """
    return F.split(F.rtrim(_col(value), F.lit(",")), ",")


def split_once(value: Column | str = "value") -> Column:
    """The split fields as a generated column, for use in ``select``.

    Exploding a one-element array yields each line once with its fields
    materialized as a column.  Filters on the fields cannot be pushed below a
    generator, so a validation filter and the later projections read the
    column instead of splitting the line again for every reference.
    """
    return F.explode(F.array(split_fields(value)))


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (zero-based) of a split line, null past the end."""
    return F.get(_col(fields), index)


def _int_field(fields: Column | str, index: int) -> Column:
    return field(fields, index).try_cast("int")


def origin_of(fields: Column | str = "fields") -> Column:
    """Origin airport id, field 11, as an integer (null if not one)."""
    return _int_field(fields, ORIGIN_FIELD)


def dest_of(fields: Column | str = "fields") -> Column:
    """Destination airport id, field 14, as an integer (null if not one)."""
    return _int_field(fields, DEST_FIELD)


def year_of(fields: Column | str = "fields") -> Column:
    """Flight year, field 0, as an integer (null if not one)."""
    return _int_field(fields, YEAR_FIELD)


def month_of(fields: Column | str = "fields") -> Column:
    """Flight month, field 2, as an integer (null if not one)."""
    return _int_field(fields, MONTH_FIELD)


def flight_date_of(fields: Column | str = "fields") -> Column:
    """Flight date, field 5 (``yyyy-MM-dd``), as a date (null if not one)."""
    return F.try_to_timestamp(field(fields, FL_DATE_FIELD), F.lit("yyyy-MM-dd")).cast("date")


def _delay_text_ok(text: Column) -> Column:
    return (text == "") | text.try_cast("double").isNotNull()


def delay_of(fields: Column | str = "fields") -> Column:
    """Arrival delay in minutes, field 18: an empty field is 0.0, negatives kept."""
    text = field(fields, DELAY_FIELD)
    return F.when(text == "", F.lit(0.0)).otherwise(text.try_cast("double"))


def cancelled_of(fields: Column | str = "fields") -> Column:
    """True unless field 19 is exactly the text ``0.00``."""
    return field(fields, CANCELLED_FIELD) != NOT_CANCELLED_TEXT


def delayed_of(delay: Column | str = "delay") -> Column:
    """Late when the delay is above zero; zero, negative and NaN are not late."""
    d = _col(delay)
    return (d > 0) & ~F.isnan(d)


def flight_fault(value: Column | str = "value", fields: Column | str | None = None) -> Column:
    """Why a non-header flight line would be rejected, or null when it is well formed.

    The first fault that applies: ``null_value``; ``too_short`` (fewer than 20
    fields after trailing empty fields are dropped, blank lines included);
    ``bad_origin`` / ``bad_dest`` (field 11 / 14 not an integer); ``bad_delay``
    (field 18 neither empty nor a number).
    """
    v = _col(value)
    f = split_fields(v) if fields is None else _col(fields)
    delay_text = field(f, DELAY_FIELD)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.size(f) < MIN_FLIGHT_FIELDS, F.lit("too_short"))
        .when(origin_of(f).isNull(), F.lit("bad_origin"))
        .when(dest_of(f).isNull(), F.lit("bad_dest"))
        .when(~_delay_text_ok(delay_text), F.lit("bad_delay"))
    )


def _strip_quotes(text: Column) -> Column:
    return F.translate(text, '"', "")


def text_of(fields: Column | str, index: int) -> Column:
    """Field ``index`` with every double quote removed and otherwise unchanged."""
    return _strip_quotes(field(fields, index))


def carrier_of(fields: Column | str = "fields") -> Column:
    """The airline's code, field 6 without double quotes; may be empty."""
    return text_of(fields, CARRIER_FIELD)


def airport_id_of(fields: Column | str = "fields") -> Column:
    """Airport id: field 0 with every double quote removed, as an integer."""
    return _strip_quotes(field(fields, AIRPORT_ID_FIELD)).try_cast("int")


def airport_name_of(fields: Column | str = "fields") -> Column:
    """Airport name: field 1 with every double quote removed, untrimmed."""
    return _strip_quotes(field(fields, AIRPORT_NAME_FIELD))


def airport_fault(value: Column | str = "value", fields: Column | str | None = None) -> Column:
    """Why a non-header airport line would be rejected, or null when it is well formed."""
    v = _col(value)
    f = split_fields(v) if fields is None else _col(fields)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.size(f) < MIN_AIRPORT_FIELDS, F.lit("too_short"))
        .when(airport_id_of(f).isNull(), F.lit("bad_id"))
    )
