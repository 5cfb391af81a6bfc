"""Flight lines whose files name their own columns.

Whoever downloads flight files may choose the columns and their order.  Each
file's first line then says where the report's four fields are.  The input is a
DataFrame of lines with ``src_file``, ``line_no`` and ``value``.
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
    FLIGHT_HEADER_NAMES,
    NOT_CANCELLED_TEXT,
    ORIGIN_FIELD,
    delayed_of,
)

#: The fields that the report reads, by the name in the header.
NEEDED = {
    "origin": FLIGHT_HEADER_NAMES[ORIGIN_FIELD],
    "dest": FLIGHT_HEADER_NAMES[DEST_FIELD],
    "delay": FLIGHT_HEADER_NAMES[DELAY_FIELD],
    "cancelled": FLIGHT_HEADER_NAMES[CANCELLED_FIELD],
}


def file_columns(lines: DataFrame) -> DataFrame:
    """Each file's ``header`` and the places, from 1, of the fields that the report reads.

    The header is the line with the smallest ``line_no``.  A file whose header
    lacks one of the names fails the job; of a name that occurs twice, the first counts.
    """
    headers = lines.groupBy("src_file").agg(F.min_by("value", "line_no").alias("header"))
    names = F.split(F.translate("header", '"', ""), ",")
    places = headers.select("src_file", "header", *(F.array_position(names, name).cast("int").alias(f"{key}_at") for key, name in NEEDED.items()))
    complete = F.least(*(f"{key}_at" for key in NEEDED)) > 0
    return require(places, complete, F.concat(F.lit("missing column in the header of "), "src_file", F.lit(": "), F.coalesce("header", F.lit("<null>"))))


def parse_flights_by_header(lines: DataFrame, columns: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Typed flight rows from lines whose files have their ``columns`` (see :func:`file_columns`).

    Lines equal to their file's header are dropped wherever they occur.  Any
    other line is a flight, and the job fails if it has too few fields, or an id
    or delay that is not a number.  Fields at the end may be empty.
    """
    # A generated column is split once, however many filters and columns read it.
    data = lines.join(columns, "src_file").where(~F.col("value").eqNullSafe(F.col("header")))
    split = data.select(*keep, "value", *(f"{key}_at" for key in NEEDED), F.explode(F.array(F.split("value", ",", -1))).alias("fields"))

    def text(key: str) -> Column:
        return F.get("fields", F.col(f"{key}_at") - 1)

    origin, dest = text("origin").try_cast("int"), text("dest").try_cast("int")
    delay = F.when(text("delay") == "", F.lit(0.0)).otherwise(text("delay").try_cast("double"))
    fault = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.size("fields") < F.greatest(*(f"{key}_at" for key in NEEDED)), F.lit("too_short"))
        .when(origin.isNull(), F.lit("bad_origin"))
        .when(dest.isNull(), F.lit("bad_dest"))
        .when(delay.isNull(), F.lit("bad_delay"))
    )
    return require(split, fault.isNull(), line_message("flight", fault, F.col("value"))).select(
        *keep,
        origin.alias("origin_id"),
        dest.alias("dest_id"),
        delay.alias("delay"),
        (text("cancelled") != NOT_CANCELLED_TEXT).alias("is_cancelled"),
        delayed_of(delay).alias("is_delayed"),
    )
