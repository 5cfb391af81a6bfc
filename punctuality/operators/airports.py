"""Airport lines to the airport dimension, and attaching airport names.

The dimension holds one name per airport id; when an id occurs on several
lines the last line wins (largest ``seq``).  Names are never used as keys:
different ids may share a name, and a name may be empty.

The dimension is small and fixed by the number of airports, not by the
number of flights; it joins the route statistics only after they have been
aggregated, so the flights never take part in a join.  The join is a plain
left join: Spark's planner broadcasts the dimension when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle
join beyond it, and adaptive execution re-checks the size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.checks import line_message, require
from punctuality.functions.fields import airport_fault, airport_id_of, airport_name_of, split_once
from punctuality.sources.lines import drop_airport_header


def parse_airports(lines: DataFrame, order: str = "seq") -> DataFrame:
    """One ``(order, airport_id, name)`` row per non-header airport line.

    ``order`` names the column that orders the lines (``seq`` or ``line_no``)
    and is carried along.  A line with fewer than two fields or an id that is
    not an integer fails the job.
    """
    data = drop_airport_header(lines)
    with_fields = data.select(order, "value", split_once("value").alias("fields"))
    fault = airport_fault("value", "fields")
    checked = require(with_fields, fault.isNull(), line_message("airport", fault, F.col("value")))
    return checked.select(
        order,
        airport_id_of("fields").alias("airport_id"),
        airport_name_of("fields").alias("name"),
    )


def airport_lookup(airports: DataFrame, order: str = "seq") -> DataFrame:
    """One ``(airport_id, name)`` per id: the name of its last line by ``order``."""
    return airports.groupBy("airport_id").agg(F.max_by("name", order).alias("name"))


def attach_name(df: DataFrame, lookup: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Add ``name_col``: the lookup name of ``id_col``, or null for an unknown id.

    A left join on a unique key, so the row count never changes.  The lookup
    joins unrenamed, so attaching several names from one lookup plans a single
    broadcast of it that every join reuses.
    """
    side = f"lookup_{name_col}"
    names = lookup.select("airport_id", "name").alias(side)
    joined = df.alias("rows").join(names, F.col(f"rows.{id_col}") == F.col(f"{side}.airport_id"), "left")
    return joined.select(*[F.col(f"rows.{c}") for c in df.columns], F.col(f"{side}.name").alias(name_col))


def join_origin_name(rates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Route rows plus ``origin_name``."""
    return attach_name(rates, lookup, "origin_id", "origin_name")


def join_dest_name(rates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Route rows plus ``dest_name``."""
    return attach_name(rates, lookup, "dest_id", "dest_name")


def renamed_airport_ids(airports: DataFrame, order: str = "line_no") -> DataFrame:
    """Airport ids on two or more lines, with their first and final names.

    ``final_name`` is the one the lookup keeps.
    """
    return (
        airports.groupBy("airport_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min_by("name", order).alias("first_name"),
            F.max_by("name", order).alias("final_name"),
        )
        .where(F.col("n_lines") >= 2)
    )


__all__ = [
    "airport_lookup",
    "attach_name",
    "join_dest_name",
    "join_origin_name",
    "parse_airports",
    "renamed_airport_ids",
]
