"""Reading flight and airport lines as unparsed text, and dropping headers.

Lines are read as plain text, never as delimited records: a CSV reader would
drop only the first line whatever it is, keep repeated headers, unquote fields
and turn empty fields into nulls, all of which change the statistics.

Two forms of input are supported:

* text files, read with ``spark.read.text`` (one row per line, splittable, so
  large files spread over many tasks);
* line tables, where each row already holds one line in a ``value`` column
  together with its position (``line_no``) and origin (``src_file``).

The airport lookup keeps the last line for an id, so airport lines carry an
orderable ``seq``.  For a line table it is ``line_no``; for text files it is
the struct (file path, split start, row id) taken at the scan, before any
shuffle can reorder rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.fields import AIRPORT_HEADER, FLIGHT_HEADER


def read_text_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Lines of text files as ``value string``, unchanged (no trim or unquote)."""
    return spark.read.text(list(paths))


def read_ordered_text_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Lines of text files with ``seq``, a struct that orders them as in the files.

    Files compare by path, lines within a file by split start and then by the
    row id, which increases along a split.
    """
    return spark.read.text(list(paths)).select(
        "value",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("seq"),
    )


def scan_flight_lines(lines: DataFrame) -> DataFrame:
    """The flight lines of a line table as unparsed text: ``value`` only, every row kept."""
    return lines.select("value")


def scan_airport_lines(lines: DataFrame) -> DataFrame:
    """The airport lines of a line table with ``seq``, ordered as ``line_no``."""
    return lines.select("value", F.col("line_no").cast("bigint").alias("seq"))


def drop_header(lines: DataFrame, header: str) -> DataFrame:
    """Drop every line exactly equal to ``header``, wherever it occurs.

    The comparison is on the whole text: case, quotes and white space count.
    A null line is kept, so that a later check can reject it.
    """
    return lines.where(~F.col("value").eqNullSafe(F.lit(header)))


def drop_flight_header(lines: DataFrame) -> DataFrame:
    """Drop every exact flight header line."""
    return drop_header(lines, FLIGHT_HEADER)


def drop_airport_header(lines: DataFrame) -> DataFrame:
    """Drop every exact airport header line."""
    return drop_header(lines, AIRPORT_HEADER)
