"""The folder of tables that the jobs read.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files):

``ontime_lines``
    Lines of the delivered on-time flight files: ``line_id bigint``,
    ``src_file string``, ``line_no int``, ``value string``.
``airport_lines``
    Lines of the airport lookup file: ``line_no int``, ``value string``.
``ontime_feed``
    Newer flight lines delivered one message per line, at least once:
    ``msg_id bigint``, ``received_at timestamp_ntz``, ``value string``.
``route_stats_batches``
    Stored partial route statistics, one row per route and load batch.

Reads go through ``spark.read.parquet``, so filters and column selections of
the jobs reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_LINES = "ontime_lines"
AIRPORT_LINES = "airport_lines"
FEED = "ontime_feed"
STATS_BATCHES = "route_stats_batches"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLIGHT_LINES)


def airport_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, AIRPORT_LINES)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED)


def stats_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATS_BATCHES)
