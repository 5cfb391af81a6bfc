"""Jobs that store tables: what they write, and that failures write nothing."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from punctuality.plans import jobs
from punctuality.sources import tables

JOB_FAILURE = (PySparkException, Py4JJavaError)


def _tables_with_extra_line(source: str, folder: str, extra: str) -> str:
    """A copy of the line tables of ``source`` with one more flight line."""
    os.makedirs(folder)
    lines = pq.read_table(tables.table_path(source, tables.FLIGHT_LINES))
    extra_row = pa.table(
        {
            "line_id": pa.array([10**15], pa.int64()),
            "src_file": pa.array(["ontime_201501_9999.csv"]),
            "line_no": pa.array([2], pa.int32()),
            "value": pa.array([extra]),
        }
    ).cast(lines.schema)
    pq.write_table(pa.concat_tables([lines, extra_row]), tables.table_path(folder, tables.FLIGHT_LINES))
    for name in (tables.AIRPORT_LINES, tables.FEED, tables.STATS_BATCHES):
        pq.write_table(pq.read_table(tables.table_path(source, name)), tables.table_path(folder, name))
    return folder


def _committed_files(path: str) -> list[str]:
    if not os.path.exists(path):
        return []
    return [f for f in os.listdir(path) if f.endswith(".parquet") or f == "_SUCCESS"]


def test_load_flights_writes_nothing_on_a_malformed_line(spark, sf0001, scratch):
    bad = _tables_with_extra_line(sf0001, os.path.join(scratch, "tables"), "2015,1,1,5,short line")
    out = os.path.join(scratch, "flights")
    with pytest.raises(JOB_FAILURE, match="malformed flight line"):
        jobs.load_flights(spark, bad, out)
    assert _committed_files(out) == []


def test_load_flights_writes_every_data_line(spark, sf0001, scratch):
    out = os.path.join(scratch, "flights")
    stored = jobs.load_flights(spark, sf0001, out)
    assert "_SUCCESS" in os.listdir(out)
    assert stored.count() == jobs.drop_flight_header(spark, sf0001).count()
    assert stored.columns == ["line_id", "origin_id", "dest_id", "delay", "is_cancelled", "is_delayed"]


def test_write_report_refuses_an_existing_folder(spark, sf0001, scratch):
    out = os.path.join(scratch, "report")
    first = sorted(r.value for r in jobs.write_report(spark, sf0001, out, sep=",").collect())
    with pytest.raises(JOB_FAILURE):
        jobs.route_report(spark, sf0001, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == first
    assert all("\t" in line and "," in line.split("\t")[0] for line in first)


def test_monthly_stats_are_stored_by_year_and_month(spark, sf0001, scratch):
    out = os.path.join(scratch, "monthly")
    monthly = jobs.monthly_route_stats(spark, sf0001, out)
    years = sorted(d for d in os.listdir(out) if d.startswith("year="))
    assert years and all(
        m.startswith("month=") for y in years for m in os.listdir(os.path.join(out, y)) if not m.startswith(".")
    )
    n_months = sum(len([m for m in os.listdir(os.path.join(out, y)) if m.startswith("month=")]) for y in years)
    assert monthly.select("year", "month").distinct().count() == n_months


def test_jobs_without_a_folder_write_below_the_work_area(spark, sf0001):
    stored = jobs.load_airports(spark, sf0001)
    work = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())
    work = work.removeprefix("file:").rstrip("/")
    assert stored.inputFiles() and all(work in path for path in stored.inputFiles())
