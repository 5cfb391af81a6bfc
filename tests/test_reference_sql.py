"""Every job against its DuckDB reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from punctuality.plans import duckdb_sql, jobs
from tests.compare import assert_same_rows

JOBS = sorted(duckdb_sql.BY_JOB)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, duckdb_sql.BY_JOB[name])


# The odd tables repeat feed messages and stored batch rows and carry extra
# nulls; these are the jobs that read them.
ODD_JOBS = [
    "feed_line_check", "ingest_feed_lines", "streaming_route_stats", "late_feed_flights",
    "route_report_with_feed", "feed_fault_summary", "merge_route_stats", "upsert_route_stats",
    "merge_stats_with_history", "withdraw_stats_batch", "route_stats_store_versions", "compact_feed_tables",
    "current_flights", "late_flight_risk",
]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_sql_on_odd_tables(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, duckdb_sql.BY_JOB[name])
