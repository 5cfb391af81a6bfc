"""Jobs that keep tables go on from their own folder when the command line runs them again."""

from __future__ import annotations

import os

import pytest

from punctuality.cli import main
from punctuality.plans.store import RouteStatsStore
from punctuality.streaming import IngestedFeed


@pytest.mark.parametrize(
    ("job", "read"),
    [
        ("upsert_route_stats", lambda spark, out: RouteStatsStore(spark, out).table()),
        ("ingest_feed_lines", lambda spark, out: IngestedFeed(spark, out).flights()),
    ],
)
def test_second_run_adds_nothing(spark, scratch, job, read):
    tables, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), os.path.join(scratch, job)
    kept = []
    for _ in range(2):
        assert main(["job", job, "--tables", tables, "--out", out]) == 0
        kept.append(sorted(map(str, read(spark, out).collect())))
    assert kept[0] and kept[0] == kept[1]
