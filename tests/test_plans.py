"""Physical plans: one shuffle of the flights, broadcast name joins, pruned scans, no Python."""

from __future__ import annotations

from punctuality.plans import jobs
from punctuality.sources import tables
from punctuality.streaming.feed import feed_flights

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    """The physical plan; after execution, only the final adaptive plan."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_report_shuffles_flights_once_and_broadcasts_names(spark, sf001):
    df = jobs.route_report_rows(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning(origin_id") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert "ReusedExchange" in plan
    assert "SortMergeJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_flight_scan_reads_only_the_line_text(spark, sf001):
    plan = _plan(jobs.route_stats(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan
    assert "PushedFilters: [Not(EqualNullSafe(value," in plan


def test_top_k_is_not_a_global_sort(spark, sf001):
    plan = _plan(jobs.worst_routes_top(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_pairs_need_no_join(spark, sf001):
    plan = _plan(jobs.reverse_route_pairs(spark, sf001))
    assert "Join" not in plan


def test_no_python_in_any_batch_job(spark, sf001):
    names = [
        "route_stats", "route_report_rows", "format_report", "origin_airport_stats", "dest_airport_stats",
        "file_line_summary", "repeated_flight_lines", "late_feed_flights", "route_report_with_feed",
        "merge_route_stats", "renamed_airport_ids", "unnamed_airport_routes",
    ]
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_feed_flights_deduplicate_with_a_hash_aggregate(spark, sf001):
    plan = _plan(feed_flights(tables.feed(spark, sf001)))
    assert "HashAggregate(keys=[msg_id" in plan
    assert "SortAggregate" not in plan


def test_report_without_broadcast_uses_a_shuffle_join_and_agrees(spark, sf001):
    from tests.compare import normalized

    expected = normalized(tuple(r) for r in jobs.route_report_rows(spark, sf001).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.route_report_rows(spark, sf001)
        got = normalized(tuple(r) for r in df.collect())
        plan = _plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert got == expected
