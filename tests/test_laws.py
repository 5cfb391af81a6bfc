"""Laws the statistics obey: order and partitioning do not matter, merges compose, counts add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from punctuality.functions.fields import FLIGHT_HEADER
from punctuality.operators import stats
from punctuality.operators.flights import parse_flights, parse_flights_with_month
from punctuality.plans import jobs
from punctuality.sources import tables
from punctuality.streaming.feed import feed_flights
from tests.compare import normalized

STATS = ["origin_id", "dest_id", "max_delay", "n_flights", "n_delayed", "n_cancelled"]


def _rows(df, cols):
    return normalized(tuple(r) for r in df.select(*cols).collect())


def test_order_and_partitioning_do_not_matter(spark, sf001):
    lines = tables.flight_lines(spark, sf001)
    shuffled = lines.repartition(7).orderBy(F.rand(seed=3))
    assert _rows(stats.route_stats(parse_flights(lines)), STATS) == _rows(
        stats.route_stats(parse_flights(shuffled)), STATS
    )


def test_merging_any_split_gives_the_whole(spark, sf001):
    lines = tables.flight_lines(spark, sf001)
    cut = lines.approxQuantile("line_id", [0.3, 0.8], 0.0)
    parts = [
        lines.where(F.col("line_id") < cut[0]),
        lines.where((F.col("line_id") >= cut[0]) & (F.col("line_id") < cut[1])),
        lines.where(F.col("line_id") >= cut[1]),
    ]
    merged = stats.merge_route_stats(*[stats.route_stats(parse_flights(p)) for p in parts])
    assert _rows(merged, STATS) == _rows(stats.route_stats(parse_flights(lines)), STATS)


def test_months_merge_into_route_stats(spark, sf001):
    flights = parse_flights_with_month(tables.flight_lines(spark, sf001))
    monthly = stats.route_stats(flights, by=("year", "month", *stats.ROUTE))
    assert _rows(stats.merge_route_stats(monthly), STATS) == _rows(jobs.route_stats(spark, sf001), STATS)


def test_flight_counts_sum_to_data_lines(spark, sf001):
    lines = tables.flight_lines(spark, sf001)
    data_lines = lines.where(~F.col("value").eqNullSafe(F.lit(FLIGHT_HEADER))).count()
    total = jobs.route_stats(spark, sf001).agg(F.sum("n_flights")).first()[0]
    assert total == data_lines
    counts = jobs.route_stats(spark, sf001)
    assert counts.where((F.col("n_delayed") > F.col("n_flights")) | (F.col("n_cancelled") > F.col("n_flights"))).count() == 0


def test_name_joins_keep_every_route(spark, sf001):
    assert jobs.route_report_rows(spark, sf001).count() == jobs.route_stats(spark, sf001).count()


def test_unnamed_routes_are_the_rows_without_a_name(spark, sf001):
    rows = jobs.route_report_rows(spark, sf001)
    unnamed = rows.where(F.col("origin_name").isNull() | F.col("dest_name").isNull())
    assert _rows(unnamed, ["origin_id", "dest_id"]) == _rows(
        jobs.unnamed_airport_routes(spark, sf001), ["origin_id", "dest_id"]
    )


def test_airport_flights_sum_route_flights(spark, sf001):
    per_origin = jobs.origin_airport_stats(spark, sf001).select("origin_id", "n_flights")
    from_routes = jobs.route_flight_count(spark, sf001).groupBy("origin_id").agg(
        F.sum("n_flights").cast("bigint").alias("n_flights")
    )
    assert _rows(per_origin, ["origin_id", "n_flights"]) == _rows(from_routes, ["origin_id", "n_flights"])


def test_report_with_feed_equals_merged_sides(spark, sf001):
    base = stats.route_stats(parse_flights(tables.flight_lines(spark, sf001)))
    fed = stats.route_stats(feed_flights(tables.feed(spark, sf001)))
    merged = stats.route_percentages(stats.route_rates(stats.merge_route_stats(base, fed)))
    cols = ["origin_id", "dest_id", "max_delay", "delayed_pct", "cancelled_pct"]
    assert _rows(jobs.route_report_with_feed(spark, sf001), cols) == _rows(merged, cols)


def test_worst_routes_are_ranked_by_delay_then_ids(spark, sf001):
    top = jobs.worst_routes_top(spark, sf001, k=25).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 26))
    keys = [(-r["max_delay"], r["origin_id"], r["dest_id"]) for r in top]
    assert keys == sorted(keys)
    assert jobs.worst_routes_top(spark, sf001, k=10**6).count() == jobs.route_stats(spark, sf001).count()


def test_results_and_failures_do_not_depend_on_ansi_mode(spark, sf001, scratch):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    from punctuality.sources.lines import read_text_lines
    from tests import report_inputs as ri

    cols = ["max_delay", "delayed_pct", "cancelled_pct", "origin_id", "origin_name", "dest_id", "dest_name"]
    with_ansi = _rows(jobs.route_report_rows(spark, sf001), cols)
    bad = ri.write_lines(scratch, "bad.csv", [*ri.flight_lines(), "2015,1,1,x"])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert _rows(jobs.route_report_rows(spark, sf001), cols) == with_ansi
        try:
            parse_flights(read_text_lines(spark, bad), keep=()).count()
        except (PySparkException, Py4JJavaError) as exc:
            assert "malformed flight line" in str(exc)
        else:
            raise AssertionError("a malformed line must fail with ANSI mode off too")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_repeated_lines_agree_with_and_without_broadcasts(spark, sf001):
    from punctuality.operators.audit import repeated_flight_lines

    lines = tables.flight_lines(spark, sf001)
    cols = ["value", "n_copies", "first_line_id", "n_files"]
    broadcast = _rows(repeated_flight_lines(lines), cols)
    assert broadcast
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _rows(repeated_flight_lines(lines), cols) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_lateness_threshold_is_monotone(spark, sf001):
    cols = ["received_date", "n_flights", "n_late", "max_lag_days"]
    strict = {r[0]: r for r in jobs.late_feed_flights(spark, sf001, days=0).select(*cols).collect()}
    loose = {r[0]: r for r in jobs.late_feed_flights(spark, sf001, days=2).select(*cols).collect()}
    assert strict.keys() == loose.keys()
    for day, row in strict.items():
        assert row.n_flights == loose[day].n_flights and row.max_lag_days == loose[day].max_lag_days
        assert row.n_late >= loose[day].n_late


def test_top_zero_routes_is_empty(spark, sf001):
    assert jobs.worst_routes_top(spark, sf001, k=0).count() == 0
