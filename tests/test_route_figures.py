"""Delay levels, airlines, periods, deliveries and report changes on small flights made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from punctuality.functions.fields import FLIGHT_HEADER, carrier_of
from punctuality.operators import audit, carriers, flights, stats
from punctuality.plans import report
from punctuality.plans.current import CurrentFlights

FLIGHTS = "origin_id int, dest_id int, delay double, is_cancelled boolean, is_delayed boolean"
LINE = '{year},1,{month},5,1,2015-01-05,{carrier},1,"ZZ","N1","7",{o},1,1,{d},"","",{signed},{delay},{cancelled},"",,100.00,'


def line(o=1, d=2, delay="0.00", cancelled="0.00", signed="", carrier='"ZZ"', year=2015, month=1) -> str:
    return LINE.format(**locals())


def lines_of(spark, rows):
    numbered = [(i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(numbered, "line_id bigint, src_file string, value string").selectExpr("*", "1 as line_no")


def test_delay_levels(spark):
    delays = {(1, 2): [30.0, 0.0, 10.0, 0.0], (2, 1): [-5.0], (3, 3): [float(i) for i in range(1, 201)] * 3}
    rows = [(*route, d, False, d > 0) for route, found in delays.items() for d in found]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in stats.route_delay_levels(spark.createDataFrame(rows, FLIGHTS)).collect()}
    for route, found in delays.items():
        found = sorted(found)
        assert got[route] == (len(found), *(found[math.ceil(len(found) * p / 100) - 1] for p in (50, 90, 99)))


def test_delay_levels_count_before_the_shuffle(spark):
    rows = spark.createDataFrame([(1, 2, 0.0, False, False)], FLIGHTS)
    plan = stats.route_delay_levels(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2 and "collect_list" not in plan


def test_equal_shares_rank_equally(spark):
    rows = [("A", 0), ("A", 5), ("B", 0), ("B", 7), ("C", 0), ("", 9), ("a", 0), ("a", 0), ("a", 3)]
    lines = lines_of(spark, [("f", line(delay=f"{d}.00", carrier=f'"{c}"')) for c, d in rows] + [("f", line(cancelled="1.00", carrier='"C"'))])
    parsed = flights.parse_flights(lines, keep=(), carrier=carrier_of("fields"))
    got = {r.carrier: (r["rank"], r.n_flights, r.ontime_pct) for r in carriers.route_carrier_ranking(parsed).collect()}
    assert got == {"a": (1, 3, 2 / 3 * 100), "A": (2, 2, 50.0), "B": (2, 2, 50.0), "C": (2, 2, 50.0), "": (5, 1, 0.0)}


def test_expected_delays(spark):
    # Airline A flies the late route 1-2 and the punctual route 3-4, B only the late one.
    rows = [(1, 2, 9.0, False, True, "A")] * 2 + [(1, 2, 0.0, False, False, "B")] * 2 + [(3, 4, 0.0, False, False, "A")] * 6
    got = {r.carrier: tuple(r)[1:] for r in carriers.carrier_expected_delays(spark.createDataFrame(rows, f"{FLIGHTS}, carrier string")).collect()}
    assert got == {"A": (8, 2, 1.0, 2.0, 0, 0.0, None), "B": (2, 0, 1.0, 0.0, 0, 0.0, None)}


def test_periods_cross_years_and_end_at_gaps(spark):
    months = [(1, 2, 2014, 11, 1), (1, 2, 2014, 12, 2), (1, 2, 2015, 1, 3), (1, 2, 2015, 3, 4), (2, 1, 2015, 12, 5)]
    df = spark.createDataFrame(months, "origin_id int, dest_id int, year int, month int, n_flights bigint")
    got = sorted(tuple(r) for r in stats.route_service_periods(df).collect())
    day = dt.date
    assert got == [
        (1, 2, day(2014, 11, 1), day(2015, 1, 1), 6), (1, 2, day(2015, 3, 1), day(2015, 3, 1), 4),
        (2, 1, day(2015, 12, 1), day(2015, 12, 1), 5),
    ]


def test_suspect_lines(spark):
    rows = [
        line(), FLIGHT_HEADER, line(signed="-4.00"), line(signed="5.0", delay="5.00"), line(signed="5.00"),
        line(cancelled="0"), line(cancelled='"0.00"', signed="1", delay="2"), line(cancelled="1.00"),
        line(signed="NA", delay="3.00"), line(signed="3.00", delay=""), line(cancelled=""),
    ]
    found = audit.suspect_flight_lines(lines_of(spark, [("f", r) for r in rows]))
    assert sorted((r.line_id, r.fault) for r in found.collect()) == [
        (4, "delay_mismatch"), (5, "cancelled_zero"), (6, "cancelled_zero"), (6, "delay_mismatch")
    ]


AIRPORTS = [(1, "One"), (2, "Two")]


def test_a_later_line_replaces_a_flight_in_any_order(spark, scratch):
    files = spark.createDataFrame(
        [
            (1, "ontime_201502_0001.csv", line(delay="5.00")), (9, "ontime_201501_0001.csv", line(delay="4.00")),
            (2, "ontime_201501_0001.csv", line(o=3, delay="1.00")), (3, "ontime_201501_0001.csv", line(o=3)),
            (4, "ontime_201501_0001.csv", FLIGHT_HEADER),
        ],
        "line_id bigint, src_file string, value string",
    )
    feed = spark.createDataFrame(
        [(7, dt.datetime(2016, 1, 1), line(delay="8.00")), (6, dt.datetime(2016, 1, 1), line(delay="9.00")), (5, dt.datetime(2016, 1, 2), "bad")],
        "msg_id bigint, received_at timestamp_ntz, value string",
    )
    expected = [(1, 8.0, None, 7), (3, 0.0, 3, None)]
    for name, steps in {"a": "fm", "b": "mfmf"}.items():
        current = CurrentFlights(spark, os.path.join(scratch, name))
        for step in steps:
            current.take_in_files(files) if step == "f" else current.take_in_feed(feed)
        current.compact()
        assert len(current.writes.current()) == 1 and current.writes.last() == 1  # repeats write nothing
        assert sorted((r.origin_id, r.delay, r.line_id, r.msg_id) for r in current.table().collect()) == expected


FILE_LINES = "line_id bigint, src_file string, value string"
MESSAGES = "msg_id bigint, received_at timestamp_ntz, value string"


def test_messages_are_not_compared_with_stored_file_lines(spark, scratch, monkeypatch):
    current, plans = CurrentFlights(spark, os.path.join(scratch, "store")), []
    write = current.writes.write

    def noted(rows, *numbers):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *numbers)

    monkeypatch.setattr(current.writes, "write", noted)
    current.take_in_files(spark.createDataFrame([(1, "ontime_201501_0001.csv", line())], FILE_LINES))
    current.take_in_feed(spark.createDataFrame([(7, dt.datetime(2016, 1, 1), line(delay="8.00"))], MESSAGES))
    assert "Join" not in plans[0]  # nothing was stored
    assert "PushedFilters: [IsNull(line_id)" in plans[1]
    assert [(r.delay, r.line_id, r.msg_id) for r in current.table().collect()] == [(8.0, None, 7)]


def test_flights_of_lines_without_ids(spark, scratch):
    # Without receipt and id a message comes before all file lines, and a file line without id before others.
    received = dt.datetime(2016, 1, 1)
    files = [(None, "ontime_201501_0001.csv", line(delay="1.00")), (4, "other.csv", line(o=3)), (None, "ontime_201501_0001.csv", line(o=4))]
    feed = [(None, None, line(delay="2.00")), (None, received, line(o=3, delay="3.00")), (8, None, line(o=4, delay="4.00"))]
    for name, steps in {"a": "fmfm", "b": "mfmf", "c": "fsmm"}.items():
        current = CurrentFlights(spark, os.path.join(scratch, name))
        for step in steps:
            if step == "m":
                for message in feed:
                    current.take_in_feed(spark.createDataFrame([message], MESSAGES))
            else:
                current.take_in_files(spark.createDataFrame(files if step == "f" else files[:0], FILE_LINES))
        found = sorted((r.origin_id, r.delay, r.line_id, r.msg_id) for r in current.table().collect())
        assert found == [(1, 1.0, None, None), (3, 3.0, None, None), (4, 4.0, None, 8)]


def test_lines_that_share_an_id_give_the_same_flight_in_any_order(spark, scratch):
    copies = [(1, "ontime_201501_0001.csv", line(delay=f"{d}.00")) for d in (2, 3, 1)]
    for name, rows in {"a": copies, "b": copies[::-1]}.items():
        current = CurrentFlights(spark, os.path.join(scratch, name))
        current.take_in_files(spark.createDataFrame(rows, FILE_LINES).coalesce(1))
        assert [(r.delay, r.line_id) for r in current.table().collect()] == [(3.0, 1)]


ROWS = "max_delay double, delayed_pct double, cancelled_pct double, origin_id int, origin_name string, dest_id int, dest_name string"


def test_report_changes(spark):
    kept = [(5.0, 10.0, 0.0, 1, "A\tDestination airport: 9\tB", 2, None), (-3.25, 0.0, 100.0, 4, "", 4, "")]
    old = spark.createDataFrame([*kept, (1201.0, 6.25, 0.0, 1, "A", 3, "C"), (1.0, 0.0, 0.0, 7, "G", 8, "H")], ROWS)
    new = spark.createDataFrame([*kept, (1201.0, 7.0, 0.0, 1, "New name", 3, "C"), (2.0, 0.0, 0.0, 8, "H", 7, "G")], ROWS)
    saved, current = report.report_lines(old, sep=","), report.report_lines(new)
    assert report.report_changes(saved, report.report_lines(old)).count() == 0
    assert sorted(tuple(r) for r in report.report_changes(saved, current).collect()) == [
        (1, 3, "changed", 1201.0, 1201.0, 6.3, 7.0, 0.0, 0.0),
        (7, 8, "gone", 1.0, None, 0.0, None, 0.0, None),
        (8, 7, "new", None, 2.0, None, 0.0, None, 0.0),
    ]


def test_another_layout_is_refused(spark):
    lines = spark.createDataFrame([("Max delay: 1.0\tnothing else",)], "value string")
    with pytest.raises((PySparkException, Py4JJavaError), match="unknown_layout"):
        report.parse_report_lines(lines).collect()
