"""Flights read by their files' own headers, and the risk of late arrival; all lines are made up."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from punctuality.operators import risk
from punctuality.plans import jobs

LINES = "line_id bigint, src_file string, line_no int, value string"
FULL = '"CANCELLED","X","DEST_AIRPORT_ID","ORIGIN_AIRPORT_ID","ARR_DELAY_NEW",'
BARE = "ORIGIN_AIRPORT_ID,DEST_AIRPORT_ID,ARR_DELAY_NEW,CANCELLED"


def test_each_file_is_read_by_its_own_header(spark):
    rows = [
        (2, "a", 8, "0.00,x,2,1,5.50,"), (1, "a", 7, FULL), (3, "a", 9, FULL), (4, "a", 10, "1.00,,2,1,,"), (5, "a", 11, "0.00,x,2,1,5.50,"),
        (6, "b", 1, BARE), (7, "b", 2, "3,4,-1,0"), (8, "b", 3, "3,4,,"),
    ]
    found = jobs.load_flights_by_header(spark, spark.createDataFrame(rows, LINES)).orderBy("line_id")
    assert [tuple(r) for r in found.collect()] == [
        (2, 1, 2, 5.5, False, True), (4, 1, 2, 0.0, True, False), (5, 1, 2, 5.5, False, True),
        (7, 3, 4, -1.0, True, False), (8, 3, 4, 0.0, True, False),
    ]
    assert jobs.load_flights_by_header(spark, spark.createDataFrame([], LINES)).count() == 0


@pytest.mark.parametrize(
    ("header", "line", "message"),
    [
        (BARE.replace("CANCELLED", "OTHER"), "1,2,3,0.00", "missing column"), (None, "1,2,3,0.00", "missing column"),
        (BARE, "1,2,3", "too_short"), (BARE, "1,x,3,0.00", "bad_dest"), (BARE, "1,2,NA,0.00", "bad_delay"), (BARE, FULL, "bad_origin"),
    ],
)
def test_bad_headers_and_lines_fail_the_load(spark, header, line, message):
    lines = spark.createDataFrame([(1, "a", 1, header), (2, "a", 2, line)], LINES)
    with pytest.raises((PySparkException, Py4JJavaError), match=message):
        jobs.load_flights_by_header(spark, lines)


FLIGHTS = "origin_id int, dest_id int, carrier string, month string, weekday string, is_delayed boolean"


def test_late_probability_follows_what_was_late_before(spark):
    late = [(1, 2, "ZZ", "1", "1", True)] * 600 + [(1, 2, "YY", "1", "1", False)] * 200
    shares = risk.late_shares(spark.createDataFrame(late + [(3, 4, "YY", "1", "1", False)] * 200, FLIGHTS)).cache()
    coming = [(1, 2, "ZZ", "1", "1", None), (3, 4, "YY", "1", "1", None), (8, 9, "new", "7", None, None), (1, 2, "other", "1", "1", None)]
    rated = risk.late_probability(spark.createDataFrame(coming, FLIGHTS), shares)
    found = {r.carrier: r.late_probability for r in rated.collect()}
    # 0.6 of all flights were late.  ZZ adds (600 - 360) / 800 and route 1-2 (600 - 480) / 1000: more than 1 in all.
    # YY takes 240 / 600 and route 3-4 takes 120 / 400: less than 0.
    assert found == {"ZZ": 1.0, "YY": 0.0, "new": pytest.approx(0.6), "other": pytest.approx(0.6 + 0.12)}
    assert risk.late_probability(spark.createDataFrame(coming, FLIGHTS), shares.limit(0)).agg(F.max("late_probability")).first()[0] == 0.5
