"""Jobs on a few lines made up for the tests, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from punctuality.functions.fields import AIRPORT_HEADER, FLIGHT_HEADER
from punctuality.operators import flights
from punctuality.plans import jobs
from punctuality.streaming import late_feed_flights
from tests.compare import normalized

NAN = math.nan
JANUARY, FEBRUARY = "ontime_201501_0001.csv", "ontime_201502_0001.csv"


def line(o, d, delay, cancelled="0.00", year=2015, month=1, date="2015-01-05") -> str:
    return f'{year},1,{month},5,1,{date},"ZZ",1,"ZZ","N1","7",{o},1,1,{d},"","",,{delay},{cancelled},"",,100.00,'


SENT_TWICE = line(1, 2, "10.00")
FLIGHT_LINES = [
    (1, JANUARY, FLIGHT_HEADER),
    (2, JANUARY, SENT_TWICE),
    (3, JANUARY, line(1, 2, "", "1.00")),
    (4, JANUARY, line(2, 1, "-3.00")),
    (5, JANUARY, line(3, 3, "NaN", "0", year=2014, month=12)),  # a self-route, filed late
    (6, FEBRUARY, SENT_TWICE),
    (7, FEBRUARY, line(2, 3, "4.50", "", month=2)),
    (8, FEBRUARY, FLIGHT_HEADER),
]
AIRPORT_LINES = [AIRPORT_HEADER, '"1","One, AA: Field"', '"2","Old"', '"2","Two, BB: Port"', '"4","Unused"']
DAY = dt.datetime(2016, 1, 3, 10)
NEXT = DAY + dt.timedelta(days=1)
FEED = [
    (1, DAY, line(1, 2, "1.00", date="2015-12-30")), (1, NEXT, line(1, 2, "1.00", date="2015-12-30")),
    (2, DAY, line(1, 2, "0.00", date="2016-01-03")), (3, DAY, None), (4, NEXT, "2016,1,short"), (4, NEXT, "2016,1,short"),
    (5, NEXT, line(1, 2, "NA")), (6, NEXT, line('"1"', 2, "0.00")), (7, DAY, FLIGHT_HEADER),
]
BATCHES = [(1, 1, 2, 99.0, 5, 1, 1), (2, 1, 2, None, 1, 0, 0), (2, 7, 8, None, 2, 0, 2)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "ontime_lines": ([(i, f, i, v) for i, f, v in FLIGHT_LINES], "line_id bigint, src_file string, line_no int, value string"),
        "airport_lines": (list(enumerate(AIRPORT_LINES, 1)), "line_no int, value string"),
        "ontime_feed": (FEED, "msg_id bigint, received_at timestamp_ntz, value string"),
        "route_stats_batches": (
            BATCHES,
            "batch_id bigint, origin_id int, dest_id int, max_delay double, n_flights bigint, n_delayed bigint, n_cancelled bigint",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


THIRD, TWO_THIRDS = 1 / 3 * 100, 2 / 3 * 100
FIRST_DAY, SECOND_DAY = DAY.date(), NEXT.date()
EXPECTED = {
    "route_key": [(2, 1, 2), (3, 1, 2), (4, 2, 1), (5, 3, 3), (6, 1, 2), (7, 2, 3)],
    "delay_or_zero": [(2, 10.0), (3, 0.0), (4, -3.0), (5, NAN), (6, 10.0), (7, 4.5)],
    "cancelled_flag": [(2, False), (3, True), (4, False), (5, True), (6, False), (7, True)],
    "delayed_flag": [(2, True), (3, False), (4, False), (5, False), (6, True), (7, True)],
    "reverse_route_pairs": [(1, 2, 3, 1, TWO_THIRDS, 0.0)],
    "file_line_summary": [(JANUARY, 5, 1, 4, 2, 1), (FEBRUARY, 3, 1, 2, 1, 1)],
    "renamed_airport_ids": [(2, 2, "Old", "Two")],
    "dest_airport_stats": [
        (1, "One", 1, 1, -3.0, 0.0, 0.0), (2, "Two", 1, 3, 10.0, TWO_THIRDS, THIRD), (3, None, 2, 2, NAN, 50.0, 100.0)
    ],
    "merge_stats_with_history": [
        (1, 2, 99.0, 9, 3, 2), (2, 1, -3.0, 1, 0, 0), (2, 3, 4.5, 1, 1, 1), (3, 3, NAN, 1, 0, 1), (7, 8, None, 2, 0, 2)
    ],
    "monthly_route_stats": [
        (2015, 1, 1, 2, 10.0, 3, 2, 1), (2015, 1, 2, 1, -3.0, 1, 0, 0), (2014, 12, 3, 3, NAN, 1, 0, 1), (2015, 2, 2, 3, 4.5, 1, 1, 1)
    ],
    "monthly_report_rows": [
        (2015, 1, 10.0, TWO_THIRDS, THIRD, 1, "One", 2, "Two"), (2015, 1, -3.0, 0.0, 0.0, 2, "Two", 1, "One"),
        (2014, 12, NAN, 0.0, 100.0, 3, None, 3, None), (2015, 2, 4.5, 100.0, 100.0, 2, "Two", 3, None),
    ],
    "repeated_flight_lines": [(SENT_TWICE, 2, 2, 2)],
    "late_feed_flights": [(FIRST_DAY, 2, 1, 4)],
    "feed_fault_summary": [
        (FIRST_DAY, "null_value", 1), (SECOND_DAY, "too_short", 1), (SECOND_DAY, "bad_delay", 1), (SECOND_DAY, "bad_origin", 1)
    ],
}


@pytest.mark.parametrize("job", sorted(EXPECTED))
def test_job_on_small_tables(spark, folder, job):
    assert normalized(map(tuple, getattr(jobs, job)(spark, folder).collect())) == normalized(EXPECTED[job])


@pytest.mark.parametrize(
    ("read", "bad"),
    [
        (flights.route_key, "1,2,3"), (flights.route_key, line('"1"', 2, "0.00")), (flights.delay_or_zero, line(1, 2, "NA")),
        (flights.cancelled_flag, line(1, 2, "0.00")[: -len('0.00,"",,100.00,')]), (flights.delayed_flag, ""),
    ],
)
def test_single_fields_refuse_lines_that_lack_them(spark, read, bad):
    lines = spark.createDataFrame([(1, line(1, 2, "0.00")), (2, bad)], "line_id bigint, value string")
    with pytest.raises((PySparkException, Py4JJavaError), match="malformed flight line"):
        read(lines).collect()


def test_an_impossible_flight_date_fails(spark):
    feed = spark.createDataFrame([(1, DAY, line(1, 2, "0.00", date="2015-02-30"))], "msg_id bigint, received_at timestamp_ntz, value string")
    with pytest.raises((PySparkException, Py4JJavaError), match="bad_flight_date"):
        late_feed_flights(feed).collect()
