"""The report from text files to text files: edge cases, failures and the exact line format."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from punctuality.operators.airports import airport_lookup, parse_airports
from punctuality.operators.flights import parse_flights
from punctuality.operators.stats import route_stats
from punctuality.plans.report import (
    named_rates,
    report_from_text_files,
    report_lines,
    write_report_from_text_files,
)
from punctuality.sources.lines import read_ordered_text_lines, read_text_lines
from tests import report_inputs as ri


def _files(scratch, flights=None, airports=None):
    f = ri.write_lines(scratch, "flights.csv", ri.flight_lines() if flights is None else flights)
    a = ri.write_lines(scratch, "airports.csv", ri.AIRPORT_LINES if airports is None else airports)
    return f, a


def test_edge_case_statistics(spark, scratch):
    f, a = _files(scratch)
    flights = parse_flights(read_text_lines(spark, f), keep=())
    got = {
        (r.origin_id, r.dest_id): (r.n_flights, r.n_delayed, r.n_cancelled)
        for r in route_stats(flights).collect()
    }
    assert got == {(o, d): (n, nd, nc) for o, d, n, nd, nc, *_ in ri.EXPECTED}


@pytest.mark.parametrize("sep", [".", ","])
def test_edge_case_report_lines(spark, scratch, sep):
    f, a = _files(scratch)
    lines = sorted(r.value for r in report_from_text_files(spark, [f], [a], sep).collect())
    assert lines == sorted(ri.expected_line(row, sep) for row in ri.EXPECTED)


def test_headers_change_nothing(spark, scratch):
    f, a = _files(scratch)
    g = ri.write_lines(scratch, "flights_plain.csv", ri.flight_lines(with_headers=False))
    with_headers = sorted(r.value for r in report_from_text_files(spark, [f], [a]).collect())
    without = sorted(r.value for r in report_from_text_files(spark, [g], [a]).collect())
    assert with_headers == without


def test_header_only_file_gives_empty_report(spark, scratch):
    f, a = _files(scratch, flights=[ri.flight_lines()[0]])
    assert report_from_text_files(spark, [f], [a]).count() == 0


def test_last_airport_line_wins_across_splits(spark, scratch):
    # Many made-up airport lines, forced into several input splits.
    lines = ["Code,Description"] + [f'"{i % 50}","Name {i}, XX: Field"' for i in range(5000)]
    a = ri.write_lines(scratch, "many_airports.csv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lookup = airport_lookup(parse_airports(read_ordered_text_lines(spark, a)))
        got = {r.airport_id: r.name for r in lookup.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i: f"Name {4950 + i}" for i in range(50)}


def test_write_report_files(spark, scratch):
    f, a = _files(scratch)
    out = os.path.join(scratch, "report")
    write_report_from_text_files(spark, [f], [a], out, sep=",")
    written = sorted(r.value for r in spark.read.text(out).collect())
    assert written == sorted(ri.expected_line(row, ",") for row in ri.EXPECTED)
    with pytest.raises(PySparkException):
        write_report_from_text_files(spark, [f], [a], out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == written


BAD_FLIGHT_LINES = [
    "",
    "2015,1,1",
    ',,,,,,,,,,,"1",,,2,,,,5.00,0.00',
    ",,,,,,,,,,,1,,,,,,,5.00,0.00",
    ",,,,,,,,,,,1,,,2,,,,late,0.00",
    ",,,,,,,,,,,1,,,2,,,,5.00,,,,,",
]

BAD_AIRPORT_LINES = ['"Code","Description"', '"7",']

# Failures inside tasks can arrive wrapped when several stages fail together.
JOB_FAILURE = (PySparkException, Py4JJavaError)


@pytest.mark.parametrize("bad", BAD_FLIGHT_LINES)
def test_malformed_flight_line_fails(spark, scratch, bad):
    f, a = _files(scratch, flights=[*ri.flight_lines(), bad])
    out = os.path.join(scratch, "report")
    with pytest.raises(JOB_FAILURE, match="malformed flight line"):
        write_report_from_text_files(spark, [f], [a], out)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))


@pytest.mark.parametrize("bad", BAD_AIRPORT_LINES)
def test_malformed_airport_line_fails(spark, scratch, bad):
    f, a = _files(scratch, airports=[*ri.AIRPORT_LINES, bad])
    with pytest.raises(JOB_FAILURE, match="malformed airport line"):
        report_from_text_files(spark, [f], [a]).collect()


def test_malformed_line_fails_even_a_bare_count(spark, scratch):
    f, _ = _files(scratch, flights=[*ri.flight_lines(), "2015,1,1"])
    with pytest.raises(JOB_FAILURE, match="malformed flight line"):
        parse_flights(read_text_lines(spark, f), keep=()).count()


# Lines of a historical report run, which used a comma as decimal mark, with
# the smallest route counts that print the same percentages.
HISTORICAL = [
    (11618, "Newark", 13296, "Manchester", 47.0, 6, 2, 1,
     "Max delay: 47,0\tPart of delays: 33,3%\tPart of canselled: 16,7%\tOrigin airport: 11618\tNewark\tDestination airport: 13296\tManchester"),
    (14635, "Fort Myers", 11986, "Grand Rapids", 5.0, 1, 1, 0,
     "Max delay: 5,0\tPart of delays: 100,0%\tPart of canselled: 0,0%\tOrigin airport: 14635\tFort Myers\tDestination airport: 11986\tGrand Rapids"),
    (14122, "Pittsburgh", 12892, "Los Angeles", 0.0, 1, 0, 0,
     "Max delay: 0,0\tPart of delays: 0,0%\tPart of canselled: 0,0%\tOrigin airport: 14122\tPittsburgh\tDestination airport: 12892\tLos Angeles"),
    (11292, "Denver", 14108, "Peoria", 0.0, 1, 0, 1,
     "Max delay: 0,0\tPart of delays: 0,0%\tPart of canselled: 100,0%\tOrigin airport: 11292\tDenver\tDestination airport: 14108\tPeoria"),
    (14100, "Philadelphia", 14771, "San Francisco", 69.0, 16, 3, 1,
     "Max delay: 69,0\tPart of delays: 18,8%\tPart of canselled: 6,3%\tOrigin airport: 14100\tPhiladelphia\tDestination airport: 14771\tSan Francisco"),
    (13296, "Manchester", 11618, "Newark", 19.0, 4, 1, 1,
     "Max delay: 19,0\tPart of delays: 25,0%\tPart of canselled: 25,0%\tOrigin airport: 13296\tManchester\tDestination airport: 11618\tNewark"),
    (10721, "Boston", 11298, "Dallas/Fort Worth", 1201.0, 24, 7, 2,
     "Max delay: 1201,0\tPart of delays: 29,2%\tPart of canselled: 8,3%\tOrigin airport: 10721\tBoston\tDestination airport: 11298\tDallas/Fort Worth"),
]


def test_historical_lines_byte_for_byte(spark):
    stats = spark.createDataFrame(
        [(o, d, m, n, nd, nc) for o, _, d, _, m, n, nd, nc, _ in HISTORICAL],
        "origin_id int, dest_id int, max_delay double, n_flights bigint, n_delayed bigint, n_cancelled bigint",
    )
    names = {o: on for o, on, *_ in HISTORICAL} | {d: dn for _, _, d, dn, *_ in HISTORICAL}
    lookup = spark.createDataFrame(list(names.items()), "airport_id int, name string")
    rows = named_rates(stats, lookup).select(
        "max_delay", "delayed_pct", "cancelled_pct", "origin_id", "origin_name", "dest_id", "dest_name"
    )
    got = sorted(r.value for r in report_lines(rows, sep=",").collect())
    assert got == sorted(line for *_, line in HISTORICAL)


def test_command_line_report(spark, scratch):
    from punctuality.cli import job_names, main

    f, a = _files(scratch)
    out = os.path.join(scratch, "cli_report")
    assert main(["report", "--flights", f, "--airports", a, "--out", out, "--sep", ","]) == 0
    written = sorted(r.value for r in spark.read.text(out).collect())
    assert written == sorted(ri.expected_line(row, ",") for row in ri.EXPECTED)
    assert "route_report_rows" in job_names() and "worst_routes_top" in job_names()
