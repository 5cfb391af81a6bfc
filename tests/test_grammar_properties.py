"""The line grammar against a plain-Python model of its rules, on generated messy lines."""

from __future__ import annotations

import math
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from punctuality.functions.fields import FLIGHT_HEADER
from punctuality.operators.flights import flight_columns, parse_flights
from punctuality.operators.stats import route_stats
from punctuality.sources.lines import read_text_lines
from punctuality.streaming.feed import classify
from tests import report_inputs as ri

INT_RE = re.compile(r"^ *[+-]?[0-9]+ *$")
DOUBLE_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def model_fields(line: str) -> list[str]:
    """Split at every comma after dropping trailing commas."""
    return line.rstrip(",").split(",")


def model_int(text: str | None):
    if text is None or not INT_RE.match(text):
        return None
    value = int(text.strip())
    return value if -(2**31) <= value < 2**31 else None


def model_double(text: str | None):
    if text is None:
        return None
    return float(text) if DOUBLE_RE.match(text) else None


def model(line: str | None):
    """(fault, origin, dest, delay, cancelled, delayed) for one non-header line."""
    if line is None:
        return ("null_value",)
    f = model_fields(line)
    get = (lambda i: f[i] if i < len(f) else None)
    if len(f) < 20:
        return ("too_short",)
    origin, dest = model_int(get(11)), model_int(get(14))
    if origin is None:
        return ("bad_origin",)
    if dest is None:
        return ("bad_dest",)
    delay_text = get(18)
    delay = 0.0 if delay_text == "" else model_double(delay_text)
    if delay is None:
        return ("bad_delay",)
    delayed = delay > 0 and not math.isnan(delay)
    return (None, origin, dest, delay, get(19) != "0.00", delayed)


# Made-up field texts: ids, delays and flags as delivered, plus the junk the
# feed carries (quotes, inner commas, blanks, words).
ids = st.one_of(
    st.integers(min_value=10000, max_value=99999).map(str),
    st.sampled_from(['"12345"', "", " 42", "+7", "1.0", "NA", "99999999999", "-3"]),
)
delays = st.one_of(
    st.integers(min_value=-60, max_value=2000).map(lambda n: f"{n}.00"),
    st.sampled_from(["", "NA", "5.5", "-0.00", "1e2", ".5", "1.", "e5", "--1", '"5.00"']),
)
flags = st.sampled_from(["0.00", "1.00", "0", "0.0", '"0.00"', "", "1"])
tail_nums = st.sampled_from(['"N123AB"', '""', '"N1,2"', '"' + "X" * 300 + '"'])


@st.composite
def flight_line(draw):
    fields = ["2015", "1", "1", "5", "1", "2015-01-05", '"ZZ"', "19000", '"ZZ"', draw(tail_nums), '"7"',
              draw(ids), "1", "1", draw(ids), '"0333"', '"0339"', "", draw(delays), draw(flags),
              '""', "", "100.00"]
    line = ",".join(fields) + ","
    cut = draw(st.sampled_from([None, None, None, 5, 15, 19, 21]))
    if cut is not None:
        line = ",".join(line.split(",")[:cut])
    return line


lines_strategy = st.lists(
    st.one_of(flight_line(), st.sampled_from(["", ",,,", FLIGHT_HEADER, FLIGHT_HEADER.lower()]), st.none()),
    min_size=1,
    max_size=300,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines_strategy)
def test_classification_matches_the_model(spark, lines):
    rows = [(i, lines[i]) for i in range(len(lines))]
    classified = classify(spark.createDataFrame(rows, "msg_id bigint, value string"))
    got = {}
    for r in classified.select("msg_id", "kind", "fault", *flight_columns("fields")).collect():
        if r["kind"] == "header":
            got[r["msg_id"]] = ("header",)
        elif r["kind"] == "fault":
            got[r["msg_id"]] = (r["fault"],)
        else:
            got[r["msg_id"]] = (None, r["origin_id"], r["dest_id"], r["delay"], r["is_cancelled"], r["is_delayed"])
    for i, line in rows:
        expected = ("header",) if line == FLIGHT_HEADER else model(line)
        assert got[i] == expected, line


def test_text_files_in_many_splits_give_the_same_statistics(spark, scratch):
    path = ri.write_lines(scratch, "many_flights.csv", ri.flight_lines() * 40)
    whole = sorted(map(tuple, route_stats(parse_flights(read_text_lines(spark, path), keep=())).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = read_text_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 10
        split = sorted(map(tuple, route_stats(parse_flights(lines, keep=())).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split == whole
    assert os.path.getsize(path) > 8192 * 10
