"""Small hand-made flight and airport files for the report tests.

All airports, ids and flights here are made up for the tests.
"""

from __future__ import annotations

import os

from punctuality.functions.fields import AIRPORT_HEADER, FLIGHT_HEADER

# Airport lines: a repeated header, a duplicate id (2, the later line wins),
# inner doubled quotes (4), an empty name (5), an unused id (6) and no id 9.
AIRPORT_LINES = [
    AIRPORT_HEADER,
    '"1","St. Alder, AA: Alder Field"',
    '"2","Old Birch, BB: Closed"',
    '"3","Cedar/Pine"',
    AIRPORT_HEADER,
    '"2","Birch, BB: Birch Intl"',
    '"4","The ""Dune"" Strip, DD: Dune"',
    '"5",""',
    '"6","Unused, UU: No Flights"',
]

FLIGHT_TEMPLATE = '2015,1,1,5,1,2015-01-05,"ZZ",1,"ZZ","N1","7",{o},1,1,{d},"","",,{delay},{cancelled},"",,100.00,'

# (origin, dest, delay text, cancellation text, number of lines)
FLIGHT_GROUPS = [
    (1, 2, "47.00", "0.00", 1),
    (1, 2, "1.00", "0.00", 1),
    (1, 2, "0.00", "0.00", 2),
    (1, 2, "", "0.00", 1),
    (1, 2, "", "1.00", 1),
    (2, 1, "", "1.00", 2),
    (1, 3, "1201.00", "0.00", 1),
    (1, 3, "0.00", "0.00", 15),
    (3, 1, "5.00", "0.00", 23),
    (3, 1, "0.00", "0.00", 57),
    (3, 9, "12.25", "1.00", 1),
    (4, 4, "-5.00", "0.00", 1),
    (4, 4, "-3.00", "0.00", 1),
    (9, 5, "0.00", "0", 1),
    (9, 5, "0.00", "0.0", 1),
    (9, 5, "0.00", '"0.00"', 1),
    (9, 5, "0.00", "", 1),
    (9, 5, "0.00", "0.00", 1),
]


def flight_lines(with_headers: bool = True) -> list[str]:
    data = [
        FLIGHT_TEMPLATE.format(o=o, d=d, delay=delay, cancelled=c)
        for o, d, delay, c, n in FLIGHT_GROUPS
        for _ in range(n)
    ]
    if not with_headers:
        return data
    return [FLIGHT_HEADER, *data[:50], FLIGHT_HEADER, *data[50:]]


# Expected report rows, sep ".": origin, dest, n_flights, n_delayed,
# n_cancelled, printed max, printed late %, printed cancelled %, names.
EXPECTED = [
    (1, 2, 6, 2, 1, "47.0", "33.3", "16.7", "St. Alder", "Birch"),
    (2, 1, 2, 0, 2, "0.0", "0.0", "100.0", "Birch", "St. Alder"),
    (1, 3, 16, 1, 0, "1201.0", "6.3", "0.0", "St. Alder", "Cedar/Pine"),
    (3, 1, 80, 23, 0, "5.0", "28.7", "0.0", "Cedar/Pine", "St. Alder"),
    (3, 9, 1, 1, 1, "12.3", "100.0", "100.0", "Cedar/Pine", None),
    (4, 4, 2, 0, 0, "-3.0", "0.0", "0.0", "The Dune Strip", "The Dune Strip"),
    (9, 5, 5, 0, 4, "0.0", "0.0", "80.0", None, ""),
]


def expected_line(row, sep: str = ".") -> str:
    o, d, _, _, _, m, late, canc, on, dn = row
    fix = (lambda s: s.replace(".", sep))
    return (
        f"Max delay: {fix(m)}\tPart of delays: {fix(late)}%\tPart of canselled: {fix(canc)}%\t"
        f"Origin airport: {o}\t{'null' if on is None else on}\t"
        f"Destination airport: {d}\t{'null' if dn is None else dn}"
    )


def write_lines(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    return path
