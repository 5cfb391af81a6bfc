"""Reference SQL for the jobs of :mod:`punctuality.plans.jobs`, in DuckDB's dialect.

Each constant states, as one independent SQL query over the tables of a
tables folder (registered as views under their table names), what the job of
the same name returns.  The tests run both and compare.  The SQL is written
for DuckDB, not Spark: lists are 1-based, so flight field 11 is ``f[12]``.

Two details keep it exact rather than close:

* numbers print through ``printf('%.1f', round(x, 1))``: DuckDB's ``printf``
  alone rounds some halves differently from Java's half-up formatter, while
  rounding first agrees with it;
* integer fields must look like integers (DuckDB would also read ``1.0``).
"""

from __future__ import annotations

from punctuality.functions.fields import AIRPORT_HEADER, FLIGHT_HEADER

_INT = r"CASE WHEN regexp_full_match({x}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST({x} AS INTEGER) END"


def _int(x: str) -> str:
    return _INT.format(x=x)


def _delay(f: str) -> str:
    return f"COALESCE(CAST(NULLIF({f}[19], '') AS DOUBLE), 0.0::DOUBLE)"


# Non-header flight lines with their split fields.
FLIGHT_FIELDS_CTE = f"""flight_fields AS (
    SELECT line_id, src_file, value, string_split(rtrim(value, ','), ',') AS f
    FROM ontime_lines
    WHERE value IS DISTINCT FROM '{FLIGHT_HEADER}'
)"""

# The typed flights table.
FLIGHTS_CTE = f"""{FLIGHT_FIELDS_CTE},
flights_raw AS (
    SELECT line_id,
           CAST(f[12] AS INTEGER) AS origin_id,
           CAST(f[15] AS INTEGER) AS dest_id,
           {_delay("f")} AS delay,
           f[20] <> '0.00' AS is_cancelled,
           CAST(f[1] AS INTEGER) AS year,
           CAST(f[3] AS INTEGER) AS month
    FROM flight_fields
),
flights AS (
    SELECT *, delay > 0 AND NOT isnan(delay) AS is_delayed FROM flights_raw
)"""

# Airport lines parsed, and the lookup keeping each id's last line.
AIRPORTS_CTE = f"""airport_rows AS (
    SELECT line_no,
           CAST(replace(f[1], '"', '') AS INTEGER) AS airport_id,
           replace(f[2], '"', '') AS name
    FROM (
        SELECT line_no, string_split(rtrim(value, ','), ',') AS f
        FROM airport_lines
        WHERE value IS DISTINCT FROM '{AIRPORT_HEADER}'
    )
),
lookup AS (
    SELECT airport_id, arg_max(name, line_no) AS name FROM airport_rows GROUP BY airport_id
)"""


def _stats_of(source: str, name: str = "route_stats") -> str:
    return f"""{name} AS (
    SELECT origin_id, dest_id,
           max(delay) AS max_delay,
           count(*) AS n_flights,
           count(*) FILTER (WHERE is_delayed) AS n_delayed,
           count(*) FILTER (WHERE is_cancelled) AS n_cancelled
    FROM {source}
    GROUP BY origin_id, dest_id
)"""


ROUTE_STATS_CTE = f"""{FLIGHTS_CTE},
{_stats_of("flights")}"""


def _named_rows(stats: str) -> str:
    return f"""SELECT s.max_delay,
       (CAST(s.n_delayed AS DOUBLE) / CAST(s.n_flights AS DOUBLE)) * 100 AS delayed_pct,
       (CAST(s.n_cancelled AS DOUBLE) / CAST(s.n_flights AS DOUBLE)) * 100 AS cancelled_pct,
       s.origin_id, o.name AS origin_name, s.dest_id, d.name AS dest_name
FROM {stats} s
LEFT JOIN lookup o ON o.airport_id = s.origin_id
LEFT JOIN lookup d ON d.airport_id = s.dest_id"""


REPORT_ROWS_CTE = f"""{ROUTE_STATS_CTE},
{AIRPORTS_CTE},
report_rows AS (
{_named_rows("route_stats")}
)"""


def _measure(x: str) -> str:
    return f"printf('%.1f', round({x}, 1))"


REPORT_LINE = (
    "'Max delay: ' || " + _measure("max_delay") + " || chr(9) || "
    "'Part of delays: ' || " + _measure("delayed_pct") + " || '%' || chr(9) || "
    "'Part of canselled: ' || " + _measure("cancelled_pct") + " || '%' || chr(9) || "
    "'Origin airport: ' || CAST(origin_id AS VARCHAR) || chr(9) || COALESCE(origin_name, 'null') || chr(9) || "
    "'Destination airport: ' || CAST(dest_id AS VARCHAR) || chr(9) || COALESCE(dest_name, 'null')"
)

# Feed messages: first copy of each msg_id, classified.
FEED_CTE = f"""firsts AS (
    SELECT msg_id, min(received_at) AS received_at, min(value) AS value
    FROM ontime_feed
    GROUP BY msg_id
),
feed_split AS (
    SELECT msg_id, received_at, value, string_split(rtrim(value, ','), ',') AS f FROM firsts
),
feed_classified AS (
    SELECT *,
           CASE WHEN value = '{FLIGHT_HEADER}' THEN 'header'
                WHEN value IS NULL THEN 'null_value'
                WHEN len(f) < 20 THEN 'too_short'
                WHEN {_int("f[12]")} IS NULL THEN 'bad_origin'
                WHEN {_int("f[15]")} IS NULL THEN 'bad_dest'
                WHEN f[19] <> '' AND TRY_CAST(f[19] AS DOUBLE) IS NULL THEN 'bad_delay'
           END AS fault
    FROM feed_split
),
feed_flights_raw AS (
    SELECT msg_id, received_at,
           CAST(f[12] AS INTEGER) AS origin_id,
           CAST(f[15] AS INTEGER) AS dest_id,
           {_delay("f")} AS delay,
           f[20] <> '0.00' AS is_cancelled,
           f[6] AS fl_date
    FROM feed_classified
    WHERE fault IS NULL
),
feed_flights AS (
    SELECT *, delay > 0 AND NOT isnan(delay) AS is_delayed FROM feed_flights_raw
)"""

_BATCH_MERGE = """SELECT origin_id, dest_id,
       max(max_delay) AS max_delay,
       CAST(sum(n_flights) AS BIGINT) AS n_flights,
       CAST(sum(n_delayed) AS BIGINT) AS n_delayed,
       CAST(sum(n_cancelled) AS BIGINT) AS n_cancelled
FROM {source}
GROUP BY origin_id, dest_id"""

_STATS_COLS = "origin_id, dest_id, max_delay, n_flights, n_delayed, n_cancelled"

SCAN_FLIGHTS = "SELECT value FROM ontime_lines"

SCAN_AIRPORTS = "SELECT value, CAST(line_no AS BIGINT) AS seq FROM airport_lines"

DROP_FLIGHT_HEADER = f"""SELECT line_id, value FROM ontime_lines
WHERE value IS DISTINCT FROM '{FLIGHT_HEADER}'"""

DROP_AIRPORT_HEADER = f"""SELECT line_no, value FROM airport_lines
WHERE value IS DISTINCT FROM '{AIRPORT_HEADER}'"""

SPLIT_FIELDS = f"WITH {FLIGHT_FIELDS_CTE} SELECT line_id, f AS fields FROM flight_fields"

ROUTE_KEY = f"WITH {FLIGHTS_CTE} SELECT line_id, origin_id, dest_id FROM flights"

DELAY_OR_ZERO = f"WITH {FLIGHTS_CTE} SELECT line_id, delay FROM flights"

CANCELLED_FLAG = f"WITH {FLIGHTS_CTE} SELECT line_id, is_cancelled FROM flights"

DELAYED_FLAG = f"WITH {FLIGHTS_CTE} SELECT line_id, is_delayed FROM flights"

LOAD_FLIGHTS = f"""WITH {FLIGHTS_CTE}
SELECT line_id, origin_id, dest_id, delay, is_cancelled, is_delayed FROM flights"""

PARSE_AIRPORTS = f"WITH {AIRPORTS_CTE} SELECT line_no, airport_id, name FROM airport_rows"

AIRPORT_LOOKUP = f"WITH {AIRPORTS_CTE} SELECT airport_id, name FROM lookup"

LOAD_AIRPORTS = AIRPORT_LOOKUP

ROUTE_STATS = f"WITH {ROUTE_STATS_CTE} SELECT {_STATS_COLS} FROM route_stats"

ROUTE_MAX_DELAY = f"WITH {ROUTE_STATS_CTE} SELECT origin_id, dest_id, max_delay FROM route_stats"

ROUTE_FLIGHT_COUNT = f"WITH {ROUTE_STATS_CTE} SELECT origin_id, dest_id, n_flights FROM route_stats"

ROUTE_DELAYED_COUNT = f"WITH {ROUTE_STATS_CTE} SELECT origin_id, dest_id, n_delayed FROM route_stats"

ROUTE_CANCELLED_COUNT = f"WITH {ROUTE_STATS_CTE} SELECT origin_id, dest_id, n_cancelled FROM route_stats"

_RATES = """SELECT origin_id, dest_id, max_delay,
       CAST(n_delayed AS DOUBLE) / CAST(n_flights AS DOUBLE) AS delayed_share,
       CAST(n_cancelled AS DOUBLE) / CAST(n_flights AS DOUBLE) AS cancelled_share
FROM route_stats"""

ROUTE_RATES = f"WITH {ROUTE_STATS_CTE} {_RATES}"

ROUTE_PERCENTAGES = f"""WITH {ROUTE_STATS_CTE}, rates AS ({_RATES})
SELECT origin_id, dest_id, max_delay,
       delayed_share * 100 AS delayed_pct, cancelled_share * 100 AS cancelled_pct
FROM rates"""

JOIN_ORIGIN_NAME = f"""WITH {ROUTE_STATS_CTE}, {AIRPORTS_CTE}, rates AS ({_RATES})
SELECT r.origin_id, r.dest_id, r.max_delay, r.delayed_share, r.cancelled_share, o.name AS origin_name
FROM rates r LEFT JOIN lookup o ON o.airport_id = r.origin_id"""

JOIN_DEST_NAME = f"""WITH {ROUTE_STATS_CTE}, {AIRPORTS_CTE}, rates AS ({_RATES})
SELECT r.origin_id, r.dest_id, r.max_delay, r.delayed_share, r.cancelled_share,
       o.name AS origin_name, d.name AS dest_name
FROM rates r
LEFT JOIN lookup o ON o.airport_id = r.origin_id
LEFT JOIN lookup d ON d.airport_id = r.dest_id"""

ROUTE_REPORT_ROWS = f"""WITH {REPORT_ROWS_CTE}
SELECT max_delay, delayed_pct, cancelled_pct, origin_id, origin_name, dest_id, dest_name FROM report_rows"""

FORMAT_REPORT = f"WITH {REPORT_ROWS_CTE} SELECT {REPORT_LINE} AS value FROM report_rows"

WRITE_REPORT = FORMAT_REPORT

ROUTE_REPORT = FORMAT_REPORT

WORST_ROUTES_TOP = f"""WITH {REPORT_ROWS_CTE},
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY max_delay DESC, origin_id, dest_id) AS INTEGER) AS rank, *
    FROM report_rows
)
SELECT rank, max_delay, delayed_pct, cancelled_pct, origin_id, origin_name, dest_id, dest_name
FROM ranked WHERE rank <= 10"""

MONTHLY_ROUTE_STATS = f"""WITH {FLIGHTS_CTE}
SELECT year, month, origin_id, dest_id,
       max(delay) AS max_delay,
       count(*) AS n_flights,
       count(*) FILTER (WHERE is_delayed) AS n_delayed,
       count(*) FILTER (WHERE is_cancelled) AS n_cancelled
FROM flights
GROUP BY year, month, origin_id, dest_id"""

MERGE_ROUTE_STATS = _BATCH_MERGE.format(source="route_stats_batches")

UPSERT_ROUTE_STATS = _BATCH_MERGE.format(
    source="(SELECT DISTINCT batch_id, origin_id, dest_id, max_delay, n_flights, n_delayed, n_cancelled "
    "FROM route_stats_batches)"
)

MERGE_STATS_WITH_HISTORY = f"""WITH {ROUTE_STATS_CTE},
both_sides AS (
    SELECT {_STATS_COLS} FROM route_stats
    UNION ALL
    SELECT {_STATS_COLS} FROM route_stats_batches
)
{_BATCH_MERGE.format(source="both_sides")}"""

_AIRPORT_SIDE = """WITH {ctes},
per_airport AS (
    SELECT {key},
           count(*) AS n_routes,
           CAST(sum(n_flights) AS BIGINT) AS n_flights,
           max(max_delay) AS max_delay,
           CAST(sum(n_delayed) AS BIGINT) AS n_delayed,
           CAST(sum(n_cancelled) AS BIGINT) AS n_cancelled
    FROM route_stats GROUP BY {key}
)
SELECT p.{key}, l.name, p.n_routes, p.n_flights, p.max_delay,
       (CAST(p.n_delayed AS DOUBLE) / CAST(p.n_flights AS DOUBLE)) * 100 AS delayed_pct,
       (CAST(p.n_cancelled AS DOUBLE) / CAST(p.n_flights AS DOUBLE)) * 100 AS cancelled_pct
FROM per_airport p LEFT JOIN lookup l ON l.airport_id = p.{key}"""

ORIGIN_AIRPORT_STATS = _AIRPORT_SIDE.format(ctes=f"{ROUTE_STATS_CTE}, {AIRPORTS_CTE}", key="origin_id")

DEST_AIRPORT_STATS = _AIRPORT_SIDE.format(ctes=f"{ROUTE_STATS_CTE}, {AIRPORTS_CTE}", key="dest_id")

UNNAMED_AIRPORT_ROUTES = f"""WITH {ROUTE_STATS_CTE}, {AIRPORTS_CTE}
SELECT s.origin_id, s.dest_id,
       CASE WHEN o.airport_id IS NULL AND d.airport_id IS NULL THEN 'both'
            WHEN o.airport_id IS NULL THEN 'origin'
            ELSE 'dest' END AS missing,
       s.n_flights
FROM route_stats s
LEFT JOIN lookup o ON o.airport_id = s.origin_id
LEFT JOIN lookup d ON d.airport_id = s.dest_id
WHERE o.airport_id IS NULL OR d.airport_id IS NULL"""

RENAMED_AIRPORT_IDS = f"""WITH {AIRPORTS_CTE}
SELECT airport_id, count(*) AS n_lines,
       arg_min(name, line_no) AS first_name, arg_max(name, line_no) AS final_name
FROM airport_rows GROUP BY airport_id HAVING count(*) >= 2"""

REVERSE_ROUTE_PAIRS = f"""WITH {FLIGHTS_CTE},
pairs AS (
    SELECT least(origin_id, dest_id) AS a_id, greatest(origin_id, dest_id) AS b_id,
           count(*) FILTER (WHERE origin_id < dest_id) AS ab_flights,
           count(*) FILTER (WHERE origin_id > dest_id) AS ba_flights,
           count(*) FILTER (WHERE origin_id < dest_id AND is_delayed) AS ab_delayed,
           count(*) FILTER (WHERE origin_id > dest_id AND is_delayed) AS ba_delayed
    FROM flights WHERE origin_id <> dest_id
    GROUP BY 1, 2
)
SELECT a_id, b_id, ab_flights, ba_flights,
       (CAST(ab_delayed AS DOUBLE) / CAST(ab_flights AS DOUBLE)) * 100 AS ab_delayed_pct,
       (CAST(ba_delayed AS DOUBLE) / CAST(ba_flights AS DOUBLE)) * 100 AS ba_delayed_pct
FROM pairs WHERE ab_flights > 0 AND ba_flights > 0"""

FILE_LINE_SUMMARY = f"""WITH lines AS (
    SELECT src_file, value,
           value IS NOT DISTINCT FROM '{FLIGHT_HEADER}' AS is_header,
           string_split(rtrim(value, ','), ',') AS f,
           CASE WHEN value IS DISTINCT FROM '{FLIGHT_HEADER}'
                THEN CAST(string_split(rtrim(value, ','), ',')[1] AS INTEGER) END AS year,
           CASE WHEN value IS DISTINCT FROM '{FLIGHT_HEADER}'
                THEN CAST(string_split(rtrim(value, ','), ',')[3] AS INTEGER) END AS month,
           TRY_CAST(regexp_extract(src_file, '^ontime_(\\d{{4}})(\\d{{2}})_\\d+\\.csv$', 1) AS INTEGER) AS file_year,
           TRY_CAST(regexp_extract(src_file, '^ontime_(\\d{{4}})(\\d{{2}})_\\d+\\.csv$', 2) AS INTEGER) AS file_month
    FROM ontime_lines
)
SELECT src_file,
       count(*) AS n_lines,
       count(*) FILTER (WHERE is_header) AS n_headers,
       count(*) FILTER (WHERE NOT is_header) AS n_flights,
       count(*) FILTER (WHERE NOT is_header AND f[20] <> '0.00') AS n_cancelled,
       count(*) FILTER (WHERE NOT is_header AND (year IS DISTINCT FROM file_year
                                              OR month IS DISTINCT FROM file_month)) AS n_other_month
FROM lines GROUP BY src_file"""

REPEATED_FLIGHT_LINES = f"""WITH {FLIGHT_FIELDS_CTE}
SELECT value, count(*) AS n_copies, min(line_id) AS first_line_id, count(DISTINCT src_file) AS n_files
FROM flight_fields GROUP BY value HAVING count(*) >= 2"""

FEED_LINE_CHECK = f"""WITH {FEED_CTE}
SELECT msg_id, received_at, value, fault FROM feed_classified
WHERE fault IS NOT NULL AND fault <> 'header'"""

INGEST_FEED_LINES = f"""WITH {FEED_CTE}
SELECT msg_id, received_at, origin_id, dest_id, delay, is_cancelled, is_delayed FROM feed_flights"""

STREAMING_ROUTE_STATS = f"""WITH {FEED_CTE}, {_stats_of("feed_flights")}
SELECT {_STATS_COLS} FROM route_stats"""

LATE_FEED_FLIGHTS = f"""WITH {FEED_CTE},
lags AS (
    SELECT CAST(received_at AS DATE) AS received_date,
           CAST(date_diff('day', CAST(fl_date AS DATE), CAST(received_at AS DATE)) AS INTEGER) AS lag_days
    FROM feed_flights
)
SELECT received_date, count(*) AS n_flights, count(*) FILTER (WHERE lag_days > 2) AS n_late,
       max(lag_days) AS max_lag_days
FROM lags GROUP BY received_date"""

ROUTE_REPORT_WITH_FEED = f"""WITH {FLIGHTS_CTE}, {FEED_CTE}, {AIRPORTS_CTE},
all_flights AS (
    SELECT origin_id, dest_id, delay, is_cancelled, is_delayed FROM flights
    UNION ALL
    SELECT origin_id, dest_id, delay, is_cancelled, is_delayed FROM feed_flights
),
{_stats_of("all_flights", "all_stats")}
{_named_rows("all_stats")}"""

MONTHLY_REPORT_ROWS = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE},
monthly AS (
    SELECT year, month, origin_id, dest_id,
           max(delay) AS max_delay,
           count(*) AS n_flights,
           count(*) FILTER (WHERE is_delayed) AS n_delayed,
           count(*) FILTER (WHERE is_cancelled) AS n_cancelled
    FROM flights GROUP BY year, month, origin_id, dest_id
)
SELECT s.year, s.month, s.max_delay,
       (CAST(s.n_delayed AS DOUBLE) / CAST(s.n_flights AS DOUBLE)) * 100 AS delayed_pct,
       (CAST(s.n_cancelled AS DOUBLE) / CAST(s.n_flights AS DOUBLE)) * 100 AS cancelled_pct,
       s.origin_id, o.name AS origin_name, s.dest_id, d.name AS dest_name
FROM monthly s
LEFT JOIN lookup o ON o.airport_id = s.origin_id
LEFT JOIN lookup d ON d.airport_id = s.dest_id"""

FEED_FAULT_SUMMARY = f"""WITH {FEED_CTE}
SELECT CAST(received_at AS DATE) AS received_date, fault, count(*) AS n_messages
FROM feed_classified
WHERE fault IS NOT NULL AND fault <> 'header'
GROUP BY 1, 2"""

# Route figures with both airports' names, as the last step of a query.
_WITH_NAMES = """SELECT r.origin_id, o.name AS origin_name, r.dest_id, d.name AS dest_name, {measures}
FROM {source} r
LEFT JOIN lookup o ON o.airport_id = r.origin_id
LEFT JOIN lookup d ON d.airport_id = r.dest_id"""

ROUTE_TYPICAL_DELAY = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE},
levels AS (
    SELECT origin_id, dest_id, count(*) AS n_flights,
           quantile_disc(delay, 0.5) AS p50_delay,
           quantile_disc(delay, 0.9) AS p90_delay,
           quantile_disc(delay, 0.99) AS p99_delay
    FROM flights GROUP BY origin_id, dest_id
)
{_WITH_NAMES.format(measures="n_flights, p50_delay, p90_delay, p99_delay", source="levels")}"""

ROUTE_SERVICE_PERIODS = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE},
months AS (
    SELECT origin_id, dest_id, make_date(year, month, 1) AS first_day, count(*) AS n_flights
    FROM flights GROUP BY ALL
),
marked AS (
    SELECT *, first_day <> lag(first_day) OVER route + INTERVAL 1 MONTH AS starts
    FROM months WINDOW route AS (PARTITION BY origin_id, dest_id ORDER BY first_day)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY origin_id, dest_id ORDER BY first_day) AS period
    FROM marked
),
periods AS (
    SELECT origin_id, dest_id, min(first_day) AS first_month, max(first_day) AS last_month,
           CAST(sum(n_flights) AS BIGINT) AS n_flights
    FROM numbered GROUP BY origin_id, dest_id, period
)
{_WITH_NAMES.format(measures="first_month, last_month, n_flights", source="periods")}"""

ROUTE_CARRIER_RANKING = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE},
shares AS (
    SELECT origin_id, dest_id, carrier, count(*) AS n_flights,
           count(*) FILTER (WHERE NOT is_delayed AND NOT is_cancelled) / count(*) * 100 AS ontime_pct,
           count(*) FILTER (WHERE is_delayed) / count(*) * 100 AS delayed_pct,
           count(*) FILTER (WHERE is_cancelled) / count(*) * 100 AS cancelled_pct
    FROM flights JOIN (SELECT line_id, replace(f[7], '"', '') AS carrier FROM flight_fields) USING (line_id)
    GROUP BY origin_id, dest_id, carrier
),
ranked AS (
    SELECT *, (SELECT CAST(count(*) + 1 AS INTEGER) FROM shares b
               WHERE b.origin_id = a.origin_id AND b.dest_id = a.dest_id AND b.ontime_pct > a.ontime_pct) AS rank
    FROM shares a
)
{_WITH_NAMES.format(measures="carrier, rank, n_flights, ontime_pct, delayed_pct, cancelled_pct", source="ranked")}"""

REPORT_PER_DELIVERY = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE},
delivered AS (
    SELECT f.*, CAST(regexp_extract(src_file, '^ontime_([0-9]+)_', 1) AS INTEGER) AS delivery
    FROM flights f JOIN flight_fields USING (line_id)
),
deliveries AS (SELECT DISTINCT delivery AS upto FROM delivered),
so_far AS (
    SELECT upto AS delivery, origin_id, dest_id, max(delay) AS max_delay, count(*) AS n,
           count(*) FILTER (WHERE is_delayed) AS n_delayed, count(*) FILTER (WHERE is_cancelled) AS n_cancelled
    FROM deliveries JOIN delivered ON delivery <= upto
    GROUP BY upto, origin_id, dest_id
)
SELECT delivery, max_delay, n_delayed / n * 100 AS delayed_pct, n_cancelled / n * 100 AS cancelled_pct,
       origin_id, o.name AS origin_name, dest_id, d.name AS dest_name
FROM so_far
LEFT JOIN lookup o ON o.airport_id = origin_id
LEFT JOIN lookup d ON d.airport_id = dest_id"""

SUSPECT_FLIGHT_LINES = f"""WITH {FLIGHT_FIELDS_CTE},
found AS (
    SELECT line_id, 'cancelled_zero' AS fault FROM flight_fields
    WHERE f[20] <> '0.00' AND TRY_CAST(replace(f[20], '"', '') AS DOUBLE) = 0
    UNION ALL
    SELECT line_id, 'delay_mismatch' FROM flight_fields
    WHERE TRY_CAST(f[18] AS DOUBLE) IS NOT NULL AND TRY_CAST(f[19] AS DOUBLE) <> greatest(TRY_CAST(f[18] AS DOUBLE), 0)
)
SELECT line_id, fault, src_file, line_no FROM found JOIN ontime_lines USING (line_id)"""

WITHDRAW_STATS_BATCH = _BATCH_MERGE.format(
    source="(SELECT DISTINCT * FROM route_stats_batches WHERE batch_id <> "
    "(SELECT batch_id FROM route_stats_batches ORDER BY loaded_at DESC, batch_id DESC LIMIT 1))"
)

ROUTE_STATS_STORE_VERSIONS = """WITH loaded AS (
    SELECT batch_id, origin_id, dest_id, date_trunc('month', min(loaded_at)) AS month
    FROM route_stats_batches GROUP BY ALL
),
months AS (SELECT month, row_number() OVER (ORDER BY month) AS version FROM (SELECT DISTINCT month FROM loaded))
SELECT CAST(version AS INTEGER) AS version,
       (SELECT list_sort(list(DISTINCT batch_id)) FROM loaded l WHERE l.month = m.month) AS batch_ids,
       (SELECT count(DISTINCT (origin_id, dest_id)) FROM loaded l WHERE l.month <= m.month) AS n_rows
FROM months m"""

COMPACT_FEED_TABLES = f"""WITH {FEED_CTE}
SELECT msg_id, 'flights' AS table_name, received_at, origin_id, dest_id, delay, is_cancelled, is_delayed,
       CAST(NULL AS VARCHAR) AS value, CAST(NULL AS VARCHAR) AS fault
FROM feed_flights
UNION ALL
SELECT msg_id, 'quarantine', received_at, NULL, NULL, NULL, NULL, NULL, value, fault
FROM feed_classified WHERE fault IS NOT NULL AND fault <> 'header'"""

_FLIGHT_NAMES = ", ".join(
    f"replace(f[{at}], chr(34), '') AS {name}" for at, name in ((6, "flight_date"), (7, "carrier"), (11, "flight_num"))
)

CURRENT_FLIGHTS = f"""WITH {FLIGHTS_CTE}, {FEED_CTE},
taken AS (
    SELECT {_FLIGHT_NAMES}, origin_id, dest_id, delay, is_cancelled, is_delayed,
           line_id, NULL AS msg_id, NULL AS received_at, regexp_extract(src_file, '^ontime_([0-9]+)_', 1) AS delivery
    FROM flights JOIN flight_fields USING (line_id)
    UNION ALL
    SELECT {_FLIGHT_NAMES}, origin_id, dest_id, delay, is_cancelled, is_delayed, NULL, msg_id, g.received_at, NULL
    FROM feed_flights g JOIN feed_split USING (msg_id)
)
SELECT flight_date, carrier, flight_num, origin_id, dest_id, delay, is_cancelled, is_delayed, line_id, msg_id
FROM taken
QUALIFY row_number() OVER (
    PARTITION BY flight_date, carrier, flight_num, origin_id, dest_id
    ORDER BY received_at DESC NULLS LAST, msg_id DESC NULLS LAST, delivery DESC, line_id DESC) = 1"""

_LATE_FEATURES = {
    "route": "concat_ws('-', origin_id, dest_id)",
    **{name: f"""replace(f[{at}], '"', '')""" for name, at in (("carrier", 7), ("month", 3), ("weekday", 5))},
}
_LATE_VALUES = ", ".join(f"{value} AS {name}" for name, value in _LATE_FEATURES.items())

# The flights of each value late beyond the usual share, per flight; 200 more flights draw small groups towards it.
_LATE_ADDS = ",\n".join(
    f"""{name}_adds AS (
    SELECT {name}, (count(*) FILTER (WHERE is_delayed) - usual * count(*)) / (count(*) + 200) AS {name}_more
    FROM past, overall GROUP BY {name}, usual
)"""
    for name in _LATE_FEATURES
)

LATE_FLIGHT_RISK = f"""WITH {FLIGHTS_CTE}, {FEED_CTE},
past AS (SELECT {_LATE_VALUES}, is_delayed FROM flights JOIN flight_fields USING (line_id)),
coming AS (SELECT msg_id, origin_id, dest_id, {_LATE_VALUES} FROM feed_flights JOIN feed_split USING (msg_id)),
overall AS (
    SELECT COALESCE(count(*) FILTER (WHERE is_delayed) / CAST(NULLIF(count(*), 0) AS DOUBLE), 0.5::DOUBLE) AS usual FROM past
),
{_LATE_ADDS}
SELECT msg_id, origin_id, dest_id, greatest(0::DOUBLE, least(1::DOUBLE,
       usual + {" + ".join(f"COALESCE({name}_more, 0::DOUBLE)" for name in _LATE_FEATURES)})) AS late_probability
FROM coming CROSS JOIN overall {" ".join(f"LEFT JOIN {name}_adds USING ({name})" for name in _LATE_FEATURES)}"""

# Job name -> reference SQL.
BY_JOB = {
    "scan_flights": SCAN_FLIGHTS,
    "scan_airports": SCAN_AIRPORTS,
    "drop_flight_header": DROP_FLIGHT_HEADER,
    "drop_airport_header": DROP_AIRPORT_HEADER,
    "split_fields": SPLIT_FIELDS,
    "route_key": ROUTE_KEY,
    "delay_or_zero": DELAY_OR_ZERO,
    "cancelled_flag": CANCELLED_FLAG,
    "delayed_flag": DELAYED_FLAG,
    "parse_airports": PARSE_AIRPORTS,
    "load_flights": LOAD_FLIGHTS,
    "load_airports": LOAD_AIRPORTS,
    "airport_lookup": AIRPORT_LOOKUP,
    "route_max_delay": ROUTE_MAX_DELAY,
    "route_flight_count": ROUTE_FLIGHT_COUNT,
    "route_delayed_count": ROUTE_DELAYED_COUNT,
    "route_cancelled_count": ROUTE_CANCELLED_COUNT,
    "route_stats": ROUTE_STATS,
    "route_rates": ROUTE_RATES,
    "route_percentages": ROUTE_PERCENTAGES,
    "join_origin_name": JOIN_ORIGIN_NAME,
    "join_dest_name": JOIN_DEST_NAME,
    "route_report_rows": ROUTE_REPORT_ROWS,
    "format_report": FORMAT_REPORT,
    "write_report": WRITE_REPORT,
    "route_report": ROUTE_REPORT,
    "worst_routes_top": WORST_ROUTES_TOP,
    "monthly_route_stats": MONTHLY_ROUTE_STATS,
    "merge_route_stats": MERGE_ROUTE_STATS,
    "upsert_route_stats": UPSERT_ROUTE_STATS,
    "merge_stats_with_history": MERGE_STATS_WITH_HISTORY,
    "origin_airport_stats": ORIGIN_AIRPORT_STATS,
    "dest_airport_stats": DEST_AIRPORT_STATS,
    "unnamed_airport_routes": UNNAMED_AIRPORT_ROUTES,
    "renamed_airport_ids": RENAMED_AIRPORT_IDS,
    "reverse_route_pairs": REVERSE_ROUTE_PAIRS,
    "file_line_summary": FILE_LINE_SUMMARY,
    "repeated_flight_lines": REPEATED_FLIGHT_LINES,
    "feed_line_check": FEED_LINE_CHECK,
    "ingest_feed_lines": INGEST_FEED_LINES,
    "streaming_route_stats": STREAMING_ROUTE_STATS,
    "late_feed_flights": LATE_FEED_FLIGHTS,
    "route_report_with_feed": ROUTE_REPORT_WITH_FEED,
    "monthly_report_rows": MONTHLY_REPORT_ROWS,
    "feed_fault_summary": FEED_FAULT_SUMMARY,
    "route_typical_delay": ROUTE_TYPICAL_DELAY,
    "route_service_periods": ROUTE_SERVICE_PERIODS,
    "route_carrier_ranking": ROUTE_CARRIER_RANKING,
    "report_per_delivery": REPORT_PER_DELIVERY,
    "suspect_flight_lines": SUSPECT_FLIGHT_LINES,
    "withdraw_stats_batch": WITHDRAW_STATS_BATCH,
    "route_stats_store_versions": ROUTE_STATS_STORE_VERSIONS,
    "compact_feed_tables": COMPACT_FEED_TABLES,
    "current_flights": CURRENT_FLIGHTS,
    "late_flight_risk": LATE_FLIGHT_RISK,
}
