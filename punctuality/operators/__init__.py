"""DataFrame-to-DataFrame operators: parsing, statistics, lookups and audits."""

from punctuality.operators.airports import (
    airport_lookup,
    attach_name,
    join_dest_name,
    join_origin_name,
    parse_airports,
    renamed_airport_ids,
)
from punctuality.operators.audit import file_line_summary, repeated_flight_lines, unnamed_airport_routes
from punctuality.operators.flights import (
    cancelled_flag,
    delay_or_zero,
    delayed_flag,
    parse_flights,
    parse_flights_with_month,
    route_key,
    split_flight_fields,
)
from punctuality.operators.stats import (
    airport_stats,
    merge_route_stats,
    reverse_route_pairs,
    route_cancelled_count,
    route_delayed_count,
    route_flight_count,
    route_max_delay,
    route_percentages,
    route_rates,
    route_stats,
    worst_routes,
)

__all__ = [
    "airport_lookup",
    "airport_stats",
    "attach_name",
    "cancelled_flag",
    "delay_or_zero",
    "delayed_flag",
    "file_line_summary",
    "join_dest_name",
    "join_origin_name",
    "merge_route_stats",
    "parse_airports",
    "parse_flights",
    "parse_flights_with_month",
    "renamed_airport_ids",
    "repeated_flight_lines",
    "reverse_route_pairs",
    "route_cancelled_count",
    "route_delayed_count",
    "route_flight_count",
    "route_key",
    "route_max_delay",
    "route_percentages",
    "route_rates",
    "route_stats",
    "split_flight_fields",
    "unnamed_airport_routes",
    "worst_routes",
]
