"""The streaming feed of flight lines."""

from punctuality.streaming.feed import (
    IngestedFeed,
    classify,
    feed_fault_summary,
    feed_faults,
    feed_flights,
    first_faults,
    first_flights,
    late_feed_flights,
    read_feed_stream,
    start_feed_ingest,
)

__all__ = [
    "IngestedFeed",
    "classify",
    "feed_fault_summary",
    "feed_faults",
    "feed_flights",
    "first_faults",
    "first_flights",
    "late_feed_flights",
    "read_feed_stream",
    "start_feed_ingest",
]
