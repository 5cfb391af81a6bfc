"""One current row per flight, a later line replacing earlier ones.

The report counts every line, so a re-sent or corrected flight counts twice.  This
table keeps each flight once, as its latest line has it.  Two lines are about the
same flight if date, airline, flight number and both airports agree.  A feed
message is later than any file line; messages compare by receipt and id, file
lines by delivery and id.  The order in which lines are taken in does not matter.

Each run writes only the flights that it changes, as one numbered write.  Readers
take the latest row of each flight over all writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions.fields import FL_DATE_FIELD, FLIGHT_NUMBER_FIELD, carrier_of, text_of
from punctuality.operators.flights import parse_flights
from punctuality.plans.deliveries import delivery_of
from punctuality.sources.numbered import NumberedWrites
from punctuality.streaming.feed import classify, first_flights

FLIGHT = ("flight_date", "carrier", "flight_num", "origin_id", "dest_id")
VALUES = ("delay", "is_cancelled", "is_delayed", "line_id", "msg_id")
#: Later lines have greater values; unknown ones, such as a file line's receipt, come first.
ORDER = ("received_at", "msg_id", "delivery", "line_id")
CURRENT_SCHEMA = (
    "flight_date string, carrier string, flight_num string, origin_id int, dest_id int, delay double, "
    "is_cancelled boolean, is_delayed boolean, line_id bigint, msg_id bigint, received_at timestamp_ntz, delivery int"
)
# Data below this size is rewritten when the changes of many runs are gathered.
LARGE_BYTES = 64 << 30


def _names() -> dict[str, Column]:
    return {
        "flight_date": text_of("fields", FL_DATE_FIELD),
        "carrier": carrier_of("fields"),
        "flight_num": text_of("fields", FLIGHT_NUMBER_FIELD),
    }


def latest(rows: DataFrame) -> DataFrame:
    """The latest row of each flight."""
    # Structs compare by their first columns first.
    newest = rows.groupBy(*FLIGHT).agg(F.max(F.struct(*dict.fromkeys((*ORDER, *VALUES)))).alias("row"))
    return newest.select(*FLIGHT, "row.*")


class CurrentFlights:
    """The current flights below ``store_dir``; one writer at a time."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.writes = NumberedWrites(spark, store_dir, CURRENT_SCHEMA)

    def table(self) -> DataFrame:
        """Each flight once; ``line_id`` or ``msg_id`` names the line that it is taken from."""
        return latest(self.writes.read()).select(*FLIGHT, *VALUES)

    def take_in_files(self, lines: DataFrame) -> None:
        """Take in lines of delivered files; a malformed one fails the call, with nothing stored."""
        flights = parse_flights(lines, keep=("line_id", "src_file"), **_names())
        self._take_in(flights.withColumn("delivery", delivery_of()).drop("src_file"))

    def take_in_feed(self, feed: DataFrame) -> None:
        """Take in feed messages; malformed ones are left out."""
        # Every message is later than all file lines, which have a line_id: Parquet skips them by it.
        self._take_in(first_flights(classify(feed), **_names()), "line_id IS NULL")

    def _take_in(self, flights: DataFrame, may_be_later: str = "true") -> None:
        """Store the flights that are new or later than the stored ones.

        ``may_be_later`` is a condition that leaves out stored rows surely earlier than all of ``flights``.
        """
        nothing = self.writes.read([]).limit(0)  # gives the columns; known to be empty, it needs no tasks
        changed = latest(nothing.unionByName(flights, allowMissingColumns=True))
        if writes := self.writes.current():
            stored = self.writes.read(writes).where(may_be_later).select(*FLIGHT, F.struct(*ORDER).alias("stored"))
            new = changed.withColumn("new", F.struct(*ORDER)).alias("new")
            same_flight = [F.col(f"new.{c}") == stored[c] for c in FLIGHT]
            changed = new.join(stored, [*same_flight, F.col("new") <= F.col("stored")], "left_anti").drop("new")
        changed.persist()
        try:
            if not changed.isEmpty():
                self.writes.write(changed, self.writes.last() + 1)
        finally:
            changed.unpersist()

    def compact(self, large_bytes: int = LARGE_BYTES) -> None:
        """Rewrite the changes of many runs into one write, without replaced rows."""
        small = self.writes.small_tail(large_bytes)
        if len(small) > 1:
            self.writes.write(latest(self.writes.read(small)), small[0].first, small[-1].last)
