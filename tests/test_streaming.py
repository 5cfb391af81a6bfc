"""The feed streams: several micro-batches, stop and restart, replayed micro-batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from punctuality.operators.stats import route_stats
from punctuality.sources import tables
from punctuality.streaming import feed as feed_ops
from tests.compare import normalized

CHUNKS = 6


def _feed_chunks(tables_dir: str) -> list:
    """The feed split into arrival-ordered chunks."""
    table = pq.read_table(tables.table_path(tables_dir, tables.FEED)).sort_by("received_at")
    size = -(-table.num_rows // CHUNKS)
    return [table.slice(i * size, size) for i in range(CHUNKS)]


def _write_chunks(folder: str, chunks: list, first: int, last: int) -> None:
    """Write chunks ``first`` to ``last - 1`` as files with increasing file times."""
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        path = os.path.join(folder, f"feed-{i:03d}.parquet")
        pq.write_table(chunks[i], path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


@pytest.fixture
def feed_chunks(sf001, scratch):
    return os.path.join(scratch, "feed"), _feed_chunks(sf001)


def _rows(df, cols):
    return normalized(tuple(r) for r in df.select(*cols).collect())


FLIGHT_COLS = ["msg_id", "received_at", "origin_id", "dest_id", "delay", "is_cancelled", "is_delayed"]
STATS_COLS = ["origin_id", "dest_id", "max_delay", "n_flights", "n_delayed", "n_cancelled"]


def test_ingest_over_many_batches_equals_batch(spark, sf001, scratch, feed_chunks):
    folder, chunks = feed_chunks
    _write_chunks(folder, chunks, 0, CHUNKS)
    out = os.path.join(scratch, "ingest")
    q = feed_ops.start_feed_ingest(spark, folder, out, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.lastProgress["batchId"] >= CHUNKS - 1
    ingested = feed_ops.IngestedFeed(spark, out)
    batch = feed_ops.feed_flights(tables.feed(spark, sf001))
    assert _rows(ingested.flights(), FLIGHT_COLS) == _rows(batch, FLIGHT_COLS)
    faults = feed_ops.feed_faults(tables.feed(spark, sf001))
    cols = ["msg_id", "received_at", "value", "fault"]
    assert _rows(ingested.quarantine(), cols) == _rows(faults, cols)


def test_ingest_resumes_after_stop(spark, sf001, scratch, feed_chunks):
    folder, chunks = feed_chunks
    out = os.path.join(scratch, "ingest")
    _write_chunks(folder, chunks, 0, 3)
    feed_ops.start_feed_ingest(spark, folder, out).awaitTermination()
    _write_chunks(folder, chunks, 3, CHUNKS)
    feed_ops.start_feed_ingest(
        spark, folder, out, max_files_per_trigger=2
    ).awaitTermination()
    got = feed_ops.IngestedFeed(spark, out).flights()
    batch = feed_ops.feed_flights(tables.feed(spark, sf001))
    assert _rows(got, FLIGHT_COLS) == _rows(batch, FLIGHT_COLS)


def test_replayed_micro_batch_adds_nothing(spark, sf001, scratch):
    target = feed_ops.IngestedFeed(spark, os.path.join(scratch, "tables"))
    feed = tables.feed(spark, sf001)
    target.apply_batch(feed, 0)
    before = target.flights().count()
    target.apply_batch(feed, 0)
    target.apply_batch(feed, 1)
    assert target.flights().count() == before
    assert target.quarantine().count() == feed_ops.feed_faults(feed).count()


def test_route_stats_stream_equals_batch_across_restart(spark, sf001, scratch, feed_chunks):
    folder, chunks = feed_chunks
    out = os.path.join(scratch, "stats")
    _write_chunks(folder, chunks, 0, 2)
    feed_ops.start_feed_ingest(
        spark, folder, out, max_files_per_trigger=1
    ).awaitTermination()
    _write_chunks(folder, chunks, 2, CHUNKS)
    feed_ops.start_feed_ingest(
        spark, folder, out, max_files_per_trigger=3
    ).awaitTermination()
    got = feed_ops.IngestedFeed(spark, out).route_stats()
    expected = route_stats(feed_ops.feed_flights(tables.feed(spark, sf001)))
    assert _rows(got, STATS_COLS) == _rows(expected, STATS_COLS)


def test_hot_message_counts_once(spark, scratch):
    # Made-up feed: one message redelivered thousands of times among ordinary ones.
    line = '2015,1,1,5,1,2015-01-05,"ZZ",1,"ZZ","N1","7",{o},1,1,{d},"","",,{delay},0.00,"",,100.00,'
    rows = [(1, f"2016-01-01 00:{i // 60 % 60:02d}:{i % 60:02d}", line.format(o=10, d=20, delay="5.00"))
            for i in range(3000)]
    rows += [(100 + i, "2016-01-02 00:00:00", line.format(o=10, d=20, delay="0.00")) for i in range(50)]
    batch = spark.createDataFrame(rows, "msg_id bigint, received_at string, value string").selectExpr(
        "msg_id", "cast(received_at as timestamp_ntz) as received_at", "value"
    )
    target = feed_ops.IngestedFeed(spark, os.path.join(scratch, "tables"))
    target.apply_batch(batch, 0)
    target.apply_batch(batch, 1)
    (row,) = target.route_stats().collect()
    assert (row.n_flights, row.n_delayed, row.max_delay) == (51, 1, 5.0)
    first = target.flights().where("msg_id = 1").collect()
    assert len(first) == 1 and str(first[0].received_at) == "2016-01-01 00:00:00"


def _data_files(folder: str) -> int:
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


def test_compaction_changes_no_row_and_the_stream_goes_on(spark, sf001, scratch, feed_chunks):
    folder, chunks = feed_chunks
    out = os.path.join(scratch, "ingest")
    feed = feed_ops.IngestedFeed(spark, out)
    _write_chunks(folder, chunks, 0, 4)
    feed_ops.start_feed_ingest(spark, folder, out, max_files_per_trigger=1).awaitTermination()
    tables_of = lambda: (_rows(feed.messages(), feed.messages().columns), _rows(feed.route_stats(), STATS_COLS))
    before = tables_of()
    # A compaction that stopped half way: files without the mark of success.
    stopped = f"{feed.writes.folder}/write=0-3.stopped/part=flights"
    os.makedirs(stopped)
    with open(f"{stopped}/part-0.parquet", "wb") as file:
        file.write(b"cut off")
    assert tables_of() == before and feed.superseded() == []
    feed.compact()
    (compacted,) = feed.writes.current()
    assert (compacted.first, compacted.last) == (0, 3) and len(feed.superseded()) == 4
    assert _data_files(compacted.path.removeprefix("file:")) <= 4
    assert tables_of() == before
    feed.compact()
    assert feed.writes.current() == [compacted]
    _write_chunks(folder, chunks, 4, CHUNKS)
    feed_ops.start_feed_ingest(spark, folder, out).awaitTermination()
    batch = feed_ops.feed_flights(tables.feed(spark, sf001))
    assert _rows(feed.flights(), FLIGHT_COLS) == _rows(batch, FLIGHT_COLS)
    # Large writes stay as they are.
    feed.compact(large_bytes=1)
    assert feed.writes.current()[0] == compacted
    assert _rows(feed.route_stats(), STATS_COLS) == _rows(route_stats(batch), STATS_COLS)
