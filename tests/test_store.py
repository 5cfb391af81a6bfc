"""The route statistics store applies each load batch exactly once and can take one back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from punctuality.operators.stats import merge_route_stats
from punctuality.plans.store import RouteStatsStore
from punctuality.sources import tables
from tests.compare import normalized

SCHEMA = (
    "batch_id bigint, origin_id int, dest_id int, max_delay double, "
    "n_flights bigint, n_delayed bigint, n_cancelled bigint"
)


def _rows(df):
    cols = ["origin_id", "dest_id", "max_delay", "n_flights", "n_delayed", "n_cancelled"]
    return normalized(tuple(r) for r in df.select(*cols).collect())


def _expected(batches):
    return merge_route_stats(batches.dropDuplicates(["batch_id", "origin_id", "dest_id"]))


@pytest.fixture
def store(spark, scratch):
    return RouteStatsStore(spark, os.path.join(scratch, "store"))


def test_apply_once_and_rerun_changes_nothing(spark, data_dir, store):
    batches = tables.stats_batches(spark, os.path.join(data_dir, "sf0.01"))
    assert store.apply(batches) == 1
    first = _rows(store.table())
    assert first == _rows(_expected(batches))
    assert store.apply(batches) == 1
    assert _rows(store.table()) == first


def test_split_runs_give_the_same_table(spark, data_dir, store):
    # Store some batch rows twice, as exact copies.
    batches = tables.stats_batches(spark, os.path.join(data_dir, "sf0.01"))
    ids = sorted(r.batch_id for r in batches.select("batch_id").distinct().collect())
    batches = batches.unionByName(batches.where(F.col("batch_id") <= ids[len(ids) // 5]))
    cut = ids[len(ids) // 2]
    store.apply(batches.where(F.col("batch_id") < cut))
    store.apply(batches.where(F.col("batch_id") >= F.lit(ids[len(ids) // 3])))
    store.apply(batches)
    assert _rows(store.table()) == _rows(_expected(batches))


def test_a_stopped_run_is_invisible(spark, store):
    rows = [(1, 1, 2, 5.0, 4, 1, 0), (2, 1, 2, 9.0, 1, 1, 1)]
    store.apply(spark.createDataFrame(rows[:1], SCHEMA))
    # A run that stopped while writing version 2: its files are there, the mark of success is not.
    (version_1,) = store.writes.current()
    stopped = f"{store.writes.folder}/write=2-2.stopped"
    spark.read.parquet(version_1.path).write.partitionBy("part").parquet(stopped)
    os.remove(f"{stopped}/_SUCCESS")
    assert store.version() == 1
    assert store.apply(spark.createDataFrame(rows, SCHEMA)) == 2
    assert _rows(store.table()) == normalized([(1, 2, 9.0, 5, 2, 1)])


def test_rows_of_an_applied_batch_that_arrive_later_count(spark, store):
    first, later = (1, 1, 2, 5.0, 4, 1, 0), (1, 3, 4, None, 7, 2, 1)
    assert store.apply(spark.createDataFrame([first, first], SCHEMA)) == 1
    assert store.apply(spark.createDataFrame([first, later, later, (2, 1, 2, 9.0, 1, 1, 0)], SCHEMA)) == 2
    assert _rows(store.table()) == normalized([(1, 2, 9.0, 5, 2, 0), (3, 4, None, 7, 2, 1)])
    assert store.apply(spark.createDataFrame([later, first], SCHEMA)) == 2


def test_a_withdrawn_batch_leaves_no_trace(spark, store):
    batches = spark.createDataFrame(
        [
            (1, 1, 2, 5.0, 4, 1, 0), (1, 3, 4, None, 7, 2, 1), (1, 8, 8, 1.0, 1, 1, 1),
            (2, 1, 2, 90.0, 1, 1, 0), (2, 3, 4, 3.0, 1, 1, 0), (2, 5, 6, 0.0, 9, 0, 9),
        ],
        SCHEMA,
    )
    store.apply(batches)
    assert store.withdraw(7) == 1  # never applied
    assert store.withdraw(2) == 2
    # The largest delay of one route falls, that of another is unknown again, and a route disappears.
    left = normalized([(1, 2, 5.0, 4, 1, 0), (3, 4, None, 7, 2, 1), (8, 8, 1.0, 1, 1, 1)])
    assert _rows(store.table()) == left
    assert store.withdraw(2) == 2 and store.apply(batches) == 2
    assert _rows(store.table()) == left
    assert [tuple(r) for r in store.versions().orderBy("version").collect()] == [(1, [1, 2], None, 4), (2, [], 2, 3)]
    assert [r.batch_id for r in store.applied_batches().collect()] == [1]


def test_withdrawing_the_only_batch_empties_the_table(spark, store):
    store.apply(spark.createDataFrame([(1, 1, 2, 5.0, 4, 1, 0)], SCHEMA))
    store.withdraw(1)
    assert store.table().count() == 0
    assert store.apply(spark.createDataFrame([(3, 1, 2, 1.0, 1, 0, 0)], SCHEMA)) == 3
    assert _rows(store.table()) == normalized([(1, 2, 1.0, 1, 0, 0)])


def test_a_second_writer_of_a_version_fails(spark, store):
    rows = spark.createDataFrame([(1, 1, 2, 5.0, 4, 1, 0)], SCHEMA).selectExpr("*", "1 as version", "'table' as part")
    store.writes.write(rows, 1, partition_by=("part",))
    with pytest.raises(RuntimeError, match="another writer"):
        for _ in range(30):  # whichever name sorts first holds the version
            store.writes.write(rows, 1, partition_by=("part",))
