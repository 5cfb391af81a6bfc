"""A stored route statistics table that applies each load batch exactly once.

Every change of the store is one numbered write, a version, that holds

* ``table``: the whole route statistics after the change, one row per route;
* ``applied``: the batch rows that the version added;
* ``withdrawn``: the batch that the version took back, if any.

All three become visible together, so a run that stops half way changes
nothing and its rerun starts from the same version.  The kept batch rows tell
what was applied, and let a batch be taken back: a largest delay cannot be
subtracted, but the routes that the batch touched can be merged again from the
other batches.

Sizes: the table has one row per route and the batch rows one per batch and
route, both independent of the number of flights.  One writer at a time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.operators.stats import ROUTE, STATS_COLUMNS, merge_route_stats
from punctuality.sources.numbered import NumberedWrites

VERSION_SCHEMA = (
    "batch_id bigint, origin_id int, dest_id int, max_delay double, n_flights bigint, "
    "n_delayed bigint, n_cancelled bigint, version int, part string"
)
BATCH_ROW_KEY = ("batch_id", *ROUTE)


class RouteStatsStore:
    """Versioned route statistics below ``store_dir``."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.writes = NumberedWrites(spark, store_dir, VERSION_SCHEMA)

    def _part(self, name: str, versions=None) -> DataFrame:
        return self.writes.read(versions).where(F.col("part") == name)

    def _applied(self) -> DataFrame:
        """All batch rows ever applied, those of withdrawn batches included."""
        return self._part("applied").select(*BATCH_ROW_KEY, *STATS_COLUMNS)

    def _withdrawn(self) -> DataFrame:
        return self._part("withdrawn").select("batch_id")

    def version(self) -> int:
        """The latest version; 0 for an empty store."""
        return max(self.writes.last(), 0)

    def table(self) -> DataFrame:
        """The route statistics as of the latest version."""
        return self._part("table", self.writes.current()[-1:]).select(*ROUTE, *STATS_COLUMNS)

    def applied_batches(self) -> DataFrame:
        """Batch ids that the table holds now."""
        return self._applied().join(self._withdrawn(), "batch_id", "left_anti").select("batch_id").distinct()

    def versions(self) -> DataFrame:
        """Per version the batches it newly applied, the batch it withdrew, if any, and the table's rows."""
        batch = F.col("batch_id")
        return self.writes.read().groupBy("version").agg(
            F.sort_array(F.collect_set(F.when(F.col("part") == "applied", batch))).alias("batch_ids"),
            F.max(F.when(F.col("part") == "withdrawn", batch)).alias("withdrawn_batch_id"),
            F.count_if(F.col("part") == "table").alias("n_rows"),
        )

    def _write(self, **parts: DataFrame) -> int:
        version = self.version() + 1
        rows = None
        for name, part in parts.items():
            part = part.withColumn("part", F.lit(name))
            rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
        self.writes.write(rows.withColumn("version", F.lit(version)), version, partition_by=("part",))
        return version

    def apply(self, batches: DataFrame) -> int:
        """Fold the not yet applied rows of ``batches`` into the store.

        A row counts once by its batch and route, in whichever run it arrives.
        Rows of a withdrawn batch stay out, so that a rerun over all batches does
        not bring it back; a corrected batch needs a new id.  Returns the version
        after the call, unchanged when no row was new.
        """
        fresh = (
            batches.join(self._applied(), list(BATCH_ROW_KEY), "left_anti")
            .join(self._withdrawn(), "batch_id", "left_anti")
            .dropDuplicates(list(BATCH_ROW_KEY))
            .select(*BATCH_ROW_KEY, *STATS_COLUMNS)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            if fresh.isEmpty():
                return self.version()
            return self._write(table=merge_route_stats(self.table(), fresh), applied=fresh)
        finally:
            fresh.unpersist()

    def withdraw(self, batch_id: int) -> int:
        """Take a batch back out, as if it had never been applied.

        Only the routes that the batch touched are merged again, from the rows of
        the other batches; routes that only it had disappear.  Returns the version
        after the call, unchanged when the table does not hold the batch.
        """
        if self.applied_batches().where(F.col("batch_id") == batch_id).isEmpty():
            return self.version()
        applied = self._applied()
        touched = applied.where(F.col("batch_id") == batch_id).select(*ROUTE)
        others = applied.where(F.col("batch_id") != batch_id).join(self._withdrawn(), "batch_id", "left_anti")
        again = merge_route_stats(others.join(touched, list(ROUTE), "left_semi"))
        kept = self.table().join(touched, list(ROUTE), "left_anti")
        record = self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
        return self._write(table=kept.unionByName(again), withdrawn=record)
