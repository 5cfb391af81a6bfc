"""Session settings the jobs are designed for.

None of the jobs sets session configuration itself; apply these when the
session is built (or put them in ``spark-defaults.conf``):

* adaptive execution coalesces the small post-aggregation shuffles (route
  statistics have one row per route, whatever the number of flights) and
  re-checks join sizes at run time;
* shuffles start with many partitions, so a large one (grouping line texts
  when the re-sent candidates are too many to broadcast) stays near the
  advisory size per partition, while adaptive execution merges the
  partitions of small ones;
* ``spark.checkpoint.dir`` names the shared folder below which jobs that
  store tables write when given no folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.files.maxPartitionBytes": "128m",
}


def configured(builder: SparkSession.Builder, checkpoint_dir: str | None = None) -> SparkSession.Builder:
    """``builder`` with :data:`CLUSTER_CONF` applied, and the shared work folder if given."""
    for key, value in CLUSTER_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder
