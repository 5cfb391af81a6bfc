"""Asking the Hadoop file system about a path (works for HDFS, object stores and local files)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path's file system and the path in it."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file."""
    system, located = _located(spark, path)
    return system.exists(located) and system.getFileStatus(located).isFile()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern; none if its folder is missing."""
    system, located = _located(spark, pattern)
    return [status.getPath().toString() for status in system.globStatus(located) or ()]


def total_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below ``path``."""
    system, located = _located(spark, path)
    return system.getContentSummary(located).getLength()
