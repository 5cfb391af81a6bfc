"""Writing results, and the work area for jobs that store tables.

Jobs that store a table write it below a folder the caller names.  When the
caller names none, a fresh folder is taken below the session's work area:
the shared folder that ``spark.checkpoint.dir`` names, or else ``/tmp`` on the
session's default file system.  Every executor must see that folder, so on a
cluster whose default file system is each machine's own, a session without
``spark.checkpoint.dir`` is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


DEFAULT_WORK_AREA = "/tmp/punctuality-work"


def work_area(spark: SparkSession) -> str:
    """The shared folder below which jobs store tables when given none.

    Raises ``RuntimeError`` when the session names no folder and the default
    one would be a folder of each machine's own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    path = context._jvm.org.apache.hadoop.fs.Path(DEFAULT_WORK_AREA)
    folder = path.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return checked_work_area(folder, context.master)


def checked_work_area(folder: str, master: str) -> str:
    """``folder``, unless the executors of ``master`` would each see their own."""
    if folder.startswith("file:") and not (master == "local" or master.startswith("local[")):
        raise RuntimeError(
            "no shared work area: set spark.checkpoint.dir to a folder that all executors see, "
            "or pass an output folder explicitly"
        )
    return folder


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for ``job`` below the session's work area."""
    return f"{work_area(spark)}/punctuality/{job}/{uuid.uuid4().hex}"


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as headerless text part files.

    Fails when ``path`` already exists, leaving it untouched.  Rows are written
    in no particular order, one part file per partition.
    """
    lines.write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a new Parquet table at ``path``; fails if ``path`` exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
