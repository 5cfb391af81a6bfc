"""Tables that grow by numbered writes, each of which counts once.

A job that must apply each unit of work once, such as a micro-batch of a stream
or a load, writes the unit's rows as one Parquet dataset in a folder of its own,
``<table>/write=<first>-<last>.<id>``.  Spark marks a finished write with ``_SUCCESS``;
folders without it are never read.  So a job that stops half way leaves nothing
visible, and its rerun writes the same number again.

A folder may cover several numbers: rewriting the small files of many writes
into few makes one folder for all of them, which readers take instead.  Nothing
is ever deleted or overwritten, so readers at work keep their files;
:meth:`NumberedWrites.superseded` names the folders that no new reader needs.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from punctuality.sources.paths import matching, total_bytes


class Write(NamedTuple):
    """A finished write and the numbers that it covers."""

    first: int
    last: int
    path: str


class NumberedWrites:
    """The finished writes below ``folder``; ``schema`` is that of all of them."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def _finished(self) -> list[Write]:
        found = []
        for marker in matching(self.spark, f"{self.folder}/write=*/_SUCCESS"):
            path = marker.removesuffix("/_SUCCESS")
            first, last = path.rsplit("/write=", 1)[1].split(".")[0].split("-")
            found.append(Write(int(first), int(last), path))
        return found

    def current(self) -> list[Write]:
        """The writes to read, by number: wider ones stand for those that they cover."""
        kept: list[Write] = []
        for write in sorted(self._finished(), key=lambda w: (w.first, -w.last, w.path)):
            if not kept or write.last > kept[-1].last:
                kept.append(write)
        return kept

    def superseded(self) -> list[str]:
        """Folders of finished writes that wider ones stand for."""
        current = set(self.current())
        return sorted(w.path for w in self._finished() if w not in current)

    def last(self) -> int:
        """The largest number written, -1 for an empty table."""
        current = self.current()
        return current[-1].last if current else -1

    def write(self, rows: DataFrame, first: int, last: int | None = None, partition_by: tuple[str, ...] = ()) -> None:
        """Write ``rows`` as number ``first``, or as all numbers up to ``last``.

        Raises ``RuntimeError`` when another writer finished the same number.
        """
        last = first if last is None else last
        name = f"write={first}-{last}.{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{self.folder}/{name}")
        if not any(w.path.endswith(name) for w in self.current()):
            raise RuntimeError(f"{self.folder}: another writer holds {first} to {last}, or the write left no _SUCCESS")

    def read(self, writes: list[Write] | None = None) -> DataFrame:
        """The rows of ``writes`` (default: all current ones)."""
        writes = self.current() if writes is None else writes
        if not writes:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, write string").option("basePath", self.folder)
        return reader.parquet(*(w.path for w in writes)).drop("write")

    def small_tail(self, large_bytes: int) -> list[Write]:
        """The newest writes back to the last one of ``large_bytes`` or more."""
        tail: list[Write] = []
        for write in reversed(self.current()):
            if total_bytes(self.spark, write.path) >= large_bytes:
                break
            tail.insert(0, write)
        return tail
