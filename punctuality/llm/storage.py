"""Results that several later steps read, kept in the shared work area."""

from __future__ import annotations

from pyspark.sql import DataFrame

from punctuality.sources.sinks import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a new folder of the work area, and read from there.

    Later steps neither compute it again nor depend on the executors that did.
    The folder stays, since the result may be read at any later time.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
