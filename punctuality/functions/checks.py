"""Failing a job on bad input, from inside the plan.

``require`` adds a filter whose condition raises when a row breaks a rule.
A filter is never removed by column pruning, so the check runs whatever the
downstream query reads, even for a bare ``count()``; and it runs inside the
tasks, so no row travels to the driver.  The task failure aborts the job, and
a file write that was under way commits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require(df: DataFrame, ok: Column, message: Column) -> DataFrame:
    """Keep every row, raising ``message`` for the first row where ``ok`` is not true.

    A null ``ok`` counts as a failure.
    """
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))


def line_message(kind: str, fault: Column, value: Column) -> Column:
    """Error text naming the fault and quoting the offending line."""
    return F.concat(
        F.lit(f"malformed {kind} line ("),
        F.coalesce(fault, F.lit("unknown")),
        F.lit("): "),
        F.coalesce(value, F.lit("<null>")),
    )
