"""Airlines compared with each other, on one route and over all that they fly.

The input is the flights table with a ``carrier`` column.  Both comparisons
start from one aggregation per route and airline; everything after it works on
those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.operators.stats import ROUTE


def _counts(flights: DataFrame) -> DataFrame:
    late, cancelled = F.col("is_delayed"), F.col("is_cancelled")
    return flights.groupBy(*ROUTE, "carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(late).alias("n_delayed"),
        F.count_if(cancelled).alias("n_cancelled"),
        F.count_if(~late & ~cancelled).alias("n_ontime"),
    )


def route_carrier_ranking(flights: DataFrame) -> DataFrame:
    """Each route's airlines, ranked by their share of flights neither late nor cancelled.

    Equal shares have equal ranks, and the next rank counts all before it.
    """
    shares = _counts(flights).select(
        *ROUTE, "carrier", "n_flights",
        *((F.col(f"n_{x}") / F.col("n_flights") * 100).alias(f"{x}_pct") for x in ("ontime", "delayed", "cancelled")),
    )
    best_first = Window.partitionBy(*ROUTE).orderBy(F.desc("ontime_pct"))
    return shares.withColumn("rank", F.rank().over(best_first))


def carrier_expected_delays(flights: DataFrame) -> DataFrame:
    """Each airline's late and cancelled flights against what is usual on its routes.

    The expected number adds up, over the airline's flights, the share of all
    flights on the route that were late (or cancelled).  A ratio above 1 is worse
    than usual; it is null where nothing was expected.
    """
    route = Window.partitionBy(*ROUTE)

    def usual(count: str):
        return F.col("n_flights") * F.sum(count).over(route) / F.sum("n_flights").over(route)

    counts = _counts(flights).select(
        "carrier", "n_flights", "n_delayed", "n_cancelled",
        usual("n_delayed").alias("expected_delayed"), usual("n_cancelled").alias("expected_cancelled"),
    )
    sums = counts.groupBy("carrier").agg(*(F.sum(c).alias(c) for c in counts.columns[1:]))
    return sums.select(
        "carrier", "n_flights",
        "n_delayed", "expected_delayed", F.try_divide("n_delayed", "expected_delayed").alias("delayed_ratio"),
        "n_cancelled", "expected_cancelled", F.try_divide("n_cancelled", "expected_cancelled").alias("cancelled_ratio"),
    )
