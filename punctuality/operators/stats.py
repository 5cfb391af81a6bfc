"""Route and airport statistics over the flights table.

All four per-route statistics come from a single grouped aggregation: Spark
plans it as a partial aggregation in every map task, one exchange on the
route key and a final aggregation.  The partial step turns every task's rows
into at most one row per route, so a hot route (a tenth of all flights
between two hubs) costs one row per task in the shuffle, not a tenth of the
data, and the exchange carries about ``tasks x routes`` small rows whatever
the number of flights.

Shares divide by all flights of the route, cancelled ones included, and are
computed before scaling to percent (23/80*100 is 28.749999999999996).

Statistics merge: the largest of the maxima (nulls ignored) and the sums of
the counts, an associative and commutative merge, so statistics of any split
of the flights (months, load batches, a feed) merge into those of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ("origin_id", "dest_id")
STATS_COLUMNS = ("max_delay", "n_flights", "n_delayed", "n_cancelled")


def _stat_aggregates() -> list:
    return [
        F.max("delay").alias("max_delay"),
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("is_delayed")).alias("n_delayed"),
        F.count_if(F.col("is_cancelled")).alias("n_cancelled"),
    ]


def route_stats(flights: DataFrame, by: tuple[str, ...] = ROUTE) -> DataFrame:
    """Largest delay, flights, late flights and cancelled flights per group (default: route)."""
    return flights.groupBy(*by).agg(*_stat_aggregates())


def route_max_delay(flights: DataFrame) -> DataFrame:
    """Largest delay per directed route."""
    return flights.groupBy(*ROUTE).agg(F.max("delay").alias("max_delay"))


def route_flight_count(flights: DataFrame) -> DataFrame:
    """Flights per directed route, every flight counted."""
    return flights.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n_flights"))


def route_delayed_count(flights: DataFrame) -> DataFrame:
    """Late flights per directed route (0 when none)."""
    return flights.groupBy(*ROUTE).agg(F.count_if(F.col("is_delayed")).alias("n_delayed"))


def route_cancelled_count(flights: DataFrame) -> DataFrame:
    """Cancelled flights per directed route (0 when none)."""
    return flights.groupBy(*ROUTE).agg(F.count_if(F.col("is_cancelled")).alias("n_cancelled"))


def merge_route_stats(*parts: DataFrame, by: tuple[str, ...] = ROUTE) -> DataFrame:
    """Merge partial statistics: max of the non-null maxima, sums of the counts."""
    if not parts:
        raise ValueError("merge_route_stats needs at least one input")
    cols = [*by, *STATS_COLUMNS]
    union = parts[0].select(*cols)
    for part in parts[1:]:
        union = union.unionByName(part.select(*cols))
    return union.groupBy(*by).agg(
        F.max("max_delay").alias("max_delay"),
        F.sum("n_flights").cast("bigint").alias("n_flights"),
        F.sum("n_delayed").cast("bigint").alias("n_delayed"),
        F.sum("n_cancelled").cast("bigint").alias("n_cancelled"),
    )


def _share(count: str, total: str = "n_flights"):
    return F.col(count).cast("double") / F.col(total).cast("double")


def route_rates(stats: DataFrame, by: tuple[str, ...] = ROUTE) -> DataFrame:
    """Shares of late and cancelled flights per group (default: route), keeping the largest delay."""
    return stats.select(
        *by,
        "max_delay",
        _share("n_delayed").alias("delayed_share"),
        _share("n_cancelled").alias("cancelled_share"),
    )


def route_percentages(rates: DataFrame, by: tuple[str, ...] = ROUTE) -> DataFrame:
    """The shares in percent, share first, then times 100; no rounding."""
    return rates.select(
        *by,
        "max_delay",
        (F.col("delayed_share") * 100).alias("delayed_pct"),
        (F.col("cancelled_share") * 100).alias("cancelled_pct"),
    )


def route_delay_levels(flights: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """``n_flights`` and, per percent ``p``, ``p<p>_delay``: the delay that ``p`` percent of a route's flights stay within.

    It is the smallest delay of the route that at least ``p`` percent of its
    flights do not exceed, without interpolation.  Flights are first counted per
    route and delay, in every task before the shuffle.  Running sums over the few
    different delays of a route then find the levels exactly, so no task ever
    holds the flights of a busy route.
    """
    counts = flights.groupBy(*ROUTE, "delay").agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy(*ROUTE)
    up_to = route.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = counts.select(
        *ROUTE, "delay", F.sum("n").over(up_to).alias("n_within"), F.sum("n").over(route).alias("n_flights")
    )
    return summed.groupBy(*ROUTE).agg(
        F.max("n_flights").alias("n_flights"),
        *(
            F.min(F.when(F.col("n_within") * 100 >= F.col("n_flights") * p, F.col("delay"))).alias(f"p{p}_delay")
            for p in percents
        ),
    )


def route_service_periods(monthly: DataFrame) -> DataFrame:
    """Longest runs of successive calendar months in which a route was flown.

    ``monthly`` has ``n_flights`` per ``year``, ``month`` and route.  Months are
    numbered without gaps, so within a run the number less the month's rank on the
    route stays the same.
    """
    numbered = monthly.select(*ROUTE, "n_flights", (F.col("year") * 12 + F.col("month") - 1).alias("number"))
    run = F.col("number") - F.row_number().over(Window.partitionBy(*ROUTE).orderBy("number"))

    def first_day(number) -> object:
        return F.make_date(F.floor(number / 12).cast("int"), F.pmod(number, F.lit(12)) + 1, F.lit(1))

    return (
        numbered.withColumn("run", run)
        .groupBy(*ROUTE, "run")
        .agg(F.min("number").alias("first"), F.max("number").alias("last"), F.sum("n_flights").alias("n_flights"))
        .select(*ROUTE, first_day(F.col("first")).alias("first_month"), first_day(F.col("last")).alias("last_month"), "n_flights")
    )


def airport_stats(stats: DataFrame, side: str) -> DataFrame:
    """Punctuality per origin (``side="origin"``) or destination airport.

    Built on the route statistics, so the flights are aggregated once per
    route; the second aggregation runs over routes, not flights.
    ``n_routes`` counts the airport's distinct routes on that side.
    """
    if side not in ("origin", "dest"):
        raise ValueError("side must be 'origin' or 'dest'")
    key = f"{side}_id"
    per_airport = stats.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_routes"),
        F.sum("n_flights").cast("bigint").alias("n_flights"),
        F.max("max_delay").alias("max_delay"),
        F.sum("n_delayed").cast("bigint").alias("n_delayed"),
        F.sum("n_cancelled").cast("bigint").alias("n_cancelled"),
    )
    return per_airport.select(
        key,
        "n_routes",
        "n_flights",
        "max_delay",
        (_share("n_delayed") * 100).alias("delayed_pct"),
        (_share("n_cancelled") * 100).alias("cancelled_pct"),
    )


def reverse_route_pairs(flights: DataFrame) -> DataFrame:
    """Both directions of every airport pair flown both ways, side by side.

    One aggregation keyed by the unordered pair ``(a, b)`` with ``a < b``
    counts each direction separately; no join is needed.  Self-routes never
    form a pair.
    """
    a = F.least("origin_id", "dest_id")
    b = F.greatest("origin_id", "dest_id")
    outbound = F.col("origin_id") < F.col("dest_id")
    pairs = (
        flights.where(F.col("origin_id") != F.col("dest_id"))
        .groupBy(a.alias("a_id"), b.alias("b_id"))
        .agg(
            F.count_if(outbound).alias("ab_flights"),
            F.count_if(~outbound).alias("ba_flights"),
            F.count_if(outbound & F.col("is_delayed")).alias("ab_delayed"),
            F.count_if(~outbound & F.col("is_delayed")).alias("ba_delayed"),
        )
        .where((F.col("ab_flights") > 0) & (F.col("ba_flights") > 0))
    )
    return pairs.select(
        "a_id",
        "b_id",
        "ab_flights",
        "ba_flights",
        (_share("ab_delayed", "ab_flights") * 100).alias("ab_delayed_pct"),
        (_share("ba_delayed", "ba_flights") * 100).alias("ba_delayed_pct"),
    )


def worst_routes(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with the largest ``max_delay``, ranked from 1.

    Ties break on ``origin_id`` then ``dest_id``.  ``orderBy`` + ``limit``
    plans as a top-k in every task and one merge of k rows per task, never a
    global sort; the rank is numbered over those k rows only.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    order = [F.col("max_delay").desc(), F.col("origin_id").asc(), F.col("dest_id").asc()]
    top = rows.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *[c for c in rows.columns])
