"""How likely a flight is to arrive late, from what is known before departure.

Past flights give the late share of every route, airline, month and weekday.
A coming flight starts from the share of all flights and moves by what each of
its own four adds or takes.  Shares of few flights are drawn towards the overall
one, so a new route or airline changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.fields import MONTH_FIELD, WEEKDAY_FIELD, carrier_of, text_of

#: A share counts half once it rests on so many flights.
HALF_TRUST = 200
FEATURES = ("route", "carrier", "month", "weekday")


def known_before_departure(fields: Column | str = "fields") -> dict[str, Column]:
    """The columns, besides the airports, that :func:`late_shares` and :func:`late_probability` need."""
    return {"carrier": carrier_of(fields), "month": text_of(fields, MONTH_FIELD), "weekday": text_of(fields, WEEKDAY_FIELD)}


def _values() -> dict[str, Column]:
    return {"route": F.concat_ws("-", "origin_id", "dest_id"), **{name: F.col(name) for name in FEATURES[1:]}}


def late_shares(flights: DataFrame) -> DataFrame:
    """What past flights teach: ``feature``, ``value``, ``n_flights`` and ``n_delayed``.

    The feature ``all`` counts every flight.  The table is as small as the
    number of routes and can be stored for later flights.
    """
    values = {"all": F.lit(""), **_values()}
    pairs = F.array(*(F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in values.items()))
    each = flights.select(F.explode(pairs).alias("pair"), "is_delayed").select("pair.*", "is_delayed")
    return each.groupBy("feature", "value").agg(F.count("*").alias("n_flights"), F.count_if("is_delayed").alias("n_delayed"))


def late_probability(flights: DataFrame, shares: DataFrame) -> DataFrame:
    """``flights`` with ``late_probability``, between 0 and 1; one half if nothing was learned."""
    overall = shares.where("feature = 'all'").first()
    usual = overall.n_delayed / overall.n_flights if overall else 0.5
    more = (F.col("n_delayed") - usual * F.col("n_flights")) / (F.col("n_flights") + HALF_TRUST)
    rated, probability = flights, F.lit(usual)
    for name, value in _values().items():
        learned = shares.where(F.col("feature") == name).select(F.col("value").alias(f"{name}_value"), more.alias(f"{name}_adds"))
        rated = rated.join(learned, value == F.col(f"{name}_value"), "left")
        probability += F.coalesce(f"{name}_adds", F.lit(0.0))
    return rated.select(*flights.columns, F.greatest(F.lit(0.0), F.least(F.lit(1.0), probability)).alias("late_probability"))
