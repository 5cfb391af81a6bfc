"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node on a link.

    ``links`` has the long columns ``a`` and ``b``.  Large-star and small-star
    steps take turns: each hangs a node's neighbours onto the smallest of them,
    until every component is one star.  The links of a step are written to the
    work area, so no step repeats the earlier ones, and their number never
    grows.
    """
    # Links point from the larger node u to the smaller node v.
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = stored(_hung(both, F.col("v") > F.col("u")), "links")
        edges = stored(_hung(edges, F.lit(True)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.union(edges.select("v", "v").distinct())


def _hung(edges: DataFrame, moved) -> DataFrame:
    """Links from each node's neighbours ``v`` (where ``moved``) and itself to its smallest neighbour."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    neighbours = edges.where(moved).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    # A large-star step keeps links to smaller neighbours through these neighbours' own steps.
    return neighbours.union(own).where("u <> v").distinct()
