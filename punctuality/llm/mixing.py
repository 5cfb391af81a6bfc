"""Mixing sources into one training order by weights that change over time.

Every source gets a target number of words.  Its share of the mix may rise or
fall while training runs: the schedule's integral up to a time is the part of
the source's words used by then, and the inverse of that integral gives each
document its position.  Sorting all documents by position makes the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Each source is summed and ordered in two to this power pieces, so that a large one spreads over many tasks.
PIECE_BITS = 10
_ROWS_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text: Column | str) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(source: Column | str) -> Column:
    """A source's name for grouping and joining: empty for null, else marked by a first letter."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    """``target`` words for each row ``source`` (as from ``_key``), ``source_size``.

    The sources, by code point with null last, take the weights in turn and
    share the sum of all sizes.  No target exceeds ``most_repeats`` times its
    source; what is cut off goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source") == "", "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(most_repeats)).alias("most"),
        turn.alias("turn"),
    ).withColumn("full_at", F.col("most") / F.col("weight"))
    # Raise one water level, words per unit of weight: sources fill up in the order of full_at.
    filling = Window.orderBy("full_at", "source")
    level = (
        F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(filling.rowsBetween(*_ROWS_BEFORE)), F.lit(0.0))
    ) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("level", level).withColumn("full", F.col("level") >= F.col("full_at"))
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    return levelled.select(
        "source",
        "source_size",
        "turn",
        F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * final).alias("target"),
    )


def mix(
    docs: DataFrame,
    keep: list[str],
    *,
    weights: tuple[float, ...] = (5, 2, 1),
    most_repeats: float = 3,
    schedules: tuple[tuple[float, float], ...] = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5)),
) -> DataFrame:
    """The mix as one row per row of ``docs`` (``doc_id``, ``source``, ``text``).

    ``doc`` holds the columns named in ``keep``, so none of them can clash.
    ``size`` counts the text's words, ``source_size`` and ``target`` belong to
    its source, and ``taken`` counts the words that the mix uses, repeats
    included.  ``positions`` has the place from 0 to 1 of every use; a source
    is used in hashed order, over and over until its target is reached, and
    its last document only in part.  ``schedules`` gives, in turn like
    ``weights``, each source's relative weight at the start and at the end.

    Texts without words are never taken.  Equal rows count separately.
    """
    hashed = F.xxhash64("doc_id")
    rows = docs.select(
        F.struct(*keep).alias("doc"),
        _key("source").alias("source"),
        word_count("text").alias("size"),
        F.shiftright(hashed, 64 - PIECE_BITS).alias("piece"),
        F.struct(hashed.alias("hash"), "doc_id", F.xxhash64("text")).alias("turn_in_source"),
    )
    pieces = rows.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    sizes = pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size"))
    targets = source_targets(sizes, weights, most_repeats)
    before_piece = Window.partitionBy("source").orderBy("piece").rowsBetween(*_ROWS_BEFORE)
    pieces = pieces.select("source", "piece", F.coalesce(F.sum("piece_size").over(before_piece), F.lit(0)).alias("before"))
    pieces = pieces.join(targets, "source")

    within = Window.partitionBy("source", "piece").orderBy("turn_in_source").rowsBetween(*_ROWS_BEFORE)
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = placed.join(pieces, ["source", "piece"]).select(
        "doc", "size", "source_size", "target", "turn", (F.col("before") + F.col("within")).alias("start")
    )
    wanted = F.floor("target")
    rounds = F.coalesce(F.floor(wanted / F.nullif("source_size", F.lit(0))), F.lit(0))
    left = wanted - rounds * F.col("source_size")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("start")))
    uses = F.when(F.col("size") > 0, rounds + F.when(extra > 0, 1).otherwise(0)).otherwise(0)
    first = F.element_at(F.array(*(F.lit(float(a)) for a, _ in schedules)), (F.col("turn") % len(schedules) + 1).cast("int"))
    last = F.element_at(F.array(*(F.lit(float(b)) for _, b in schedules)), (F.col("turn") % len(schedules) + 1).cast("int"))

    def position(use: Column) -> Column:
        demand = (use * F.col("source_size") + F.col("start")) / wanted
        inverse = (F.sqrt(first * first + (last * last - first * first) * demand) - first) / (last - first)
        return F.when(first == last, demand).otherwise(inverse)

    return joined.select(
        "doc",
        "size",
        "source_size",
        "target",
        (rounds * F.col("size") + extra).cast("long").alias("taken"),
        F.when(uses > 0, F.transform(F.sequence(F.lit(0), uses - 1), position))
        .otherwise(F.array().cast("array<double>"))
        .alias("positions"),
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row ``position``, ``doc`` per use of a whole document, in training order.

    A last use in part counts as a whole one from half a document on, so texts
    stay whole and each source stays within half a document of its target.
    """
    uses = F.round(F.col("taken") / F.nullif("size", F.lit(0))).cast("int")
    whole = F.slice("positions", F.lit(1), F.coalesce(uses, F.lit(0)))
    return mixed.select(F.explode(whole).alias("position"), "doc").orderBy("position")
