"""A trie of conversation prefixes: what conversations share, and how much text that saves.

A node is a sequence of turns that at least one conversation starts with.  Each
node has a digest of its whole sequence, made of sums over the turns, so that
parts of a very long conversation are summed apart.  Totals over the nodes below
a node come from flat tables: conversations are dealt over shards, a minimal
perfect hash gives each digest of a shard its slot in numpy arrays, and values
move from slot to parent slot, deepest turns first.  A node's value enters one
shard only, that of its smallest conversation, where all nodes above it are
present too.  The sums of all shards make the totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.llm.storage import stored

#: Turns of one conversation that a task handles together.
SEGMENT = 1 << 16
#: Turns in a shard, on average.
SHARD_TURNS = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
KEY = ["key1", "key2"]
PARENT = ["parent1", "parent2"]


class SlotTable:
    """A minimal perfect hash: ``n`` different digests take the slots 0 to ``n - 1``.

    Digests alone at their place of a level's table take a slot; those that
    collide go on to the next level.  Each slot keeps its digest, which verifies
    every lookup.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.levels: list[tuple[np.ndarray, int]] = []
        self.digests = np.empty((2, len(first)), np.uint64)
        taken, rest = 0, np.arange(len(first))
        while len(rest):
            place = self._places(first[rest], second[rest], len(self.levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append((slots, 2 * len(rest)))
            won = alone[place]
            self.digests[:, slots[place[won]]] = first[rest[won]], second[rest[won]]
            taken, rest = taken + int(alone.sum()), rest[~won]

    @staticmethod
    def _places(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        factor, salt = np.uint64(_MULTIPLIER), np.uint64((level + 1) * _MULTIPLIER % (1 << 64))
        mixed = (first ^ salt) * factor + second
        mixed = (mixed ^ mixed >> np.uint64(32)) * factor
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for one that is not in the table."""
        found, rest = np.full(len(first), -1), np.arange(len(first))
        for level, (slots, size) in enumerate(self.levels):
            slot = slots[self._places(first[rest], second[rest], level, size)]
            hit = slot >= 0
            found[rest[hit]] = slot[hit]
            rest = rest[~hit]
        same = (self.digests[0, found] == first) & (self.digests[1, found] == second) if len(self.digests[0]) else False
        return np.where(same, found, -1)


def _accumulated(rows: pa.Table) -> pa.Table:
    """Totals over each node of a shard and the nodes below it, from ``value`` and ``leaf`` of single turns."""
    keys = [rows[c].to_numpy().view(np.uint64) for c in (*KEY, *PARENT)]
    depth = rows["depth"].to_numpy()
    _, first = np.unique(np.stack(keys[:2]), axis=1, return_index=True)
    table = SlotTable(keys[0][first], keys[1][first])
    slot = table.slots(*keys[:2])
    totals = np.zeros((2, len(first)), np.int64)
    for total, name in zip(totals, ("value", "leaf"), strict=True):
        np.add.at(total, slot, rows[name].to_numpy())
    slot, depth = slot[first], depth[first]
    parent = table.slots(keys[2][first], keys[3][first])
    deepest_first = np.argsort(-depth, kind="stable")
    for same_depth in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        inside = same_depth[parent[same_depth] >= 0]
        for total in totals:
            np.add.at(total, parent[inside], total[slot[inside]])
    columns = [*(pa.array(x.view(np.int64)) for x in table.digests), *map(pa.array, totals)]
    return pa.table(columns, [*KEY, "value", "leaf"])


def in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 0, ``digest1``, ``digest2`` and ``chars`` of every turn.

    Turns follow ``turn`` (null first), equal ones ``role`` and ``text``; null
    roles and texts are empty.  Rows without ``conv_id`` are left out.  Rows are
    sorted by ranges, so a very long conversation spreads over tasks.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = stored(
        conversations.where("conv_id is not null")
        .select(F.col("conv_id").cast("long"), "turn", role, text)
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select(
            "conv_id",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("role", "text").alias("digest1"),
            F.xxhash64(F.lit(1), "role", "text").alias("digest2"),
            F.char_length("text").cast("long").alias("chars"),
        ),
        "turns",
    )
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    starts = parts.select("conv_id", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(starts, ["conv_id", "part"]).select(
        "conv_id", (F.col("row") + F.col("shift")).alias("place"), "digest1", "digest2", "chars"
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame, *, segment: int = SEGMENT, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct prefix, from the textless root down.

    ``turns`` has ``conv_id``, ``place`` (0 to n - 1), ``digest1``, ``digest2`` and
    ``chars`` of every turn, ``conversations`` has every ``conv_id`` once with its
    number of turns ``n``, which may be 0.  The columns are ``conv_id`` (smallest
    conversation that starts so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes below or at this one without children),
    ``saved_tokens`` (characters not stored again because they are shared, here
    and below) and ``ends_sha256`` (of the comma-joined ids of the conversations
    that end here).  No conversations give no rows.
    """
    steps = stored(_digests(turns, conversations, segment), "prefixes")
    nodes = steps.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        *(F.min(c).alias(c) for c in ("depth", "chars", *PARENT)),
    )
    nodes = stored(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(*(F.col(p).alias(k) for p, k in zip(PARENT, KEY, strict=True))).agg(
        F.count("*").alias("n_children")
    )
    nodes = stored(nodes.join(children, KEY, "left").fillna(0, ["n_children"]), "nodes")

    totals = _subtree_totals(steps, nodes, segment, shard_turns)
    parents = nodes.select(*(F.col(k).alias(p) for p, k in zip(PARENT, KEY, strict=True)), F.col("conv_id").alias("parent_conv_id"))
    ends = _ends(steps.where("ends"))
    none = hashlib.sha256().hexdigest()
    return (
        nodes.join(totals, KEY)
        .join(ends, KEY, "left")
        .join(parents, PARENT, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
        )
    )


def _digests(turns: DataFrame, conversations: DataFrame, segment: int) -> DataFrame:
    """Each conversation's prefixes: their digests, their parents' and whether the conversation ends there."""
    depth = F.col("place") + 1
    lanes = ["lane1", "lane2", "lane3", "lane4"]
    halves = [
        h for d in ("digest1", "digest2") for x in [F.xxhash64(depth, F.col(d))] for h in (x.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(x, 32))
    ]
    rows = turns.select(
        "conv_id", depth.alias("depth"), F.floor(F.col("place") / segment).alias("part"), "chars", *(h.alias(c) for h, c in zip(halves, lanes, strict=True))
    )
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    parts = rows.groupBy("conv_id", "part").agg(*(F.sum(c).alias(c) for c in lanes))
    carried = parts.select("conv_id", "part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in lanes))
    summed = rows.join(carried, ["conv_id", "part"]).select(
        "conv_id", "depth", "chars", *lanes, *((F.sum(c).over(so_far) + F.col(f"{c}_before")).alias(f"{c}_sum") for c in lanes)
    )

    def digest(depth, sums) -> list:
        return [F.xxhash64(F.lit(salt), depth, *sums) for salt in (0, 1)]

    def named(columns, names) -> list:
        return [c.alias(n) for c, n in zip(columns, names, strict=True)]

    own = digest(F.col("depth"), [F.col(f"{c}_sum") for c in lanes])
    parent = digest(F.col("depth") - 1, [F.col(f"{c}_sum") - F.col(c) for c in lanes])
    root = digest(F.lit(0).cast("long"), [F.lit(0).cast("long")] * 4)
    lengths = conversations.select("conv_id", "n")
    inner = summed.join(lengths, "conv_id").select(
        "conv_id", "depth", "chars", (F.col("depth") == F.col("n")).alias("ends"), *named(own, KEY), *named(parent, PARENT)
    )
    nothing = F.lit(None).cast("long")
    return inner.unionByName(
        lengths.select(
            "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"), (F.col("n") == 0).alias("ends"),
            *named(root, KEY), *named([nothing, nothing], PARENT),
        )
    )


def _subtree_totals(steps: DataFrame, nodes: DataFrame, segment: int, shard_turns: int) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every node."""
    gains = nodes.select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("value"), (F.col("n_children") == 0).cast("long").alias("leaf")
    )
    shards = max(1, -(-steps.count() // shard_turns))
    part = F.floor(F.col("depth") / segment).alias("part")
    rows = steps.join(gains, ["conv_id", "depth"], "left").fillna(0, ["value", "leaf"])
    rows = rows.select("conv_id", part, "depth", *KEY, *PARENT, "value", "leaf")
    # What lies below a segment of a long conversation enters it at its last turn.
    below = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    lower = (
        rows.groupBy("conv_id", "part")
        .agg(F.max("depth").alias("depth"), F.sum("value").alias("value"), F.sum("leaf").alias("leaf"))
        .select("conv_id", "depth", F.sum("value").over(below).alias("value_below"), F.sum("leaf").over(below).alias("leaf_below"))
        .where("leaf_below > 0 or value_below > 0")
    )
    entering = rows.join(lower, ["conv_id", "depth"], "left").select(
        F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"), "part", "depth", *KEY,
        *(F.coalesce(p, F.lit(0)).alias(p) for p in PARENT),
        *((F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in ("value", "leaf")),
    )
    summed = entering.groupBy("shard", "part").applyInArrow(_accumulated, "key1 long, key2 long, value long, leaf long")
    return summed.groupBy(*KEY).agg(F.sum("leaf").alias("n_leaves"), F.sum("value").alias("saved_tokens"))


def _ends(last: DataFrame) -> DataFrame:
    """``ends_sha256`` of the nodes where conversations end; ids stream through, however many end at one."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == at:
                    state.update(b",%d" % conv_id)
                    continue
                if at:
                    done.append((*at, state.hexdigest()))
                at, state = key, hashlib.sha256(b"%d" % conv_id)
            yield _digest_rows(done)
        if at:
            yield _digest_rows([(*at, state.hexdigest())])

    ids = last.select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    return ids.mapInArrow(hashed, "key1 long, key2 long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    schema = pa.schema([("key1", pa.int64()), ("key2", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)


def with_shared_openings(turns: DataFrame, group: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Conversations rebuilt on the opening turns of another one, as ``prefix_nodes`` takes them.

    Conversation ``c`` starts with the first ``h`` turns of ``c - c % group`` (all
    if it has fewer, none if it is absent), where ``h`` is the CRC-32 of its
    decimal id modulo ``longest + 1``.  Its own turns after its first ``h`` follow.
    """
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("length"))
    opening = F.crc32(F.col("conv_id").cast("string")) % (longest + 1)
    own = lengths.select("conv_id", "length", opening.alias("h"), (F.col("conv_id") - F.col("conv_id") % group).alias("base"))
    bases = lengths.where(F.col("conv_id") % group == 0).select(F.col("conv_id").alias("base"), F.col("length").alias("base_length"))
    taken = F.least("h", F.coalesce("base_length", F.lit(0)))
    plans = stored(own.join(bases, "base", "left").select("conv_id", "base", "length", "h", taken.alias("taken")), "openings")
    opened = plans.join(
        turns.where((F.col("place") < longest) & (F.col("conv_id") % group == 0)).withColumnRenamed("conv_id", "base"), "base"
    ).where("place < h")
    rest = turns.join(plans, "conv_id").where("place >= h").withColumn("place", F.col("place") - F.col("h") + F.col("taken"))
    columns = ["conv_id", "place", "digest1", "digest2", "chars"]
    n = (F.col("taken") + F.greatest(F.col("length") - F.col("h"), F.lit(0))).alias("n")
    return opened.select(columns).unionByName(rest.select(columns)), plans.select("conv_id", n)
