"""Exact search for the largest inner products, with vectors in buckets by length.

Vectors are packed into buckets of similar length, longest first.  For a query
whose k-th best product so far is ``t``, a bucket can only improve on it with
vectors at a cosine of at least ``t / (query length * longest in the bucket)``.
Where that local threshold is high, one coordinate rules out most vectors;
where it is low, only their length does.  What is left is multiplied exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a bucket and queries in a block; a pair of them is one step of work.
BUCKET = 2048
QUERIES = 512
#: Local cosine threshold from which a coordinate is looked at.
COORDINATE_FROM = 0.6
#: Room for rounding in the bounds, which are never used to decide a product.
SLACK = 1e-9
#: Points that are this part of a circle apart spread over it evenly, however many there are.
GOLDEN = (math.sqrt(5) - 1) / 2

_PACKED = "part int, size int, dims int, longest double, ids binary, lengths binary, components binary"


def quantised(vector: Column | str, factor: int) -> Column:
    """``floor(factor * x)`` of every component, or null if the vector or one of them is null or not finite.

    Components are doubles of whole value.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    # Not floor(), whose result is a 64-bit integer and would wrap for large components.
    whole = F.transform(vector, lambda x: x.cast("double") * factor)
    return F.when(fit, F.transform(whole, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)))


@dataclass
class _Block:
    ids: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    @staticmethod
    def of(row: dict, prefix: str = "") -> _Block:
        size, dims = row[f"{prefix}size"], row[f"{prefix}dims"]
        ids, lengths, rows = (np.frombuffer(row[prefix + k], t) for k, t in (("ids", "<i8"), ("lengths", "<f8"), ("components", "<f8")))
        return _Block(ids, lengths, rows.reshape(size, dims))


def _packed(vectors: DataFrame, block: int) -> DataFrame:
    """``vec_id``, ``vector`` as blocks of at most ``block`` rows of one dimension, longest first in each partition."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            flat, starts = vectors.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
            ids, lengths = batch.column("vec_id").to_numpy(), batch.column("length").to_numpy()
            cuts = np.flatnonzero(np.diff(sizes)) + 1
            cuts = sorted({0, len(ids), *cuts.tolist(), *range(0, len(ids), block)})
            rows = [
                {
                    "part": part + k,
                    "size": b - a,
                    "dims": int(sizes[a]),
                    "longest": float(lengths[a:b].max()),
                    "ids": ids[a:b].astype("<i8").tobytes(),
                    "lengths": lengths[a:b].astype("<f8").tobytes(),
                    "components": flat[starts[a] : starts[b]].astype("<f8").tobytes(),
                }
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            ]
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.binary(), pa.binary(), pa.binary()]
            part += len(rows)
            names = list(rows[0]) if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, kinds, strict=True)], names)

    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (
        vectors.select("vec_id", "vector", F.sqrt(square).alias("length"))
        .repartitionByRange(F.size("vector"), F.desc("length"), "vec_id")
        .sortWithinPartitions(F.size("vector"), F.desc("length"), "vec_id")
        .mapInArrow(pack, _PACKED)
    )


def _dealt(buckets: DataFrame, tasks: int) -> DataFrame:
    """``buckets`` with the task that each goes to as ``place``.

    The buckets of one partition, which are of similar length and cost, go to one
    task after another, and each partition begins at another place.
    """
    start = F.floor(F.spark_partition_id() * GOLDEN % 1 * tasks)
    return buckets.withColumn("place", ((start + F.col("part")) % tasks).cast("int"))


def _products(rows: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Exact integer products, as doubles where those are exact, else as Python integers within 64 bits.

    No component of ``rows`` is larger than ``largest``.
    """
    most = np.abs(query).max(initial=0) * max(1, len(query))
    if largest * most < 2.0**53 or np.abs(rows).max(initial=0) * most < 2.0**53:
        return rows @ query
    exact = np.array([[int(x) for x in r] for r in rows], object) @ np.array([int(x) for x in query], object)
    return np.array([min(max(int(x), -(2**63)), 2**63 - 1) for x in exact], object)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to smaller ids."""
    if scores.dtype == object:
        return np.array(sorted(range(len(scores)), key=lambda i: (-scores[i], ids[i]))[:k], int)
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _search(bucket: _Block, queries: _Block, least: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, ids and scores of the bucket's best products of at least ``least``."""
    longest = bucket.lengths.max(initial=0)
    largest = np.abs(bucket.rows).max(initial=0)
    squares = bucket.lengths**2
    for place, query in enumerate(queries.rows):
        bound, length = least[place], queries.lengths[place]
        reach = length * longest
        if bound > reach * (1 + SLACK):
            continue
        ids, rows = bucket.ids, bucket.rows
        if bound > 0:
            # Longer vectors come first, so those that are long enough need no copy.
            n = np.count_nonzero(bucket.lengths * length * (1 + SLACK) >= bound)
            ids, rows = ids[:n], rows[:n]
            if bound >= COORDINATE_FROM * reach:
                # The other coordinates add at most the product of what is left of both lengths.
                focus = int(np.abs(query).argmax())
                own = rows[:, focus]
                rest = math.sqrt(max(0.0, length**2 - query[focus] ** 2)) * np.sqrt(np.maximum(0, squares[:n] - own**2))
                near = own * query[focus] + rest + SLACK * reach >= bound
                ids, rows = ids[near], rows[near]
        scores = _products(rows, query, largest)
        enough = np.flatnonzero((scores >= bound) & (ids != queries.ids[place]))
        best = enough[_best(scores[enough], ids[enough], k)]
        if len(best):
            yield place, ids[best], scores[best]


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    Both tables have ``vec_id`` (unique, not null) and ``vector``, an array of
    whole-valued doubles as from ``quantised``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a query
    with fewer than ``k`` partners gets all of them.  Null vectors take no part,
    vectors of different dimensions never meet, and products beyond 64 bits are
    cut to the largest or smallest.
    """
    usable = "vec_id is not null and vector is not null"
    buckets = _packed(vectors.where(usable), BUCKET)
    blocks = _packed(queries.where(usable), QUERIES)
    # One bucket, the one with the longest vectors, gives every query its first threshold.
    head = buckets.orderBy(F.desc("longest"), F.desc("size")).limit(1).collect()
    first = head[0].asDict() if head else None

    def thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = _Block.of(first) if first else None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                block = _Block.of(row)
                least = np.full(len(block.ids), -math.inf)
                if start is not None and start.rows.shape[1] == block.rows.shape[1]:
                    for place, _, scores in _search(start, block, least.copy(), k):
                        if len(scores) == k:
                            least[place] = float(scores[-1]) * (1 - SLACK * np.sign(float(scores[-1])) * (abs(float(scores[-1])) >= 2.0**53))
                found.append(least)
            yield batch.append_column("least", pa.array([x.astype("<f8").tobytes() for x in found], pa.binary())).append_column(
                "lowest", pa.array([float((x / np.maximum(_Block.of(r).lengths, 1e-300)).min()) for x, r in zip(found, batch.to_pylist(), strict=True)])
            )

    asked = blocks.mapInArrow(thresholds, _PACKED + ", least binary, lowest double")
    asked = asked.select([F.col(c).alias(f"q_{c}") for c in asked.columns])
    # Every query block meets every bucket that is long enough for one of its queries.  Buckets are dealt
    # over all tasks and each task gets the query blocks, since most vectors share one dimension.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = asked.withColumn("q_place", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    # Two comparisons, since an equality would be a join key and move all rows again.
    same_dims = F.col("dims").between(F.col("q_dims"), F.col("q_dims"))
    pairs = _dealt(buckets, tasks).repartitionById(tasks, "place").join(
        copies.repartitionById(tasks, "q_place"),
        (F.col("place") == F.col("q_place")) & same_dims & (F.col("longest") * (1 + SLACK) >= F.col("q_lowest")),
    )

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                asking = _Block.of(row, "q_")
                found = list(_search(_Block.of(row), asking, np.frombuffer(row["q_least"], "<f8"), k))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(asking.ids[[p for p, _, _ in found]], [len(i) for _, i, _ in found])),
                            pa.array(np.concatenate([i for _, i, _ in found])),
                            pa.array([int(s) for _, _, scores in found for s in scores], pa.int64()),
                        ],
                        ["query_id", "vec_id", "score"],
                    )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(searched, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
