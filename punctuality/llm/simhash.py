"""Near-duplicate texts by SimHash fingerprints within a few bits of each other.

Fingerprints within ``d`` bits are found by the general pigeonhole principle:
cut the 64 bits into ``m`` parts and give part ``i`` a threshold ``t_i`` with
``sum(t_i) = d - m + 1``; then two fingerprints within ``d`` bits agree in at
least one part up to that part's threshold.  Bits that vary together share a
part, and the thresholds are those with the fewest expected candidates.  Both
choices only steer the work: every link is found whatever they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.components import smallest_reachable
from punctuality.llm.storage import stored

SEED = 42
BITS = 64
PARTS = 3
#: Fingerprints from which correlations and candidate counts are estimated.
SAMPLE = 4096
#: Shingles hashed before their bits are counted, so that a long text needs no more memory.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text of fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(spans), CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[at : at + CHUNK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(spans), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row's whole ``text``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, *, shingle_words: int, max_bits: int) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Fingerprints link when at most ``max_bits`` bits differ; ``component_id``
    is the smallest id that links reach, the row's own included.  Equal texts
    count as one node, so a large group of copies costs one fingerprint.  Null
    and empty texts link like any other; rows with a null id carry a null id
    and link through their fingerprint alone.
    """
    hashed = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = linked_fingerprints(nodes.select("fingerprint"), max_bits)
    reached = smallest_reachable(links)
    groups = nodes.join(reached, F.col("fingerprint") == F.col("node"))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    placed = (
        nodes.join(reached, F.col("fingerprint") == F.col("node"), "left")
        .join(smallest, "root", "left")
        .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    )
    return hashed.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id")


def linked_fingerprints(values: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints within ``max_bits`` that connect all such pairs.

    Within one bucket the pairs form a forest, not all pairs.
    """
    sample = np.array(
        [r[0] for r in values.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()], np.int64
    ).view(np.uint64)
    parts = bit_groups(sample)
    thresholds = allocate(sample, parts, max_bits)
    masks = np.array([sum(1 << b for b in bits) for bits in parts], np.uint64)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("fingerprint").to_numpy().view(np.uint64)
            for part, (bits, threshold) in enumerate(zip(parts, thresholds, strict=True)):
                for flipped in range(threshold + 1):
                    for flips in combinations(bits, flipped):
                        keys = (found & masks[part]) ^ np.uint64(sum(1 << b for b in flips))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(found), part, np.int32)),
                                pa.array(keys.view(np.int64)),
                                batch.column("fingerprint"),
                            ],
                            ["part", "key", "fingerprint"],
                        )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, key, values in _whole_buckets(batches):
            new = (part[1:] != part[:-1]) | (key[1:] != key[:-1])
            home = (values & masks[part]) == key.view(np.uint64)
            a, b = _forest(np.concatenate([[0], np.cumsum(new)]), values, home, max_bits)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (
        values.mapInArrow(keyed, "part int, key long, fingerprint long")
        .repartition("part", "key")
        .sortWithinPartitions("part", "key", "fingerprint")
        .mapInArrow(linked, "a long, b long")
    )


def bit_groups(sample: np.ndarray, parts: int = PARTS) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of nearly equal size, correlated bits together."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    with np.errstate(all="ignore"):
        related = np.abs(np.nan_to_num(np.corrcoef(bits.T))) if len(sample) > 1 else np.eye(BITS)
    free, groups = set(range(BITS)), []
    for size in (BITS // parts + (i < BITS % parts) for i in range(parts)):
        group = [min(free, key=lambda b: (-related[b, sorted(free)].sum(), b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(min(free, key=lambda b: (-related[b, group].sum(), b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(sample: np.ndarray, parts: list[list[int]], max_bits: int) -> list[int]:
    """The part thresholds (-1: part unused) that add up to enough and promise the least work.

    Dynamic programming over the parts; a part's cost at a threshold is the
    share of sampled pairs that it would compare and the keys that it would write.
    """
    total = max_bits - len(parts) + 1
    costs = []
    for bits in parts:
        own = sample & np.uint64(sum(1 << b for b in bits))
        near = np.bincount(np.bitwise_count(own[:1024, None] ^ own[None, :]).ravel(), minlength=BITS + 1)
        pairs = np.cumsum(near) / max(1, near.sum())
        keys = np.cumsum([comb(len(bits), k) for k in range(max_bits + 1)])
        # Chance agreement of unseen pairs: the sample cannot show rates below one in its pairs.
        costs.append([0.0] + [float(keys[t]) * 1e-3 + float(pairs[t]) * 1e3 for t in range(max_bits + 1)])
    best = {0: (0.0, [])}  # by the sum of thresholds + 1 so far
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for t, more in enumerate(cost, -1):
                now = used + t + 1
                if now <= total + len(parts) and (now not in step or spent + more < step[now][0]):
                    step[now] = (spent + more, [*chosen, t])
        best = step
    return best[total + len(parts)][1]


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted rows as parts, keys and fingerprints, never cutting a bucket."""
    rest = None
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
        rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
        new = np.flatnonzero((rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])) + 1
        cut = int(new[-1]) if len(new) else 0
        rest = rows[:, cut:]
        if cut:
            yield rows[0, :cut], rows[1, :cut], rows[2, :cut].view(np.uint64)
    if rest is not None and rest.shape[1]:
        yield rest[0], rest[1], rest[2].view(np.uint64)


#: Buckets up to this size are compared together, larger ones one by one.
SMALL = 32


def _forest(
    bucket: np.ndarray, values: np.ndarray, home: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each bucket, values within ``max_bits`` of each other.

    ``home`` marks values whose own bits are the bucket's key.  Two values that
    both came by flipped bits meet in a bucket of their own, so they are left out.
    """
    sizes = np.bincount(bucket)
    size = sizes[bucket]
    met = np.bincount(bucket, home)[bucket] > 0
    a, b = [], []
    few = np.flatnonzero((size > 1) & (size <= SMALL) & met)
    own, which, at_home = values[few], bucket[few], home[few]
    for step in range(1, min(SMALL, len(own))):
        near = np.flatnonzero((which[step:] == which[:-step]) & (at_home[step:] | at_home[:-step]))
        near = near[np.bitwise_count(own[near + step] ^ own[near]) <= max_bits]
        a.append(own[near])
        b.append(own[near + step])
    many = np.flatnonzero((size > SMALL) & met)
    for rows in np.split(many, np.flatnonzero(np.diff(bucket[many])) + 1) if len(many) else []:
        left, own_left = values[rows], home[rows]
        while len(left):
            queue = [(left[0], own_left[0])]
            left, own_left = left[1:], own_left[1:]
            while queue and len(left):
                here, here_home = queue.pop()
                near = (np.bitwise_count(left ^ here) <= max_bits) & (own_left | here_home)
                a.append(np.full(near.sum(), here))
                b.append(left[near])
                queue.extend(zip(left[near], own_left[near], strict=True))
                left, own_left = left[~near], own_left[~near]
    if not a:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    a, b = np.concatenate(a), np.concatenate(b)
    return a[a != b], b[a != b]
