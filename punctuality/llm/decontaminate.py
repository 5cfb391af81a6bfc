"""Finding benchmark passages in training texts, also with words replaced.

Words are lower-cased and stripped of ASCII punctuation.  Spaced seeds hash the
words at a few fixed places of a short window and ignore the places between, so
a replaced word spoils few of them.  Seeds of the training texts are joined with
those of the benchmark, and around each hit the two word sequences are compared
along their whole common stretch.

Most seeds of a training text occur nowhere in the benchmark.  A bit table of
fixed size tells so before the join, which then moves only the few that may hit.
Another such table tells which texts have a hit to compare; all others stay where
they are.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from punctuality.llm.storage import stored

#: Word places that each seed compares.  Together they hit every overlap of 13
#: words with 2 replaced, and of 15 words with 3 replaced.
SEEDS = ((0, 3, 4, 5, 6), (0, 2, 3, 4, 7), (0, 1, 5, 6, 7))
MIN_WORDS = 13
MIN_SAME = 0.8

#: A bit table takes 4 MB, however many hashes it holds; more of them only fill it more.
FILTER_BITS = 25
#: Bits in one value of Spark's bitmap functions.
_BITMAP = 32768
#: Texts are searched for seeds together until they have so many words.
WORDS_AT_ONCE = 1 << 15
#: Rows that meet one very common seed or item are dealt over so many tasks.
SPREAD = 8

_PLAIN = bytes(32 if chr(b) in string.punctuation else b for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)
SEEDS_TYPE = "array<struct<seed: long, place: int>>"
OVERLAPS_TYPE = "array<struct<item_id: long, first_word: int, last_word: int, n_same: int>>"
_SEED = pa.struct([("seed", pa.int64()), ("place", pa.int32())])
_OVERLAP = pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("n_same", pa.int32())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def _word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word.  To look words up in a dictionary of hashes takes longer."""
    words = words_of(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _seed_hashes(words: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    n = len(words) - places[-1]
    if n <= 0:
        return np.empty(0, np.uint64)
    found = np.zeros(n, np.uint64)
    for place in places:
        found = (found ^ words[place : place + n]) * _STEP
        found ^= found >> np.uint64(29)
    return found


def _masks(n_words: int) -> tuple[tuple[int, ...], ...]:
    """The seeds of an item: one too short for ``SEEDS`` is compared word for word."""
    return SEEDS if n_words > SEEDS[0][-1] else (tuple(range(n_words)),)


def _seed_lists(n_seeds: list[np.ndarray], seeds: list[np.ndarray], places: list[np.ndarray]) -> pa.Array:
    """An array of seeds with their places for each text, from the seeds of all texts one after another."""
    ends = np.cumsum(np.concatenate([[0], *n_seeds]))
    seeds = np.concatenate([np.empty(0, np.uint64), *seeds]).view(np.int64)
    places = np.concatenate([np.empty(0, np.int32), *places]).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(seeds), pa.array(places)], fields=list(_SEED))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


def _item_words(texts: pa.Array) -> pa.Array:
    return pa.array([_word_hashes(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))


def _item_seeds(items: pa.Array) -> pa.Array:
    n_seeds, found = [], []
    for item in items:
        words = np.array(item.as_py(), np.int64).view(np.uint64)
        per_mask = [_seed_hashes(words, places) for places in _masks(len(words))]
        n_seeds.append([sum(map(len, per_mask))])
        found += per_mask
    return _seed_lists(n_seeds, found, [np.arange(len(seeds)) for seeds in found])


def _together(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The word hashes of each text, for a few texts at a time."""
    group, n_words = [], 0
    for text in texts:
        group.append(_word_hashes(text.as_py()))
        n_words += len(group[-1])
        if n_words >= WORDS_AT_ONCE:
            yield group
            group, n_words = [], 0
    if group:
        yield group


def _occurring_seeds(texts: pa.Array, occurring: np.ndarray, masks: list[tuple[int, ...]]) -> pa.Array:
    """For each text the seeds that the bit table ``occurring`` lets through."""
    n_seeds, seeds, places = [], [], []
    for group in _together(texts):
        words = np.concatenate(group)
        sizes = np.array([len(own) for own in group])
        text = np.repeat(np.arange(len(group)), sizes)
        hits, at = [], []
        for mask in masks:
            own = _seed_hashes(words, mask)
            first = np.flatnonzero(_may_be_in(occurring, own))
            first = first[text[first] == text[first + mask[-1]]]  # others reach into the next text
            hits.append(own[first])
            at.append(first)
        hits, at = np.concatenate(hits), np.concatenate(at)
        by_text = np.argsort(text[at], kind="stable")
        n_seeds.append(np.bincount(text[at], minlength=len(group)))
        seeds.append(hits[by_text])
        places.append((at - (np.cumsum(sizes) - sizes)[text[at]])[by_text])
    return _seed_lists(n_seeds, seeds, places)


def _text_seeds(text: Column | str, occurring: np.ndarray, short_items: list[int]) -> Column:
    """The seeds of a text that may occur in the benchmark."""
    masks = [*SEEDS, *(places for n in short_items for places in _masks(n))]

    @arrow_udf(SEEDS_TYPE)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _occurring_seeds(texts, occurring, masks)

    return found(text)


def _bit_table(rows: DataFrame, hashes: str) -> np.ndarray:
    """A bit for each possible start of a hash: whether any in the column ``hashes`` begins with it."""
    start = F.shiftrightunsigned(hashes, 64 - FILTER_BITS)
    part = F.floor(start / _BITMAP)
    # Spark counts the places of a bitmap from 1.
    bits = rows.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(start + 1)).alias("bits"))
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in bits.toLocalIterator():
        at = row["part"] * _BITMAP // 8
        table[at : at + _BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


def _may_be_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash 0 if it is surely not among those that the bit table was made of, else 1."""
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1


def _may_match(row: Column | str, matching: np.ndarray) -> Column:
    """Whether the hash of a row may be among those of the bit table."""

    @arrow_udf("boolean")
    def found(rows: pa.Array) -> pa.Array:
        return pa.array(_may_be_in(matching, rows.to_numpy(zero_copy_only=False).view(np.uint64)).astype(bool))

    return found(row)


def _spread_join(many: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """An inner join on ``key`` in which the rows of one very common key go to several tasks."""
    copies = few.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return many.withColumn("part", F.pmod("row1", F.lit(SPREAD)).cast("int")).join(copies, [key, "part"]).drop("part")


def _compare(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """The longest stretch with enough equal words when the item starts at word ``shift``.

    Returns how many words are equal, and the first and last of them.
    """
    first, last = max(0, shift), min(len(words), shift + len(item))
    same = words[first:last] == item[first - shift : last - shift]
    # Sums never negative: the share of equal words is at least MIN_SAME.
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1 - MIN_SAME, -MIN_SAME))]) + 1e-9 * np.arange(len(same) + 1)
    best_after = np.maximum.accumulate(sums[::-1])[::-1]
    ends = len(sums) - np.searchsorted(best_after[::-1], sums, "left") - 1
    start = int((ends - np.arange(len(sums))).argmax())
    hits = np.flatnonzero(same[start : ends[start]])
    if not len(hits) or hits[-1] - hits[0] + 1 < min(MIN_WORDS, len(item)):
        return None
    return len(hits), first + start + int(hits[0]), first + start + int(hits[-1])


def _verified(texts: pa.Array, candidates: pa.Array) -> pa.Array:
    """The longest overlap of each text with each candidate item."""
    found = []
    for text, items in zip(texts, candidates, strict=True):
        overlaps = []
        words = _word_hashes(text.as_py()).view(np.int64)
        for item in items.as_py() or ():
            own = np.array(item["words"], np.int64)
            compared = [c for shift in item["shifts"] if (c := _compare(words, own, shift))]
            if compared:
                n_same, first, last = max(compared, key=lambda c: (c[0], -c[1]))
                overlaps.append({"item_id": item["item_id"], "first_word": first, "last_word": last, "n_same": n_same})
        found.append(sorted(overlaps, key=lambda o: (o["item_id"] is None, o["item_id"], o["first_word"])))
    return pa.array(found, pa.list_(_OVERLAP))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, *, shortest_item: int = 5) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``, any others) as ``doc``, with the benchmark passages in its whole text.

    ``overlaps`` is an array, empty for a clean, empty or null text.  Each element
    names the ``item_id``, the first and last word of the overlap in the text
    (counted from 0) and how many of its words are the same.  An overlap has at
    least ``MIN_WORDS`` words, or the whole item if that is shorter, and
    ``MIN_SAME`` of them agree; items of six words or fewer must occur word for
    word.  ``benchmark`` has ``item_id`` and ``text`` and may be of any size;
    equal rows count once.  Items of fewer than ``shortest_item`` words say
    nothing about where a text comes from and match nothing.  ``docs`` is read
    several times and must give the same rows each time.
    """
    items = benchmark.select(F.col("item_id").cast("long"), arrow_udf(_item_words, "array<long>")("text").alias("words"))
    items = items.where(F.size("words") >= max(1, shortest_item)).distinct()
    items = stored(items.select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words"), "benchmark_items")
    seeds = items.select("item", F.explode(arrow_udf(_item_seeds, SEEDS_TYPE)("words")).alias("at")).select("item", "at.seed", F.col("at.place").alias("item_place"))
    n_words = F.size("words")
    short = [r[0] for r in items.where(n_words <= SEEDS[0][-1]).select(n_words).distinct().collect()]

    # Two hashes tell rows apart; equal rows share their candidates.
    row = (F.xxhash64("doc_id", "text"), F.xxhash64(F.lit(1), "text", "doc_id"))
    found = docs.select(row[0].alias("row1"), row[1].alias("row2"), F.explode(_text_seeds("text", _bit_table(seeds, "seed"), short)).alias("at"))
    hits = _spread_join(found.select("row1", "row2", "at.seed", "at.place"), seeds, "seed")
    shifts = hits.groupBy("row1", "row2", "item").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
    candidates = (
        _spread_join(shifts, items, "item")
        .groupBy("row1", "row2")
        .agg(F.collect_list(F.struct("item_id", "words", "shifts")).alias("candidates"))
    )
    candidates = stored(candidates, "benchmark_candidates")
    rows = docs.select(F.struct("*").alias("doc"), row[0].alias("own1"), row[1].alias("own2"))
    may_match = _may_match("own1", _bit_table(candidates, "row1"))
    clean = rows.where(~may_match).select("doc", F.array().cast(OVERLAPS_TYPE).alias("overlaps"))
    # Only texts to compare move, so a merge join is cheap, and no task has to hold all candidates.
    same_row = (F.col("own1") == F.col("row1")) & (F.col("own2") == F.col("row2"))
    joined = rows.where(may_match).join(candidates.hint("merge"), same_row, "left")
    text = F.when(F.col("candidates").isNotNull(), F.col("doc.text"))
    return clean.union(joined.select("doc", arrow_udf(_verified, OVERLAPS_TYPE)(text, "candidates").alias("overlaps")))
