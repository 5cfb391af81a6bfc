"""Removing passages that documents with smaller ids hold word for word.

Every document's words are cut into blocks that do not overlap, the anchors.
Any passage of ``2 * ANCHOR`` words or more holds a whole anchor of each document
that it stands in, whatever its place there.  All rolling windows of an anchor's
length are looked up among the anchors.  Around the hits, windows of the full
passage length are compared with those of all other documents, so that each hit
grows to the longest stretch that an earlier document repeats.

Documents are dealt over chunks of bounded size.  A chunk asks about each of its
different windows once, in packed arrays dealt by hash, and one bit comes back
for each.  A passage that millions of documents share is thus one question per
chunk, and no document is ever paired with another.
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 50
ANCHOR = PASSAGE // 2
#: Text of a chunk, on average.
CHUNK_BYTES = 8 << 20
#: Text whose windows make one bucket of questions, on average.
BUCKET_BYTES = 12 << 20

_KEY_BITS = np.uint64(38)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
#: A null document id, smaller than all others.
_NO_ID = np.iinfo(np.int64).min


class _Hashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def _rolling(hashes: np.ndarray, length: int, base: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    n = len(hashes)
    factors = np.ones((2, n), np.uint64)
    factors[0, 1:], factors[1, 1:] = base, pow(base, -1, 1 << 64)
    up, down = np.multiply.accumulate(factors, axis=1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up, dtype=np.uint64)])
    found = (sums[length:] - sums[:-length]) * down[: n - length + 1]
    found = (found ^ found >> np.uint64(32)) * np.uint64(_BASES[0])
    return found ^ found >> np.uint64(29)


class Chunk:
    """The words of some documents one after another, and the windows in them."""

    def __init__(self, docs: pa.Table, passage: int, buckets: int):
        self.passage, self.anchor, self.buckets = passage, passage // 2, buckets
        self.ids = docs["doc_id"].fill_null(int(_NO_ID)).to_numpy()
        self.words = [(t.as_py() or b"").split() for t in docs["text"]]
        self.starts = np.cumsum([0, *map(len, self.words)])
        known = _Hashes()
        self.hashes = np.fromiter(map(known.__getitem__, chain.from_iterable(self.words)), np.uint64, self.starts[-1])
        self.doc = np.repeat(np.arange(len(self.words)), np.diff(self.starts))

    def _within(self, length: int) -> np.ndarray:
        """The places where a window of ``length`` words fits into its document."""
        n = len(self.hashes)
        return np.flatnonzero(self.starts[self.doc + 1] - np.arange(n) >= length) if n else np.empty(0, np.int64)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)

    def anchor_questions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Different rolling windows in order, with two flags each; every window's place and its number.

        The flags say whether a window is an anchor, and whether several documents hold it.
        """
        places = self._within(self.anchor)
        hashes = _rolling(self.hashes, self.anchor, _BASES[0])[places]
        keys = self._bucket(hashes) << _KEY_BITS | hashes & (np.uint64(1) << _KEY_BITS) - np.uint64(1)
        keys, first, number = np.unique(keys, return_index=True, return_inverse=True)
        doc = self.doc[places]
        is_anchor = (places - self.starts[doc]) % self.anchor == 0
        flags = np.zeros((2, len(keys)), bool)
        flags[0, number[is_anchor]] = True
        flags[1, number[doc != doc[first][number]]] = True
        return keys, flags, places, number

    def passage_questions(self, hit: np.ndarray) -> tuple[np.ndarray, ...]:
        """Different full windows around hits, in order: both hashes and the smallest document id.

        ``hit`` has one bit for each question about anchors.  Every window's
        place and its number follow.
        """
        _, _, anchor_places, number = self.anchor_questions()
        hits = np.zeros(len(self.hashes) + 1, np.int64)
        hits[anchor_places + 1] = hit[number]
        hits = np.cumsum(hits)
        places = self._within(self.passage)
        places = places[hits[places + self.passage - self.anchor + 1] > hits[places]]
        first, second = (_rolling(self.hashes, self.passage, b)[places] for b in _BASES)
        second = second.astype(np.uint32)
        ids = self.ids[self.doc[places]]
        order = np.lexsort((ids, second, first))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        kept = order[new]
        return first[kept], second[kept], ids[kept], places, number

    def without_repeats(self, hit: np.ndarray, earlier: np.ndarray) -> pa.Table:
        """The documents without the passages that earlier ones hold.

        ``earlier`` has one bit for each question about passages.
        """
        _, _, smallest, places, number = self.passage_questions(hit)
        repeated = places[earlier[number] | (self.ids[self.doc[places]] > smallest[number])]
        edges = np.zeros(len(self.hashes) + self.passage + 1, np.int64)
        edges[repeated] += 1
        edges[repeated + self.passage] -= 1
        gone = np.cumsum(edges)[: len(self.hashes)] > 0
        texts, removed = [], []
        for words, (start, end) in zip(self.words, pairwise(self.starts.tolist()), strict=True):
            dropped = gone[start:end]
            removed.append(int(dropped.sum()))
            texts.append(b" ".join(w for w, d in zip(words, dropped.tolist(), strict=True) if not d) if removed[-1] else b" ".join(words))
        columns = [
            pa.array(self.ids, mask=self.ids == _NO_ID),
            pa.array(texts, pa.binary()).cast(pa.string()),
            pa.array(np.diff(self.starts)),
            pa.array(removed, pa.int64()),
        ]
        return pa.table(columns, ["doc_id", "text", "n_words", "n_removed"])


_QUESTIONS = "kind int, bucket int, chunk long, keys binary"
_ANSWERS = "kind int, bucket int, chunk long, bits binary, n int"


def _dealt(kind: int, chunk: int, buckets: np.ndarray, packed: np.ndarray) -> pa.Table:
    """One row of packed questions for each bucket; ``buckets`` ascend."""
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1)) if len(buckets) else np.empty(0, np.int64)
    bodies = [packed[a:b].tobytes() for a, b in pairwise([*cuts.tolist(), len(buckets)])]
    n = len(bodies)
    columns = [pa.array([kind] * n, pa.int32()), pa.array(buckets[cuts].astype(np.int32)), pa.array([chunk] * n, pa.int64()), pa.array(bodies, pa.binary())]
    return pa.table(columns, ["kind", "bucket", "chunk", "keys"])


def _answered(questions: pa.Table, bits: np.ndarray, sizes: np.ndarray) -> pa.Table:
    ends = np.cumsum(sizes)
    packed = [np.packbits(bits[b - n : b]).tobytes() for b, n in zip(ends, sizes, strict=True)]
    columns = [*(questions[c] for c in ("kind", "bucket", "chunk")), pa.array(packed, pa.binary()), pa.array(sizes.astype(np.int32))]
    return pa.table(columns, ["kind", "bucket", "chunk", "bits", "n"])


def _bits(answers: pa.Table, kind: int) -> np.ndarray:
    """All answers of a kind, in the order of the questions."""
    rows = sorted((r["bucket"], r["bits"], r["n"]) for r in answers.to_pylist() if r["kind"] == kind)
    return np.concatenate([np.empty(0, bool), *(np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for _, b, n in rows)])


def _anchor_answers(questions: pa.Table) -> pa.Table:
    """Which windows are an anchor somewhere and stand in several documents."""
    bodies = [np.frombuffer(k.as_buffer(), np.uint8).reshape(-1, 5) for k in questions["keys"]]
    wide = np.zeros((sum(map(len, bodies)), 8), np.uint8)
    wide[:, :5] = np.concatenate(bodies)
    packed = wide.view("<u8").ravel()
    _, number, count = np.unique(packed >> np.uint64(2), return_inverse=True, return_counts=True)
    anchor = np.zeros(len(count), bool)
    several = count > 1
    anchor[number[(packed & np.uint64(1)) > 0]] = True
    several[number[(packed & np.uint64(2)) > 0]] = True
    return _answered(questions, (anchor & several)[number], np.array([len(b) for b in bodies]))


_PASSAGE_KEY = np.dtype([("first", "<u8"), ("second", "<u4"), ("doc_id", "<i8")])


def _passage_answers(questions: pa.Table) -> pa.Table:
    """Which windows a document with a smaller id holds in another chunk."""
    bodies = [np.frombuffer(k.as_buffer(), _PASSAGE_KEY) for k in questions["keys"]]
    keys = np.concatenate(bodies)
    order = np.lexsort((keys["doc_id"], keys["second"], keys["first"]))
    first, second, ids = (keys[f][order] for f in _PASSAGE_KEY.names)
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(first) != 0) | (np.diff(second) != 0)
    smallest = ids[new][np.cumsum(new) - 1]
    earlier = np.empty(len(order), bool)
    earlier[order] = smallest < ids
    return _answered(questions, earlier, np.array([len(b) for b in bodies]))


def without_repeated_passages(docs: DataFrame, *, passage: int = PASSAGE, chunk_bytes: int = CHUNK_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed`` of each row of ``docs`` (``doc_id``, ``text``).

    Words lie between white space and are compared unchanged.  A word goes if any
    ``passage`` consecutive words around it, an even number, also stand in a
    document with a smaller id; the documents are compared as they are given.  The
    words left are joined by single spaces.  A null text counts as empty, a null id
    as smaller than all others, and rows with equal ids take nothing from each
    other.  Other columns are ignored.  A document passes through a task's memory
    whole.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = (max(1, -(-size // b)) for b in (chunk_bytes, bucket_bytes))
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    def ask_anchors(rows: pa.Table) -> pa.Table:
        keys, flags, _, _ = Chunk(rows, passage, buckets).anchor_questions()
        low = keys & (np.uint64(1) << _KEY_BITS) - np.uint64(1)
        packed = low << np.uint64(2) | flags[0].astype(np.uint64) | flags[1].astype(np.uint64) << np.uint64(1)
        body = packed.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
        return _dealt(0, rows["chunk"][0].as_py(), (keys >> _KEY_BITS).astype(np.int64), body)

    def ask_passages(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return _dealt(1, 0, np.empty(0, np.int64), np.empty(0, _PASSAGE_KEY))
        chunk = Chunk(rows, passage, buckets)
        first, second, ids, _, _ = chunk.passage_questions(_bits(answers, 0))
        body = np.empty(len(first), _PASSAGE_KEY)
        body["first"], body["second"], body["doc_id"] = first, second, ids
        return _dealt(1, rows["chunk"][0].as_py(), chunk._bucket(first).astype(np.int64), body)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return Chunk(rows, passage, buckets).without_repeats(_bits(answers, 0), _bits(answers, 1))

    anchors = dealt.groupBy("chunk").applyInArrow(ask_anchors, _QUESTIONS).groupBy("bucket").applyInArrow(_anchor_answers, _ANSWERS)
    passages = (
        dealt.groupBy("chunk").cogroup(anchors.groupBy("chunk")).applyInArrow(ask_passages, _QUESTIONS)
        .groupBy("bucket").applyInArrow(_passage_answers, _ANSWERS)
    )
    answers = anchors.unionByName(passages)
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
