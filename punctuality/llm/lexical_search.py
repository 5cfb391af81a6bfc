"""Ranking all documents for a set of search items, with the search reversed.

Items are few and documents are many, so the inverted index covers the items'
terms, and the documents stream through it.  One pass over the texts stores how
often each document holds each of the items' terms.  From that follow the
statistics of the whole corpus, and a second pass over the stored counts adds
up scores.  Every task keeps a bounded heap per item, and the heaps are merged.

A term is a run of letters and digits; characters beyond ASCII all count as
letters, and only A-Z are lower-cased.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.llm.storage import stored
from punctuality.sources.sinks import fresh_folder

#: Different terms, counted per item, that one index holds; more items go through in further passes.
INDEX_TERMS = 1_000_000
#: Scores that a task computes at once.
BATCH_SCORES = 1 << 21

_TERMS = bytes(
    b if b > 127 or chr(b).isalnum() and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(_TERMS).split()


class ItemIndex:
    """For each term, the items that hold it and how often."""

    def __init__(self, items: list[Counter]):
        self.size = len(items)
        self.vocabulary: dict[bytes, int] = {}
        postings: list[list[tuple[int, int]]] = []
        for item, counts in enumerate(items):
            for term, repeats in counts.items():
                number = self.vocabulary.setdefault(term, len(postings))
                if number == len(postings):
                    postings.append([])
                postings[number].append((item, repeats))
        self.starts = np.cumsum([0, *map(len, postings)])
        self.items, self.repeats = np.array([p for x in postings for p in x], np.int64).reshape(-1, 2).T

    def scores(self, places: np.ndarray, terms: np.ndarray, worth: np.ndarray, n_docs: int) -> np.ndarray:
        """Scores by document and item: ``worth`` of each of the documents' ``terms``, found at ``places``."""
        count = self.starts[terms + 1] - self.starts[terms]
        posting = np.repeat(self.starts[terms] - np.cumsum(count) + count, count) + np.arange(count.sum())
        found = np.zeros(n_docs * self.size, np.int64)
        np.add.at(found, np.repeat(places, count) * self.size + self.items[posting], np.repeat(worth, count) * self.repeats[posting])
        return found.reshape(n_docs, self.size)


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of its terms, and which of the vocabulary it holds how often."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                numbers = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                found, times = np.unique(numbers[numbers >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                counts.append(times.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, f.type) for x, f in zip((sizes, terms, counts), list(schema)[1:], strict=True))],
                schema=schema,
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(counted, "doc_id long, n long, terms array<int>, counts array<int>")


def _ranked(counts: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """``item`` (its place in the index), ``rank``, ``doc_id`` and ``score`` of its ``k`` best documents."""
    n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # One floored logarithm for each term of the items.
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(index.vocabulary))],
        np.int64,
    )

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, int, int]]] = [[] for _ in range(index.size)]
        lowest = np.zeros(index.size, np.int64)  # a full heap's lowest score
        step = max(1, BATCH_SCORES // index.size)
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            sizes = batch.column("n").to_pylist()
            length = np.array([75 + 25 * n * n_docs // n_terms for n in sizes], np.int64)
            lists = batch.column("terms")
            places = np.repeat(np.arange(len(sizes)), lists.value_lengths().to_numpy())
            terms, times = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
            worth = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[places]))
            scores = index.scores(places, terms, worth, len(sizes))
            ids = batch.column("doc_id").to_pylist()
            for doc, item in zip(*(x.tolist() for x in np.nonzero((scores > 0) & (scores >= lowest))), strict=True):
                # Smaller ids win ties, and documents without an id come last among them.
                entry = (int(scores[doc, item]), ids[doc] is not None, -(ids[doc] or 0))
                heap = heaps[item]
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == k:
                    lowest[item] = heap[0][0]
        rows = [(item, -i if known else None, score) for item, heap in enumerate(heaps) for score, known, i in heap]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    heaps = counts.where("size(terms) > 0").mapInArrow(best, "item long, doc_id long, score long")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  Only scores above zero count, and equal scores
    rank by ascending ``doc_id``.  Every row of ``items`` is an item of its own,
    even if its id occurs again.  Null and empty texts match nothing, and so does
    every item if there are no documents.  Items beyond ``INDEX_TERMS`` terms
    take further passes over the documents, so the index stays of bounded size
    unless a single item exceeds it.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "search_results")
    schema = "item_id long, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    ids: list[int | None] = []
    block: list[Counter] = []
    size = 0

    def run() -> None:
        index = ItemIndex(block)
        names = spark.createDataFrame(list(enumerate(ids)), "item long, item_id long")
        found = _ranked(stored(_term_counts(docs, index.vocabulary), "term_counts"), index, k)
        found.join(names, "item").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(folder)

    for item_id, text in items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator():
        counts = Counter(terms_of(text))
        if not counts:
            continue
        if block and size + len(counts) > INDEX_TERMS:
            run()
            ids, block, size = [], [], 0
        ids.append(item_id)
        block.append(counts)
        size += len(counts)
    if block:
        run()
    return spark.read.schema(schema).parquet(folder)
