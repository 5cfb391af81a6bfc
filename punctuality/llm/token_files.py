"""Token files: flat arrays of token ids that a training job maps into memory.

A folder of token files has one file per shard of the corpus, ``files/shard=<n>/part-*``:

* the ids of its documents one after another, each document closed by the end
  id, as little-endian unsigned integers (16 bits where the vocabulary allows,
  else 32);
* one 64-bit integer per document, the position of its first id within the
  shard, and a last one with the number of ids;
* the documents' own ids as 64-bit integers;
* the bytes of a token id, and the number of documents, 64 bits each;

and one Parquet table ``shards`` with each shard's ``n_docs``, ``n_tokens`` and
``base``: the number of ids in all shards before it.  Shards follow the order
asked for, by default that of the document ids, and so do the documents within a
shard, so ``base`` plus a document's position is its place in the whole corpus.

Spark's text writer stores the arrays, so any file system that Spark writes to
will do.  It ends every row with a separator of one byte or more.  Token ids and
counts end in a zero byte (their highest), which serves as that separator.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.llm.encoder import shared_encoder

#: Documents whose ids a task holds before they go on to the file.
ENCODED_AT_ONCE = 2500
#: A null document id.
NULL_ID = np.iinfo(np.int64).min


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    order: str = "doc_id",
    by_word: bool = False,
    shard_text_bytes: int = 16 << 20,
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into token files in the new folder ``folder``.

    ``shard_text_bytes`` is the text that one shard holds on average; a shard
    passes through a task's memory, so raise it only with the executors'.  A null or empty text gives only the end
    id.  Documents follow the column ``order``, null first; equal ones are all
    kept, ordered by id and text.  Other columns are ignored.  An empty table
    gives no shards.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // shard_text_bytes))
    ordered = (
        docs.withColumn("doc_id", F.col("doc_id").cast("long"))
        .select(*dict.fromkeys((order, "doc_id", "text")))
        .repartitionByRange(shards, order)  # not by text: samples of the key go to the driver
        .sortWithinPartitions(*dict.fromkeys((order, "doc_id", "text")))
        .select("doc_id", "text")
    )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file, by_word)
        dtype = encoder.dtype
        if end_id >= 1 << 8 * (dtype.itemsize - 1):
            dtype = np.dtype("<u4")  # the end id's last byte must be zero
        end = np.array(end_id, dtype).tobytes()
        shard, seq = TaskContext.get().partitionId(), 0
        lengths, doc_ids = [], []
        for batch in (b.slice(at, ENCODED_AT_ONCE) for b in batches for at in range(0, b.num_rows, ENCODED_AT_ONCE)):
            ids, places = encoder.encode(batch.column("text"))
            ids = ids.astype(dtype, copy=False)
            bodies = [(ids[a:b].tobytes() + end)[:-1] for a, b in pairwise(places.tolist())]
            lengths.append(np.diff(places) + 1)
            doc_ids.append(batch.column("doc_id").fill_null(int(NULL_ID)).to_numpy(zero_copy_only=False))
            yield _rows(shard, range(seq, seq + len(bodies)), bodies)
            seq += len(bodies)
        if seq:
            tail = np.concatenate([[0], np.cumsum(np.concatenate(lengths)), *doc_ids, [dtype.itemsize, seq]])
            yield _rows(shard, [seq], [tail.astype("<i8").tobytes()[:-1]])

    (
        ordered.mapInArrow(encoded, "shard int, seq long, body binary")
        .sortWithinPartitions("shard", "seq")
        .select("shard", F.col("body").cast("string").alias("body"))
        .write.partitionBy("shard")
        .option("lineSep", "\0")
        .text(f"{folder}/files")
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (
        _files(docs.sparkSession, folder)
        .select("shard", "length", F.substring("content", -16, 16).alias("end"))
        .mapInArrow(_lengths, "shard int, n_docs long, n_tokens long")
        .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .write.parquet(f"{folder}/shards")
    )


def read_token_files(spark: SparkSession, folder: str, *, ids: bool = True) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` holds the ids, the end id included, as little-endian unsigned
    32-bit integers; without ``ids`` it is null.
    """
    documents = _files(spark, folder).select("shard", "content").mapInArrow(
        partial(_documents, ids), "shard int, doc_id long, offset long, n_tokens long, ids binary"
    )
    bases = spark.read.parquet(f"{folder}/shards").select("shard", "base")
    return documents.join(bases, "shard").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


class MappedShard:
    """One token file, mapped into memory: only what is used is read.

    ``tokens`` holds the ids of all documents one after another.  Document ``i``
    has ``tokens[offsets[i]:offsets[i + 1]]``, its end id included, and the id
    ``doc_ids[i]``, which is ``NULL_ID`` for none.  For training jobs on a machine
    that sees the file as a local path.
    """

    def __init__(self, path: str):
        self.bytes = np.memmap(path, np.uint8, "r")
        width, n_docs = self.bytes[-16:].view("<i8").tolist()
        tail = self.bytes[-8 * (2 * n_docs + 3) :].view("<i8")
        self.offsets, self.doc_ids = tail[: n_docs + 1], tail[n_docs + 1 : -2]
        self.tokens = self.bytes[: int(self.offsets[-1]) * width].view(f"<u{width}")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, place: int) -> np.ndarray:
        return self.tokens[self.offsets[place] : self.offsets[place + 1]]


def _rows(shard: int, seq, bodies: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array([shard] * len(bodies), pa.int32()), pa.array(seq, pa.int64()), pa.array(bodies, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["shard", "seq", "body"])


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """``shard``, ``length`` and ``content`` of every file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
    shard = F.regexp_extract("path", "/shard=([0-9]+)/", 1).cast("int").alias("shard")
    return files.load(f"{folder}/files").select(shard, "length", "content")


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        width, n_docs = np.array([np.frombuffer(x.as_buffer(), "<i8") for x in batch.column("end")]).reshape(-1, 2).T
        n_tokens = (batch.column("length").to_numpy() - 8 * (2 * n_docs + 3)) // width
        yield pa.RecordBatch.from_arrays(
            [batch.column("shard"), pa.array(n_docs), pa.array(n_tokens)], ["shard", "n_docs", "n_tokens"]
        )


def _documents(with_ids: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, content in zip(batch.column("shard"), batch.column("content"), strict=True):
            file = memoryview(content.as_buffer())
            width, n_docs = np.frombuffer(file[-16:], "<i8").tolist()
            tail = np.frombuffer(file[-8 * (2 * n_docs + 3) :], "<i8")
            offsets, doc_ids = tail[: n_docs + 1], tail[n_docs + 1 : -2]
            ids = pa.nulls(n_docs, pa.binary())
            if with_ids:
                tokens = np.frombuffer(file, f"<u{width}", int(offsets[-1])).astype("<u4")
                places = (offsets * 4).astype(np.int32)
                ids = pa.Array.from_buffers(pa.binary(), n_docs, [None, pa.py_buffer(places), pa.py_buffer(tokens)])
            columns = [
                pa.array(np.full(n_docs, shard.as_py(), np.int32)),
                pa.array(doc_ids.copy(), mask=doc_ids == NULL_ID),
                pa.array(offsets[:-1].copy()),
                pa.array(np.diff(offsets)),
                ids,
            ]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "offset", "n_tokens", "ids"])
