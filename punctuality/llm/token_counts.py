"""Exact token counts of a corpus for every context limit, from a histogram of lengths.

All questions about document lengths (totals, quantiles, how much a context
limit cuts off) need only the number of documents of each encoded length.  The
histogram has a row per distinct length however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.llm.encoder import shared_encoder
from punctuality.llm.storage import stored


def token_lengths(docs: DataFrame, tokenizer_file: str, *, by_word: bool = False) -> DataFrame:
    """``n_tokens`` of each row's whole ``text``; zero where it is null or empty."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file, by_word)
        for batch in batches:
            _, places = encoder.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(places))], ["n_tokens"])

    return docs.select("text").mapInArrow(counted, "n_tokens long")


def length_histogram(lengths: DataFrame, block: int = 1024) -> DataFrame:
    """Per distinct ``n_tokens``: its documents and the sums that answer every limit.

    * ``n_docs``: documents of exactly this length;
    * ``docs_up_to``, ``tokens_up_to``: documents and their tokens up to this length;
    * ``docs_above``: documents that are longer;
    * ``truncated_tokens``: tokens left when every document is cut to this length.

    Lengths are summed in blocks first, so no task sorts all of them.  An empty
    table gives no rows.
    """
    # Stored, because two branches read it and each would encode all texts again.
    counts = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "token_lengths")
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / block))
    tokens = F.col("n_docs") * F.col("n_tokens")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = (
        counts.groupBy("block")
        .agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
        .select(
            "block",
            F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
            F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
            F.sum("docs").over(every).alias("docs_in_all"),
        )
    )
    within = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    docs_up_to = F.col("docs_before") + F.sum("n_docs").over(within)
    tokens_up_to = F.col("tokens_before") + F.sum(tokens).over(within)
    return (
        counts.join(blocks, "block")
        .select("n_tokens", "n_docs", docs_up_to.alias("docs_up_to"), tokens_up_to.alias("tokens_up_to"), "docs_in_all")
        .withColumn("docs_above", F.col("docs_in_all") - F.col("docs_up_to"))
        .withColumn("truncated_tokens", F.col("tokens_up_to") + F.col("docs_above") * F.col("n_tokens"))
        .drop("docs_in_all")
    )


def truncated_totals(histogram: DataFrame, limits: DataFrame) -> DataFrame:
    """For each ``context_limit`` of ``limits``: the tokens left when documents are cut to it.

    Between two lengths of the histogram the total grows by one token for each
    longer document, so the last length up to the limit answers it.  A limit
    below every length keeps that many tokens of every document.
    """
    docs = histogram.agg(F.coalesce(F.sum("n_docs"), F.lit(0)).alias("all_docs"))
    last = F.max(F.struct("n_tokens", "docs_above", "truncated_tokens")).alias("last")
    found = limits.join(histogram, F.col("n_tokens") <= F.col("context_limit"), "left").groupBy("context_limit").agg(last)
    grown = F.col("last.truncated_tokens") + F.col("last.docs_above") * (F.col("context_limit") - F.col("last.n_tokens"))
    return found.join(docs).select(
        "context_limit", F.coalesce(grown, F.col("all_docs") * F.col("context_limit")).alias("truncated_tokens")
    )


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    row = (
        histogram.where(F.col("docs_up_to") >= share * (F.col("docs_up_to") + F.col("docs_above")))
        .agg(F.min("n_tokens"))
        .first()
    )
    return row[0]
