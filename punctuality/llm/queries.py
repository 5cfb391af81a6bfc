"""Each operator of this package applied to the tables of a folder.

Every function takes the session and a folder that holds ``documents``,
``pages``, ``embeddings``, ``benchmark``, ``labels`` and ``conversations`` as
Parquet, and returns its whole result.  Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm import (
    decontaminate,
    html_text,
    language,
    lexical_search,
    line_dedup,
    mixing,
    passage_dedup,
    prefix_trie,
    simhash,
    token_counts,
    token_files,
    toxicity,
    vector_search,
)
from punctuality.sources.sinks import fresh_folder

#: This vocabulary drops white space, so words can be encoded one by one.
TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    folder = fresh_folder(spark, "token_files")
    token_files.write_token_files(
        table(spark, sf_dir, "documents"), folder, tokenizer_file(), END_ID, by_word=True
    )
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark passage: one row per document and item."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_overlaps(docs, table(spark, sf_dir, "benchmark"))
    return found.select("doc.doc_id", F.explode("overlaps").alias("overlap")).select("doc_id", "overlap.*")


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth embedding with all others."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", vector_search.quantised("embedding", 64).alias("vector"))
    return vector_search.top_products(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without a third of them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(docs.join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned without a quarter of them."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language_of("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, in training order by first use."""
    mixed = mixing.mix(table(spark, sf_dir, "documents"), ["doc_id"])
    first = F.get("positions", F.lit(0)).alias("first_position")
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", first).orderBy("first_position", "doc_id")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url", html_text.main_text_of("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones hold."""
    return line_dedup.without_repeats(table(spark, sf_dir, "documents"))


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents per encoded length, with the totals for every context limit."""
    lengths = token_counts.token_lengths(table(spark, sf_dir, "documents"), tokenizer_file(), by_word=True)
    return token_counts.length_histogram(lengths)


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, for finding what leaked or what helps."""
    return lexical_search.search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), 20)


def documents_without_shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document stand in earlier ones too, and a digest of the words left."""
    kept = passage_dedup.without_repeated_passages(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trie of all conversations, each rebuilt on the opening turns of the first of its hundred."""
    turns = prefix_trie.in_order(table(spark, sf_dir, "conversations"))
    return prefix_trie.prefix_nodes(*prefix_trie.with_shared_openings(turns, group=100, longest=5))
