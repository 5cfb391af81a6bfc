"""From raw documents to token files for training, stage by stage.

Each stage takes the session, the documents kept so far and the folder of
tables, and returns the documents that go on.  The last one returns the
documents as they stand in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm import decontaminate, language, mixing, simhash, token_files
from punctuality.llm.queries import END_ID, table, tokenizer_file
from punctuality.llm.storage import stored
from punctuality.sources.sinks import fresh_folder

POSITION = "training_position"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; texts without letters go.

    Without any labelled document every text with letters stays.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_of("text", model)
    return docs.withColumn("__language", found["lang"]).where(F.col("__language") != language.UNKNOWN).drop("__language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Texts that share an id are told apart by their hashes.  A row without an id
    is kept only where no row of its group has one.
    """
    rows = docs.withColumn("__row", F.xxhash64(F.isnull("doc_id"), "doc_id", "text"))
    groups = simhash.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    groups = groups.select(F.col("doc_id").alias("__row"), "component_id").distinct()
    smallest = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "__row")).alias("smallest")
    first = (
        groups.join(rows.select("__row", "doc_id").distinct(), "__row")
        .groupBy("component_id")
        .agg(smallest)
        .select("smallest.__row")
    )
    return rows.join(first, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontaminate.benchmark_overlaps(docs, table(spark, sf_dir, "benchmark"))
    return found.where(F.size("overlaps") == 0).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks for.

    ``training_position`` has the order, which rows of a table alone do not keep.
    """
    mixed = mixing.mix(docs, [c for c in docs.columns if c != POSITION])
    return mixing.training_order(mixed).select("doc.*", F.col("position").alias(POSITION))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in training order; per document, its place and length in them."""
    folder = fresh_folder(spark, "corpus")
    token_files.write_token_files(docs, folder, tokenizer_file(), END_ID, order=POSITION, by_word=True)
    return token_files.read_token_files(spark, folder, ids=False).drop("ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
