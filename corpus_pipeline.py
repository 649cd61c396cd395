"""Preparing a document table for training: one stage after another, each saved before the next.

A stage takes (spark, docs, tables_dir) and returns the documents it keeps with
their columns; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import byte_bpe, decontamination, identifiers, language_id, simhash
from martkit.sources.storage import saved


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a recognizable language, which replaces the one in ``lang``.

    Where no document has a ``lang`` to learn from, all texts with letters stay as they are.
    """
    profiles = language_id.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # A generator's output is filtered after it, so each text is looked at once.
    found = docs.select("*", F.inline(F.array(language_id.language_of(F.col("text"), profiles))).alias("_lang", "_score"))
    return found.where(F.col("_lang") != language_id.UNDETERMINED).withColumn("lang", F.col("_lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.without_benchmark_copies(docs, items)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal identifiers replaced by their kind."""
    masked = identifiers.masked_documents(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their ``token_ids``, and whether these decode to the text again."""
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumn("lossless", same).drop("decoded")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_copies", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that all stages keep, masked and encoded."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
