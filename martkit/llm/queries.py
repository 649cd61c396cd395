"""Jobs over the corpus tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm import (chat_trees, decontamination, graded_quality, hard_negatives, identifiers,
                         language_id, packing, sentence_spans, simhash, text_quality, vector_codes)
from martkit.llm.byte_bpe import decode_documents, encode_documents
from martkit.sources.storage import saved
from martkit.llm.token_counts import token_count


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every whole document.

    Equal digests of text and decoded bytes show that encoding lost nothing.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = decode_documents(encode_documents(docs))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal identifiers in every document: counts by kind, and where all of them stand."""
    docs = _table(spark, tables_dir, "documents")
    scanned = docs.select("doc_id", identifiers.scan(F.col("text")).alias("found"))
    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = {k})) as bigint)").alias(f"n_{name}")
              for k, name in enumerate(identifiers.KINDS)]
    return identifiers.learn_identifiers(scanned).select(
        "doc_id", *counts, F.sha2(identifiers.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        identifiers.spans_text(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text")).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > limit)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from four fifths of the labelled ones."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    profiles = language_id.learn_profiles(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a copy of a benchmark item, with the item and the alignment score."""
    copies = decontamination.benchmark_copies(_table(spark, tables_dir, "documents"),
                                              _table(spark, tables_dir, "benchmark"))
    return copies.select(F.when(~F.col("document.no_id"), F.col("document.id")).alias("doc_id"),
                         "item_id", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and how many sentences were cut."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return sentence_spans.without_repeated_sentences(docs)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and which documents they keep."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return text_quality.judge(docs, text_quality.learn_references(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "word_distance")


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of every document: 0 toxic, 1 poor, 2 good; and which are likely good."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    rated = _table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade"))
    model = graded_quality.fit_grades(docs, rated)
    graded = docs.select("doc_id", graded_quality.grade_of(F.col("text"), model).alias("found"))
    return graded.select("doc_id", F.col("found.expected").alias("expected_grade"),
                         F.col("found.top").alias("p_good"), (F.col("found.top") >= 0.5).alias("kept"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def _whole_vectors(spark: SparkSession, tables_dir: str, scale: int) -> DataFrame:
    """Embeddings with whole-numbered components, without those that lack a finite number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = _table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & finite)
    return rows.select("vec_id", "label", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh label is moved on by one first,
    which stands for mistaken labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = saved(_whole_vectors(spark, tables_dir, 256).withColumn("label", moved), "whole_vectors")
    return hard_negatives.hard_negatives(rows, rows.where("vec_id % 50 = 0"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of its label, and a digest of the codebooks."""
    vectors = _whole_vectors(spark, tables_dir, 1024)
    books = vector_codes.learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    coded = saved(vector_codes.encode_vectors(vectors, books).drop("vector"), "vector_codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def formatted_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted text.

    Each turn answers the one before it, so a conversation is a tree with one branch.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.select(
        F.struct(F.coalesce("conv_id", F.lit(0)).alias("id"), F.col("conv_id").isNull().alias("no_id")).alias("tree"),
        F.row_number().over(order).alias("id"), F.lit(0.0).alias("score"), "role", "text")
    messages = messages.withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1))

    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            turns = chat_trees.read_turns(text)
            loss = chat_trees.read_loss(text, [(s["start"], s["end"]) for s in found])
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                         hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.array([dict(zip(names, r)) for r in rows], pa.struct(
            [(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names]))

    read = F.arrow_udf(digest, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                               "formatted_chars long")
    return chat_trees.format_trees(messages).select(
        F.when(~F.col("tree.no_id"), F.col("tree.id")).alias("conv_id"),
        F.inline(F.array(read("text", "loss_spans"))))
