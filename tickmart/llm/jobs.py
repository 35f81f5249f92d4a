"""The text operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm import (
    bpe, fingerprints, language, near_copies, packing, personal, repeats, secrets, templates, threshold, topk, toxicity,
)
from tickmart.session import table_path, work_root

SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    work_root(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents so that sequences fill up evenly in tokens, documents and attention cost.

    The two further capacities are the most that a full sequence can need, so
    they steer the choice of sequences without costing any.
    """
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        pieces = packing.token_pieces(documents, f.read(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS, documents=SEQUENCE_TOKENS, cost=SEQUENCE_TOKENS**2, weights=(1.0, 0.1, 0.1))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to."""
    return near_copies.with_classes(_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    documents = _table(spark, data_dir, "documents")
    net = toxicity.train(documents, _table(spark, data_dir, "labels"), _fold(5) != 0)
    scored = toxicity.with_scores(documents.select("doc_id", "text"), net)
    return scored.select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs in other documents."""
    cleaned = templates.drop_recurring_lines(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_dropped_lines", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts, and spans in code points."""
    return personal.with_spans(_table(spark, data_dir, "documents").select("doc_id", "text"), personal.train()).drop("text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur more than once."""
    cut = repeats.without_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    documents = _table(spark, data_dir, "documents")
    net = language.train(documents, _fold(4) != 2)
    named = language.with_language(documents.select("doc_id", "text"), net)
    return named.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector."""
    return topk.top_k(threshold.whole_vectors(_table(spark, data_dir, "embeddings")), F.col("vec_id") % 50 == 0, 5)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document: counts of the standard forms, and all spans in code points."""
    found = secrets.with_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.kind != "novel")
    counts = [count(kind) for kind in secrets.KINDS if kind != "novel"]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of edited and of neighbouring texts."""
    return fingerprints.compare_with_next(_table(spark, data_dir, "documents"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document under a public multilingual vocabulary."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), encoding="ascii") as f:
        tokens = bpe.read_ranks(f.readlines())
    return bpe.with_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"), tokens).drop("text")
