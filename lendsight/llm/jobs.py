"""Text-corpus jobs over a data folder, each ``(spark, data_dir) -> DataFrame`` with production parameters."""

from __future__ import annotations

import os
import posixpath
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.llm import (cover_tree, exact_dedup, licenses, packing, phrases, piece_tokens, pii, quality, repeats, secrets, simhash,
                           toxicity)
from lendsight.llm.common import stored
from lendsight.llm.spans import written


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal up to white space, and which one of each group stays."""
    found = exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"), hash_all=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are chained by links of at most four bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of e-mail and IP addresses, card and phone numbers in every document."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), *(F.size(k).cast("long").alias(f"n_{k}") for k in pii.KINDS),
        F.sha2(pii.span_text(), 256).alias("base_sha256"), pii.span_text("found").alias("spans"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of passwords, access keys and other secrets in every document."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    base = ["assign", "access", "hex"]
    return found.select(
        F.col("id").alias("doc_id"), *(F.size(k).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(written(secrets.by_start(base)), 256).alias("base_sha256"), written(secrets.by_start(list(secrets.RULES))).alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences every document names or carries a notice of, and where it names them."""
    at = F.transform("named", lambda m: m["at"])
    return licenses.find_licenses(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("named", lambda m: m["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def _for_training(doc_id: str = "doc_id") -> Column:
    """Three quarters of all ids; the rest is held out to measure models."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 != 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The model for toxic texts, from labels that aren't held out."""
    return toxicity.train(docs, labels.where(_for_training()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; documents from 0.3 on count as toxic."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(docs, _table(spark, data_dir, "labels")))
    return scored.select(F.col("id").alias("doc_id"), F.coalesce(~_for_training("id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 1024) -> DataFrame:
    """Tokenize documents and place their pieces in training sequences; the vocabulary folder defaults to ``TOKENIZER_DIR``."""
    vocabulary = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    pieces = stored(packing.token_pieces(docs, vocabulary, size), "token_pieces")
    return packing.pack(pieces, size).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.col("crc32").alias("ids_crc32"), "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def piece_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them; the vocabulary lies in ``TOKENIZER_DIR``."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    found = piece_tokens.encode_documents(_table(spark, data_dir, "documents"), model, ("n_tokens", "ids_sha256", "text_sha256"))
    return found.select(F.col("id").alias("doc_id"), "n_tokens", "ids_sha256", F.col("text_sha256").alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    found = cover_tree.top_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has too, and how many sentences it lost."""
    return repeats.cut_repeats(_table(spark, data_dir, "documents")).select("doc_id", "text", "cut_sentences")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels; documents from 0.3 on count as good."""
    def held_out(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))

    stats = stored(quality.describe(_table(spark, data_dir, "documents")), "text_statistics")
    model = quality.train(stats, _table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return quality.score_statistics(stats, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
