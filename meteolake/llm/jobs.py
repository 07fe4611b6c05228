"""The corpus operators as jobs over stored tables.

Each function takes the session and the folder that holds the tables, and
returns one row per document unless it says otherwise. Files of public
tokenizers are looked for in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import (
    byte_bpe, embedding_dedup, exact_dedup, packing, piece_counts, quality_classifier, quality_rules, simhash, toxicity,
)
from meteolake.session import read_table

# Room of a training sequence in bytes of text, about 8,000 tokens of ordinary prose.
SEQUENCE_BYTES = 32_768
# Documents with more tokens than this don't fit the context window.
CONTEXT_TOKENS = 4096


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by their id, whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def pack_corpus(docs: DataFrame, n_bytes: Column, near_copies: Column) -> DataFrame:
    """Documents packed by bytes; no sequence has two of one source or of one group of near copies."""
    return packing.pack_documents(docs, "doc_id", n_bytes, F.col("source"), near_copies, SEQUENCE_BYTES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of all documents: one row per piece of a document."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_documents(spark, data_dir).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    sized = docs.select("doc_id", "source", F.octet_length("text").alias("n_bytes")).join(groups, "doc_id", "left").checkpoint()
    return pack_corpus(sized, F.col("n_bytes"), F.when(F.col("n_bytes") > 0, F.col("component_id")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, encoded and decoded again: their number and digests of both."""
    vocabulary = byte_bpe.share_vocabulary(spark, _tokenizer("byte_bpe_multi_50k.tiktoken"))
    there_and_back = F.explode(F.array(byte_bpe.round_trip(F.col("text"), vocabulary))).alias("t")
    return read_table(spark, data_dir, "documents").select("doc_id", there_and_back).select(
        "doc_id",
        (F.octet_length("t.token_ids") / byte_bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("t.token_ids", 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context window."""
    model = piece_counts.share_model(spark, _tokenizer("piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        piece_counts.token_count(F.col("text"), model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic; 1 is predicted from 0.7 on."""
    docs = read_table(spark, data_dir, "documents")
    marks = read_table(spark, data_dir, "labels").where(~_held_out())
    classifier = toxicity.train_toxicity(docs, marks, "doc_id", "text")
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity(F.col("text"), classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distance from natural language and verdict of every document."""
    return quality_rules.quality_measures(read_table(spark, data_dir, "documents"), "doc_id", "text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), "doc_id", "text", 3, 2)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts: the one with the largest id, the latest."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text", keep_largest=True)


def train_quality_on_labels(spark: SparkSession, data_dir: str) -> quality_classifier.Classifier:
    """A quality classifier from the labels that aren't held out."""
    marks = read_table(spark, data_dir, "labels").where(~_held_out())
    return quality_classifier.train_quality(read_table(spark, data_dir, "documents"), marks, "doc_id", "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of high quality; 1 is predicted from 0.5 on."""
    classifier = train_quality_on_labels(spark, data_dir)
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _held_out().alias("held_out"), quality_classifier.quality(F.col("text"), classifier).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies of every embedding among those of its label: their number and the group's smallest id."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
