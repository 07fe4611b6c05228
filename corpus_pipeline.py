"""From raw documents to packed training sequences.

Each stage reads what the one before it has kept, as a Parquet table, and
returns the same columns; the last returns the training sequences. ``run``
does all of them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import exact_dedup, jobs, quality_classifier, quality_rules, simhash
from meteolake.session import new_run_dir, read_table


def keep_natural_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; a NULL or empty text has no words and fails them."""
    return docs.where(quality_rules.keeps(F.col("text")))


def keep_high_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; NULL counts as empty, repeated rows go the same way."""
    classifier = jobs.train_quality_on_labels(spark, data_dir)
    return docs.where(quality_classifier.quality(F.col("text"), classifier) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of equal texts, A-Z in lower case; NULL counts as empty."""
    return exact_dedup.drop_exact_duplicates(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates; all texts without words are one group."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text", 3, 2)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of the documents that are left, among which there are no near copies.

    Each row is packed by itself; NULL and empty texts have a piece of length zero.
    """
    return jobs.pack_corpus(docs, F.octet_length("text"), F.lit(None))


STAGES = [
    ("quality rules", keep_natural_text),
    ("quality classifier", keep_high_quality),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; the results of each are kept in a new folder."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
