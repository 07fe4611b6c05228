"""Exact duplicates among documents.

Documents are grouped by the 128-bit hash of their text and, within a hash,
by the text itself, so that two texts that share a hash by chance stay apart.
Each task first folds the copies it reads into one row, so a text shared by a
large part of all documents is shuffled once per task. Documents then find
their group through hashes alone.

Two texts are equal when they are identical after lower-casing A-Z; a NULL
text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.text import keep_rows, lower_ascii, row_key
from meteolake.session import shared_root


def _text(text_col: str) -> Column:
    return lower_ascii(F.coalesce(F.col(text_col), F.lit("")))


def _groups(docs: DataFrame, id_col: str, text_col: str, keep_largest: bool) -> DataFrame:
    """One row per distinct text: its two digests, the id that stays and the number of documents."""
    chosen = F.max if keep_largest else F.min
    texts = docs.select(F.col(id_col).alias("_id"), _text(text_col).alias("_text"))
    same = texts.groupBy(F.unhex(F.md5("_text")).alias("_hash"), "_text").agg(
        chosen("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return same.select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")


def exact_duplicates(docs: DataFrame, id_col: str, text_col: str, keep_largest: bool = False) -> DataFrame:
    """The group of every document.

    Returns one row per row of ``docs``: ``id_col``; ``keep_id``, the id of
    the document that stays (the smallest, or with ``keep_largest`` the
    largest); ``group_size``; ``kept``; and ``text_sha256`` of the text as
    compared. Rows that share both id and text stand or fall together.
    """
    shared_root(docs.sparkSession)
    # Saved, so that the join can split a group that holds a large part of all documents.
    groups = _groups(docs, id_col, text_col, keep_largest).checkpoint()
    texts = docs.select(F.col(id_col).alias("_id"), _text(text_col).alias("_text"))
    hashed = texts.select("_id", F.unhex(F.md5("_text")).alias("_hash"), F.sha2("_text", 256).alias("text_sha256"))
    return hashed.join(groups, ["_hash", "text_sha256"]).select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str, text_col: str, keep_largest: bool = False) -> DataFrame:
    """One document of each group of equal texts, with all columns of ``docs``.

    A row stays for its id and text together, so another text under the same id
    saves no copy. Of rows that repeat both, one stays.
    """
    stay = _groups(docs, id_col, text_col, keep_largest).select(row_key(F.col("keep_id"), F.col("text_sha256")).alias("_row"))
    return keep_rows(docs, row_key(F.col(id_col), F.sha2(_text(text_col), 256)), stay)
