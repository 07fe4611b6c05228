"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters that separate words: space and the control characters from tab to carriage return.
SPACES = r"\x20\x09-\x0D"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def lowered(text: str | None) -> str:
    """The same for a Python text; None is empty. Bytes beyond ASCII have no case, which makes this fast."""
    return (text or "").encode("utf-8", "replace").lower().decode()


def words(text: Column) -> Column:
    """The runs of non-space characters of ``text``, in order; none for NULL."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def marked_sample(docs: DataFrame, marks: DataFrame, id_col: str, most: int) -> DataFrame:
    """The documents named in ``marks`` with its columns, at most ``most`` of them.

    The choice follows a hash of the id, so it is the same on every run. Its
    bounded size lets it be broadcast: no text is shuffled.
    """
    chosen = marks.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(most)
    return docs.join(F.broadcast(chosen), id_col)


def row_key(row_id: Column, text_digest: Column) -> Column:
    """One value for a document's id, which may be NULL, and the digest of its text."""
    return F.concat_ws(":", text_digest, row_id.cast("string"))


def keep_rows(docs: DataFrame, key: Column, stay: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``_row`` of ``stay`` that its ``key`` equals."""
    return docs.withColumn("_row", key).join(stay, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
