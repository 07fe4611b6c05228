"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles. Documents whose fingerprints differ in at most a few bits are
linked, and linked documents form one group, chains included.

Links are searched among distinct fingerprints only, so copies cost nothing.
The 64 bits are cut into a ring of ``max_distance + 2`` segments. For two
fingerprints within the distance, at least two segments are equal, so every
link shows up under some pair of segments as a join key. Of the pairs that
meet there, only those go on to the full comparison for which the ring has a
segment from where the differences of 1, 2, 3, ... consecutive segments stay
within their proportional share of ``max_distance`` (the pigeonring
principle). Under keys shared by very many fingerprints no pairs are built:
two fingerprints within the distance have a bit pattern halfway between them,
and those that meet at such a pattern are linked to one of them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.text import keep_rows, row_key
from meteolake.operators.components import connected_components
from meteolake.session import shared_root

BITS = 64
SEED = 42
# Keys shared by more fingerprints than this are linked through halfway patterns instead of pairs.
PAIRED_KEY_SIZE = 64


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned 64-bit integer.

    A-Z are lower-cased; words are runs of non-space characters. A text with
    fewer words than a shingle is hashed whole; one without words gives 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    size = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, BITS // 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a bigint holding the 64 bits."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return simhash(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def segment_masks(max_distance: int) -> list[int]:
    """Bit masks of the ring's segments, as equal in width as 64 bits allow."""
    count = max_distance + 2
    edges = [BITS * k // count for k in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _chain_within_budget(masks: list[int], max_distance: int) -> Column:
    """Whether the differing bits ``_x`` have a start from where every chain of segments keeps its budget."""
    ring = [F.bit_count(F.col("_x").bitwiseAND(F.lit(_signed(m)))) for m in masks]
    count = len(masks)

    def chain(start: int) -> Column:
        total, within = F.lit(0), F.lit(True)
        for length in range(1, count + 1):
            total = total + ring[(start + length - 1) % count]
            within = within & (total <= F.lit(length * max_distance // count))
        return within

    return reduce(or_, [chain(start) for start in range(count)])


def _links_by_pairs(members: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Links between fingerprints that share a key with few others."""
    left = members.select("slot", "key", F.col("bits").alias("src"))
    right = members.select("slot", "key", F.col("bits").alias("dst"))
    met = left.join(right, ["slot", "key"]).where("src < dst")
    met = met.withColumn("_x", F.col("src").bitwiseXOR(F.col("dst")))
    likely = met.where(_chain_within_budget(masks, max_distance))
    return likely.where(F.bit_count("_x") <= max_distance).select("src", "dst")


def _flips(free: int, most: int) -> list[int]:
    """Every pattern of at most ``most`` set bits inside the mask ``free``."""
    bits = [1 << k for k in range(BITS) if free >> k & 1]
    return [_signed(sum(chosen)) for size in range(most + 1) for chosen in combinations(bits, size)]


def _links_by_halfway(members: DataFrame, pairs: list[tuple[int, int]], max_distance: int) -> DataFrame:
    """Links between fingerprints that share a key with many others.

    Two fingerprints within the distance share a pattern that is at most half
    of it (rounded down) from one and the rest from the other. All that meet
    at a pattern are linked to the smallest near one; a pattern is near few
    fingerprints, so no group grows with the data.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    every = (1 << BITS) - 1
    flips = F.element_at(F.array(*[F.array(*map(F.lit, _flips(every & ~(a | b), far))) for a, b in pairs]), F.col("slot") + 1)
    spread = members.select("slot", "bits", F.explode(flips).alias("_flip"))
    met = spread.groupBy("slot", F.col("bits").bitwiseXOR(F.col("_flip")).alias("_at")).agg(
        F.min(F.when(F.bit_count("_flip") <= near, F.col("bits"))).alias("dst"),
        F.collect_set("bits").alias("_all"),
    )
    return met.where(F.size("_all") > 1).select(F.explode("_all").alias("src"), "dst").where("src <> dst")


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``src``, ``dst``) that join all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one row per distinct fingerprint, ``bits``. Under crowded keys only as many links are given as hold the
    linked fingerprints together.
    """
    masks = segment_masks(max_distance)
    pairs = list(combinations(masks, 2))
    slots = F.array(*[F.lit(_signed(a | b)) for a, b in pairs])
    keyed = prints.select("bits", F.posexplode(slots).alias("slot", "_mask")).select(
        "slot", F.col("bits").bitwiseAND(F.col("_mask")).alias("key"), "bits"
    )
    sizes = keyed.groupBy("slot", "key").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1").checkpoint()
    shared = keyed.join(sizes, ["slot", "key"]).checkpoint()
    few = shared.where(F.col("_size") <= PAIRED_KEY_SIZE)
    many = shared.where(F.col("_size") > PAIRED_KEY_SIZE)
    return _links_by_pairs(few, masks, max_distance).unionByName(_links_by_halfway(many, pairs, max_distance))


def _text_digest(text_col: str) -> Column:
    return F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def _groups(printed: DataFrame, max_distance: int) -> DataFrame:
    """Each fingerprint's group: ``bits`` and ``first``, the document of smallest id (``id``, ``digest``).

    Documents without id come last.
    """
    document = F.struct(F.col("_id").isNull().alias("nameless"), F.col("_id").alias("id"), "digest")
    distinct = printed.groupBy("bits").agg(F.min(document).alias("_first")).checkpoint()
    links = fingerprint_links(distinct, max_distance)
    labels = connected_components(printed.sparkSession, distinct.select(F.col("bits").alias("node")), links)
    named = distinct.join(labels.withColumnRenamed("node", "bits"), "bits").checkpoint()
    smallest = named.groupBy("label").agg(F.min("_first").alias("first")).checkpoint()
    return named.join(smallest, "label").select("bits", "first").checkpoint()


def _printed(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    shared_root(docs.sparkSession)
    bits = fingerprint(F.col(text_col), shingle_words).alias("bits")
    return docs.select(F.col(id_col).alias("_id"), _text_digest(text_col).alias("digest"), bits).checkpoint()


def near_duplicate_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of the group. NULL and
    wordless texts have fingerprint zero and are linked like any other; rows
    that repeat an id come back once each; an empty table gives no rows.
    """
    printed = _printed(docs, id_col, text_col, shingle_words)
    return printed.join(_groups(printed, max_distance), "bits").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One document of each group of near duplicates, with all columns of ``docs``.

    The one of smallest id stays. A row stays for its id and text together, so
    another text under the same id saves no copy; of rows that repeat both, one
    stays.
    """
    first = _groups(_printed(docs, id_col, text_col, shingle_words), max_distance).select("first").distinct()
    stay = first.select(row_key(F.col("first.id"), F.col("first.digest")).alias("_row"))
    return keep_rows(docs, row_key(F.col(id_col), _text_digest(text_col)), stay)
