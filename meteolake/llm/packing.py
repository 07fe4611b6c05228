"""Packing documents into training sequences of fixed length.

Best fit: documents are placed from the longest to the shortest, each into
the open sequence whose free room is the smallest that still holds it. Open
sequences are kept in order of free room and carry one bitmap of the sources
and one of the duplicate clusters they hold. From the first sequence with
enough room the search goes on upwards until it finds one that has neither
the document's source nor its cluster yet, so that no sequence repeats
either.

Documents longer than a sequence are cut: full pieces take a sequence of
their own, and the rest is placed like a short document. Documents are dealt
by a hash into groups of a few thousand that are packed independently; only
ids and lengths travel, never texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents packed together, on average.
GROUP_DOCS = 2048


def best_fit(items: Iterable[tuple[int, int, int]], capacity: int) -> list[int]:
    """Sequence number of each item (length, source, cluster), placed in the order given.

    Sources and clusters are small non-negative integers, -1 for none. An
    item must not be longer than ``capacity``.
    """
    room: list[tuple[int, int]] = []  # free room and number of each open sequence, in order
    sources: list[int] = []
    clusters: list[int] = []
    placed = []
    for length, source, cluster in items:
        own_source = 1 << source if source >= 0 else 0
        own_cluster = 1 << cluster if cluster >= 0 else 0
        at = bisect_left(room, (length, -1))
        while at < len(room) and (sources[room[at][1]] & own_source or clusters[room[at][1]] & own_cluster):
            at += 1
        if at < len(room):
            free, number = room.pop(at)
        else:
            free, number = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        sources[number] |= own_source
        clusters[number] |= own_cluster
        insort(room, (free - length, number))
        placed.append(number)
    return placed


def _pack_group(docs: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pieces of one group's documents with their sequences."""
    docs = docs.sort_values(["length", "cluster", "id"], ascending=[False, True, True], kind="stable")
    full = (docs["length"] // capacity).where(docs["length"] > 0, 0).astype("int64")
    rest = docs["length"] - full * capacity
    open_docs = docs[(rest > 0) | (docs["length"] == 0)].assign(length=rest).sort_values(
        ["length", "cluster", "id"], ascending=[False, True, True], kind="stable"
    )
    codes = [pd.factorize(open_docs[c])[0].tolist() for c in ("source", "cluster")]
    numbers = best_fit(zip(open_docs["length"].tolist(), *codes), capacity)
    short = open_docs[["id"]].assign(
        begin=full.loc[open_docs.index] * capacity, length=open_docs["length"], number=pd.Series(numbers, open_docs.index, "int64")
    )
    whole = docs.loc[docs.index.repeat(full), ["id"]]
    piece = whole.groupby(level=0).cumcount()
    first = max(numbers, default=-1) + 1
    whole = whole.assign(begin=piece * capacity, length=capacity, number=range(first, first + len(whole)))
    return pd.concat([short, whole], ignore_index=True)


def pack_documents(
    docs: DataFrame, id_col: str, length: Column, source: Column, cluster: Column, capacity: int
) -> DataFrame:
    """Assign every document, in pieces if need be, to sequences of at most ``capacity``.

    ``length`` may count tokens, bytes or anything else that adds up. No
    sequence holds two documents of one ``source`` or one ``cluster``; NULL
    conflicts with nothing. Returns one row per piece: ``id_col``,
    ``sequence_id``, ``begin`` and ``length`` of the piece within its
    document. A document of NULL or zero length has one piece of length zero.
    """
    slim = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(0)).alias("length"),
        source.cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
    )
    groups = docs.count() // GROUP_DOCS + 1
    dealt = slim.withColumn("group", F.pmod(F.xxhash64("id", "length", "cluster"), F.lit(groups)))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packed = _pack_group(rows, capacity)
        packed["sequence_id"] = [f"{key[0]}-{n}" for n in packed["number"]]
        return packed[["id", "sequence_id", "begin", "length"]]

    packed = dealt.groupBy("group").applyInPandas(pack, "id long, sequence_id string, begin long, length long")
    return packed.withColumnRenamed("id", id_col)
