import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meteolake.llm import packing


def plain_best_fit(items, capacity):
    """Looks at every open sequence for the tightest one without a conflict."""
    sequences, placed = [], []
    for length, source, cluster in items:
        fits = [
            (s["free"], n) for n, s in enumerate(sequences)
            if s["free"] >= length and source not in s["sources"] and cluster not in s["clusters"]
        ]
        if fits:
            number = min(fits)[1]
        else:
            number = len(sequences)
            sequences.append({"free": capacity, "sources": set(), "clusters": set()})
        sequences[number]["free"] -= length
        sequences[number]["sources"].add(source)
        sequences[number]["clusters"].add(cluster)
        placed.append(number)
    return placed


def test_tightest_compatible_sequence_is_found():
    rng = random.Random(2)
    for _ in range(200):
        items = [(rng.randrange(101), rng.choice([0, 0, 0, 1, 2, 3]), rng.randrange(40)) for _ in range(60)]
        assert packing.best_fit(items, 100) == plain_best_fit(items, 100)


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_documents_are_whole_and_without_conflicts(spark, count):
    rng = random.Random(count)
    rows = [
        (i, rng.choice([None, 0, 5, 40, 99, 100, 101, 250, 12_345]), rng.choice(["a", "a", "b", None]), rng.choice([None, i % 7, i]), "x")
        for i in range(count)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, n long, source string, copies long, sequence_id string")
    packed = packing.pack_documents(docs, "doc_id", F.col("n"), F.col("source"), F.col("copies"), 100).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append((r.begin, r.length))
        sequences[r.sequence_id].append(r)
    about = {r[0]: r for r in rows}
    assert set(pieces) == set(about)
    for i, parts in pieces.items():
        end = 0
        for begin, length in sorted(parts):
            assert begin == end
            end += length
        assert end == (about[i][1] or 0)
    for members in sequences.values():
        assert sum(r.length for r in members) <= 100
        for column in (2, 3):
            values = [about[r.doc_id][column] for r in members if about[r.doc_id][column] is not None]
            assert len(values) == len(set(values))
