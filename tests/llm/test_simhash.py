import random

import pandas as pd
import pytest
import xxhash

from meteolake.llm import simhash


def plain_fingerprint(text, size):
    """The definition, word for word."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    found = [w for w in lowered.split(" ") if w]
    if not found:
        return 0
    size = min(size, len(found))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + size]).encode(), 42) for i in range(len(found) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most):
    """Smallest id reachable over links of at most ``most`` differing bits, by comparing every pair."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


ODD_TEXTS = [
    None, "", " \t\n", "one", "One", "one two", "É é É", "a b c\nd\x0be\x1cf", "a b c d", "x " * 5000, "W" * 100_000,
    "the same text said twice over", "the same text said twice over", "THE same TEXT said twice over",
]


def test_fingerprint_follows_the_definition():
    assert [simhash.text_fingerprint(t, 3) for t in ODD_TEXTS] == [plain_fingerprint(t, 3) for t in ODD_TEXTS]


@pytest.mark.parametrize("most", [1, 2, 3])
@pytest.mark.parametrize("crowd", [0, 1000])
def test_links_join_what_brute_force_joins(spark, monkeypatch, most, crowd):
    """Random, close and chained patterns; with ``crowd`` 0 every key takes the halfway search."""
    monkeypatch.setattr(simhash, "PAIRED_KEY_SIZE", crowd)
    rng = random.Random(most)
    prints = [0, (1 << 64) - 1]
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(6):
            prints.append(at)
            for bit in rng.sample(range(64), rng.choice([1, 2, 3])):
                at ^= 1 << bit
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    frame = spark.createDataFrame(pd.DataFrame({"bits": prints}))
    links = simhash.fingerprint_links(frame, most).distinct().collect()
    assert all(((r.src ^ r.dst) & (1 << 64) - 1).bit_count() <= most for r in links)
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for r in links:
        a, b = find(r.src), find(r.dst)
        root[max(a, b)] = min(a, b)
    wanted = plain_groups({p: p & (1 << 64) - 1 for p in prints}, most)
    assert {p: find(p) for p in prints} == wanted


def test_groups_of_odd_documents(spark):
    rows = [(i * 3 + 1, t, "x") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs, "doc_id", "text").collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t, _ in rows}
    wanted = plain_groups(prints, 2)
    assert got == {i: (f"{prints[i]:016x}", wanted[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in wanted if wanted[i] == i}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs, "doc_id", "text").collect() == []
    assert simhash.drop_near_duplicates(docs, "doc_id", "text").collect() == []


def test_one_row_of_each_group_stays(spark):
    """Also where rows or ids repeat, or have no id."""
    long = "one two three four five six seven eight nine ten"
    rows = [(1, long), (1, long), (1, long.upper()), (2, long), (2, "others say other things at other times"), (None, "nobody named this"), (None, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text and r.text.lower()) for r in simhash.drop_near_duplicates(docs, "doc_id", "text").collect()]
    assert sorted(kept, key=str) == sorted([(1, long), (2, rows[4][1]), (None, rows[5][1]), (3, None)], key=str)
