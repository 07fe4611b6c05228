import hashlib
from collections import defaultdict

from meteolake.llm import exact_dedup

ROWS = [
    (1, "Same Text"), (5, "same text"), (9, "SAME TEXT"), (2, None), (3, ""), (4, "É"), (6, "é"), (7, " same text"),
    (8, "long " * 50_000), (10, "LONG " * 50_000), (11, "É"),
]


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_every_document_finds_its_group(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in ROWS], "doc_id long, text string, keep_id long")
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[lowered(t)].append(i)
    for largest, chosen in ((True, max), (False, min)):
        got = exact_dedup.exact_duplicates(docs, "doc_id", "text", keep_largest=largest).collect()
        wanted = {
            i: (chosen(ids), len(ids), chosen(ids) == i, hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids
        }
        assert len(got) == len(ROWS)
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == wanted
        kept = exact_dedup.drop_exact_duplicates(docs, "doc_id", "text", keep_largest=largest)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(chosen(ids) for ids in groups.values())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(docs, "doc_id", "text").collect() == []
    assert exact_dedup.drop_exact_duplicates(docs, "doc_id", "text").collect() == []


def test_repeated_rows_and_ids(spark):
    """Of rows that repeat id and text one stays; a copy doesn't stay for another text with its id."""
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "A", "y"), (2, "a", "x"), (2, "b", "x"), (None, "c", "x"), (None, "c", "x"), (3, None, "x"), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = sorted((r.text or "").lower() for r in exact_dedup.drop_exact_duplicates(docs, "doc_id", "text").collect())
    assert kept == ["", "a", "b", "c"]
