import math
import random
import re

from pyspark.sql import functions as F

from meteolake.llm import quality_rules

PROSE = "The cat is on the mat and it looks to the door for a bird that was in the garden. "


def plain_counts(text):
    """The counts by their definition."""
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(inside)


def test_counts_follow_their_definitions(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\r\n", "one", PROSE * 3, "a " * 40, "x\n\nx\n x\n\x0bx\x1cy", "#" * 300, "é😀 ñ b" * 9, "W" * 50_000]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(70))) for _ in range(60)]
    texts += ["\n".join(" ".join(rng.choices("abcdefgh", k=6)) for _ in range(12)) * rng.choice([1, 2]) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in quality_rules.quality_measures(docs, "doc_id", "text").collect()}
    for i, text in enumerate(texts):
        r, wanted = got[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted, text
        assert r.base_failed == (wanted[0] < 20 or 100 * wanted[4] > 30 * wanted[0])
        assert not (r.kept and r.base_failed)


def test_divergence(spark):
    p, q = (3.0, 1.0, 0.0), (0.5, 0.25, 0.25)
    share = [x / sum(p) for x in p]
    bits = lambda a, b: sum(x * math.log2(2 * x / (x + y)) for x, y in zip(a, b) if x)
    column = quality_rules.divergence(F.array(*map(F.lit, p)), F.array(*map(F.lit, q)))
    same = quality_rules.divergence(F.array(F.lit(2.0), F.lit(2.0)), F.array(F.lit(0.5), F.lit(0.5)))
    none = quality_rules.divergence(F.array(F.lit(0.0), F.lit(0.0)), F.array(F.lit(0.5), F.lit(0.5)))
    row = spark.range(1).select(column.alias("a"), same.alias("b"), none.alias("c")).first()
    assert math.isclose(row.a, math.sqrt((bits(share, q) + bits(q, share)) / 2))
    assert (row.b, row.c) == (0.0, None)


def test_prose_stays_and_junk_goes(spark):
    rng = random.Random(1)
    nouns = ["river", "window", "morning", "letter", "question", "field", "silver", "number", "market", "teacher"]
    small = ["the", "of", "and", "to", "in", "is", "for"]
    prose = " ".join(rng.choice(small if i % 2 else nouns) + "." * (i % 11 == 0) for i in range(400))
    signs = " ".join(rng.choice(nouns) + "###$$$" for _ in range(400))
    shouted = prose.upper()
    listed = " | ".join(rng.choice(nouns) + rng.choice(nouns) for _ in range(400))
    docs = spark.createDataFrame(list(enumerate([prose, signs, shouted, listed])), "doc_id long, text string")
    got = quality_rules.quality_measures(docs, "doc_id", "text").orderBy("doc_id").collect()
    assert [r.kept for r in got] == [True, False, False, False]
    assert quality_rules.quality_measures(docs.limit(0), "doc_id", "text").collect() == []


def test_long_text_without_common_words_goes(spark):
    """Rare words in sentences: neither their signs nor repeats tell them from prose."""
    rng = random.Random(2)
    parts = ["river", "window", "morning", "letter", "question", "field", "silver", "number", "market", "teacher"]
    rare = [rng.choice(parts) + rng.choice(parts) for _ in range(400)]
    sentences = " ".join(" ".join(rare[i : i + 8]).capitalize() + "." for i in range(0, 400, 8))
    docs = spark.createDataFrame([(1, sentences)], "doc_id long, text string")
    row = quality_rules.quality_measures(docs, "doc_id", "text").first()
    assert not row.base_failed and row.class_distance < quality_rules.Limits().class_distance
    assert not row.kept
