import random

import pytest

from meteolake.llm import spelling


def one_edit_apart(a, b):
    """Whether inserting, deleting or replacing one character makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words):
    """The definition over all pairs."""
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def found(spark, words):
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    return {tuple(r) for r in spelling.group_variants(frame).collect()}


@pytest.mark.parametrize("letters", ["ab", "abcdé"])
def test_equals_comparison_of_all_pairs(spark, letters):
    """Few letters make words with repeated bigrams and many neighbours."""
    rng = random.Random(len(letters))
    words = {"".join(rng.choices(letters, k=rng.randint(5, 8))): rng.choice([3, 6, 7, 12, 50]) for _ in range(300)}
    assert found(spark, words) == plain_variants(words)


def test_odd_words(spark):
    words = {"a" * 5: 3, "a" * 6: 6, "a" * 7: 12, "weather": 100, "wether": 3, "weathér": 50, "eather": 49, "b" * 3000: 4, "b" * 3001: 9, "alone": 3}
    assert found(spark, words) == plain_variants(words)
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_pivots_are_the_rarest_pair():
    grams = [(1, "bc", 1), (1, "cd", 2), (5, "ef", 4)]
    assert spelling.choose_pivots(grams) == [(1, "bc", 1), (5, "ef", 4)]


def test_words_of_whole_texts(spark, monkeypatch):
    """Counts are the same when a task hands them on early."""
    texts = [None, "", "Rain, RAINY rainy-Rainy!", "Été d'été ÉTÉS étés", "x" * 70_000, "rainy " * 3000, "d\u0153uvre wörter_Wörter9wörter"]
    frame = spark.createDataFrame([(t, "x") for t in texts], "body string, word string")
    wanted = {"rain": 1, "rainy": 3003, "ÉtÉs": 1, "étés": 1, "x" * 70_000: 1, "uvre": 1, "wörter": 3}
    for most in (500_000, 1):
        monkeypatch.setattr(spelling, "COUNTED_WORDS", most)
        got = {r.word: r.n for r in spelling.word_counts(frame, "body", 4).collect()}
        assert got == wanted
