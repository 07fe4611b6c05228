"""Spelling variants: words that differ by one character, grouped under the usual form.

Near words are found by pivotal grams. Each word is seen as its bigrams, the
rarest first. One edit can break only one of two bigrams that don't overlap.
So a word takes two such bigrams, its pivots, from its three rarest, chosen by
dynamic programming to be as rare as can be. Of two words one edit apart, one
has a pivot among the rarest bigrams (the prefix) of the other, at a place that
the edit allows. The edit lies in one of a few stretches before the pivot or
behind it, and all but that stretch is equal in both words. Place, pivot and the
equal rest make up the join key; only the pairs that meet there are compared in
full.

Characters are code points. Bigram counts are held by every task: their number
is bounded by the square of the alphabet, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.text import lowered
from meteolake.session import saved

LETTERS = r"a-zÀ-ÿ"
# Rarest bigrams of a word among which two don't overlap.
PREFIX = 3
# Stretches on either side of a pivot that an edit is looked for in: more of them give more keys and fewer pairs.
STRETCHES = 2
# Most different words that a task counts before it hands their counts on.
COUNTED_WORDS = 500_000


def word_counts(docs: DataFrame, text_col: str, shortest: int) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of ``shortest`` characters or more in whole texts.

    Words are runs of Latin letters, A-Z in lower case; a NULL text has none.
    """
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(runs.findall(lowered(text)))
                if len(total) > COUNTED_WORDS:
                    yield pd.DataFrame(total.items(), columns=["word", "n"])
                    total.clear()
        yield pd.DataFrame(total.items(), columns=["word", "n"])

    parts = docs.select(F.col(text_col).alias("text")).mapInPandas(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def rarest_grams(word: str, counts: dict[str, int]) -> list[tuple[int, str, int]]:
    """The bigrams of ``word`` as (count, bigram, place), up to the third rarest and all equal to it."""
    grams = sorted((counts[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
    last = grams[min(PREFIX, len(grams)) - 1]
    return [g for g in grams if g[:2] <= last[:2]]


def choose_pivots(grams: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The two bigrams that don't overlap and have the smallest count together.

    Goes from left to right and keeps, for the places passed so far, the best
    single bigram and the best pair.
    """
    ordered = sorted(grams, key=lambda g: g[2])
    best_one: list = []
    best_pair: tuple | None = None
    for gram in ordered:
        before = [one for one in best_one if one[2] <= gram[2] - 2]
        if before:
            pair = (before[-1][0] + gram[0], before[-1], gram)
            best_pair = min(best_pair or pair, pair)
        best_one.append(min(gram, best_one[-1]) if best_one else gram)
    return list(best_pair[1:]) if best_pair else ordered


def cut(begin: int, end: int) -> list[tuple[int, int]]:
    """The places from ``begin`` to ``end`` in at most ``STRETCHES`` parts, one of them at least."""
    at = sorted({begin + (end - begin) * i // STRETCHES for i in range(STRETCHES + 1)})
    return list(zip(at, at[1:])) or [(begin, end)]


def unedited(word: str, at: int, growth: int = 0) -> list[str]:
    """Join keys of the bigram at ``at``: all but the stretch that an edit may lie in, for each stretch.

    ``growth`` is how many characters the edit has added to ``word``, -1 to 1.
    Places count in the word without the edit.
    """
    length, before = len(word) - growth, at - growth
    sides = [(before, 0, before)] * (before >= 0) + [(at, at + 2, length)] * (length >= at + 2)
    return [f"{gram} {a} {word[:a]} {word[max(b + growth, 0):]}" for gram, begin, end in sides for a, b in cut(begin, end)]


def _keys(words: DataFrame) -> DataFrame:
    """Every word with the join keys of its ``pivots`` and of its ``prefix``."""
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    counts = dict(map(tuple, words.select(gram.alias("gram")).groupBy("gram").count().collect()))

    @F.pandas_udf("pivots array<string>, prefix array<string>")
    def keyed(texts: pd.Series) -> pd.DataFrame:
        pivots, prefixes = [], []
        for word in texts:
            grams = rarest_grams(word, counts)
            pivots.append([key for _, _, at in choose_pivots(grams) for key in unedited(word, at)])
            prefixes.append([key for _, _, at in grams for growth in (-1, 0, 1) for key in unedited(word, at, growth)])
        return pd.DataFrame({"pivots": pivots, "prefix": prefixes})

    return words.select("word", "n", keyed("word").alias("keys"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, each in both directions: ``word``, ``near`` and its count ``near_n``.

    ``words`` has every word once, with its count ``n``; all have four
    characters or more, so that two bigrams don't overlap.
    """
    keyed = _keys(words).transform(saved)
    pivots = keyed.select("word", "n", F.explode("keys.pivots").alias("key")).withColumn("key", F.xxhash64("key"))
    prefixes = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("keys.prefix").alias("key")).withColumn("key", F.xxhash64("key"))
    met = pivots.join(prefixes, "key").where(F.levenshtein("word", "near", 1) == 1)
    both = F.explode(F.array(
        F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    ))
    return met.select(both.alias("p")).select("p.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that forms lead to from every word (``word``, ``root``).

    Each round doubles the steps taken. Counts at least double with each step,
    so chains are short.
    """
    steps = forms.select("word", F.coalesce("form", "word").alias("root")).transform(saved)
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = steps.join(ahead, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")).transform(saved)
        if further.where("moved").isEmpty():
            return steps
        steps = further.select("word", "root")


def group_variants(words: DataFrame) -> DataFrame:
    """The usual form of every word of ``words`` (``word``, ``n``).

    Returns ``word``; ``root``, the word that its forms lead to in the end;
    ``n``; ``n_near``, the number of words one edit apart; ``form``, the most
    frequent of them (of equals the first in code-point order) if it is at
    least twice as frequent as the word, else NULL; and ``form_n``, its count.
    An empty table gives no rows.
    """
    known = words.select("word", "n").transform(saved)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = near_words(known).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    forms = known.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    ).transform(saved)
    return forms.join(_roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
