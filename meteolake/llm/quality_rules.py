"""Quality rules for documents: simple counts, and divergence from natural language.

A document's characters fall into a few classes and its words into the common
words of a language and all others. Both histograms are compared with those
of ordinary prose in several languages by the Jensen-Shannon distance, which
lies between 0 (equal) and 1 (nothing in common). A document far from every
language is rejected. Short texts scatter widely, so each comparison has a
smallest length below which it doesn't count.

Everything is computed from built-in expressions within one row, without a
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.text import SPACES, let, words

# Classes of characters other than white space; what fits none is a sign.
CLASSES = {"lower": r"\p{Ll}", "upper": r"\p{Lu}", "digit": r"\p{Nd}", "stop": r".,;:!?'\"()\-"}
SYMBOLS = r"#*$%&|<>"

# Share of each class, signs last, in ordinary prose.
CLASS_SHARES = {
    "en": (0.915, 0.035, 0.010, 0.037, 0.003),
    "de": (0.900, 0.055, 0.010, 0.032, 0.003),
    "fr": (0.915, 0.030, 0.010, 0.042, 0.003),
    "es": (0.920, 0.030, 0.010, 0.037, 0.003),
}

# The ten most common words of each language with their share of all words in ordinary prose.
WORD_SHARES = {
    "en": {
        "the": 0.060, "of": 0.030, "and": 0.027, "to": 0.026, "a": 0.021,
        "in": 0.020, "is": 0.011, "that": 0.011, "for": 0.009, "it": 0.009,
    },
    "de": {
        "der": 0.034, "die": 0.034, "und": 0.027, "in": 0.018, "den": 0.011,
        "von": 0.010, "zu": 0.010, "das": 0.010, "mit": 0.009, "ist": 0.009,
    },
    "fr": {
        "de": 0.055, "la": 0.032, "le": 0.027, "et": 0.023, "les": 0.022,
        "à": 0.020, "des": 0.018, "en": 0.016, "un": 0.013, "du": 0.013,
    },
    "es": {
        "de": 0.062, "la": 0.038, "que": 0.028, "el": 0.028, "en": 0.027,
        "y": 0.026, "a": 0.021, "los": 0.017, "se": 0.014, "del": 0.012,
    },
}

# Prose of any of the languages has at least this share of common words.
LEAST_COMMON = min(sum(shares.values()) for shares in WORD_SHARES.values())


@dataclass(frozen=True)
class Limits:
    """What a document may reach before it is rejected."""

    least_words: int = 20
    window_words: int = 8
    repeated_percent: int = 30
    class_distance: float = 0.22
    class_least_chars: int = 200
    word_distance: float = 0.35
    word_least_words: int = 150
    # For texts with fewer common words than prose. One without any is only 0.303 from the nearest language.
    rare_distance: float = 0.28
    rare_least_words: int = 100


def _windows(found: Column, size: int) -> Column:
    """64-bit hash of every ``size`` consecutive words."""

    def hashed(start: Column) -> Column:
        return F.xxhash64(*[F.get(found, start + k) for k in range(size)])

    starts = F.sequence(F.lit(0), F.size(found) - size)
    return F.when(F.size(found) >= size, F.transform(starts, hashed)).otherwise(F.array().cast("array<bigint>"))


def _covered(windows: Column, size: int) -> Column:
    """How many words lie below windows that occur twice or more."""

    def below(ordered: Column) -> Column:
        """Equal windows are neighbours in hash order; each covers words up to the next one or its own end."""

        def repeated(window: Column, i: Column) -> Column:
            beside = [F.get(ordered, i + step)["hash"].eqNullSafe(window["hash"]) for step in (-1, 1)]
            return beside[0] | beside[1]

        at = F.array_sort(F.transform(F.filter(ordered, repeated), lambda w: w["at"]))
        reach = let(at, lambda a: F.transform(a, lambda p, i: F.least(F.get(a, i + 1) - p, F.lit(size))))
        return F.aggregate(reach, F.lit(0), add)

    return let(F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), below)


def _repeats(hashes: Column) -> Column:
    return F.size(hashes) - F.size(F.array_distinct(hashes))


def repeated_words(found: Column, size: int) -> Column:
    """How many of the words ``found`` lie in a window of ``size`` words that occurs twice or more.

    The first occurrence counts too. Windows are compared by 64-bit hash. A
    repeated window repeats all the half as long windows inside it, so texts
    with fewer of those repeated, as most are, need no further look.
    """
    half = max(size // 2, 1)
    within = size - half + 1
    whole = let(_windows(found, size), lambda w: F.when(_repeats(w) > 0, _covered(w, size)).otherwise(0))
    return F.when(let(_windows(found, half), _repeats) >= within, whole).otherwise(0)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def divergence(counts: Column, shares: Column) -> Column:
    """Jensen-Shannon distance (base 2) between counts and shares of the same classes; NULL without counts."""
    def part(p: Column, q: Column) -> Column:
        """Twice what one class adds to the divergence."""
        term = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return term(p) + term(q)

    def distance(h: Column) -> Column:
        parts = F.zip_with(h["counts"], shares, lambda n, q: part(n / h["total"], q))
        root = F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), add) / 2, F.lit(0.0)))
        return F.when(h["total"] > 0, root)

    summed = lambda c: F.struct(c.alias("counts"), F.aggregate(c, F.lit(0.0), add).alias("total"))
    return let(let(counts, summed), distance)


def left_after(text: Column, classes: list[str]) -> Column:
    """Lengths of ``text`` and of what is left of it after removing each class in turn."""
    if not classes:
        return F.array(F.length(text))
    rest = F.regexp_replace(text, f"[{classes[0]}]+", "")
    return F.concat(F.array(F.length(text)), let(rest, lambda r: left_after(r, classes[1:])))


def class_distance(counts: Column) -> Column:
    """Distance of the numbers of characters per class from the nearest language."""
    return F.least(*[divergence(counts, F.array(*map(F.lit, shares))) for shares in CLASS_SHARES.values()])


def common_words(found: Column) -> Column:
    """Number of common words of any language among ``found``, and their distance from the nearest language.

    Only words in lower case without adjoining signs count as common.
    """
    every = sorted({w for shares in WORD_SHARES.values() for w in shares})
    times = [(F.size(found) - F.size(F.array_remove(found, w))).cast("double") for w in every]
    total = F.size(found).cast("double")

    def nearest(counts: Column) -> Column:
        distances = []
        for shares in WORD_SHARES.values():
            listed = [F.get(counts, F.lit(every.index(w))) for w in shares]
            histogram = F.array(*listed, total - reduce(add, listed))
            distances.append(divergence(histogram, F.array(*map(F.lit, [*shares.values(), 1 - sum(shares.values())]))))
        return F.struct(F.aggregate(counts, F.lit(0.0), add).alias("number"), F.least(*distances).alias("distance"))

    return let(F.array(*times), nearest)


def measures(text_col: Column, limits: Limits = Limits()) -> Column:
    """Counts, distances and verdict of a text as one struct; see ``quality_measures``."""
    text = F.coalesce(text_col, F.lit(""))
    # Small letters, most of any prose, go first: the other classes are then looked for in short remainders.
    classes = [CLASSES["lower"], SPACES, *[c for name, c in CLASSES.items() if name != "lower"], SYMBOLS]
    parts = F.struct(text.alias("text"), words(text).alias("words"), left_after(text, classes).alias("left"))

    def measured(d: Column) -> Column:
        lower, spaces, *others, symbols = [d["left"][k] - d["left"][k + 1] for k in range(len(classes))]
        histogram = F.array(*[n.cast("double") for n in (lower, *others, symbols + d["left"][len(classes)])])
        return F.struct(
            F.size(d["words"]).cast("long").alias("n_words"),
            (F.length(d["text"]) - spaces).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            repeated_lines(d["text"]).cast("long").alias("n_dup_lines"),
            repeated_words(d["words"], limits.window_words).cast("long").alias("n_repeat_words"),
            let(histogram, class_distance).alias("class_distance"),
            common_words(d["words"]).alias("common"),
        )

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < limits.least_words) | (100 * m["n_repeat_words"] > limits.repeated_percent * m["n_words"])
        strange_signs = (m["word_chars"] >= limits.class_least_chars) & (m["class_distance"] > limits.class_distance)
        distance = m["common"]["distance"]
        strange_words = (m["n_words"] >= limits.word_least_words) & (distance > limits.word_distance)
        few_common = m["common"]["number"] < LEAST_COMMON * m["n_words"]
        rare_words = (m["n_words"] >= limits.rare_least_words) & few_common & (distance > limits.rare_distance)
        strange = F.coalesce(strange_signs | strange_words | rare_words, F.lit(False))
        shown = m.withField("word_distance", distance).dropFields("common")
        return F.struct(shown.alias("m"), failed.alias("base_failed"), (~failed & ~strange).alias("kept"))

    return let(let(parts, measured), judged)


def keeps(text: Column, limits: Limits = Limits()) -> Column:
    """Whether a text passes the quality rules."""
    return measures(text, limits)["kept"]


def quality_measures(docs: DataFrame, id_col: str, text_col: str, limits: Limits = Limits()) -> DataFrame:
    """Counts, distances and verdict of every document.

    Returns one row per row of ``docs``: ``id_col``; ``n_words``;
    ``word_chars`` (characters in words); ``n_symbols`` (characters of
    ``#*$%&|<>``); ``n_dup_lines``; ``n_repeat_words``; ``base_failed`` (too few
    words, or too many in repeated passages); ``kept``; ``class_distance`` and
    ``word_distance`` (NULL without words). A NULL text counts as empty and is
    rejected like any text with too few words.
    """
    judged = docs.select(F.col(id_col).alias("_id"), F.explode(F.array(measures(F.col(text_col), limits))).alias("_m"))
    counts = [f"_m.m.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select(F.col("_id").alias(id_col), *counts, "_m.base_failed", "_m.kept", "_m.m.class_distance", "_m.m.word_distance")
