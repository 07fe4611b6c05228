"""Quality scores from learned subword embeddings.

Every word, and every short run of characters inside it, is hashed to a row
of a table of learned vectors. A word's vector is the mean of these rows, a
document's vector the mean of its words, and a softmax layer turns it into
the chances of low and high quality. Table and layer are trained by
stochastic gradient descent in numpy on a bounded sample of labelled
documents.

A word equal to the one before it is also read as the word ``AGAIN``, and
each document ends with the word ``END``, which gives empty texts a score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.text import marked_sample

ROWS = 1 << 16
RUN = 3
AGAIN, END = "\n+", "\n."
# Most words whose score a worker remembers.
REMEMBERED = 500_000


def word_rows(word: str) -> list[int]:
    """Table rows of a word: its own and those of its character runs."""
    framed = f"<{word}>".encode("utf-8", "replace")
    runs = {framed[i : i + RUN] for i in range(len(framed) - RUN + 1)}
    return [crc32(run) % ROWS for run in runs | {framed}]


def document_words(text: str | None) -> list[str]:
    """Words of a text with the marks for repeats and its end."""
    found = (text or "").split()
    return [*found, *[AGAIN] * sum(map(eq, found, found[1:])), END]


@dataclass(frozen=True)
class Sample:
    """Distinct table rows of each sampled document with their share in its vector."""

    rows: list[np.ndarray]
    shares: list[np.ndarray]
    labels: np.ndarray


class Classifier:
    """What each table row adds to the odds of high quality."""

    def __init__(self, bias: float, odds: np.ndarray):
        self.bias, self.odds = bias, odds
        self.values: list[float] = odds.tolist()
        self.known: dict[str, float] = {}

    def __reduce__(self):
        return Classifier, (self.bias, self.odds)

    def _word(self, word: str) -> float:
        rows = word_rows(word)
        value = sum(map(self.values.__getitem__, rows)) / len(rows)
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[word] = value
        return value

    def score(self, text: str | None) -> float:
        """How likely the text is of high quality, from 0 to 1."""
        words = document_words(text)
        values = map(self.known.get, words)
        total = self.bias + sum(self._word(w) if v is None else v for w, v in zip(words, values)) / len(words)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(sample: Sample, size: int = 16, epochs: int = 5, rate: float = 0.3, seed: int = 1) -> Classifier:
    """Stochastic gradient descent over the sampled documents, one at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (ROWS, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps, done = max(epochs * len(sample.labels), 1), 0
    for _ in range(epochs):
        for i in rng.permutation(len(sample.labels)):
            rows, shares, pace = sample.rows[i], sample.shares[i], rate * (1 - done / steps)
            hidden = shares @ vectors[rows]
            chances = np.exp(hidden @ layer + bias)
            error = chances / chances.sum()
            error[sample.labels[i]] -= 1
            back = layer @ error
            layer -= pace * np.outer(hidden, error)
            bias -= pace * 0.1 * error
            # Shares are tiny in long documents; scaled by the largest, their rows still learn.
            vectors[rows] -= pace * np.outer(shares / shares.max(), back)
            done += 1
    return Classifier(float(bias[1] - bias[0]), vectors @ (layer[:, 1] - layer[:, 0]))


def document_shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct table rows of a text and the share of each in its vector."""
    counts = Counter(document_words(text))
    total = sum(counts.values())
    rows = [word_rows(w) for w in counts]
    sizes = np.fromiter(map(len, rows), dtype=np.int64)
    shares = np.repeat(np.fromiter(counts.values(), dtype=np.float64) / (total * sizes), sizes)
    distinct, at = np.unique(np.concatenate(rows), return_inverse=True)
    return distinct.astype(np.int32), np.bincount(at, weights=shares).astype(np.float32)


def _shares(text: Column) -> Column:
    @F.pandas_udf("rows array<int>, shares array<float>")
    def shares(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([document_shares(t) for t in texts], columns=["rows", "shares"])

    return shares(text)


def gather_sample(docs: DataFrame, marks: DataFrame, id_col: str, text_col: str, most: int) -> Sample:
    """Table rows of at most ``most`` documents for which ``marks`` has ``quality`` (0 or 1)."""
    known = marks.where(F.col("quality").isNotNull()).select(id_col, "quality")
    texts = marked_sample(docs.select(id_col, text_col), known, id_col, most)
    table = texts.select("quality", _shares(F.col(text_col)).alias("_s")).select("quality", "_s.*").toArrow()
    arrays = [[x.values.to_numpy(zero_copy_only=False) for x in table[c]] for c in ("rows", "shares")]
    return Sample(*arrays, table["quality"].to_numpy().astype(int))


def train_quality(
    docs: DataFrame, marks: DataFrame, id_col: str, text_col: str, most_docs: int = 6000
) -> Classifier:
    """A classifier from ``docs`` and the marks of some of them (``id_col``, ``quality``).

    Reads at most ``most_docs`` marked documents. Without any, every text
    scores one half.
    """
    return train(gather_sample(docs, marks, id_col, text_col, most_docs))


def quality(text: Column, classifier: Classifier) -> Column:
    """How likely whole texts are of high quality, from 0 to 1; a NULL text scores like an empty one."""
    # Broadcast, a worker's copy and the word scores it remembers last over all of its tasks.
    shared = SparkSession.active().sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)
