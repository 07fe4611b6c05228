"""Toxicity scores learned by weak supervision.

Many weak voters look at a document: lists of known insults by kind, lists of
words found mostly in texts marked as toxic, and patterns such as an insult
that is addressed to somebody. None is reliable alone. A generative model of
their votes estimates how often each one is right and how much they repeat
each other, and from that how likely each document is to be toxic. A linear
classifier then learns those likelihoods from all words of the documents, so
that it also knows words that no voter lists.

Voters, model and classifier are fitted on a bounded sample; scoring reads
every whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.text import marked_sample

# Common insults in English, German, French and Spanish, by what they aim at.
INSULTS = {
    "wits": "idiot stupid moron dumb fool imbecile idiotisch dumm dummkopf trottel imbécile crétin idiota estúpido imbécil tonto",
    "worth": "worthless loser pathetic useless failure wertlos versager erbärmlich minable nul inútil perdedor patético",
    "filth": "trash scum garbage filth disgusting vermin abschaum dreck ekelhaft ordure dégoûtant racaille basura escoria asqueroso",
    "ridicule": "clown joke freak witzfigur bouffon guignol payaso ridículo",
}
ADDRESSED = re.compile(r"\b(?:you|you're|your|du|ihr|tu|vous|tú|eres)\s+(?:\w+\s+){0,3}?(\w+)")
WORD = re.compile(r"[^\W\d_]+")
# Lists that the words found in toxic texts are dealt to.
FOUND_LISTS = 8


@dataclass(frozen=True)
class Sample:
    """Words of the sampled documents, each listed once per document."""

    words: np.ndarray  # the vocabulary
    codes: np.ndarray  # position in the vocabulary of each listed word
    rows: np.ndarray  # its document
    marked: np.ndarray  # 1 for documents marked as toxic, else 0
    addressed: np.ndarray  # whether a known insult is addressed to somebody


@dataclass(frozen=True)
class Classifier:
    """A linear classifier on which words a document has."""

    bias: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, from 0 to 1."""
        present = self.weights.keys() & set(WORD.findall((text or "").lower()))
        total = self.bias + sum(map(self.weights.__getitem__, sorted(present)))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def found_words(sample: Sample, least_docs: int = 3, least_share: float = 0.8) -> np.ndarray:
    """Positions of words that occur in several documents, most of them marked as toxic."""
    docs = np.bincount(sample.codes, minlength=len(sample.words))
    toxic = np.bincount(sample.codes, weights=sample.marked[sample.rows], minlength=len(sample.words))
    return np.flatnonzero((toxic >= least_docs) & (toxic >= least_share * docs))


def cast_votes(sample: Sample) -> np.ndarray:
    """One row per document, one column per voter; 1 where the voter calls the document toxic."""
    found = found_words(sample)
    lists = [set(kind.split()) for kind in INSULTS.values()]
    members = [np.flatnonzero(np.isin(sample.words, list(words))) for words in lists]
    dealt = np.array([crc32(w.encode()) % FOUND_LISTS for w in sample.words[found]], dtype=int)
    members += [found[dealt == k] for k in range(FOUND_LISTS)]
    votes = np.zeros((len(sample.marked), len(members) + 1))
    for voter, codes in enumerate(members):
        votes[sample.rows[np.isin(sample.codes, codes)], voter] = 1
    votes[:, -1] = sample.addressed
    return votes


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """How likely each document is toxic, given all votes.

    Each voter has a rate of votes among toxic and among other documents;
    rates and likelihoods are estimated in turn (expectation maximisation).
    What voters have in common beyond that shows as correlation within the
    classes, and lowers the weight of each of them.
    """
    count = votes.sum(axis=1)
    likely = np.where(count > 0, 1 - 0.5 ** np.maximum(count, 1), prior / 10)
    for _ in range(rounds):
        toxic = (likely @ votes + 0.5) / (likely.sum() + 1)
        other = ((1 - likely) @ votes + 0.05) / ((1 - likely).sum() + 1)
        left = votes - np.outer(likely, toxic) - np.outer(1 - likely, other)
        spread = np.sqrt((left**2).sum(axis=0)) + 1e-9
        shared = np.clip(left.T @ left / np.outer(spread, spread), 0, 1)
        weight = 1 / (1 + shared.sum(axis=0) - np.diag(shared))
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(toxic / other))
        odds += (1 - votes) @ (weight * np.log((1 - toxic) / (1 - other)))
        likely = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return likely


def _calibrate(totals: np.ndarray, marked: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Slope and offset that turn summed weights into the odds of being marked (Newton's method).

    The penalty shrinks all weights; this takes the shrinking back.
    """
    inputs, found = np.stack([totals, np.ones_like(totals)]), np.array([1.0, -2.0])
    ridge = np.diag([0.05, 0.05])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(found @ inputs, -30, 30)))
        slope = inputs @ (chance - marked) + ridge @ (found - [1.0, -2.0])
        found = found - np.linalg.solve((inputs * (chance * (1 - chance))) @ inputs.T + ridge, slope)
    return float(np.clip(found[0], 0.1, 20)), float(found[1])


def train_linear(sample: Sample, likely: np.ndarray, penalty: float = 0.3, rounds: int = 200) -> Classifier:
    """Logistic regression on the words of each document, towards the given likelihoods.

    Words of fewer than three documents are left out. Columns are scaled by
    the root of their document count, and the sum of absolute weights is
    penalised, so that most words get none.
    """
    docs = np.bincount(sample.codes, minlength=len(sample.words))
    use = docs[sample.codes] >= 3
    kept, codes = np.unique(sample.codes[use], return_inverse=True)
    rows, count = sample.rows[use], len(likely)
    scale = 1 / np.sqrt(docs[kept])

    def times(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights=(scale * weights)[codes], minlength=count)

    def gathered(values: np.ndarray) -> np.ndarray:
        return scale * np.bincount(codes, weights=values[rows], minlength=len(kept))

    largest = np.ones(len(kept))
    for _ in range(20):  # power iteration: the steepest curvature bounds the step
        largest = gathered(times(largest / max(np.linalg.norm(largest), 1e-9)))
    step = 4 / max(np.linalg.norm(largest), 1e-9)
    weights = ahead = np.zeros(len(kept))
    share = float(np.clip(likely.mean(), 1e-3, 1 - 1e-3))
    bias, pace = float(np.log(share / (1 - share))), 1.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(bias + times(ahead), -30, 30))) - likely
        moved = ahead - step * gathered(error)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, weights, pace = new + (pace - 1) / faster * (new - weights), new, faster
        bias -= error.mean()
    slope, offset = _calibrate(times(weights), sample.marked)
    named = {str(sample.words[kept[i]]): float(slope * scale[i] * weights[i]) for i in np.flatnonzero(weights)}
    return Classifier(offset, named)


def train(sample: Sample) -> Classifier:
    """Voters, label model and classifier from one sample."""
    if not len(sample.marked):
        return Classifier()
    prior = float(np.clip(sample.marked.mean(), 0.01, 0.5))
    return train_linear(sample, label_model(cast_votes(sample), prior))


def _distinct_words(text: Column) -> Column:
    """The distinct words of each text, and whether it addresses a known insult to somebody."""
    insults = {w for kind in INSULTS.values() for w in kind.split()}

    @F.pandas_udf("words array<string>, addressed boolean")
    def distinct_words(texts: pd.Series) -> pd.DataFrame:
        lowered = [(t or "").lower() for t in texts]
        return pd.DataFrame({
            "words": [sorted(set(WORD.findall(t))) for t in lowered],
            "addressed": [not insults.isdisjoint(ADDRESSED.findall(t)) for t in lowered],
        })

    return distinct_words(text)


def gather_sample(docs: DataFrame, marks: DataFrame, id_col: str, text_col: str, most: int) -> Sample:
    """Words of at most ``most`` documents for which ``marks`` has ``toxic`` (0 or 1)."""
    known = marks.where(F.col("toxic").isNotNull()).select(id_col, "toxic")
    texts = marked_sample(docs.select(id_col, text_col), known, id_col, most)
    table = texts.select("toxic", _distinct_words(F.col(text_col)).alias("_w")).select("toxic", "_w.*").toArrow()
    lists = table["words"].combine_chunks()
    words = lists.flatten().dictionary_encode()
    return Sample(
        words=np.array(words.dictionary.to_pylist(), dtype=str),
        codes=words.indices.to_numpy(zero_copy_only=False).astype(np.int64),
        rows=np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False)),
        marked=table["toxic"].to_numpy().astype(float),
        addressed=table["addressed"].to_numpy().astype(float),
    )


def train_toxicity(
    docs: DataFrame, marks: DataFrame, id_col: str, text_col: str, most_docs: int = 8000
) -> Classifier:
    """A classifier from ``docs`` and the marks of some of them (``id_col``, ``toxic``).

    Reads at most ``most_docs`` marked documents. Without any, every text
    scores one half.
    """
    return train(gather_sample(docs, marks, id_col, text_col, most_docs))


def toxicity(text: Column, classifier: Classifier) -> Column:
    """How likely whole texts are toxic, from 0 to 1; a NULL text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([classifier.score(t) for t in texts], dtype="float64")

    return score(text)
