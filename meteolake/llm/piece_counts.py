"""Token counts under a sentencepiece BPE model, without building the tokens.

The library merges, again and again, the two neighbouring symbols of a text
whose union has the best score in the vocabulary. Merges never cross places
that no vocabulary entry crosses, so texts are cut there into short pieces.
All pieces of a batch that haven't been met before lie one after another in
flat numpy arrays, and each round applies every piece's own best merge at
once. What is left counts: one token per symbol of the vocabulary, one per
UTF-8 byte for any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
_LETTERS = r"A-Za-z\xc0-῿Ⰰ-\U0010ffff"
# Ways to cut texts, finest first: leading spaces with either letters or signs; leading spaces with anything.
CUTS = (
    re.compile(f"{SPACE}*(?:[{_LETTERS}]+|[^{_LETTERS}{SPACE}]+)|{SPACE}+"),
    re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"),
)
NEVER = np.iinfo(np.int64).max
# Most pieces whose count a worker remembers, the longest it remembers, and the characters it works on at a time.
REMEMBERED = 1_000_000
REMEMBERED_LENGTH = 64
BLOCK_CHARS = 4_000_000


class Counter:
    """Counts tokens with one model, remembering the counts of pieces."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        own, size = self.library, self.library.get_piece_size()
        scores = {
            own.id_to_piece(i): own.get_score(i)
            for i in range(size)
            if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i))
        }
        if not any(own.is_byte(i) for i in range(size)):
            raise ValueError("the model has no byte pieces for characters outside its vocabulary")
        self.cut = next((c for c in CUTS if all(map(c.fullmatch, scores))), None)
        if self.cut is None:
            raise ValueError("the model has pieces that go on after a space")
        symbols = {s: i for i, s in enumerate(dict.fromkeys(chain(scores, *scores)))}
        self.tokens_of = np.array([1 if s in scores else len(s.encode()) for s in symbols] + [1, 2, 3, 4])
        self.base = len(symbols) + 4
        self.symbol_of = np.full(0x110000, len(symbols) + 3, dtype=np.int64)
        for end, more in ((0x10000, 2), (0x800, 1), (0x80, 0)):
            self.symbol_of[:end] = len(symbols) + more
        for s, i in symbols.items():
            if len(s) == 1:
                self.symbol_of[ord(s)] = i
        self._list_merges(scores, symbols)
        self.known: dict[str, int] = {}

    def _list_merges(self, scores: dict[str, float], symbols: dict[str, int]) -> None:
        """Every pair of symbols that can merge, sorted, with its rank (best score first) and result."""
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        merges = sorted(
            (symbols[s[:k]] * self.base + symbols[s[k:]], ranks[score], symbols[s])
            for s, score in scores.items()
            for k in range(1, len(s))
            if s[:k] in symbols and s[k:] in symbols
        )
        merges.append((NEVER, NEVER, 0))
        self.pairs, self.ranks, self.results = np.array(merges, dtype=np.int64).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of symbols; ``NEVER`` if they can't merge."""
        pairs = left * self.base + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NEVER)

    def count_pieces(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each non-empty piece."""
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le", "replace"), dtype="<u4")
        symbols, owner = self.symbol_of[codes], np.repeat(np.arange(len(pieces)), lengths)
        counts = np.zeros(len(pieces), dtype=np.int64)
        ranks = self._all_ranks(symbols, owner)
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            best = np.minimum.reduceat(ranks, starts)
            done = np.repeat(best == NEVER, sizes)
            if done.any():
                np.add.at(counts, owner[done], self.tokens_of[symbols[done]])
                symbols, owner, ranks = symbols[~done], owner[~done], ranks[~done]
                best, sizes = best[best != NEVER], sizes[best != NEVER]
            if len(symbols):
                at = self._merges_at(symbols, owner, ranks, np.flatnonzero(ranks == np.repeat(best, sizes)))
                symbols, owner, ranks = self._merge(symbols, owner, ranks, at)
        return counts

    def _all_ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rank of merging each symbol with the next one of its piece."""
        ranks = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self._rank(symbols[inside], symbols[inside + 1])
        return ranks

    def _result(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.results[np.searchsorted(self.pairs, left * self.base + right)]

    def _merges_at(self, symbols: np.ndarray, owner: np.ndarray, ranks: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Where to merge in this round, of all places with their piece's best rank.

        Places are taken from the left and don't overlap. A piece merges at
        several places in one round only if none of these merges opens a
        better one beside it; otherwise only its first place counts.
        """
        runs = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
        offset = np.arange(len(hits)) - np.repeat(runs, np.diff(runs, append=len(hits)))
        hits = hits[offset % 2 == 0]
        owners = owner[hits]
        first = np.diff(owners, prepend=-1) != 0
        if first.all():
            return hits
        merged = self._result(symbols[hits], symbols[hits + 1])
        before = np.where(np.diff(hits, prepend=-2) == 2, np.roll(merged, 1), symbols[hits - 1])
        after = np.minimum(hits + 2, len(symbols) - 1)
        left = np.where((hits > 0) & (owner[hits - 1] == owners), self._rank(before, merged), NEVER)
        right = np.where((after == hits + 2) & (owner[after] == owners), self._rank(merged, symbols[after]), NEVER)
        opened = np.unique(owners[np.minimum(left, right) <= ranks[hits]])
        return hits[first | ~np.isin(owners, opened)]

    def _merge(
        self, symbols: np.ndarray, owner: np.ndarray, ranks: np.ndarray, at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Arrays after joining the symbols at ``at`` with the ones behind them."""
        symbols[at] = self._result(symbols[at], symbols[at + 1])
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        now = at - np.arange(len(at))
        symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
        changed = np.unique(np.concatenate([now, now[now > 0] - 1]))
        after = np.minimum(changed + 1, len(symbols) - 1)
        inside = (after > changed) & (owner[after] == owner[changed])
        ranks[changed] = np.where(inside, self._rank(symbols[changed], symbols[after]), NEVER)
        return symbols, owner, ranks

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Number of tokens of each text; none for NULL and empty ones."""
        for block in _blocks(texts):
            cut = [self.cut.findall(self.library.normalize(t)) if t else [] for t in block]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = list(set(chain.from_iterable(cut)).difference(self.known))
            counts = dict(zip(new, self.count_pieces(new).tolist()))
            self.known.update(counts)
            yield from (sum(map(self.known.__getitem__, pieces)) for pieces in cut)
            for piece in new:
                if len(piece) > REMEMBERED_LENGTH:
                    del self.known[piece]


def _blocks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts of together a few million characters, or a single longer one."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


@lru_cache(maxsize=2)
def _counter(model: bytes) -> Counter:
    return Counter(model)


def share_model(spark: SparkSession, path: str) -> Broadcast:
    """Send a model file that the driver can read (about half a megabyte) to the executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def token_count(text: Column, model: Broadcast) -> Column:
    """Number of tokens of whole texts, without begin, end or other added tokens; 0 for NULL and empty texts."""

    @F.pandas_udf("long")
    def count_tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_counter(model.value).count(texts)), dtype="int64")

    return count_tokens(text)
