"""Byte-level BPE: texts to token ids and back.

A rank file lists the vocabulary: each token's bytes and its rank, which is
also its id. Encoding must give what merging byte pairs in order of rank
gives, but doesn't merge. A sequence of tokens is that result exactly if
every two neighbours, taken alone, would be. So each piece of text is
covered from the left by the longest matching token that is compatible with
the one before it; where none is left, the last token gives way to a shorter
one. Each position is given up at most once, which keeps the work linear.

Matches come from an Aho-Corasick automaton over characters, so bytes are
mapped to the 256 characters of Latin-1. Compatibility of neighbours and the
ids of frequent pieces are remembered within each Python worker.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How texts are cut into pieces before encoding: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = regex.compile(SPLIT_PATTERN)
# The same cuts at white space only, which the faster standard library can make; pieces never cross them.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
ID_TYPE = np.dtype("<u4")
# Most entries a worker remembers of each kind, and the longest text it remembers.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 64


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to id from the lines of a rank file: base64 of the bytes, a space, the rank."""
    pairs = (line.split() for line in data.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """BPE by its definition: join the neighbours of lowest rank, leftmost first, until none can be joined."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        options = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not options:
            break
        at = min(options)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


def longest_prefix(token: bytes, ranks: dict[bytes, int]) -> int | None:
    """Id of the longest token that ``token`` begins with, itself excepted."""
    prefixes = (token[:n] for n in range(len(token) - 1, 0, -1))
    return next((ranks[p] for p in prefixes if p in ranks), None)


class Remembered(dict):
    """What ``work_out`` gives for each key.

    When there are too many keys, only those asked for since the last time
    stay, so that frequent ones are never worked out again.
    """

    def __init__(self, work_out: Callable, most: int = 0):
        super().__init__()
        self.work_out, self.most = work_out, most or REMEMBERED
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.work_out(key)
        if len(self) * 2 >= self.most:
            self.older = dict(self)
            self.clear()
        if not isinstance(key, str) or len(key) <= REMEMBERED_LENGTH:
            self[key] = value
        return value


class Encoder:
    """Encodes with one vocabulary, remembering what it has worked out."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        reachable = {token: i for token, i in ranks.items() if merge_by_rank(token, ranks) == [i]}
        self.automaton = ahocorasick.Automaton()
        for token, i in reachable.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.sizes = {i: len(token) for token, i in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.shorter = {i: longest_prefix(token, reachable) for token, i in reachable.items()}
        self.compatible = Remembered(self._fit)
        self.chunks = Remembered(self._encode_chunk)

    def _fit(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of both tokens gives just these two tokens."""
        left, right = pair
        return merge_by_rank(self.tokens[left] + self.tokens[right], self.ranks) == [left, right]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        letters, longest_match = piece.decode("latin-1"), self.automaton.iter_long
        compatible = self.compatible
        chosen: list[int] = []
        # Most pieces are covered by longest matches alone.
        for _, token in longest_match(letters):
            if chosen and not compatible[chosen[-1], token]:
                return self._backtrack(letters, chosen, token)
            chosen.append(token)
        return chosen

    def _backtrack(self, letters: str, chosen: list[int], token: int | None) -> list[int]:
        """Cover ``letters`` to the end, from behind the tokens ``chosen`` so far, which may give way.

        ``token`` is the longest match there.
        """
        longest_match, sizes, shorter, compatible = self.automaton.iter_long, self.sizes, self.shorter, self.compatible
        closed: set[int] = set()
        at, last = sum(map(sizes.__getitem__, chosen)), len(letters)
        while True:
            while token is not None:
                end = at + sizes[token]
                if end not in closed and (not chosen or compatible[chosen[-1], token]):
                    break
                token = shorter[token]
            if token is None:
                closed.add(at)
                given_up = chosen.pop()
                at -= sizes[given_up]
                token = shorter[given_up]
                continue
            chosen.append(token)
            at = end
            if at == last:
                return chosen
            token = next(longest_match(letters, at))[1]

    def _encode_chunk(self, chunk: str) -> bytes:
        # Letters behind at most one space, by far the most frequent chunks, are one piece.
        pieces = [chunk] if chunk.removeprefix(" ").isalpha() else PIECES.findall(chunk)
        if len(pieces) > 1:
            return b"".join(map(self.chunks.__getitem__, pieces))
        ids = self.encode_piece(chunk.encode("utf-8", "replace"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text, packed as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.chunks.__getitem__, CHUNKS.findall(text or "")))


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> Encoder:
    return Encoder(read_ranks(vocabulary))


@lru_cache(maxsize=2)
def _tokens(vocabulary: bytes) -> dict[int, bytes]:
    return {i: token for token, i in read_ranks(vocabulary).items()}


def decode_ids(packed: bytes | None, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed or b"", dtype=ID_TYPE).tolist()))


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a rank file that the driver can read (about a megabyte) to the executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of whole texts as packed little-endian unsigned 32-bit integers.

    NULL and empty texts have no tokens: the result is empty, never NULL.
    """

    @F.pandas_udf("binary")
    def bpe_encode(texts: pd.Series) -> pd.Series:
        encoder = _encoder(vocabulary.value)
        return pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return bpe_encode(text)


def decode(packed: Column, vocabulary: Broadcast) -> Column:
    """The UTF-8 bytes that packed token ids stand for; empty for NULL."""

    @F.pandas_udf("binary")
    def bpe_decode(ids: pd.Series) -> pd.Series:
        tokens = _tokens(vocabulary.value)
        return pd.Series([decode_ids(i, tokens) for i in ids], dtype=object)

    return bpe_decode(packed)


def with_tokens(docs: DataFrame, text_col: str, vocabulary: Broadcast, to: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of ``text_col`` in column ``to``, which is replaced if there.

    The ids stand behind a generator of one element: without it, Spark would
    encode the texts again for every expression that uses the ids.
    """
    return docs.withColumn(to, F.explode(F.array(encode(F.col(text_col), vocabulary))))


def round_trip(text: Column, vocabulary: Broadcast) -> Column:
    """``token_ids`` of whole texts and the bytes ``decoded`` from them again, from one pass in one worker."""

    @F.pandas_udf("token_ids binary, decoded binary")
    def bpe_round_trip(texts: pd.Series) -> pd.DataFrame:
        encoder, tokens = _encoder(vocabulary.value), _tokens(vocabulary.value)
        packed = [encoder.encode(t) for t in texts]
        return pd.DataFrame({"token_ids": packed, "decoded": [decode_ids(ids, tokens) for ids in packed]}, dtype=object)

    return bpe_round_trip(text)
