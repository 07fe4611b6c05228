import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from meteolake.llm import byte_bpe

ODD_TEXTS = [
    None, "", " ", "  two  spaces \n\n and\tlines\r\n end ", "don't we'll I'M", "日本語 ñandú Ärger 😀😀", "\x00\x1c\x1f\x85\xa0　x",
    "<|endoftext|>", "a" * 30_000, "ab" * 20_000, "1234567 3.14", "the the the", "the the the",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def encoder(path):
    with open(path, "rb") as file:
        return byte_bpe.Encoder(byte_bpe.read_ranks(file.read()))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_back(encoder, library):
    tokens = {i: token for token, i in encoder.ranks.items()}
    rng = random.Random(7)
    letters = list("aeinrsthTHE'  .,!éñß中文😀\n\t 01239")
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]
    for text in texts:
        packed = encoder.encode(text)
        assert np.frombuffer(packed, byte_bpe.ID_TYPE).tolist() == library.encode_ordinary(text)
        assert byte_bpe.decode_ids(packed, tokens) == text.encode()


def test_forgetting_changes_nothing(encoder, monkeypatch):
    wanted = encoder.encode("Some words, some repeated words and unusual wordlikes.")
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 2)
    encoder.chunks.clear()
    encoder.compatible.clear()
    assert encoder.encode("Some words, some repeated words and unusual wordlikes.") == wanted


def test_columns(spark, path, library):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, token_ids string")
    shared = byte_bpe.share_vocabulary(spark, path)
    tokens = byte_bpe.with_tokens(docs, "text", shared)
    got = tokens.withColumn("back", byte_bpe.decode(F.col("token_ids"), shared)).collect()
    for row in got:
        assert np.frombuffer(row.token_ids, byte_bpe.ID_TYPE).tolist() == library.encode_ordinary(row.text or "")
        assert row.back == (row.text or "").encode()
    both = docs.select("text", byte_bpe.round_trip(F.col("text"), shared).alias("t")).collect()
    assert sorted(r.t.token_ids for r in both) == sorted(r.token_ids for r in got)
    assert all(r.t.decoded == (r.text or "").encode() for r in both)
    assert len(got) == len(ODD_TEXTS)
    assert byte_bpe.with_tokens(docs.limit(0), "text", shared).collect() == []
