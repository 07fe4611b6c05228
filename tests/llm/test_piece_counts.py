import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from meteolake.llm import piece_counts

ODD_TEXTS = [None, "", " ", "  two  spaces ", "line\n\nline\t", "<s> </s> <0x0A> ▁", "日本語 😀 é \x00", "a" * 5000, "ab" * 3000, "=" * 700, "the the", "the the"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library(path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        counter = piece_counts.Counter(file.read())
    rng = random.Random(6)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices("aabeinrstthhé .,'▁\n01中😀<s>/", k=rng.randrange(60))) for _ in range(5000)]
    assert list(counter.count(texts)) == [len(library.encode(t)) for t in texts]


def test_column(spark, path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    counts = docs.select("doc_id", piece_counts.token_count(F.col("text"), piece_counts.share_model(spark, path)).alias("n"))
    assert {r.doc_id: r.n for r in counts.collect()} == {i: len(library.encode(t or "")) for i, t in enumerate(ODD_TEXTS)}
