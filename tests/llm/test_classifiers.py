"""Classifiers on made-up documents whose labels follow from their words."""

import random

import numpy as np
from pyspark.sql import functions as F

from meteolake.llm import quality_classifier, toxicity

SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "ra", "si", "ta", "vu"]


def _prose(rng, count):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(count))


def _frames(spark, texts, name, labels):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    marks = spark.createDataFrame([(i, y) for i, y in enumerate(labels)], f"doc_id long, {name} int")
    return docs, marks


def test_quality_is_learned(spark):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.8) for _ in range(600)]
    texts = [_prose(rng, 60) if y else " ".join(w + "###" for w in _prose(rng, 60).split()) for y in labels]
    docs, marks = _frames(spark, [*texts, None, "", "W" * 50_000], "quality", labels)
    classifier = quality_classifier.train_quality(docs, marks.where("doc_id % 3 <> 1"), "doc_id", "text")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_classifier.quality(F.col("text"), classifier).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == bool(labels[i]) for i in range(1, 600, 3))
    assert scores[600] == scores[601] and all(0 <= s <= 1 for s in scores.values())


def test_toxicity_is_learned_from_voters(spark):
    rng = random.Random(2)
    unlisted = ["zorgul", "krexim", "plundix"]  # toxic only by their company and labels
    labels = [int(rng.random() < 0.2) for _ in range(900)]
    insults = ["idiot", "scum", "worthless", "clown", *unlisted]
    texts = [_prose(rng, 50) + " ".join(["", *rng.sample(insults, 3)]) * y for y in labels]
    docs, marks = _frames(spark, [*texts, None, "", "krexim zorgul"], "toxic", labels)
    classifier = toxicity.train_toxicity(docs, marks.where("doc_id % 3 <> 1"), "doc_id", "text")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), classifier).alias("s")).collect()}
    right = [(scores[i] >= 0.7) == bool(labels[i]) for i in range(1, 900, 3)]
    assert np.mean(right) > 0.98
    assert scores[900] == scores[901] < 0.2 < scores[902]


def test_without_labels_every_text_scores_one_half(spark):
    docs, marks = _frames(spark, ["a text", None], "toxic", [1, 0])
    none = marks.limit(0).withColumn("quality", F.lit(1))
    for column in (
        toxicity.toxicity(F.col("text"), toxicity.train_toxicity(docs, none, "doc_id", "text")),
        quality_classifier.quality(F.col("text"), quality_classifier.train_quality(docs, none, "doc_id", "text")),
    ):
        assert [r[0] for r in docs.select(column).collect()] == [0.5, 0.5]
