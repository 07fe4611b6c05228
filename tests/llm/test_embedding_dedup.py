import numpy as np
import pytest

from meteolake.llm import embedding_dedup

SCHEMA = "label int, vec_id long, n_links string, embedding array<double>"


def plain_links(rows, least):
    """Links and groups by comparing every pair."""
    def usable(vector, label):
        return label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector)

    def linked(a, b):
        if a[0] != b[0] or not usable(a[3], a[0]) or not usable(b[3], b[0]) or len(a[3]) != len(b[3]):
            return False
        x, y = (np.array(v[3], dtype=float) / np.abs(v[3]).max() for v in (a, b))
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least

    links = {a[1]: {b[1] for b in rows if b is not a and linked(a, b)} for a in rows}
    group = {i: i for i in links}
    for _ in rows:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    return {(i, len(links[i]), group[i], group[i] == i) for i in links}


def found(spark, rows, least=0.98):
    frame = spark.createDataFrame(rows, SCHEMA)
    result = embedding_dedup.near_duplicate_vectors(frame, "vec_id", "embedding", "label", least)
    return {tuple(r) for r in result.collect()}


@pytest.mark.parametrize("block", [512, 7])
def test_crowds_of_near_copies(spark, monkeypatch, block):
    """A crowd in one label, copies in another, strangers in both; also with lists of many blocks."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(60, 32))
    crowd = rng.normal(size=32) + rng.normal(size=(80, 32)) * 0.05
    vectors = [*points, *crowd, *points[:10]]
    rows = [(k % 2 if k < 60 else 0, 1000 - k, "x", [float(x) for x in v]) for k, v in enumerate(vectors)]
    assert found(spark, rows) == plain_links(rows, 0.98)


def test_odd_vectors(spark):
    odd = [
        (1, 1, None, None), (1, 2, None, []), (1, 3, None, [0.0, 0.0]), (1, 4, None, [1.0, None]), (1, 5, None, [1.0, float("nan")]),
        (1, 6, None, [float("inf"), 1.0]), (None, 7, None, [1.0, 2.0]), (None, 8, None, [1.0, 2.0]), (1, 9, None, [1.0, 2.0]),
        (1, 10, None, [1.0, 2.0]), (2, 11, None, [1.0, 2.0]), (1, 12, None, [1e-300, 2e-300]), (1, 13, None, [1e300, 2e300]),
        (1, 14, None, [1.0, 2.0, 0.0]), (1, 15, None, [-1.0, -2.0]),
    ]
    assert found(spark, odd) == plain_links(odd, 0.98)
    assert found(spark, odd[:3]) == plain_links(odd[:3], 0.98)
    assert found(spark, []) == set()


def test_pivots_stand_apart():
    """A crowd gets one pivot; random directions make up the number."""
    rng = np.random.default_rng(5)
    crowd = list(rng.normal(size=16) + rng.normal(size=(200, 16)) * 0.01)
    pivots = embedding_dedup.choose_pivots(crowd, 20)
    assert pivots.shape == (20, 16)
    assert (pivots @ embedding_dedup.unit_rows(crowd[:1])[0] > 0.9).sum() == 1
