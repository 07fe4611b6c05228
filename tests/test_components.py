import random

from meteolake.operators.components import connected_components


def _labels(spark, nodes, edges):
    frame = spark.createDataFrame(edges, "src long, dst long")
    found = connected_components(spark, spark.createDataFrame([(n,) for n in nodes], "node long"), frame)
    return {r.node: r.label for r in found.collect()}


def test_long_chain_is_one_component(spark):
    assert set(_labels(spark, range(301), [(i, i + 1) for i in range(300)]).values()) == {0}


def test_random_graph_with_loops_and_missing_ends(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)] + [(7, 7), (None, 3), (5, None)]
    wanted = {n: n for n in range(200)}
    for _ in range(200):
        for a, b in edges:
            if a is not None and b is not None:
                wanted[a] = wanted[b] = min(wanted[a], wanted[b])
    assert _labels(spark, range(200), edges) == wanted
    assert _labels(spark, [1, 2], []) == {1: 1, 2: 2}
