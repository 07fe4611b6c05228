"""Connected components of a graph held as rows.

The graph is folded into stars by alternating two steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond"): every node links its larger
neighbours to the smallest node it knows, then every node links its smaller
neighbours to the smallest of them. Chains of any length fold in a number of
rounds that grows with the logarithm of their length, and the links never
outnumber those of the input by more than the nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.session import shared_root


def _nearest_known(links: DataFrame) -> DataFrame:
    """Smallest neighbour per ``src``, saved so that the join back can split frequent nodes."""
    return links.groupBy("src").agg(F.min("dst").alias("low")).checkpoint()


def _fold_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    joined = both.join(_nearest_known(both), "src").where(F.col("dst") > F.col("src"))
    return joined.select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()


def _fold_smaller(links: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest of them."""
    joined = links.join(_nearest_known(links), "src")
    ends = F.explode(F.array("src", "dst"))
    return joined.select(ends.alias("src"), F.col("low").alias("dst")).where("src > dst").distinct()


def _signature(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has column ``node``; ``edges`` has ``src``, ``dst`` in either
    direction, repeats and loops allowed; edges with a NULL end are ignored.
    A node without edges is its own label. Rounds go on until the links stop
    changing; each round is saved in the shared checkpoint folder.
    """
    shared_root(spark)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    before, after = None, _signature(links)
    while after[0] and before != after:
        grown = _fold_larger(links).checkpoint()
        links = _fold_smaller(grown).checkpoint()
        before, after = after, _signature(links)
    labels = links.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
