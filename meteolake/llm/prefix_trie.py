"""Conversations as a prefix trie: which openings are shared, and what that saves.

Every distinct sequence of first turns is a node, named by the smallest
conversation that begins with it and by its number of turns (depth). Totals
over subtrees come from a centroid decomposition, so that their cost doesn't
grow with the length of conversations: each tree is cut at a node from where
every piece has a lower power of two of turns; the total below the cut is
added to the nodes on the path from there to the tree's top; then the pieces
are cut in the same way, all at once, until single nodes are left.

Prefixes are compared by two 64-bit digests. They are sums (by XOR) of a digest
of each turn and its place, so a conversation of any length is digested in
blocks by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.session import saved

NO_ENDS = sha256(b"").hexdigest()


def _earlier_blocks(rows: DataFrame, **totals: tuple) -> DataFrame:
    """What the blocks of a conversation before each one amount to: ``name=(aggregate, column)``."""
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "block").agg(*[total(column).alias(name) for name, (total, column, _) in totals.items()])
    return parts.select("conv_id", "block", *[
        F.coalesce(over(name).over(before), F.lit(0)).alias(f"{name}_before") for name, (_, _, over) in totals.items()
    ])


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every conversation and depth from 0: digests of its first turns and of those before the last.

    Also ``length`` of the whole conversation and ``bytes`` of the prefix's last text.
    """
    text = F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    sorted_turns = said.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id",
        F.spark_partition_id().alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256).alias("said"),
        F.octet_length("text").cast("long").alias("bytes"),
    ).transform(saved)
    so_far = Window.partitionBy("conv_id", "block").orderBy("seq")
    counts = _earlier_blocks(sorted_turns, turns=(F.count, "seq", F.sum))
    placed = sorted_turns.join(counts, ["conv_id", "block"]).withColumn("depth", F.row_number().over(so_far) + F.col("turns_before"))
    own = placed.withColumn("own_a", F.xxhash64("depth", "said")).withColumn("own_b", F.xxhash64("said", "depth")).transform(saved)
    sums = _earlier_blocks(own, a=(F.bit_xor, "own_a", F.bit_xor), b=(F.bit_xor, "own_b", F.bit_xor))
    summed = own.join(sums, ["conv_id", "block"]).select(
        "conv_id", "depth", "bytes", "own_a", "own_b",
        *[F.bit_xor(f"own_{k}").over(so_far).bitwiseXOR(F.col(f"{k}_before")).alias(k) for k in "ab"],
    )
    begun = summed.select(
        "conv_id", "depth", "bytes", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b")
    )
    nothing = [F.lit(0).cast("long").alias(name) for name in ("depth", "bytes", "a", "b", "up_a", "up_b")]
    every = begun.unionByName(conversations.select("conv_id", *nothing)).transform(saved)
    lengths = every.groupBy("conv_id").agg(F.max("depth").alias("length")).transform(saved)
    return every.join(lengths, "conv_id").transform(saved)


def _nodes(prefixes: DataFrame) -> DataFrame:
    """One row per distinct prefix, with the conversation that names its parent."""
    same = prefixes.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"),
        F.min("bytes").alias("bytes"),
        # Turns here and below, each as often as conversations have it.
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    ).transform(saved)
    parents = same.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    named = same.join(parents, ["depth", "up_a", "up_b"], "left").transform(saved)
    children = named.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    return named.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]).transform(saved)


def subtree_totals(nodes: DataFrame, ancestors: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over the subtree of every node (``conv_id``, ``depth``).

    ``nodes``, a single tree, also has ``weight``, which is more than the weights
    of the node's children together. ``ancestors`` tells for each conversation that names a node which
    node it passes at every depth (``owner``) and which one before
    (``owner_before``).
    """
    passed = ancestors.select(F.col("conv_id").alias("via"), F.col("depth").alias("at"), "owner", "owner_before")
    # To begin with, all nodes are under one top, the root.
    top = [F.lit(0).cast("long").alias(name) for name in ("top_conv", "top_depth")]
    left = nodes.select("conv_id", "depth", "weight", *values, *top)
    paths, totals = [], []
    while not left.isEmpty():
        # The deepest node with the tree's highest power of two.
        size = F.length(F.bin("weight"))
        cut = F.max(F.struct(size.alias("size"), "depth", "conv_id", "weight"))
        cuts = left.groupBy("top_conv", "top_depth").agg(cut.alias("cut")).transform(saved)
        below = F.col("depth") > F.col("cut.depth")
        asked = (
            left.join(cuts, ["top_conv", "top_depth"])
            .withColumn("via", F.when(below, F.col("conv_id")).otherwise(F.col("cut.conv_id")))
            .withColumn("at", F.when(below, F.col("cut.depth") + 1).otherwise(F.col("depth")))
        )
        under = below & (F.col("owner_before") == F.col("cut.conv_id"))
        above = ~below & (F.col("owner") == F.col("conv_id"))
        placed = asked.join(passed, ["via", "at"]).withColumn("under", under).withColumn("above", above).transform(saved)
        is_cut = F.col("above") & (F.col("depth") == F.col("cut.depth"))
        name = [F.col("cut.conv_id").alias("cut_conv"), F.col("cut.depth").alias("cut_depth")]
        totals.append(placed.where(F.col("under") | is_cut).groupBy(*name).agg(*[F.sum(v).alias(v) for v in values]))
        paths.append(placed.where("above").select("conv_id", "depth", *name))
        left = placed.where(~is_cut).select(
            "conv_id", "depth",
            (F.col("weight") - F.when(F.col("above"), F.col("cut.weight")).otherwise(0)).alias("weight"),
            *values,
            F.when(F.col("under"), F.col("owner")).otherwise(F.col("top_conv")).alias("top_conv"),
            F.when(F.col("under"), F.col("at")).otherwise(F.col("top_depth")).alias("top_depth"),
        )
    if not paths:
        return nodes.select("conv_id", "depth", *values)
    added = reduce(DataFrame.unionByName, paths).join(reduce(DataFrame.unionByName, totals).transform(saved), ["cut_conv", "cut_depth"])
    return added.groupBy("conv_id", "depth").agg(*[F.sum(v).alias(v) for v in values])


def _digest_ends(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of the conversations listed for each node; a node's rows follow each other over any number of batches."""
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for key, rows in batch.groupby(["conv_id", "depth"], sort=False):
            listed = ",".join(map(str, rows["ended"])).encode()
            if key == node:
                digest.update(b"," + listed)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = key, sha256(listed)
        yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct openings of conversations, one row per node of their trie.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``;
    other columns are ignored, and so are rows without ``conv_id``. Turns are in order of ``turn``, NULL first, then of role and
    text; repeated rows are turns of their own, and a NULL role or text is
    empty. ``conversations`` lists all ``conv_id``, for those without turns.

    Returns ``conv_id`` and ``depth``, which name the node; ``parent_conv_id``
    (NULL for the root, the opening without turns); ``n_convs``, conversations
    that begin with it; ``n_children``; ``n_leaves``, childless nodes at or
    below it; ``saved_tokens``, bytes of text that needn't be processed again
    when every shared turn at or below it is processed once; and
    ``ends_sha256``, the digest of the comma-joined conversations that end
    there, in order. Without conversations there are no rows.
    """
    known = F.col("conv_id").isNotNull()
    ids = (turns if conversations is None else conversations).where(known).select("conv_id").distinct()
    prefixes = _prefixes(turns.where(known), ids)
    nodes = _nodes(prefixes)
    owners = nodes.select("depth", "a", "b", F.col("conv_id").alias("owner"), F.col("parent_conv_id").alias("owner_before"))
    passed = prefixes.select("conv_id", "depth", "a", "b", "length").join(owners, ["depth", "a", "b"]).transform(saved)
    naming = passed.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi").transform(saved)
    valued = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes"))
    totals = subtree_totals(valued, naming, ["n_leaves", "saved_tokens"])
    ends = passed.where("depth = length").select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("ended"))
    listed = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "ended")
    digests = listed.mapInPandas(_digest_ends, "conv_id long, depth long, ends_sha256 string")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children").join(totals, ["conv_id", "depth"]).join(
        digests, ["conv_id", "depth"], "left"
    ).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
