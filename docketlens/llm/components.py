"""Connected components of a graph given as pairs of 64-bit integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; ``component`` is one node of the group.

    Each pass lets every node take the name of the neighbour that comes first
    in a hashed order, follows those names twice and renames the links, so the
    graph shrinks by a constant share until no link is left.  Nodes of a very
    large group never meet in one task: minima are combined before the
    shuffle, and the renaming joins plain checkpointed tables, which adaptive
    execution may split.
    """
    # The hash of a 64-bit integer is one to one, so hashed names stay distinct.
    named = links.select(F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v")).where("u <> v").checkpoint()
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    names = nodes.select("node", F.xxhash64("node").alias("name")).checkpoint()
    while not named.isEmpty():
        both = named.union(named.select("v", "u"))
        first = both.groupBy(F.col("u").alias("name")).agg(F.least(F.min("v"), F.first("u")).alias("to")).checkpoint()
        for _ in range(2):
            onward = first.select(F.col("name").alias("to"), F.col("to").alias("next"))
            first = first.join(onward, "to").select("name", F.col("next").alias("to")).checkpoint()
        names = (names.join(first, "name", "left")
                 .select("node", F.coalesce("to", "name").alias("name")).checkpoint())
        u, v = (first.select(F.col("name").alias(c), F.col("to").alias(f"{c}2")) for c in "uv")
        named = (named.join(u, "u").join(v, "v").where("u2 <> v2")
                 .select(F.least("u2", "v2").alias("u"), F.greatest("u2", "v2").alias("v")).distinct().checkpoint())
    return names.select("node", F.col("name").alias("component"))
