"""Connected components of a graph given as links between 64-bit node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.session import materialize


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The components of the links ``a``-``b``, as links from each node to the smallest of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, root = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while (root[x] != root[y]).any():
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[leaves], nodes[root[leaves]]


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that is not its own root.

    ``links`` has the columns ``node`` and ``other``. In each round every node
    points its neighbours to the smallest node it knows, first for larger
    neighbours and then for smaller ones, until each component is a star. The
    links of a round are written to the shared work folder, so a lost executor
    repeats one round at most. Minima are combined before the shuffle, and a node
    with many links is only ever joined to one row.
    """

    def smallest_known(pairs: DataFrame) -> DataFrame:
        best = pairs.groupBy("node").agg(F.min("other").alias("least"))
        best = best.select("node", F.least("node", "least").alias("least"))
        return pairs.join(best, "node")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())

    edges = materialize(links.where("node <> other").select("node", "other"), spark, "links")
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            smallest_known(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        # Every remaining link now leads from a node to a smaller one.
        small = smallest_known(large)
        edges = materialize(
            small.where("other <> least")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(small.select("node", F.col("least").alias("other")))
            .distinct(),
            spark,
            "links",
        )
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.withColumnRenamed("other", "root")
