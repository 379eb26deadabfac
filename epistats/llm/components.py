"""Connected components: in arrays inside a task, and over links of any number in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.session import shared_folder


def joined_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each item's smallest fellow so far) after items ``a`` and ``b`` have been joined pairwise."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if not (low < high).any():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest node that it reaches.

    Nodes are bigints; repeated links and links from a node to itself do no
    harm, and only nodes with a link to another one appear. Each round hangs
    every node's larger neighbours, then its smaller ones, on its smallest one,
    so that all of a component ends as one star after few rounds, even if it is
    a long chain. A node with very many links is aggregated in each task first
    and joined, never gathered. Rounds end in the shared checkpoint folder.
    """
    shared_folder(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = edges.checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(lowest).distinct()
