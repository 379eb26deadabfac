"""Groups that links join, for any number of links."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.session import work_folder


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b): group is the smallest node that links lead to, over others too.

    Nodes have any one type that can be ordered, structs of equal fields as well. Every round
    hangs each node's larger neighbours, then its smaller ones, on the smallest of them, so
    that long chains too end as stars after few rounds. A node with very many links is summed
    up in each task first. Each round is stored as a table in the shared folder, until no link
    changes: a checkpoint would hand on the planner's estimate of its size, which joins multiply,
    so that after some twenty rounds that number alone would fill the driver's memory.
    """
    spark, folder = links.sparkSession, work_folder(links.sparkSession, "groups")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = stored(links.select("a", "b").distinct(), "links")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for turn in itertools.count():
        edges = stored(edges, f"round-{turn}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("low", "a").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(lowest).distinct()
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    return nodes.join(edges, F.col("node") == F.col("a"), "left").select("node", F.coalesce("b", "node").alias("group"))
