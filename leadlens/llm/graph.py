"""Connected components of a link table, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest node.

    Each round ties the larger neighbours of every node to its smallest one, then
    the smaller neighbours. Long chains halve, and a node with very many links
    costs one row per link. The rounds end when the links no longer change.
    """
    edges = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                            F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = checkpointed(
            small.select("a", F.col("least").alias("b"))
            .unionByName(small.where("b <> least").select(F.col("b").alias("a"),
                                                          F.col("least").alias("b")))
            .distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                        ).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def join_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components``, as ``connected_components`` gives them, after further links are added.

    Only the components that the links touch are tied together anew.
    """
    ends = links.select(F.posexplode(F.array("a", "b")).alias("end", "node"),
                        F.struct("a", "b").alias("link"))
    named = ends.join(components, "node", "left").groupBy("link").agg(
        *[F.max(F.when(F.col("end") == i, F.coalesce("component", "node"))).alias(name)
          for i, name in enumerate("ab")])
    joined = connected_components(named.select("a", "b"))
    new = joined.join(components, "node", "left_anti")
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return components.join(moved, "component", "left").select(
        "node", F.coalesce("into", "component").alias("component")).unionByName(new)
