"""Connected components of a link table by alternating star joins.

Each round re-hangs every node's neighbours onto the smallest one among them, first the larger
neighbours, then the smaller ones. The links shrink to one star per component in a number of
rounds that grows with the logarithm of the component's size, without any per-component list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (``a``, ``b`` of one orderable type).

    ``component`` is the smallest node that can be reached. Links may be repeated, point
    either way, and join a node to itself; a null end makes a link void.
    """
    ends = links.where("a is not null and b is not null")
    nodes = saved(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    now, before = nodes, None
    while True:
        now = saved(small_star(large_star(now)), "stars")
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    alone = nodes.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (members.unionByName(roots).unionByName(alone).groupBy("node")
            .agg(F.min("component").alias("component")))


def large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.where("a > b")
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
