"""Connected components of an edge table, without gathering any component.

Alternates two steps that only ever look at a node's smallest neighbour:
every node first hands its larger neighbours to its smallest neighbour, then
its smaller ones.  Edge counts never grow, the edges of each component end as
a star around its smallest node, and a hub with very many edges stays an
ordinary join key that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.session import shared_dir


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    smallest = smallest.select("a", F.least("a", "m").alias("m"))
    return (both.join(smallest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``).

    ``component`` is the smallest node that can be reached.  Self-loops,
    repeated edges and either direction are allowed; nulls are dropped.
    Nodes without an edge to another node do not appear, except as the
    component's own smallest node.
    """
    shared_dir(edges.sparkSession)
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or seen[0] == 0:
            break
        mark = seen
        edges = _smaller_to_smallest(_larger_to_smallest(edges)).checkpoint()
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(edges.select("b", "b").distinct())
