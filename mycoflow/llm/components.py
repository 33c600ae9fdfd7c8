"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mycoflow.session import cut_lineage


def _star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node of its neighbourhood.

    ``edges`` holds (u, v) with every neighbour v that node u may rewire. The smallest
    neighbour is a partial aggregate and comes back by a join, so a node with very many
    neighbours is spread over tasks.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u").select("u", "v", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Alternates two rewirings until nothing changes: every node ties its larger neighbours
    to its smallest neighbour, then its smaller neighbours to the smallest one. The number
    of rounds grows with the logarithm of the longest path. Edges with a null end and
    self-loops are ignored; repeated edges count once. No edges give no rows.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    before = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _star(both).where("v > u and v > m").select(F.col("v").alias("a"), F.col("m").alias("b"))
        down = large.distinct().select(F.col("a").alias("u"), F.col("b").alias("v"))
        small = _star(down)
        small = small.select(F.explode(F.array(
            F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("u").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = cut_lineage(small.where("a > b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
