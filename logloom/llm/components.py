"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import kept


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step: hang neighbours on the smallest neighbour of their centre.

    The large step moves a centre's larger neighbours, the small step its
    smaller ones and the centre itself. Both keep what is connected.
    """
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(flipped) if large else flipped.unionByName(edges).where("a > b")
    least = kept(around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "star-centres")
    moved = around.join(least, "a").where("b > a" if large else "b > m").select(F.col("m").alias("a"), "b")
    if not large:
        moved = moved.unionByName(least.select(F.col("m").alias("a"), F.col("a").alias("b")))
    return moved.where("a < b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b): node and component, its smallest node.

    Alternates large and small star steps until nothing changes; the number
    of steps grows with the logarithm of the number of nodes. No edges give
    no rows; edges from a node to itself are ignored.
    """
    edges = kept(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = kept(_star(kept(_star(edges, large=True), "large-star"), large=False), "small-star")
    centres = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(centres)
