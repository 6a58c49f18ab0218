"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.stored import stored


def _closest(edges: DataFrame, side: str) -> DataFrame:
    """Link the ``side`` neighbours of every node to the smallest node around it.

    ``larger`` moves links from a node to its larger neighbours, ``smaller``
    those to its smaller ones; alternating both leaves one star per component.
    """
    if side == "larger":
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = around.join(lowest, "a")
    if side == "larger":
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Nodes are longs.  Loops and null ends are ignored, repeated edges count
    once, and an empty table gives an empty result.  Every round is written to
    the shared working folder, and only its size and a checksum reach the
    driver.  The number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "links")
    before = None
    while True:
        edges = stored(_closest(_closest(edges, "larger"), "smaller"), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
