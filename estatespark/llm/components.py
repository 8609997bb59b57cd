"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatespark.llm.texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node: columns ``node`` and ``component`` (its smallest node).

    ``edges`` has the columns ``a`` and ``b``.  In each round every node merges into the neighbour,
    or itself, that comes first in the round's order, and edges inside merged nodes vanish.  The
    first round orders by node, which settles stars around their smallest node at once.  Later
    rounds use random orders, so the edge table shrinks by a factor each time and the rounds grow
    with the logarithm of the graph.  Each round is stored and survives lost executors.
    """
    start = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    left, merges = start, []
    while not left.isEmpty():
        order = lambda c: F.struct(
            (F.xxhash64(F.lit(len(merges)), c) if merges else F.lit(0).cast("long")).alias("turn"),
            F.col(c).alias("node"))
        both = left.select(F.col("a").alias("node"), order("b").alias("other")) \
            .union(left.select(F.col("b").alias("node"), order("a").alias("other")))
        merged = stored(both.groupBy("node").agg(F.min("other").alias("other"))
            .select("node", F.least("other", order("node"))["node"].alias("into")), "merged")
        merges.append(merged)
        left = stored(left.join(merged.toDF("a", "a2"), "a").join(merged.toDF("b", "b2"), "b")
            .where("a2 <> b2").select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(), "edges")
    if not merges:
        return start.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges[0]
    for merged in merges[1:]:
        found = found.join(merged.toDF("into", "next"), "into", "left") \
            .select("node", F.coalesce("next", "into").alias("into"))
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")
