"""Connected components of a graph, computed with DataFrames.

Nodes are numbered in their order first, since numbers take less room and
compare faster than most ids.  The links are rewritten until every node points at the smallest node it is
connected with.  Two rewrites alternate: each node hands the smallest of its
neighbours to its larger neighbours, then to its smaller ones.  Both keep the
components, and the number of rounds grows with the logarithm of the number
of nodes, also for one long chain.  The links of each round are stored in the
checkpoint folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.plans.checkpoints import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every ``b`` of a node ``a`` to the smallest node among ``a`` and its ``b``s."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(smallest, "a").select("a", "b", "low")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with by any chain, for each linked node.

    ``links`` holds one row per link; null ends are ignored.  A node linked
    only with itself is its own component.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null").distinct()
    ends = stored(ends)
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    # After a sort these numbers rise with the nodes, from one partition to the next too.
    nodes = stored(nodes.orderBy("node").withColumn("number", F.monotonically_increasing_id())).hint("merge")
    numbered = lambda end: nodes.select(F.col("node").alias(end), F.col("number").alias(f"{end}_number"))
    ends = stored(ends.join(numbered("a"), "a").join(numbered("b"), "b").select(F.col("a_number").alias("a"), F.col("b_number").alias("b")))
    lone = ends.where("a = b").select("a").distinct()
    edges, before = ends.where("a <> b"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        outward = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        inward = _to_smallest(outward)
        edges = stored(
            inward.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(inward.select("a", F.col("low").alias("b"))).distinct()
        )
        # The sum tells sets of links apart; it is taken as a decimal, which can't overflow.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    labels = edges.select(F.col("a").alias("number"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("number"), F.col("b").alias("component")).distinct()
    found = labels.union(roots)
    alone = lone.join(found, F.col("a") == F.col("number"), "left_anti")
    named = nodes.select(F.col("number").alias("component"), F.col("node").alias("name"))
    return found.union(alone.select("a", "a")).join(nodes, "number").join(named, "component").select("node", F.col("name").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component label of every left node: the smallest left node reachable.

    ``edges`` holds one row per (left, right) link; null ends are ignored.
    Returns columns ``left`` and ``component``.
    """
    pairs = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    # All left nodes of one right node are connected, so links to the smallest of them say the same.
    smallest = pairs.groupBy(right).agg(F.min(left).alias("component"))
    links = pairs.join(smallest, right).select(left, "component")
    return connected_components(links, left, "component").withColumnRenamed("node", left)
