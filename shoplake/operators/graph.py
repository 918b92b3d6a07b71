"""Connected components of links between any two nodes.

Alternates two steps until the links no longer change.  The large star step
links each node's larger neighbours to its smallest one; the small star step
does the same with its smaller neighbours and itself.  The result is a star
around the smallest node of each component, after a number of rounds that
grows with the logarithm of the longest chain.  Minima are grouped
aggregates with partial (map-side) combination, and each round is
checkpointed to the shared work folder, so lost executors don't undo it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import shared_work_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over ``links`` (a, b) with a < b."""
    up, down = links.select(F.col("b").alias("u"), F.col("a").alias("v")), links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    near = up.unionByName(down) if large else up
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = near.join(least, "u")
    if large:
        moved = joined.filter(F.col("v") > F.col("u")).select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        moved = joined.select(F.col("m").alias("a"), F.col("v").alias("b")).unionByName(
            least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return moved.filter(F.col("a") < F.col("b")).distinct()


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component`` for every node that has a link to another one.

    ``component`` is the smallest node of the group.  Links have no direction;
    links from a node to itself or to null are ignored.
    """
    shared_work_dir(links.sparkSession)
    x, y = F.col(a), F.col(b)
    current = (links.filter(x != y).select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
               .distinct().checkpoint())
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        current = _star(_star(current, large=True), large=False).checkpoint()
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", token: str = "token") -> DataFrame:
    """Group nodes that carry the same token (an email, a phone), transitively.

    ``nodes`` lists every node once (isolated nodes included); ``edges`` holds
    ``(node, token)`` pairs.  Returns ``node, component``, where component is
    the smallest node of the group.  Each token links its nodes to its
    smallest one, so a widely shared token costs one link per node.
    """
    edges = edges.select(node, token).filter(F.col(node).isNotNull() & F.col(token).isNotNull()).checkpoint()
    least = edges.groupBy(token).agg(F.min(node).alias("_least"))
    groups = linked_groups(edges.join(least, token), node, "_least").withColumnRenamed("node", node)
    return nodes.select(node).join(groups, node, "left").select(node, F.coalesce("component", node).alias("component"))
