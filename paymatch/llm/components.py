"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.sources.tables import write_and_reload


def _to_least(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself.

    ``edges`` has columns node and other. With ``keep_larger`` only neighbours above
    the node move (they keep a path to it through the least one).
    """
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = edges.join(least, "node")
    if keep_larger:
        moved = moved.where("other > node")
        return moved.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
    links = moved.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return links.unionByName(least.select("node", F.col("least").alias("other"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node and the least node of its component, from links (a, b) of long ids.

    Alternates two star contractions until nothing moves, in a number of steps that
    grows with the logarithm of the longest path. Every step is a partially aggregated
    minimum and a join, so a node with a large share of all links is no problem, and
    ends in a written table. Nodes without links to others are not returned.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    ).distinct()
    edges = write_and_reload(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("other").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges = write_and_reload(_to_least(_to_least(both, True), False), "links")
