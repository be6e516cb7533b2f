"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node that
    it is connected to. Returns ``node`` and ``root``.

    Alternates two steps until nothing changes: link larger neighbours of each
    node to its smallest neighbour, then smaller ones. The number of rounds
    grows with the logarithm of a component's length. The neighbours of a
    node are never grouped, only their minimum is.
    """

    def linked(pairs: DataFrame, both: bool) -> DataFrame:
        """Neighbours ``v`` of each ``u`` linked to the least of them and ``u``."""
        if both:
            pairs = pairs.union(pairs.select("v", "u"))
        # Stored, so that Spark can split the join at a node with many neighbours.
        least = stored(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("least")), "components")
        near = pairs.join(least, "u")
        out = near.where("v > u").select("v", "least") if both else near.select("v", "least").union(least)
        return out.toDF("u", "v").where("u > v").distinct()

    larger = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    state, done = None, False
    while not done:
        larger = stored(linked(linked(larger, both=True), both=False), "components")
        last, state = state, larger.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        done = state == last
    roots = larger.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return larger.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
