"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); the component is the
    smallest id reachable.

    Each round hangs every node's neighbours on its smallest neighbour, first the
    larger ones, then the smaller ones, until nothing changes.  A node's smallest
    neighbour is a map-side combined minimum, so a node with very many links is
    never gathered in one task, and the number of links never grows.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(lowest.select("u", F.col("m").alias("v"))).where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")) \
        .union(edges.select("v", "v").distinct())
