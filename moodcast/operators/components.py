"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.sources.workspace import ensure_checkpoint_dir


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with the smallest of ``other`` and node itself as ``least``.

    The minimum is combined inside tasks first and joined back, so a node with
    very many links is never gathered in one task.
    """
    least = links.groupBy("node").agg(F.min("other").alias("__o")).select(
        "node", F.least("node", "__o").alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every node that has a link to another one.

    ``component`` is the smallest id in the node's component. Links are
    undirected; repeated links, links from a node to itself and links with a
    null end add nothing. Alternates the two star operations of Kiveris et
    al. (SoCC 2014), which need a number of rounds that grows with the
    logarithm of the graph's size; each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("other")))
             .distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("node").alias("id"), F.col("other").alias("component")).unionByName(
                stars.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # Larger neighbours move to the smallest neighbour, ...
        large = (_to_smallest_neighbour(both).where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        # ... then a node and its smaller neighbours do.
        small = _to_smallest_neighbour(large)
        stars = (small.select("node", F.col("least").alias("other"))
                 .unionByName(small.select(F.col("other").alias("node"), F.col("least").alias("other")))
                 .where(F.col("node") != F.col("other")).distinct().checkpoint())
