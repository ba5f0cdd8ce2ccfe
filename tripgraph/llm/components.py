"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links``, a frame of two id columns.

    A component is named by its smallest node. Each round hangs the neighbours
    of every node under the smallest of them, first those above the node, then
    those below it, so that components turn into stars in few rounds. Nodes are
    only ever aggregated, never gathered: a node may have any number of links.
    Repeated links, self-links and nulls do no harm.
    """
    a, b = links.columns
    pairs = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "links",
    )
    while True:
        ends = pairs.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            pairs.select("v", F.lit(0), F.lit(1))
        )
        # In a star every node has one link upwards or some downwards, never both.
        degrees = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if degrees.where(F.col("up") + F.col("down") > 1).isEmpty():
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct()
            )
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        above = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(below.union(lowest).distinct(), "links")
