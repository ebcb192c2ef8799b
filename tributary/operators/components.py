"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.streaming.checkpoints import staged


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``, the component being
    its smallest node.  Edges have no direction; loops, repeated edges and
    edges with a null end are allowed (the last are ignored).

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    each round links every node to the smallest node it knows of, so long
    chains need a logarithmic number of rounds.  Nothing is gathered per node;
    every step is a grouped minimum and an equi-join, and each round's edges
    are staged in the checkpoint folder.  The joins are merged: staged edges
    take far less space than in memory, so Spark would broadcast tables that
    are too large for the driver.
    """
    links = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    links = staged(links.distinct())
    loops = links.filter("hi = lo").select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    links = links.filter("hi > lo")
    state = None
    while True:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            links.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = staged(
            both.filter("v > u").join(nearest.hint("merge"), "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        )
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        links = staged(
            large.join(lowest.hint("merge"), "hi").filter("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionByName(lowest.select("hi", F.col("m").alias("lo")))
            .distinct()
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    linked = stars.unionByName(roots)
    return linked.unionByName(loops.join(linked.hint("merge"), "node", "left_anti"))
