"""Connected components of a table of links, by alternating star contractions.

Large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) point every node at the smallest node it can see
until nothing changes. A node's smallest neighbour is an aggregate, so a node
with very many links is combined before the shuffle and never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelrank.session import written


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.withColumnRenamed("low", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is its smallest node.

    Links may repeat and go either way; links of a node to itself and links
    with a null end say nothing and are ignored. No links give no rows.
    """
    now = written(links.select("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        now = written(_small_star(_large_star(now)), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
