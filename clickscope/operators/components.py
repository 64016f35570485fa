"""Connected components of a link table, by alternating star contractions.

Every step is a grouped minimum and a join, so neither links nor labels ever
gather in one place. The minima are stored before each join: then a node with
very many links is split by adaptive skew handling, which leaves joins alone
whose other side is aggregated on the spot. Links shrink towards stars around each component's smallest
node, usually within a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickscope.session import saved


def _contract(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step on (node, other) links with node > other."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = saved(both.groupBy("node").agg(F.min("other").alias("least"))
                  .withColumn("least", F.least("node", "least")))
    large = (both.where("other > node").join(least, "node")
             .select(F.col("other").alias("node"), F.col("least").alias("other")))
    large = saved(large.union(least.where("least < node").toDF("node", "other")).distinct())
    lower = saved(large.groupBy("node").agg(F.min("other").alias("least")))
    small = (large.join(lower, "node").where("other > least")
             .select(F.col("other").alias("node"), F.col("least").alias("other")))
    return small.union(lower.toDF("node", "other")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): component is the smallest node reachable.

    Links of a node with itself and links with nulls add nothing. Nodes
    without links to others are not returned.
    """
    links = saved(links.where("a != b")
                  .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                  .distinct())
    seen = None
    while True:
        links = saved(_contract(links))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.union(roots.select("node", F.col("node").alias("other"))).toDF("node", "component")
