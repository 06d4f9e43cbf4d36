"""Connected components of a link table, by alternating star contraction.

Every pass reconnects each node's neighbours to the smallest one, so even a long chain
folds up in a logarithmic number of passes. Per node only a minimum is aggregated
(partially before the shuffle); neighbour lists are never gathered, so a hub is no
heavier than its rows. Links and components stay distributed; only a count and a
checksum reach the driver, to see whether a pass changed anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.llm.storage import materialise


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links from each node's neighbours to the smallest of them and the node itself.

    With `both_ways`, larger neighbours move to the smallest node around; without, the
    node and its smaller neighbours do.
    """
    near = links.select("a", "b")
    if both_ways:
        near = near.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = near.join(lowest, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b); the component is its smallest node.

    Null ends and links of a node to itself are ignored; an empty table gives an empty one.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = materialise(stars, "links")
    before = None
    while True:
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            break
        before = seen
        stars = materialise(_to_smallest(_to_smallest(stars, True), False), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
