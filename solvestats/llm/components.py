"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvestats.session import cut_lineage


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links every node's larger (``both_ways``) or smaller neighbours to the
    smallest node among its neighbours and itself."""
    around = links.select("a", "b")
    if both_ways:
        around = around.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = around.join(least, "a")
    if both_ways:
        moved = moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b")))
    return moved.filter(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for nodes with links.

    ``links`` has long columns ``a`` and ``b``; links of a node to itself are
    ignored.  Star contraction: rounds of two grouped steps pull every node
    towards the smallest one it can reach, until all components are stars.
    Nodes that are the smallest of their component are left out.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before = None
    while True:
        stars = cut_lineage(_to_smallest(_to_smallest(stars, True), False), "component_links")
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
