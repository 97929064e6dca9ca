"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.session import cut_lineage


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node each linked node reaches.

    ``links`` has the columns a and b; nodes without links are not returned.
    Every round hangs neighbours on their smallest neighbour, first those
    above a node, then those below it, until only stars are left.  No node's
    neighbours are gathered in one place, and each round is stored.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        new = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38,0)))")).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = new
        both = links.union(links.select("b", "a"))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = cut_lineage(large.distinct())
        low = _lowest(large)
        small = (large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))))
        links = cut_lineage(small.where("a <> b").distinct())
