"""Connected components of a graph given as links, by contracting it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def component_roots(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root`` for every linked node but the smallest of each component, its root.

    Each pass links every node's larger neighbours, then its smaller ones, to the
    smallest neighbour. Passes grow with the logarithm of the longest chain. Each
    pass is cut with ``checkpoint()``, so a lost executor costs one pass at most.
    """
    links = (links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
             .distinct().checkpoint())
    before = _signature(links)
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        larger = (both.join(least, "node").where(F.col("root") > F.col("node"))
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        links = (least.select("node", F.col("least").alias("root"))
                 .unionByName(smaller.where(F.col("root") != F.col("least"))
                              .select(F.col("root").alias("node"), F.col("least").alias("root")))
                 .distinct().checkpoint())
        now = _signature(links)
        if now == before:
            return links
        before = now
