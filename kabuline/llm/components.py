"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabuline.llm.tables import saved


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every
    node of the links ``a``, ``b`` between different nodes.

    Alternates two steps until nothing changes.  In the first, every node
    links its larger neighbours to its smallest neighbour; in the second, it
    links its smaller ones and itself to the smallest.  Each neighbourhood is
    reduced by a grouped minimum and a join, so a node with very many links
    doesn't gather them in one task.
    """
    a, b = F.col("a"), F.col("b")
    stars = saved(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before = now
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        upper = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = upper.groupBy("u").agg(F.min("v").alias("low"))
        lower = upper.join(least, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = saved(lower.union(least).distinct(), "links")
    roots = stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(stars.select("v", "v").distinct())
