"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.texts import pinned


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    `links` has pairs of ids a, b; returns one row (id, component) for every id
    in a link of two different ids. Pairs are replaced by pairs with the
    smallest neighbour until nothing changes, which takes a number of rounds
    that grows with the logarithm of the longest chain. Neighbourhoods are
    aggregated and joined, never gathered, so an id may have any number of links.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("pair")).select("pair.*")
        pairs = pinned(small.where("a <> b").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(pairs.select("b", "b")).distinct()
        before = now
