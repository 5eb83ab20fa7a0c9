"""Connected components of a link table, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .runtime import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component: (node, root) from links (a, b).

    Links are rewired towards smaller nodes until nothing changes: in turns,
    each node's larger neighbours, then its smaller ones, are tied to the
    smallest.  The number of turns grows with the logarithm of the size of a
    component, and a node with very many links is only ever aggregated
    within the tasks first and joined, never gathered.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a")
        edges = stored(smaller.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(smaller.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
