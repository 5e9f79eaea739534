"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specguard.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach, as ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``; direction and repeats don't matter. Ids without links have no row.
    In each round every id's larger neighbours, and then its smaller ones, are tied to the smallest id among
    them, until the links are stars around their smallest ids. Rounds grow with the logarithm of the longest
    chain. Links are aggregated before they are shuffled on, so an id with very many links isn't gathered.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(links.where("a <> b").select(low.alias("a"), high.alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("n")).select("a", F.least("a", "n").alias("root"))
        # Larger neighbours go to the smallest neighbour.
        large = edges.join(least, "a").select(F.col("root").alias("a"), "b").where("a <> b").distinct()
        # Smaller neighbours, and the id itself, go to the smallest one.
        least = large.groupBy("b").agg(F.min("a").alias("root"))
        small = large.join(least, "b").select(F.col("root").alias("x"), F.explode(F.array("a", "b")).alias("y"))
        edges = stored(small.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
                edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
            )
        before = state
