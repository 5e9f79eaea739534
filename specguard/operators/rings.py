"""Rings of orders that hang together through shared phones or loyalty cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specguard.session import checkpointed

RING_KEYS = ("phone_delivery", "loyalty_number")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each ``order_code`` with links the smallest order code it can reach, as ``ring_id``.

    ``links`` has pairs ``low`` < ``high``. Every order points to smaller ones. In each round an order's pointers
    are tied together at the smallest of them, first from the side of the smaller orders, then of the larger ones,
    which shortens chains by a factor each time, until every order has one pointer: to its ring's smallest order.
    """
    links, before = checkpointed(links.distinct()), None
    while True:
        # All neighbours that are larger than an order move to its smallest neighbour, or stay if it has no smaller one.
        smaller = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
        lifted = links.join(smaller, "low", "left").select(F.coalesce("least", "low").alias("low"), "high").distinct()
        # An order that points to several keeps the smallest, and the others are tied to that one.
        least = lifted.groupBy("high").agg(F.min("low").alias("least"))
        tied = lifted.join(least, "high")
        moved = tied.select(F.col("least").alias("low"), F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"))
        links = checkpointed(moved.where("low < high").distinct())
        now = links.agg(F.count("*"), F.sum(F.hash("low", "high").cast("long"))).first()
        if now == before:
            return links.select(F.col("high").alias("order_code"), F.col("low").alias("ring_id"))
        before = now


def order_rings(lines: DataFrame) -> DataFrame:
    """Ring, ring size and known speculative orders of the ring, for each order.

    Two orders are linked by the same phone or the same card on any of their lines; null and empty text links
    nothing. Each phone and card ties its orders to the smallest of them, so one that thousands of orders share makes
    thousands of links, not millions. An order without links is a ring of its own.
    """
    orders = lines.groupBy("order_code").agg(F.max(F.coalesce(F.col("fraud_check") == "YES", F.lit(False)).cast("int")).alias("fraud"))
    links = None
    for key in RING_KEYS:
        uses = lines.where(F.col(key) != "").select("order_code", F.col(key).alias("key")).distinct()
        first = uses.groupBy("key").agg(F.min("order_code").alias("low"), F.max("order_code").alias("last")).where("low < last")
        shared = uses.join(first, "key").where("low < order_code").select("low", F.col("order_code").alias("high"))
        links = shared if links is None else links.union(shared)
    rings = orders.join(smallest_reachable(links), "order_code", "left").withColumn("ring_id", F.coalesce("ring_id", "order_code"))
    rings = checkpointed(rings)
    sizes = rings.groupBy("ring_id").agg(F.count("*").alias("n_orders"), F.sum("fraud").alias("n_fraud"))
    return rings.join(sizes, "ring_id").select("order_code", "ring_id", "n_orders", "n_fraud")
