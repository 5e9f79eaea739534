"""What is known of an order from earlier ones, and what speculative orders cost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_KEYS = {"phone": "phone_delivery", "loyalty": "loyalty_number", "ip": "ip_address"}


def is_speculative() -> Column:
    return F.coalesce(F.col("fraud_check") == "YES", F.lit(False))


def order_fraud_history(lines: DataFrame) -> DataFrame:
    """For each order the earlier orders with its phone, card or IP address, and the speculative ones among them.

    Orders of the same second don't count for each other. Orders are first counted by key and second, so the running
    counts of a key that very many orders share go over a row per second, not per order.
    """
    times = lines.groupBy("order_code").agg(F.min("ts").alias("ordered_at"), F.max(is_speculative().cast("long")).alias("fraud"))
    keyed = [lines.where(F.col(c) != "").select("order_code", F.lit(kind).alias("kind"), F.col(c).alias("k")) for kind, c in HISTORY_KEYS.items()]
    uses = reduce(DataFrame.unionByName, keyed).distinct().join(times, "order_code")
    moments = uses.groupBy("kind", "k", "ordered_at").agg(
        F.count("*").alias("n"), F.sum("fraud").alias("n_fraud"), F.max(F.when(F.col("fraud") == 1, F.col("ordered_at"))).alias("fraud_at"))
    before = Window.partitionBy("kind", "k").orderBy("ordered_at").rowsBetween(Window.unboundedPreceding, -1)
    known = moments.select("kind", "k", "ordered_at", F.sum("n").over(before).alias("n"), F.sum("n_fraud").over(before).alias("n_fraud"),
                           F.max("fraud_at").over(before).alias("fraud_at"))
    own = uses.select("order_code", "kind", "k", "ordered_at").join(known, ["kind", "k", "ordered_at"]).groupBy("order_code").agg(
        *[F.max(F.when(F.col("kind") == kind, F.col(c))).alias(f"{kind}_{name}") for kind in HISTORY_KEYS for c, name in (("n", "n_orders"), ("n_fraud", "n_fraud"))],
        F.max("fraud_at").alias("last_fraud_at"))
    counts = [f"{kind}_{name}" for kind in HISTORY_KEYS for name in ("n_orders", "n_fraud")]
    found = times.join(own, "order_code", "left")
    return found.select("order_code", "ordered_at", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "last_fraud_at")


REPORT_LEVELS = {"month": (), "partner": ("aff_partnername",), "category": ("code2_main",), "both": ("aff_partnername", "code2_main")}


def speculation_report(typed: DataFrame) -> DataFrame:
    """Orders, sales and affiliate cost of all and of speculative orders by month, partner and category.

    Each line counts once however often it was delivered. Every level has its own totals; a line without partner
    or category belongs to a group of its own. Lines are summed by order first, so that counting
    different orders needs no second pass.
    """
    lines = typed.dropDuplicates(["item_pk"])
    flags = typed.groupBy("order_code").agg(F.max(is_speculative().cast("int")).alias("fraud"))
    zero = F.lit(0.0)
    sales = F.coalesce(F.col("offer_final_price") * F.col("p_quantity"), zero)
    by_order = lines.groupBy(F.date_format("date", "yyyyMM").alias("month"), "aff_partnername", "code2_main", "order_code").agg(
        F.sum(sales).alias("sales"), F.coalesce(F.sum("aff_est_cost"), zero).alias("aff_cost")).join(flags, "order_code")
    parts = []
    for level, columns in REPORT_LEVELS.items():
        once = by_order.groupBy("month", *columns, "order_code", "fraud").agg(F.sum("sales").alias("sales"), F.sum("aff_cost").alias("aff_cost"))
        speculative = lambda c: F.sum(F.when(F.col("fraud") == 1, F.col(c)).otherwise(zero))
        sums = once.groupBy("month", *columns).agg(
            F.count("*").alias("n_orders"), F.sum("fraud").alias("n_fraud"), F.sum("sales").alias("sales"), speculative("sales").alias("fraud_sales"),
            F.sum("aff_cost").alias("aff_cost"), speculative("aff_cost").alias("fraud_aff_cost"))
        names = [F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in ("aff_partnername", "code2_main")]
        parts.append(sums.select(F.lit(level).alias("level"), "month", *names, *sums.columns[1 + len(columns):]))
    return reduce(DataFrame.unionByName, parts)
