"""Groups of orders placed in quick succession for one delivery phone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def phone_bursts(lines: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Bursts of each phone: a line less than ``gap_hours`` after the one before it belongs to the same burst.

    Returns ``phone_delivery``, ``started_at``, ``ended_at``, and the distinct orders and lines of the burst. Lines without
    a phone or a time are left out, and lines delivered again count once. Lines are sorted per phone and day, and only
    one row per day is carried over to the next, so that a phone with very many lines is spread over tasks."""
    phone_day = ["phone_delivery", "day"]
    in_day = Window.partitionBy(*phone_day).orderBy("ts")
    earlier_days = Window.partitionBy("phone_delivery").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def with_earlier(rows: DataFrame, column: str, name: str) -> DataFrame:
        """Each line with the latest ``column`` of its phone's earlier days."""
        days = rows.groupBy(*phone_day).agg(F.max(column).alias(name)).withColumn(name, F.max(name).over(earlier_days))
        return rows.join(days, phone_day)

    rows = lines.where("phone_delivery <> '' and ts is not null").select("phone_delivery", "ts", "order_code", "item_pk").distinct()
    rows = with_earlier(rows.withColumn("day", F.to_date("ts")), "ts", "before")
    before = F.coalesce(F.lag("ts").over(in_day), "before")
    apart = before.isNull() | (F.col("ts") >= before + F.make_dt_interval(hours=F.lit(gap_hours)))
    rows = with_earlier(rows.withColumn("start", F.when(apart, F.col("ts"))), "start", "open")
    rows = rows.withColumn("started_at", F.coalesce(F.max("start").over(in_day), "open"))
    return rows.groupBy("phone_delivery", "started_at").agg(
        F.max("ts").alias("ended_at"), F.count_distinct("order_code").alias("n_orders"), F.count_distinct("item_pk").alias("n_lines"))
