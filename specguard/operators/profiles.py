"""Behaviour profiles of IP addresses, delivery phones and loyalty cards over one window.

All operators take typed lines already restricted to the window (see :func:`window_lines`)
and aggregate with one ``groupBy`` per key; distinct counts treat a null as one extra
value. Hot keys (a carrier NAT address can carry a tenth of all lines) are handled by
partial aggregation: every aggregate here is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specguard.functions.columns import distinct_with_null
from specguard.schema import (
    IP_SUSPECT_THRESHOLDS,
    IP_WEEK_BLOCKS,
    IP_WEEK_THRESHOLD,
    PROFILES,
    WINDOW_DAYS,
)


def window_start(as_of: dt.date) -> dt.date:
    return as_of - dt.timedelta(days=WINDOW_DAYS - 1)


def window_lines(typed: DataFrame, as_of: dt.date) -> DataFrame:
    """Typed lines dated as_of-30 .. as_of (31 days, inclusive)."""
    return typed.filter(F.col("date").between(F.lit(window_start(as_of)), F.lit(as_of)))


def key_profile(lines: DataFrame, kind: str, approx_rsd: float | None = None) -> DataFrame:
    """Per key of ``kind`` ('ip', 'phone', 'loyalty'): distinct counts and time spread.

    With ``approx_rsd`` the distinct counts come from HyperLogLog sketches with at most that relative
    standard deviation. A sketch of few values is small and exact. A null still counts as one extra value.
    """
    key, attrs = PROFILES[kind]
    aggs = []
    for suffix, src in attrs.items():
        c = F.col(src)
        if approx_rsd is None:
            agg = distinct_with_null(c)
        else:
            registers = max(4, math.ceil(2 * math.log2(1.04 / approx_rsd)))
            sketch = F.hll_sketch_agg(c.cast("string"), F.lit(registers))
            agg = F.hll_sketch_estimate(sketch) + F.max(F.when(c.isNull(), 1).otherwise(0))
        aggs.append(agg.cast("bigint").alias(f"{kind}_{suffix}"))
    aggs.append(F.stddev_samp("timeutc").alias(f"{kind}_std_timeutc"))
    return lines.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def std_time(lines: DataFrame) -> DataFrame:
    """Line count and sample standard deviation of order times per IP, phone and card, in one pass over the lines."""
    keys = F.array(*[F.struct(F.lit(kind).alias("key_type"), F.col(key).alias("key")) for kind, (key, _) in PROFILES.items()])
    keyed = lines.select("timeutc", F.inline(keys)).where("key is not null")
    return keyed.groupBy("key_type", "key").agg(
        F.count(F.lit(1)).alias("n_lines"), F.stddev_samp("timeutc").alias("std_timeutc"))


def ip_daily_counts(lines: DataFrame) -> DataFrame:
    """Lines (not orders) per IP address and day."""
    return (
        lines.filter(F.col("ip_address").isNotNull())
        .groupBy("ip_address", "date")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def ip_calendar_fill(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily line counts per IP for every day of the window, zero on days without lines.

    The calendar is a fixed 31-element array exploded per IP (no cross join with a
    table); counts are joined back on (ip, date).
    """
    counts = ip_daily_counts(lines)
    calendar = F.sequence(F.lit(window_start(as_of)), F.lit(as_of))
    ips = counts.select("ip_address").distinct()
    grid = ips.select("ip_address", F.explode(calendar).alias("date"))
    return grid.join(counts, ["ip_address", "date"], "left").select(
        "ip_address", "date", F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")
    )


def ip_suspect_30(lines: DataFrame) -> DataFrame:
    """IP line count in the window and the four threshold flags."""
    counts = (
        lines.filter(F.col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    flags = [(F.col("n_lines") >= k).cast("int").alias(f"ip_suspect_30_{k}") for k in IP_SUSPECT_THRESHOLDS]
    return counts.select("ip_address", "n_lines", *flags)


def week_flag_columns(block_sums: list[str]) -> list:
    """Weekly flags from per-block line counts: flag per block, number flagged, any flagged."""
    flags = [
        F.coalesce((F.col(b) >= IP_WEEK_THRESHOLD).cast("int"), F.lit(0)).alias(f"ip_suspect_week{i}")
        for i, b in enumerate(block_sums)
    ]
    num = sum((F.coalesce((F.col(b) >= IP_WEEK_THRESHOLD).cast("int"), F.lit(0)) for b in block_sums), F.lit(0))
    return flags + [num.cast("int").alias("ip_suspect_week_num"), (num > 0).cast("int").alias("ip_suspect_week")]


def ip_suspect_week(lines: DataFrame, start: dt.date) -> DataFrame:
    """Flags for IPs with at least five lines in one of the four 7-day blocks from ``start``."""
    day = F.datediff(F.col("date"), F.lit(start))
    block = F.floor(day / F.lit(7)).cast("int")
    sums = [
        F.sum(F.when(block == i, 1).otherwise(0)).alias(f"_b{i}") for i in range(IP_WEEK_BLOCKS)
    ]
    agg = lines.filter(F.col("ip_address").isNotNull()).groupBy("ip_address").agg(*sums)
    return agg.select("ip_address", *week_flag_columns([f"_b{i}" for i in range(IP_WEEK_BLOCKS)]))


def ip_flags(lines: DataFrame, start: dt.date) -> DataFrame:
    """30-day and weekly IP flags in one aggregation (used by the single-window feature job)."""
    day = F.datediff(F.col("date"), F.lit(start))
    block = F.floor(day / F.lit(7)).cast("int")
    sums = [F.count(F.lit(1)).alias("n_lines")] + [
        F.sum(F.when(block == i, 1).otherwise(0)).alias(f"_b{i}") for i in range(IP_WEEK_BLOCKS)
    ]
    agg = lines.filter(F.col("ip_address").isNotNull()).groupBy("ip_address").agg(*sums)
    flags30 = [(F.col("n_lines") >= k).cast("int").alias(f"ip_suspect_30_{k}") for k in IP_SUSPECT_THRESHOLDS]
    return agg.select("ip_address", *flags30, *week_flag_columns([f"_b{i}" for i in range(IP_WEEK_BLOCKS)]))
