"""Typing raw order lines: strict time parse, number casts and derived columns.

Rows whose order time text is not exactly ``yyyy-MM-dd HH:mm:ss`` naming a real calendar
time are not typed; :func:`bad_order_dates` lists them as a quarantine so that typed rows
plus quarantined rows are exactly the input rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specguard.functions.columns import strip_ws
from specguard.schema import TYPED_COLUMNS

_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_EPOCH = "1970-01-01 00:00:00"


def parsed_ts(order_date: Column) -> Column:
    """Strictly parsed order time (timestamp without zone), null when not parseable."""
    return F.when(
        order_date.rlike(_TS_PATTERN),
        order_date.try_cast("timestamp_ntz"),
    )


def lines_between(raw: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Raw rows whose order time text lies on the days first to last. The text sorts like the
    time it names, so this filter reaches the scan; texts in another form are not typed anyway."""
    text = F.col("order_date")
    return raw.filter((text >= F.lit(first.isoformat())) & (text < F.lit((last + dt.timedelta(days=1)).isoformat())))


def epoch_days(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 divided by 86400, without any time zone."""
    seconds = F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)
    return seconds.cast("double") / F.lit(86400.0)


def typed_lines(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed order lines (one row per parseable raw row, repeats kept).

    ``extra`` names raw columns carried through unchanged (e.g. ``received_at``).
    A table without ``fraud_check`` (incoming lines) gets a null label column.
    """
    ts = parsed_ts(F.col("order_date"))
    df = raw.withColumn("ts", ts).filter(F.col("ts").isNotNull())
    aff = F.coalesce(F.col("aff_commission"), F.lit(0.0))
    derived = {
        "date": F.to_date(F.col("ts")),
        "time": F.date_format(F.col("ts"), "HH:mm:ss"),
        "timeutc": epoch_days(F.col("ts")),
        "p_quantity": strip_ws(F.col("p_quantity")).try_cast("double"),
        "aff_commission": aff,
        "discount_amount": F.col("offer_price") - F.col("offer_final_price"),
        "aff_est_cost": F.col("offer_final_price") * aff / F.lit(100.0),
    }
    if "fraud_check" not in raw.columns:
        derived["fraud_check"] = F.lit(None).cast("string")
    cols = []
    for c in TYPED_COLUMNS:
        cols.append(derived[c].alias(c) if c in derived else F.col(c))
    return df.select(*cols, *[F.col(c) for c in (extra or [])])


def bad_order_dates(raw: DataFrame) -> DataFrame:
    """Quarantine: raw rows whose order time cannot be parsed strictly, with the reason."""
    ts = parsed_ts(F.col("order_date"))
    return raw.filter(ts.isNull()).select(
        "order_code",
        "item_pk",
        F.col("order_date").alias("raw_order_date"),
        F.when(F.col("order_date").isNull(), F.lit("null")).otherwise(F.lit("format")).alias("reason"),
    )
