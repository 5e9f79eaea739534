"""Batch queries over a data folder: each takes ``(spark, data_dir)`` plus optional parameters.

Parameters left out default to the data itself: ``as_of`` / ``run_date`` to the latest
order day of the history, day ranges to the whole history, so every query reads its whole
tables.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specguard.functions.columns import strip_ws
from specguard.operators import measures as M
from specguard.operators import profiles as P
from specguard.plans import features as FT
from specguard.schema import PROFILES, WINDOW_DAYS
from specguard.sources.tables import read_table, table_path
from specguard.sources.typed import bad_order_dates, lines_between, typed_lines

_SPAN = WINDOW_DAYS - 1


# ---------------------------------------------------------------- inputs and defaults

def typed_history(spark: SparkSession, data_dir: str, first: dt.date | None = None,
                  last: dt.date | None = None) -> DataFrame:
    """Typed order history; with ``first`` and ``last`` only those days are read."""
    raw = read_table(spark, data_dir, "order_lines")
    return typed_lines(raw if first is None or last is None else lines_between(raw, first, last))


def typed_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_lines(read_table(spark, data_dir, "new_order_lines"), extra=["received_at"])


def requested_codes(spark: SparkSession, data_dir: str, route: str | None = None) -> DataFrame:
    """Order codes of score requests with surrounding white space removed."""
    req = read_table(spark, data_dir, "score_requests")
    if route is not None:
        req = req.filter(F.col("route") == route)
    return req.select(strip_ws(F.col("order_code")).alias("order_code"), *[c for c in req.columns if c != "order_code"])


def history_days(spark: SparkSession, data_dir: str) -> tuple[dt.date, dt.date]:
    """First and last order day of the typed history (one small aggregate)."""
    lo, hi = typed_history(spark, data_dir).agg(F.min("date"), F.max("date")).first()
    return lo, hi


def default_as_of(spark: SparkSession, data_dir: str, as_of: dt.date | None) -> dt.date:
    return as_of if as_of is not None else history_days(spark, data_dir)[1]


def default_range(spark: SparkSession, data_dir: str, first_day: dt.date | None,
                  last_day: dt.date | None) -> tuple[dt.date, dt.date]:
    if first_day is None or last_day is None:
        lo, hi = history_days(spark, data_dir)
        first_day = first_day or lo
        last_day = last_day or hi
    return first_day, last_day


# ---------------------------------------------------------------- typing and scans

def typed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_history(spark, data_dir)


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_order_dates(read_table(spark, data_dir, "order_lines"))


def scan_items_b2c(spark: SparkSession, data_dir: str) -> DataFrame:
    t = typed_history(spark, data_dir)
    return t.filter((F.col("order_customer_type") == "B2C") & (F.col("order_status") != "NEW"))


def scan_items_by_date(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                       date_to: dt.date | None = None) -> DataFrame:
    """Lines with date_from <= date < date_to (default: the whole history)."""
    if date_from is None or date_to is None:
        lo, hi = history_days(spark, data_dir)
        date_from = date_from or lo
        date_to = date_to or hi + dt.timedelta(days=1)
    return typed_history(spark, data_dir, date_from, date_to - dt.timedelta(days=1))


def scan_items_last_month(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Lines with run_date - 30 <= date < run_date (default run date: day after the history)."""
    if run_date is None:
        run_date = history_days(spark, data_dir)[1] + dt.timedelta(days=1)
    return typed_history(spark, data_dir, run_date - dt.timedelta(days=30), run_date - dt.timedelta(days=1))


# ---------------------------------------------------------------- per-order operators

def payment_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.payment_groups(read_table(spark, data_dir, "order_lines"))


def order_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.order_measures(typed_history(spark, data_dir))


def aff_commission_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.aff_commission_fee(typed_history(spark, data_dir))


def order_flags(spark: SparkSession, data_dir: str, token: str | None = None) -> DataFrame:
    t = typed_history(spark, data_dir)
    return M.order_flags(t) if token is None else M.order_flags(t, token)


def distinct_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_dims(typed_history(spark, data_dir))


def dim_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_consistency(typed_history(spark, data_dir))


def partner_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.partner_spend(typed_history(spark, data_dir))


def dominant_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dominant_partner(M.partner_spend(typed_history(spark, data_dir)))


DEFAULT_DISTINCT_COLUMNS = [
    "code2_main", "code5_main", "offer_code", "email_account", "ip_address", "phone_delivery",
    "loyalty_number", "ward",
]


def distinct_with_null(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return M.distinct_counts(typed_history(spark, data_dir), columns or DEFAULT_DISTINCT_COLUMNS)


# ---------------------------------------------------------------- single-window profiles

def _window(spark: SparkSession, data_dir: str, as_of: dt.date | None) -> tuple[DataFrame, dt.date]:
    a = default_as_of(spark, data_dir, as_of)
    return typed_history(spark, data_dir, P.window_start(a), a), a


def ip_profile(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return P.key_profile(_window(spark, data_dir, as_of)[0], "ip")


def phone_profile(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return P.key_profile(_window(spark, data_dir, as_of)[0], "phone")


def loyalty_profile(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return P.key_profile(_window(spark, data_dir, as_of)[0], "loyalty")


def ip_profile_approx(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                      rsd: float = 0.01) -> DataFrame:
    return P.key_profile(_window(spark, data_dir, as_of)[0], "ip", approx_rsd=rsd)


def std_time(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return P.std_time(_window(spark, data_dir, as_of)[0])


def ip_daily_counts(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return P.ip_daily_counts(_window(spark, data_dir, as_of)[0])


def ip_calendar_fill(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    w, a = _window(spark, data_dir, as_of)
    return P.ip_calendar_fill(w, a)


def ip_suspect_30(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return P.ip_suspect_30(_window(spark, data_dir, as_of)[0])


def ip_suspect_week(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    w, a = _window(spark, data_dir, as_of)
    return P.ip_suspect_week(w, P.window_start(a))


# ---------------------------------------------------------------- many-day features

def ip_profile_daily_range(spark: SparkSession, data_dir: str, first_day: dt.date | None = None,
                           last_day: dt.date | None = None) -> DataFrame:
    """IP profile and flags for every (day, IP ordering that day) of the range, one job."""
    from specguard.operators.rolling import rolling_profile

    first_day, last_day = default_range(spark, data_dir, first_day, last_day)
    lines = FT.with_valid_from(typed_history(spark, data_dir, first_day - dt.timedelta(days=_SPAN), last_day))
    targets = lines.filter(F.col("date").between(F.lit(first_day), F.lit(last_day))).select(
        "ip_address", F.col("date").alias("as_of")
    )
    prof = rolling_profile(lines, targets, "ip", with_ip_flags=True)
    key, attrs = PROFILES["ip"]
    cols = ["as_of", key] + [f"ip_{a}" for a in attrs] + ["ip_std_timeutc"]
    flags = [c for c in prof.columns if c.startswith("ip_suspect")]
    return prof.select(*cols, *flags)


def order_features_daily(spark: SparkSession, data_dir: str, first_day: dt.date | None = None,
                         last_day: dt.date | None = None) -> DataFrame:
    first_day, last_day = default_range(spark, data_dir, first_day, last_day)
    typed = typed_history(spark, data_dir, first_day - dt.timedelta(days=_SPAN), last_day)
    return FT.order_features_daily(typed, first_day, last_day)


def order_features_month(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Monthly-window features; the default as_of is the run date after the history, so the
    window is the last history month."""
    a = as_of if as_of is not None else history_days(spark, data_dir)[1] + dt.timedelta(days=1)
    return FT.order_features_month(typed_history(spark, data_dir, a - dt.timedelta(days=_SPAN), a), a)
