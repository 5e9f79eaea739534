"""Feature rows: one row per (as_of, order) with order measures, behaviour profiles of the
order's IP, phone and loyalty card, IP flags and text flags.

Three jobs share the assembly:

* :func:`order_features_daily` - every day of a range against that day's trailing 31-day
  window, all days in one job (:mod:`specguard.operators.rolling`), no loop over days;
* :func:`order_features_month` - the older single fixed window per month;
* :func:`order_features_for_orders` - requested incoming orders against 30 days of history
  plus the incoming lines.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specguard.functions.columns import payment_group
from specguard.operators.measures import (
    dominant_partner,
    fee_expr,
    first_line_agg,
    flag_columns,
    measure_aggs,
    partner_spend,
)
from specguard.operators.profiles import ip_flags, key_profile
from specguard.operators.rolling import profile_columns, rolling_profiles
from specguard.session import discard, stored, stored_in_parts
from specguard.schema import (
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
    INTERNAL_EMAIL_TOKEN,
    NULL_CATEGORY,
    PROFILES,
    WINDOW_DAYS,
)

_SPAN = WINDOW_DAYS - 1
_KEYS = ["as_of", "order_code"]

#: Features of more lines than this are worked out in parts, each with its own orders or keys, for the sake of disk space.
LINES_AT_ONCE = 500_000
#: Every part reads all lines, so there are only a few.
MOST_PARTS = 4


def _order_sums(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Measures and first line per ``keys`` (order plus as_of)."""
    return lines.groupBy(*keys).agg(*measure_aggs(), first_line_agg())


def _order_part(measures: DataFrame, lines: DataFrame, keys: list[str], token: str) -> DataFrame:
    """The rows of :func:`_order_sums` with first-line attributes, flags and the dominant partner."""
    partner = dominant_partner(partner_spend(lines, keys), keys).select(*keys, "aff_partnername")
    part = measures.join(partner, keys, "left")
    return part.select(
        *keys,
        payment_group(F.col("first.paymentmodes")).alias("paymentmodes_group"),
        F.col("first.paymentstatus").alias("paymentstatus"),
        F.col("first.sales_application").alias("sales_application"),
        "aff_partnername",
        fee_expr(F.col("aff_est_cost"), F.col("p_totalorderamount")).alias("aff_commission_fee"),
        *[c for c in measures.columns if c not in keys and c != "first"],
        *flag_columns(token=token),
        F.col("first.ip_address").alias("ip_address"),
        F.col("first.phone_delivery").alias("phone_delivery"),
        F.col("first.loyalty_number").alias("loyalty_number"),
        F.col("first.fraud_check").alias("fraud_check"),
    )


def _with_profile(rows: DataFrame, kind: str, profile: DataFrame) -> DataFrame:
    """Left-join a kind's key profile on (key, as_of).

    The profile side has one row per (key, as_of), so the join never multiplies rows; a
    hot key is spread over its as-of days, and AQE's skew-join split handles what remains.
    """
    return rows.join(profile, [PROFILES[kind][0], "as_of"], "left")


def _finish(rows: DataFrame, label: Column) -> DataFrame:
    """Feature columns of rows with all profiles, with gaps filled: numbers 0, categories '0.0'."""
    df = rows.withColumn("label", label)
    out = []
    types = dict(df.dtypes)
    for c in FEATURE_COLUMNS:
        if c in ("as_of", "order_code"):
            out.append(F.col(c))
        elif c in CATEGORY_COLUMNS:
            out.append(F.coalesce(F.col(c), F.lit(NULL_CATEGORY)).alias(c))
        else:
            t = types[c]
            out.append(F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c))
    return df.select(*out)


def label_from_check() -> Column:
    return F.when(F.col("fraud_check") == "YES", 1).otherwise(0).cast("int")


def with_valid_from(lines: DataFrame, lag_days: int = 0) -> DataFrame:
    """Tag lines with the first as-of day they count for (their date plus ``lag_days``)."""
    return lines.withColumn("valid_from", F.date_add(F.col("date"), lag_days))


def features_for_targets(lines: DataFrame, order_targets: DataFrame, label: Column,
                         token: str = INTERNAL_EMAIL_TOKEN, few: bool = False,
                         wanted: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Feature rows for (order_code, as_of) targets over lines tagged with ``valid_from``.

    An order's lines join its targets on the order code with the window condition
    ``valid_from <= as_of <= date + 30``; key profiles are computed only for the keys and
    days the targets need; where these are ``few``, lines without one of their keys are left out first.
    ``wanted`` may choose among the targets once the address, phone and card of their orders are known.

    Many targets are worked out in steps, one kind of key after the other, and many lines in parts. Each stores its rows
    and frees what it has left on disk before the next begins, so the room needed is that of the largest instead of all.
    """
    t = order_targets.select("order_code", "as_of").distinct()
    parts = 1 if few else max(1, min(MOST_PARTS, math.ceil(lines.count() / LINES_AT_ONCE)))

    def order_rows() -> Iterator[DataFrame]:
        for part in range(parts):
            own, wants = (_part_of(df, F.col("order_code"), part, parts) for df in (lines, t))
            cond = (
                (wants["order_code"] == own["order_code"])
                & (own["valid_from"] <= wants["as_of"])
                & (wants["as_of"] <= F.date_add(own["date"], _SPAN))
            )
            order_lines = wants.join(own, cond, "inner").drop(own["order_code"])
            sums = _order_sums(order_lines, _KEYS)
            if not few:
                sums = stored(sums)
            yield _order_part(sums, order_lines, _KEYS, token)
            discard(sums)

    # One row per (as_of, order): small next to the lines.
    rows = stored_in_parts(order_rows())
    if wanted is not None:
        rows = stored(wanted(rows))
    if few:
        return _finish(_profiled(rows, lines, list(PROFILES), few)[0], label)

    def profiled_rows(rows: DataFrame, kind: str) -> Iterator[DataFrame]:
        # Orders without a key are spread over the parts by their code.
        dealt_by = F.coalesce(PROFILES[kind][0], "order_code")
        for part in range(parts):
            joined, profiles = _profiled(*(_part_of(df, dealt_by, part, parts) for df in (rows, lines)), [kind], few)
            yield _finish(joined, label) if kind == list(PROFILES)[-1] else joined
            discard(profiles)

    for kind in PROFILES:
        before, rows = rows, stored_in_parts(profiled_rows(rows, kind))
        discard(before)
    return rows


def _part_of(df: DataFrame, key: Column, part: int, parts: int) -> DataFrame:
    """The rows whose key falls to a part.

    The hash isn't the one that shuffles deal by, or a part would reach only a few of the tasks."""
    return df if parts == 1 else df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part)


def _profiled(rows: DataFrame, lines: DataFrame, kinds: list[str], few: bool) -> tuple[DataFrame, DataFrame]:
    """Rows with the profiles of their keys of these kinds, and the stored profiles that they are read from."""
    targets = reduce(DataFrame.unionByName, [
        rows.select(F.lit(kind).alias("kind"), F.col(PROFILES[kind][0]).alias("k"), "as_of").filter(F.col("k").isNotNull())
        for kind in kinds])
    # One row per (key kind, key, as_of) the orders need.
    profiles = stored(rolling_profiles(lines, targets, kinds, few))
    for kind in kinds:
        rows = _with_profile(rows, kind, profile_columns(profiles, kind, with_ip_flags=kind == "ip"))
    return rows, profiles


def order_features_daily(typed: DataFrame, first_day: dt.date, last_day: dt.date,
                         token: str = INTERNAL_EMAIL_TOKEN) -> DataFrame:
    """One feature row per (as_of D, order) for every order with a line dated D in the range,
    computed over typed lines dated D-30..D."""
    lines = with_valid_from(
        typed.filter(F.col("date").between(F.lit(first_day - dt.timedelta(days=_SPAN)), F.lit(last_day)))
    )
    targets = lines.filter(F.col("date").between(F.lit(first_day), F.lit(last_day))).select(
        "order_code", F.col("date").alias("as_of")
    )
    return features_for_targets(lines, targets, label_from_check(), token)


def touched_by(new_lines: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Chooses the (as_of, order) rows whose features new lines can change.

    These have a new line in their window, dated as_of-30 to as_of, of the same order or with the order's address,
    phone or card. A key's new days come as one row, so that a busy key multiplies no rows."""
    columns = ["order_code", *(key for key, _ in PROFILES.values())]
    keys = F.inline(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("k")) for c in columns]))
    days = new_lines.select("date", keys).where("k is not null").groupBy("kind", "k").agg(F.collect_set("date").alias("days"))

    def wanted(rows: DataFrame) -> DataFrame:
        reached = F.exists("days", lambda day: F.col("as_of").between(day, F.date_add(day, _SPAN)))
        hit = rows.select("as_of", F.col("order_code").alias("code"), keys).join(days, ["kind", "k"]).where(reached)
        return rows.join(hit.select("as_of", F.col("code").alias("order_code")).distinct(), _KEYS, "left_semi")

    return wanted


def changed_features(history: Callable[[dt.date, dt.date], DataFrame], new_lines: DataFrame,
                     token: str = INTERNAL_EMAIL_TOKEN) -> DataFrame:
    """The rows of :func:`order_features_daily` that differ, or may differ, once new lines have joined the history.

    ``history`` reads the typed history lines from one day to another: only days that share a window with a new
    line are read. Without new lines there are no rows."""
    first, last = new_lines.agg(F.min("date"), F.max("date")).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    start, end = first - dt.timedelta(days=_SPAN), last + dt.timedelta(days=_SPAN)
    old = history(start, end)
    lines = with_valid_from(old.unionByName(new_lines.select(*old.columns)))
    targets = lines.filter(F.col("date") >= F.lit(first)).select("order_code", F.col("date").alias("as_of"))
    return features_for_targets(lines, targets, label_from_check(), token, few=True, wanted=touched_by(new_lines))


def month_window(typed: DataFrame, as_of: dt.date) -> DataFrame:
    """Lines dated as_of-30 up to, not including, the first day of as_of's month."""
    start = as_of - dt.timedelta(days=_SPAN)
    return typed.filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(as_of.replace(day=1))))


def order_features_month(typed: DataFrame, as_of: dt.date, token: str = INTERNAL_EMAIL_TOKEN) -> DataFrame:
    """One feature row per order with a line in the single monthly window (as_of column = as_of)."""
    w = month_window(typed, as_of).withColumn("as_of", F.lit(as_of))
    rows = _order_part(_order_sums(w, _KEYS), w, _KEYS, token)
    start = as_of - dt.timedelta(days=_SPAN)
    lit_as_of = F.lit(as_of)
    ip = key_profile(w, "ip").join(ip_flags(w, start), "ip_address", "left").withColumn("as_of", lit_as_of)
    rows = _with_profile(rows, "ip", ip)
    for kind in ("phone", "loyalty"):
        rows = _with_profile(rows, kind, key_profile(w, kind).withColumn("as_of", lit_as_of))
    return _finish(rows, label_from_check())


def latest_incoming(typed_new: DataFrame) -> DataFrame:
    """Incoming lines with redeliveries collapsed: one row per item_pk, the latest
    received_at; copies arriving at the same instant are ordered by order time, then by
    the remaining columns, so the choice is deterministic."""
    rest = [c for c in typed_new.columns if c not in ("item_pk", "received_at", "ts")]
    latest = typed_new.groupBy("item_pk").agg(F.max(F.struct("received_at", "ts", *rest)).alias("r"))
    return latest.select("item_pk", "r.*").select(*typed_new.columns)


def order_features_for_orders(history: Callable[[dt.date, dt.date], DataFrame], typed_new: DataFrame, requested: DataFrame,
                              token: str = INTERNAL_EMAIL_TOKEN) -> DataFrame:
    """Feature rows of requested incoming orders.

    D = date of the order's earliest incoming line; the window holds history lines dated
    D-30..D-1 and incoming lines dated D-30..D (history lines count from the day after
    their date, incoming lines from their own date). Label is 0. ``history`` reads the typed
    history lines from one day to another, so that only days that some window reaches are read.
    """
    incoming = latest_incoming(typed_new).drop("received_at")
    req = requested.select("order_code").distinct()
    targets = (
        incoming.join(req, "order_code", "left_semi")
        .groupBy("order_code")
        .agg(F.min("date").alias("as_of"))
    )
    lo, hi = targets.agg(F.min("as_of"), F.max("as_of")).first()
    if lo is None:
        lo = hi = dt.date(1970, 1, 1)
    first = lo - dt.timedelta(days=_SPAN)
    hist = with_valid_from(history(first, hi), 1)
    new = with_valid_from(incoming.filter(F.col("date").between(F.lit(first), F.lit(hi))))
    return features_for_targets(hist.unionByName(new), targets, F.lit(0), token, few=True)
