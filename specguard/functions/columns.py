"""Column expressions shared by the jobs: all native Spark expressions, no Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from specguard.schema import INTERNAL_EMAIL_TOKEN, PAYMENT_RULES

# White space removed around request codes and quantities: space, tab, CR, LF.
_WS = " \t\r\n"


def strip_ws(c: Column) -> Column:
    """Remove surrounding spaces, tabs and line breaks."""
    return F.trim(c, F.lit(_WS))


def payment_group(mode: Column) -> Column:
    """Group a raw payment mode by the ordered, case-sensitive text rules."""
    expr = None
    for text, test, group in PAYMENT_RULES:
        cond = mode.startswith(text) if test == "prefix" else mode.contains(text)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(mode)


def distinct_with_null(c: Column) -> Column:
    """Distinct count where a null counts as one extra value."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def eq_flag(a: Column, b: Column) -> Column:
    """1 when both sides are equal and not null, else 0."""
    return F.coalesce(a == b, F.lit(False)).cast("int")


def internal_email_flag(email: Column, token: str = INTERNAL_EMAIL_TOKEN) -> Column:
    """1 when the lower-cased address contains the internal domain token."""
    return F.coalesce(F.lower(email).contains(token.lower()), F.lit(False)).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(num, den)


def day_number(d: Column) -> Column:
    """Days since 1970-01-01 of a date column."""
    return F.datediff(d, F.lit("1970-01-01").cast("date"))
