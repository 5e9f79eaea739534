"""Per-order operators: measures, affiliate fee, text-match flags, order attributes, partners.

Every operator is one ``groupBy`` over typed lines (partial aggregation before the
shuffle), keyed by the order plus any extra keys the caller passes (the daily feature job
groups by ``(as_of, order_code)`` with the same expressions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specguard.functions.columns import (
    distinct_with_null,
    eq_flag,
    internal_email_flag,
    payment_group,
    safe_ratio,
)
from specguard.schema import (
    INTERNAL_EMAIL_TOKEN,
    ORDER_ATTRIBUTES,
    ORDER_AVERAGES,
    ORDER_DISTINCT,
    ORDER_MEASURE_COLUMNS,
    ORDER_SUMS,
)

# Attributes read from an order's first line by (ts, item_pk).
FIRST_LINE_ATTRIBUTES = [
    "paymentmodes", "paymentstatus", "sales_application", "email_account", "email_delivery",
    "loyalty_account", "loyalty_number", "ip_address", "phone_delivery", "fraud_check",
]


def measure_aggs() -> list[Column]:
    """Sums, averages and null-inclusive distinct counts of an order's lines.

    An order has few lines, so its values are gathered in small sets: counting distinct values apart would
    send every line several times."""
    aggs = []
    for c in ORDER_MEASURE_COLUMNS:
        if c in ORDER_SUMS:
            aggs.append(F.coalesce(F.sum(c), F.lit(0.0)).alias(c))
        else:
            aggs.append(F.avg(c).alias(c))
    assert set(ORDER_SUMS) | set(ORDER_AVERAGES) == set(ORDER_MEASURE_COLUMNS)
    for out, src in ORDER_DISTINCT.items():
        some_null = F.max(F.when(F.col(src).isNull(), 1).otherwise(0))
        aggs.append((F.size(F.collect_set(src)) + some_null).cast("bigint").alias(out))
    return aggs


def first_line_agg() -> Column:
    """The order's first line by (ts, item_pk), as a struct of its attributes."""
    return F.min(F.struct("ts", "item_pk", *FIRST_LINE_ATTRIBUTES)).alias("first")


def order_measures(typed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["order_code"]
    return typed.groupBy(*keys).agg(*measure_aggs())


def fee_expr(cost: Column, amount: Column) -> Column:
    """Expected affiliate cost as a percentage of the order amount; 0 when undefined."""
    return F.coalesce(safe_ratio(cost * F.lit(100.0), amount), F.lit(0.0))


def aff_commission_fee(typed: DataFrame) -> DataFrame:
    agg = typed.groupBy("order_code").agg(
        F.coalesce(F.sum("aff_est_cost"), F.lit(0.0)).alias("aff_est_cost"),
        F.avg("p_totalorderamount").alias("p_totalorderamount"),
    )
    return agg.withColumn(
        "aff_commission_fee", fee_expr(F.col("aff_est_cost"), F.col("p_totalorderamount"))
    )


def flag_columns(first: str = "first", cost: str = "aff_est_cost",
                 token: str = INTERNAL_EMAIL_TOKEN) -> list[Column]:
    """Text-match flags of an order from its first-line struct and summed affiliate cost."""
    def f(name: str) -> Column:
        return F.col(f"{first}.{name}")

    return [
        eq_flag(f("loyalty_account"), f("loyalty_number")).alias("is_loyalty_match"),
        F.when(F.col(cost) > 0, 1).otherwise(0).alias("is_aff_use"),
        eq_flag(F.lower(f("email_account")), F.lower(f("email_delivery"))).alias("is_match_email"),
        internal_email_flag(f("email_account"), token).alias("is_internal_email_account"),
    ]


def order_flags(typed: DataFrame, token: str = INTERNAL_EMAIL_TOKEN) -> DataFrame:
    agg = typed.groupBy("order_code").agg(
        first_line_agg(), F.coalesce(F.sum("aff_est_cost"), F.lit(0.0)).alias("aff_est_cost")
    )
    return agg.select(
        "order_code",
        payment_group(F.col("first.paymentmodes")).alias("payment_group"),
        *flag_columns(token=token),
    )


def payment_groups(typed_or_raw: DataFrame) -> DataFrame:
    """One row per distinct payment mode (null included) with its group."""
    modes = typed_or_raw.select("paymentmodes").distinct()
    return modes.select("paymentmodes", payment_group(F.col("paymentmodes")).alias("payment_group"))


def distinct_dims(typed: DataFrame) -> DataFrame:
    """One row per distinct tuple of order-level attributes."""
    return typed.select(*ORDER_ATTRIBUTES).distinct()


def dim_consistency(typed: DataFrame) -> DataFrame:
    """Orders whose attribute tuples differ across lines; must be empty for feature jobs."""
    return (
        distinct_dims(typed)
        .groupBy("order_code")
        .agg(F.count(F.lit(1)).alias("n_variants"))
        .filter(F.col("n_variants") > 1)
    )


def partner_spend(typed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["order_code"]
    return (
        typed.filter(F.col("aff_partnername").isNotNull())
        .groupBy(*keys, "aff_partnername")
        .agg(F.coalesce(F.sum("aff_est_cost"), F.lit(0.0)).alias("cost"))
    )


def dominant_partner(spend: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Partner with the largest cost per order; ties go to the name sorting first.

    Expressed as an aggregate (the minimum of ``(-cost, name)``) instead of a window so
    the choice is combined map-side like any other aggregate.
    """
    keys = keys or ["order_code"]
    pick = F.min(F.struct((-F.col("cost")).alias("neg_cost"), F.col("aff_partnername").alias("name")))
    return spend.groupBy(*keys).agg(pick.alias("p")).select(
        *keys, F.col("p.name").alias("aff_partnername"), (-F.col("p.neg_cost")).alias("cost")
    )


def distinct_counts(typed: DataFrame, columns: list[str]) -> DataFrame:
    """Null-inclusive distinct count of each named column, one row per column."""
    row = typed.agg(*[distinct_with_null(F.col(c)).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return row.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, n_distinct)")
