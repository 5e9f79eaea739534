"""How far the distribution of each feature has moved between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specguard.operators.running import running_totals


def feature_distances(values: DataFrame, digits: int = 6) -> DataFrame:
    """Means and distance of each feature's values before and after.

    ``values`` has rows ``feature_name``, ``value`` and ``after``. The distance is the largest difference, over all
    numbers, between the shares of either side's values up to that number: 0 for equal distributions, 1 for
    values that don't overlap. Values are rounded to ``digits`` first, and counted before they are summed up in
    order, so a feature with very many values is spread over all tasks. Empty if a side has no rows.
    """
    side = {name: F.when(F.col("after") == after, F.col("value")) for name, after in (("before", False), ("after", True))}
    rounded = F.round("value", digits) + F.lit(0.0)
    counts = values.groupBy("feature_name", rounded.alias("rounded")).agg(
        *[F.count(x).alias(f"n_{name}") for name, x in side.items()],
        *[F.coalesce(F.sum(x), F.lit(0.0)).alias(f"sum_{name}") for name, x in side.items()],
    )
    summed = running_totals(counts, F.col("rounded"), ["n_before", "n_after"], ["feature_name"]).where("n_before_total > 0 and n_after_total > 0")
    share = {name: F.col(f"n_{name}_upto") / F.col(f"n_{name}_total") for name in side}
    return summed.groupBy("feature_name").agg(
        *[(F.sum(f"sum_{name}") / F.max(f"n_{name}_total")).alias(f"mean_{name}") for name in side],
        F.max(F.abs(share["before"] - share["after"])).alias("distance"),
    )
