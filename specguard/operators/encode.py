"""Encoding feature rows into named numeric features, scaling, and train/test/fold splits.

Category levels are learned once from the training rows (a small, bounded set: payment
groups, statuses, channels, partners) and become fixed ``when`` columns; everything else
is a plain column expression, so encoding and scaling stay inside whole-stage codegen.
Long form ``(as_of, order_code, feature_name, value)`` is produced by ``unpivot``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specguard.schema import CATEGORY_COLUMNS, NUMERIC_FEATURES

_ROW_KEYS = ["as_of", "order_code"]


def one_hot_levels(features: DataFrame) -> DataFrame:
    """(column_name, level, feature_name, position) for every category level seen."""
    parts = [
        features.select(F.lit(c).alias("column_name"), F.col(c).alias("level"), F.lit(i).alias("_ci")).distinct()
        for i, c in enumerate(CATEGORY_COLUMNS)
    ]
    levels = parts[0]
    for p in parts[1:]:
        levels = levels.unionByName(p)
    w = Window.orderBy("_ci", "level")
    return levels.select(
        "column_name",
        "level",
        F.concat(F.col("column_name"), F.lit("_"), F.col("level")).alias("feature_name"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def collect_levels(levels: DataFrame) -> list[tuple[str, str, str]]:
    """The learned levels as (column_name, level, feature_name), in position order.

    The level table is bounded by the number of category values (tens), so it is fetched
    to build the indicator expressions - the way a fitted string indexer keeps its labels.
    """
    rows = levels.orderBy("position").collect()
    return [(r["column_name"], r["level"], r["feature_name"]) for r in rows]


def feature_list(levels: list[tuple[str, str, str]]) -> list[str]:
    """Ordered feature names: numeric features, then one indicator per learned level."""
    return list(NUMERIC_FEATURES) + [f for _, _, f in levels]


def encode_wide(features: DataFrame, levels: list[tuple[str, str, str]], keep: list[str] | None = None) -> DataFrame:
    """Feature rows with numbers as doubles and one 0/1 column per learned level.

    Feature columns are named ``f_0``, ``f_1``, ... in the order of :func:`feature_list`, since levels may
    differ only in case, which column names can't."""
    keep = keep if keep is not None else _ROW_KEYS + ["label"]
    cols: list[Column] = [F.col(k) for k in keep]
    values = [F.col(c).cast("double") for c in NUMERIC_FEATURES]
    values += [F.when(F.col(c) == F.lit(level), 1.0).otherwise(0.0) for c, level, _ in levels]
    return features.select(*cols, *[v.alias(f"f_{i}") for i, v in enumerate(values)])


def to_long(wide: DataFrame, names: list[str], ids: list[str] | None = None, values: dict[str, str] | None = None) -> DataFrame:
    """Turn feature columns ``f_0``, ``f_1``, ... with these names into rows (ids..., feature_name, value).

    ``values`` may name other columns, with the letter that their feature columns begin with."""
    ids = ids if ids is not None else _ROW_KEYS
    values = values or {"value": "f"}
    pairs = [F.struct(F.lit(n).alias("feature_name"), *[F.col(f"{letter}_{i}").alias(c) for c, letter in values.items()])
             for i, n in enumerate(names)]
    return wide.select(*ids, F.inline(F.array(*pairs)))


def one_hot_encode(features: DataFrame, levels: list[tuple[str, str, str]]) -> DataFrame:
    wide = encode_wide(features, levels, keep=_ROW_KEYS)
    return to_long(wide, feature_list(levels))


def align_schema(features: DataFrame, levels: list[tuple[str, str, str]], ids: list[str] | None = None) -> DataFrame:
    """Project scoring rows onto the training feature list: absent levels are 0 and levels
    seen only at scoring produce nothing (they are simply not in the list)."""
    ids = ids if ids is not None else ["order_code"]
    wide = encode_wide(features, levels, keep=ids)
    names = feature_list(levels)
    return to_long(wide, names, ids).withColumn("value", F.coalesce("value", F.lit(0.0)))


# ---------------------------------------------------------------- scaling

def fit_minmax(long: DataFrame) -> DataFrame:
    """Fitted scaler: (feature_name, lo, hi) over all rows."""
    return long.groupBy("feature_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))


def minmax_expr(x: Column, lo: Column, hi: Column) -> Column:
    """-1 + 2 (x - lo) / (hi - lo); -1 for a constant feature; no clipping."""
    return F.when(hi == lo, F.lit(-1.0)).otherwise(F.lit(-1.0) + F.lit(2.0) * (x - lo) / (hi - lo))


def apply_minmax(long: DataFrame, scaler: DataFrame) -> DataFrame:
    """Scale long rows with a fitted scaler (one row per feature: broadcast, bounded by the
    feature list)."""
    j = long.join(F.broadcast(scaler), "feature_name", "left")
    return j.select(*[c for c in long.columns if c != "value"],
                    minmax_expr(F.col("value"), F.col("lo"), F.col("hi")).alias("value"))


def apply_minmax_wide(wide: DataFrame, scaler_rows: list, names: list[str]) -> DataFrame:
    """Scale wide feature columns with scaler rows fetched as (feature_name, lo, hi)."""
    fit = {r[0]: (r[1], r[2]) for r in scaler_rows}
    cols = []
    for c in wide.columns:
        if c in fit:
            lo, hi = fit[c]
            x = F.col(f"`{c}`")
            if lo is None or hi is None or hi == lo:
                cols.append(F.lit(-1.0).alias(c))
            else:
                cols.append((F.lit(-1.0) + F.lit(2.0) * (x - F.lit(lo)) / F.lit(hi - lo)).alias(c))
        elif c in names:
            cols.append(F.lit(-1.0).alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    return wide.select(*cols)


def _per_feature(wide: DataFrame, names: list[str], figures: Callable[[Column], dict[str, Column]], at_once: int) -> DataFrame:
    """One row per named column with these aggregates of it (no unpivot, no join).

    Spark compiles only aggregates with up to 100 running values, and is several times slower with more. So the columns
    are aggregated ``at_once`` at a time. Each part reads just its own columns, and the parts run side by side."""
    parts = []
    for first in range(0, len(names), at_once):
        found = {n: figures(F.col(f"`{n}`")) for n in names[first:first + at_once]}
        row = wide.agg(*[v.alias(f"{s}__{i}") for i, f in enumerate(found.values()) for s, v in f.items()])
        stacked = [F.struct(F.lit(n).alias("feature_name"), *[F.col(f"{s}__{i}").alias(s) for s in f])
                   for i, (n, f) in enumerate(found.items())]
        parts.append(row.select(F.inline(F.array(*stacked))))
    return reduce(DataFrame.unionByName, parts)


def fit_minmax_wide(wide: DataFrame, names: list[str]) -> DataFrame:
    """Fitted scaler from wide rows."""
    return _per_feature(wide, names, lambda x: {"lo": F.min(x), "hi": F.max(x)}, 40)


def corr_wide(wide: DataFrame, names: list[str], label: str = "label") -> DataFrame:
    """Pearson correlation of every named column with the label; 0 where undefined (constant column or label)."""
    y = F.col(label).cast("double")
    found = _per_feature(wide, names, lambda x: {"cov": F.covar_pop(x, y), "sx": F.stddev_pop(x), "sy": F.stddev_pop(y)}, 12)
    corr = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    return found.select("feature_name", F.coalesce(F.when(~F.isnan(corr), corr), F.lit(0.0)).alias("correlation"))


def fit_standard(long: DataFrame) -> DataFrame:
    return long.groupBy("feature_name").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s"))


def apply_standard(long: DataFrame, fit: DataFrame) -> DataFrame:
    j = long.join(F.broadcast(fit), "feature_name", "left")
    s = F.when((F.col("s") == 0) | F.col("s").isNull(), F.lit(1.0)).otherwise(F.col("s"))
    return j.select(*[c for c in long.columns if c != "value"], ((F.col("value") - F.col("m")) / s).alias("value"))


# ---------------------------------------------------------------- splits

def order_hash(seed: int) -> Column:
    """Deterministic 64-bit hash of the order code and a seed: whole orders move together."""
    return F.xxhash64(F.col("order_code"), F.lit(str(seed)))


def stratified_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = 123,
                     accuracy: int = 100000) -> DataFrame:
    """Split rows into train/test per label: the orders whose hash falls below the label's
    ``test_fraction`` quantile (distributed sketch, relative rank error 1/accuracy) go to
    test. Exact in expectation and within 0.1% of n in practice; no global sort."""
    h = rows.withColumn("_h", order_hash(seed))
    cut = h.groupBy("label").agg(F.percentile_approx("_h", test_fraction, accuracy).alias("_cut"))
    j = h.join(F.broadcast(cut), "label", "left")
    split = F.when(F.col("_h") <= F.col("_cut"), F.lit("test")).otherwise(F.lit("train"))
    return j.withColumn("split", split).drop("_h", "_cut")


def kfold_assign(rows: DataFrame, k: int = 5, seed: int = 12, accuracy: int = 100000) -> DataFrame:
    """Fold 0..k-1 per order by the quantiles of an order hash (equal-size folds)."""
    h = rows.withColumn("_h", order_hash(seed))
    qs = [i / k for i in range(1, k)]
    cuts = h.agg(F.percentile_approx("_h", qs, accuracy).alias("_q")).first()["_q"]
    fold = sum((F.col("_h") > F.lit(int(c))).cast("int") for c in cuts)
    return h.withColumn("fold", fold.cast("int")).drop("_h")


def class_weights(rows: DataFrame) -> DataFrame:
    """Balanced weights: total / (2 n_label) per label present."""
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.col("label").cast("int"), "n", (total / (F.lit(2.0) * F.col("n"))).alias("weight"))


def feature_target_corr(long: DataFrame, labels: DataFrame) -> DataFrame:
    """Pearson correlation of each feature with the label (population moments), 0 when
    undefined. ``labels`` has one row per (as_of, order_code)."""
    j = long.join(labels.select(*_ROW_KEYS, F.col("label").cast("double").alias("y")), _ROW_KEYS)
    agg = j.groupBy("feature_name").agg(
        F.covar_pop("value", "y").alias("cov"), F.stddev_pop("value").alias("sx"), F.stddev_pop("y").alias("sy")
    )
    corr = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    return agg.select("feature_name", F.coalesce(F.when(~F.isnan(corr), corr), F.lit(0.0)).alias("correlation"))
