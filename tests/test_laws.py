"""Laws the jobs must keep: one-job rolling windows equal per-day windows, shares add up,
metrics follow from counts, splits are balanced, reruns change nothing, plans stay lean."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_equal
from specguard.operators import evaluate as V
from specguard.plans import model_queries as MQ
from specguard.plans import queries as Q


def test_rolling_profiles_equal_single_window_profiles(spark, small_dir):
    lo, hi = Q.history_days(spark, small_dir)
    daily = Q.ip_profile_daily_range(spark, small_dir).cache()
    typed = Q.typed_history(spark, small_dir)
    for day in [lo + dt.timedelta(days=3), lo + dt.timedelta(days=45), hi]:
        ips = typed.filter(F.col("date") == F.lit(day)).select("ip_address").distinct()
        single = Q.ip_profile(spark, small_dir, as_of=day).join(ips, "ip_address", "left_semi")
        flags30 = Q.ip_suspect_30(spark, small_dir, as_of=day).drop("n_lines")
        weeks = Q.ip_suspect_week(spark, small_dir, as_of=day)
        want = single.join(flags30, "ip_address").join(weeks, "ip_address")
        got = daily.filter(F.col("as_of") == F.lit(day)).drop("as_of")
        assert_frames_equal(got.select(*want.columns).toPandas(), want.toPandas(), rtol=1e-9)


def test_contribution_shares_add_to_one(spark, small_dir):
    w = MQ.contrib_xc(spark, small_dir)
    sums = w.groupBy("as_of", "order_code").agg(F.sum("weight").alias("s"), F.count("weight").alias("n"))
    bad = sums.filter((F.col("n") > 0) & (F.abs(F.col("s") - 1) > 1e-6)).count()
    assert bad == 0


def test_metrics_follow_from_confusion_counts(spark, small_dir):
    cm = {(r["label"], r["predicted"]): r["n"] for r in MQ.confusion_matrix(spark, small_dir).collect()}
    m = {r["class"]: r for r in MQ.class_metrics(spark, small_dir).collect()}
    tp, fp, fn = cm[(1, 1)], cm[(0, 1)], cm[(1, 0)]
    assert m[1]["support"] == tp + fn
    assert m[1]["precision"] == pytest.approx(tp / (tp + fp))
    assert m[1]["recall"] == pytest.approx(tp / (tp + fn))
    assert m[0]["accuracy"] == pytest.approx((cm[(0, 0)] + tp) / sum(cm.values()))


def test_split_is_stratified_and_whole_orders(spark, small_dir):
    s = MQ.stratified_split(spark, small_dir)
    for r in s.groupBy("label").agg(F.count("*").alias("n"), F.sum((F.col("split") == "test").cast("int")).alias("t")).collect():
        assert abs(r["t"] - 0.2 * r["n"]) <= 0.01 * r["n"] + 1
    assert s.groupBy("order_code").agg(F.countDistinct("split").alias("k")).filter("k > 1").count() == 0
    folds = MQ.kfold_assign(spark, small_dir)
    n = folds.count()
    for r in folds.groupBy("fold").count().collect():
        assert abs(r["count"] - n / 5) <= 0.01 * n + 1


def test_histogram_and_curves_cover_all_rows(spark, small_dir):
    n = MQ.threshold_class(spark, small_dir).count()
    h = MQ.score_histogram(spark, small_dir).collect()
    assert len(h) == 20 and sum(r["n"] for r in h) == n
    pr = MQ.pr_curve_points(spark, small_dir).orderBy("threshold").first()
    assert pr["tp"] + pr["fp"] == n


def test_daily_feature_plan_has_no_product_or_python(spark, small_dir):
    plan = Q.order_features_daily(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_evaluation_auc_of_perfect_scores(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0), (0.8, 1), (0.9, 1)], "s double, label int")
    assert V.roc_auc(df, "s") == pytest.approx(1.0)
