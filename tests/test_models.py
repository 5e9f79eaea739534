"""Model training on the small data: learnable label, fixed seed, save/load round trip."""

import threading

import pytest
from pyspark.sql import functions as F

from specguard.operators import evaluate as V
from specguard.plans import model_queries as MQ
from specguard.plans import queries as Q
from specguard.plans import training as T


@pytest.mark.parametrize("query", [MQ.train_rf, MQ.train_tree])
def test_trained_model_beats_chance(spark, small_dir, query):
    pred = query(spark, small_dir)
    assert pred.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert V.roc_auc(pred, "probability") >= 0.7
    again = query(spark, small_dir)
    joined = pred.alias("a").join(again.alias("b"), ["as_of", "order_code"])
    assert joined.filter(F.abs(F.col("a.probability") - F.col("b.probability")) > 1e-12).count() == 0


def test_saved_model_reloads_with_same_predictions(spark, small_dir):
    lo, hi = Q.history_days(spark, small_dir)
    ts = T.training_set_for_range(spark, small_dir, Q.typed_history(spark, small_dir), lo, hi)
    fitted, path = T.train_and_save(spark, small_dir, ts, "rf", "v0.0.3", f"{lo:%Y%m%d}-{hi:%Y%m%d}")
    loaded = T.FittedModel.load("rf", path)
    a = T.predict_test(ts, fitted).select("order_code", "as_of", F.col("probability").alias("p1"))
    b = T.predict_test(ts, loaded).select("order_code", "as_of", F.col("probability").alias("p2"))
    assert a.join(b, ["order_code", "as_of"]).filter(F.abs(F.col("p1") - F.col("p2")) > 1e-12).count() == 0


def test_feature_importance_sums_to_one(spark, small_dir):
    imp = MQ.feature_importance(spark, small_dir).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-6
    assert sorted(r["rank"] for r in imp) == list(range(1, len(imp) + 1))


def test_training_status_counts_repeats_once(spark, small_dir):
    rows = {r["model_type"]: r["present"] for r in MQ.training_status(spark, small_dir, month="202604").collect()}
    assert set(rows) == {"lgb", "rf", "mlp", "svm", "dec", "all"}
    assert rows["all"] == all(rows[t] for t in ("lgb", "rf", "mlp", "svm", "dec"))


def test_score_orders_statuses(spark, small_dir):
    s = MQ.score_orders(spark, small_dir, model_type="dec")
    statuses = {r["status"] for r in s.select("status").distinct().collect()}
    assert statuses <= {"scored", "not_found", "no_model"}
    assert s.filter((F.col("status") != "scored") & F.col("probability").isNotNull()).count() == 0
    assert s.groupBy("order_code", "month", "version").count().filter("count > 1").count() == 0


def test_requested_models_are_fitted_at_once(spark, small_dir, monkeypatch):
    """Each fit waits for the others here, so fits that follow each other would end in an error."""
    variants = [("v0.0.3", "202603"), ("v0.0.3", "202604"), ("v0.0.2", "202604")]
    together, fitted = threading.Barrier(len(variants), timeout=20), []

    def fit(spark, data_dir, ts, model_type, version, month):
        together.wait()
        fitted.append((ts, version, month))

    monkeypatch.setattr(MQ.S, "requested_variants", lambda *_: variants)
    monkeypatch.setattr(T, "saved_model", lambda *_: None)
    monkeypatch.setattr(T, "training_set_for_model", lambda spark, data_dir, typed, version, month: f"{version} {month}")
    monkeypatch.setattr(T, "train_and_save", fit)
    MQ.train_registered(spark, small_dir, None, None, "lgb")
    assert sorted(fitted) == sorted((f"{v} {m}", v, m) for v, m in variants)
