"""Model-side queries over a data folder: encoding, scaling, splits, evaluation,
explanations, training, scoring and request answers. Each takes ``(spark, data_dir)``.

Range parameters default to the whole order history; month parameters to the month of the
last history day; the model generation to v0.0.3. Queries over the same range share one
saved training set (features, split, scaler, correlation), built on first use.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specguard.operators import encode as E
from specguard.operators import evaluate as V
from specguard.operators import explain as X
from specguard.plans import features as FT
from specguard.plans import queries as Q
from specguard.plans import scoring as S
from specguard.plans import training as T
from specguard.schema import MODEL_TYPES
from specguard.session import store_root
from specguard.sources import requests as RQ
from specguard.sources.tables import read_table

DEFAULT_VERSION = "v0.0.3"

#: Models that are fitted at the same time. Each holds its training rows in memory, or on disk.
FITS_AT_ONCE = 4


def _range_set(spark: SparkSession, data_dir: str, first_day: dt.date | None, last_day: dt.date | None) -> T.TrainingSet:
    first_day, last_day = Q.default_range(spark, data_dir, first_day, last_day)
    return T.training_set_for_range(spark, data_dir, Q.typed_history(spark, data_dir), first_day, last_day)


def default_month(spark: SparkSession, data_dir: str, month: str | None) -> str:
    return month if month is not None else Q.history_days(spark, data_dir)[1].strftime("%Y%m")


# ---------------------------------------------------------------- encoding and scaling

def one_hot_levels(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return _range_set(spark, data_dir, first_day, last_day).levels_df


def one_hot_encode(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return _range_set(spark, data_dir, first_day, last_day).long_raw()


def nonzero_features(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return X.nonzero_features(_range_set(spark, data_dir, first_day, last_day).long_raw())


def scale_minmax(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return _range_set(spark, data_dir, first_day, last_day).long_scaled()


def scale_standard(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    long = _range_set(spark, data_dir, first_day, last_day).long_raw()
    return E.apply_standard(long, E.fit_standard(long))


def align_schema(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    ts = _range_set(spark, data_dir, first_day, last_day)
    feats = Q.order_features_for_orders(spark, data_dir)
    return E.align_schema(feats, ts.levels)


def stratified_split(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return _range_set(spark, data_dir, first_day, last_day).rows.select("as_of", "order_code", "label", "split")


def kfold_assign(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    rows = _range_set(spark, data_dir, first_day, last_day).rows
    return rows.filter(F.col("split") == "train").select("as_of", "order_code", "fold")


def class_weights(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return E.class_weights(_range_set(spark, data_dir, first_day, last_day).rows)


def feature_target_corr(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return _range_set(spark, data_dir, first_day, last_day).corr


# ---------------------------------------------------------------- evaluation with the stand-in score

def _stub_rows(spark: SparkSession, data_dir: str, first_day, last_day, t: float = 0.5) -> DataFrame:
    rows = _range_set(spark, data_dir, first_day, last_day).rows.select("as_of", "order_code", "label")
    return rows.withColumn("score", V.stub_score()).withColumn("predicted", V.threshold_class(F.col("score"), t))


def threshold_class(spark: SparkSession, data_dir: str, first_day=None, last_day=None, t: float = 0.5) -> DataFrame:
    return _stub_rows(spark, data_dir, first_day, last_day, t).select("as_of", "order_code", "score", "predicted")


def argmax_class(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    r = _stub_rows(spark, data_dir, first_day, last_day)
    p1, p0 = F.col("score"), F.lit(1.0) - F.col("score")
    return r.select("as_of", "order_code", p0.alias("p0"), p1.alias("p1"), V.argmax_class(p0, p1).alias("predicted"))


def class_metrics(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return V.class_metrics(_stub_rows(spark, data_dir, first_day, last_day))


def confusion_matrix(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return V.confusion_matrix(_stub_rows(spark, data_dir, first_day, last_day))


def pr_curve_points(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return V.pr_curve_points(_stub_rows(spark, data_dir, first_day, last_day))


def roc_points(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return V.roc_points(_stub_rows(spark, data_dir, first_day, last_day))


def score_histogram(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return V.score_histogram(_stub_rows(spark, data_dir, first_day, last_day))


# ---------------------------------------------------------------- contributions and labels

def contrib_xc(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    ts = _range_set(spark, data_dir, first_day, last_day)
    return X.contrib_xc(ts.long_scaled(ts.dealt()), ts.corr)


def contrib_xcf(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    ts = _range_set(spark, data_dir, first_day, last_day)
    return X.contrib_xcf(ts.long_scaled(ts.dealt()), X.importance_from_corr(ts.corr))


def contrib_exp(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    ts = _range_set(spark, data_dir, first_day, last_day)
    return X.contrib_exp(ts.long_scaled(ts.dealt()), X.importance_from_corr(ts.corr))


def rank_features(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return X.rank_features(contrib_xc(spark, data_dir, first_day, last_day))


def _display_names(spark: SparkSession, ts: T.TrainingSet) -> DataFrame:
    return spark.createDataFrame(X.display_names(ts.levels), "encoded string, feature_name string")


def feature_label(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    ts = _range_set(spark, data_dir, first_day, last_day)
    names = _display_names(spark, ts).select("feature_name")
    return X.feature_label(names, read_table(spark, data_dir, "variable_glossary"))


def variable_labels(spark: SparkSession, data_dir: str, ts: T.TrainingSet) -> DataFrame:
    """(encoded feature name, label through the variable glossary prefixes)."""
    names = _display_names(spark, ts)
    lab = X.feature_label(names.select("feature_name"), read_table(spark, data_dir, "variable_glossary"))
    return names.join(lab, "feature_name").select(F.col("encoded").alias("feature_name"), "label")


def feature_labels(spark: SparkSession, data_dir: str, ts: T.TrainingSet) -> DataFrame:
    """(encoded feature name, label from the feature glossary or the name itself)."""
    names = spark.createDataFrame([(n,) for n in ts.names], "feature_name string")
    return X.glossary_labels(names, read_table(spark, data_dir, "feature_glossary"))


def explain_by_feature(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    ts = _range_set(spark, data_dir, first_day, last_day)
    weights = X.contrib_xc(ts.long_both(ts.dealt()), ts.corr, keep=["raw"])
    return X.explain_items(weights, feature_labels(spark, data_dir, ts))


def explain_by_variable(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    ts = _range_set(spark, data_dir, first_day, last_day)
    weights = X.contrib_xc(ts.long_both(ts.dealt()), ts.corr, keep=["raw"])
    return X.explain_items(weights, variable_labels(spark, data_dir, ts))


def read_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    f = read_table(spark, data_dir, "feature_glossary").select(F.lit("feature").alias("kind"), F.col("feature").alias("name"), "label")
    v = read_table(spark, data_dir, "variable_glossary").select(F.lit("variable").alias("kind"), F.col("variable").alias("name"), "label")
    return f.unionByName(v)


def read_feature_meta(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    return X.meta_of_month(read_table(spark, data_dir, "feature_meta"), default_month(spark, data_dir, month))


def join_feature_meta(spark: SparkSession, data_dir: str, first_day=None, last_day=None, month: str | None = None) -> DataFrame:
    ts = _range_set(spark, data_dir, first_day, last_day)
    return X.join_feature_meta(ts.long_raw(), read_feature_meta(spark, data_dir, month))


def _with_meta(spark: SparkSession, data_dir: str, first_day, last_day, month: str | None) -> DataFrame:
    """The rows of :func:`join_feature_meta`, all values of an order in one task."""
    ts = _range_set(spark, data_dir, first_day, last_day)
    return X.join_feature_meta(ts.long_raw(ts.dealt()), read_feature_meta(spark, data_dir, month))


def reason_groups(spark: SparkSession, data_dir: str, first_day=None, last_day=None, month: str | None = None) -> DataFrame:
    return X.reason_groups(_with_meta(spark, data_dir, first_day, last_day, month), read_table(spark, data_dir, "variable_glossary"))


def reason_groups_full(spark: SparkSession, data_dir: str, first_day=None, last_day=None, month: str | None = None) -> DataFrame:
    return X.reason_groups_full(_with_meta(spark, data_dir, first_day, last_day, month))


# ---------------------------------------------------------------- training

def _train_on_range(spark: SparkSession, data_dir: str, model_type: str, first_day, last_day) -> DataFrame:
    first_day, last_day = Q.default_range(spark, data_dir, first_day, last_day)
    ts = T.training_set_for_range(spark, data_dir, Q.typed_history(spark, data_dir), first_day, last_day)
    tag = f"{first_day:%Y%m%d}-{last_day:%Y%m%d}"
    fitted, _ = T.train_and_save(spark, data_dir, ts, model_type, DEFAULT_VERSION, tag)
    return T.predict_test(ts, fitted)


def train_gbt(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return _train_on_range(spark, data_dir, "lgb", first_day, last_day)


def train_rf(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return _train_on_range(spark, data_dir, "rf", first_day, last_day)


def train_tree(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return _train_on_range(spark, data_dir, "dec", first_day, last_day)


def train_svm(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return _train_on_range(spark, data_dir, "svm", first_day, last_day)


def train_mlp(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return _train_on_range(spark, data_dir, "mlp", first_day, last_day)


def cross_validate(spark: SparkSession, data_dir: str, model_type: str = "gbt", first_day=None, last_day=None) -> DataFrame:
    """Five-fold scores, then the refit on all training rows is saved."""
    first_day, last_day = Q.default_range(spark, data_dir, first_day, last_day)
    ts = T.training_set_for_range(spark, data_dir, Q.typed_history(spark, data_dir), first_day, last_day)
    scores = T.cross_validate(ts, model_type)
    T.train_and_save(spark, data_dir, ts, model_type, DEFAULT_VERSION, f"{first_day:%Y%m%d}-{last_day:%Y%m%d}")
    return scores


def feature_importance(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    first_day, last_day = Q.default_range(spark, data_dir, first_day, last_day)
    ts = T.training_set_for_range(spark, data_dir, Q.typed_history(spark, data_dir), first_day, last_day)
    fitted, path = T.train_and_save(spark, data_dir, ts, "rf", DEFAULT_VERSION, f"{first_day:%Y%m%d}-{last_day:%Y%m%d}")
    imp = T.feature_importance(ts, fitted)
    return T.write_once(imp, os.path.join(path, "importance"))


def build_training_features_daily(spark: SparkSession, data_dir: str, month: str | None = None,
                                  version: str = DEFAULT_VERSION, overwrite: bool = False, strict: bool = False,
                                  first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Saved, scaled long feature rows with label and split of a model month's daily snapshots.

    Another range of days may be given; a side left out is the month's. With ``strict`` the job fails when order
    attributes differ across lines; otherwise the offending orders are recorded next to the saved set."""
    month = default_month(spark, data_dir, month)
    first, last = T.month_range(month)
    days = (first_day or first, last_day or last)
    usual = days == (first, last) and version != "v0.0.2"
    ts = T.training_set_for_model(spark, data_dir, Q.typed_history(spark, data_dir), version, month,
                                  overwrite=overwrite, strict=strict, days=None if usual else days)
    return _long_with_split(ts)


def build_training_features_month(spark: SparkSession, data_dir: str, month: str | None = None,
                                  version: str = "v0.0.2", overwrite: bool = False, strict: bool = False,
                                  as_of: dt.date | None = None) -> DataFrame:
    """The same of the single window that ends before the month of ``as_of``, by default the month's run date."""
    month = default_month(spark, data_dir, month)
    as_of = as_of or T.month_run_date(month)
    usual = as_of == T.month_run_date(month) and version == "v0.0.2"
    ts = T.training_set_for_model(spark, data_dir, Q.typed_history(spark, data_dir), version, month,
                                  overwrite=overwrite, strict=strict, as_of=None if usual else as_of)
    return _long_with_split(ts)


def _long_with_split(ts: T.TrainingSet) -> DataFrame:
    return E.to_long(ts.scaled(), ts.names, ["as_of", "order_code", "label", "split"]).select(
        "as_of", "order_code", "feature_name", "value", "label", "split")


def training_set(spark: SparkSession, data_dir: str, version: str, month: str) -> T.TrainingSet:
    """The saved training set of a model generation and month, built if there is none."""
    return T.training_set_for_model(spark, data_dir, Q.typed_history(spark, data_dir), version, month)


def train_model_job(spark: SparkSession, data_dir: str, model_type: str = "lgb", version: str = DEFAULT_VERSION,
                    month: str | None = None) -> DataFrame:
    """Train one model type for (version, month): cross-validate, refit on all training
    rows, save, register and return test metrics; a registered model returns its saved
    metrics without training."""
    month = default_month(spark, data_dir, month)
    path = T.model_dir(spark, data_dir, version, month, model_type)
    metrics_path = os.path.join(path, "metrics")
    if T.is_registered(spark, data_dir, model_type, version, month) and T._done(metrics_path):
        return spark.read.parquet(metrics_path)
    ts = training_set(spark, data_dir, version, month)
    cv = T.cross_validate(ts, model_type)
    T.write_once(cv, os.path.join(path, "cross_validation"), overwrite=True)
    fitted, path = T.train_and_save(spark, data_dir, ts, model_type, version, month)
    metrics = T.write_once(T.test_metrics(ts, fitted), metrics_path, overwrite=True)
    metrics.coalesce(1).write.mode("overwrite").json(os.path.join(path, "metrics_json"))
    return metrics


def training_status(spark: SparkSession, data_dir: str, month: str | None = None, version: str = DEFAULT_VERSION,
                    model_types: list[str] | None = None) -> DataFrame:
    month = default_month(spark, data_dir, month)
    types = model_types or list(MODEL_TYPES)
    runs = read_table(spark, data_dir, "model_runs").filter(
        (F.col("version") == version) & (F.col("month") == month) & (F.col("artifact") == "model")
    ).select("model_type").distinct().withColumn("present", F.lit(True))
    req = spark.createDataFrame([(t, i) for i, t in enumerate(types)], "model_type string, _i int")
    per = req.join(runs, "model_type", "left").select(
        "model_type", "_i", F.coalesce(F.col("present"), F.lit(False)).alias("present"))
    allrow = per.agg(F.lit("all").alias("model_type"), F.lit(len(types)).alias("_i"),
                     F.coalesce(F.bool_and("present"), F.lit(True)).alias("present"))
    return per.unionByName(allrow).orderBy("_i").drop("_i")


# ---------------------------------------------------------------- requests

def _join_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Answers beside their requests; an order code, month or version that is null equals null."""
    keys = ["order_code", "month", "version"]
    right = answers.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [requests[k].eqNullSafe(right[f"_{k}"]) for k in keys]
    return requests.join(right, same, "left").drop(*[f"_{k}" for k in keys])


def _history_and_requests(spark: SparkSession, data_dir: str, route: str | None = None):
    typed = Q.typed_history(spark, data_dir)
    typed_new = Q.typed_incoming(spark, data_dir)
    req = Q.requested_codes(spark, data_dir, route)
    return typed, typed_new, req


def _run_date(spark: SparkSession, data_dir: str, as_of: dt.date | None) -> dt.date:
    return as_of if as_of is not None else Q.history_days(spark, data_dir)[1] + dt.timedelta(days=1)


def union_history_new(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    typed, typed_new, req = _history_and_requests(spark, data_dir)
    Q.check_stackable(spark, data_dir)
    hist = RQ.history_before(typed, _run_date(spark, data_dir, as_of))
    return RQ.union_history_new(hist, typed_new, req)


def row_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.row_contract(spark.read.parquet(os.path.join(data_dir, "order_lines.parquet")),
                           spark.read.parquet(os.path.join(data_dir, "new_order_lines.parquet")))


def scan_related_items(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    typed, typed_new, req = _history_and_requests(spark, data_dir)
    return RQ.related_history(RQ.history_before(typed, _run_date(spark, data_dir, as_of)), typed_new, req)


def scan_related_items_all(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    typed, typed_new, req = _history_and_requests(spark, data_dir)
    return RQ.related_history_all(RQ.history_before(typed, _run_date(spark, data_dir, as_of)), typed_new, req)


def lookup_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    _, typed_new, req = _history_and_requests(spark, data_dir)
    return RQ.order_keys(typed_new, req)


def scan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    _, typed_new, req = _history_and_requests(spark, data_dir)
    return RQ.requested_incoming(typed_new, req).drop("fraud_check")


def train_registered(spark: SparkSession, data_dir: str, requests: DataFrame, model_runs: DataFrame, model_type: str) -> None:
    """Train the models that requests ask for and the registry lists, but whose files aren't in this store.

    Their training sets are built one after the other, for the sake of disk space. The models are then fitted at once:
    one fit is a long row of small jobs that leaves most of a cluster idle."""
    typed = Q.typed_history(spark, data_dir)
    missing = [(version, month) for version, month in S.requested_variants(requests, model_runs, model_type)
               if T.saved_model(spark, data_dir, model_type, version, month) is None]
    sets = [T.training_set_for_model(spark, data_dir, typed, version, month) for version, month in missing]

    def train(ts: T.TrainingSet, variant: tuple[str, str]) -> None:
        T.train_and_save(spark, data_dir, ts, model_type, *variant)

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(train), sets, missing))


def _scoring(spark: SparkSession, data_dir: str, route: str | None, model_type: str, with_details: bool):
    _, typed_new, req = _history_and_requests(spark, data_dir, route)
    feats = T.checkpointed(FT.order_features_for_orders(partial(Q.typed_history, spark, data_dir), typed_new, req))
    runs = read_table(spark, data_dir, "model_runs")
    train_registered(spark, data_dir, req, runs, model_type)
    return req, S.score_requests(spark, data_dir, feats, req, runs, model_type, with_details)


def score_orders(spark: SparkSession, data_dir: str, model_type: str = "lgb") -> DataFrame:
    return _scoring(spark, data_dir, None, model_type, False)[1]


def _answers_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return os.path.join(store_root(spark, data_dir), "answers", name)


def _write_answers(df: DataFrame, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write answers as JSON lines (one object per request) and return the saved rows."""
    path = _answers_path(spark, data_dir, name)
    df.write.mode("overwrite").json(path)
    return spark.read.schema(df.schema).json(path)


def score_orders_job(spark: SparkSession, data_dir: str, model_type: str = "lgb") -> DataFrame:
    req, (scores, details) = _scoring(spark, data_dir, "predict", model_type, True)
    reasons = S.reasons_for(details, read_table(spark, data_dir, "feature_meta"),
                            read_table(spark, data_dir, "variable_glossary"))
    out = req.select("request_id", "order_code", "month", "version")
    out = _join_answers(out, scores)
    if reasons is not None:
        out = out.join(reasons, ["order_code", "version", "month"], "left")
    else:
        out = out.withColumn("reasons_json", F.lit(None).cast("string"))
    rj = F.when(F.col("status") == "scored", F.coalesce(F.col("reasons_json"), F.lit("{}"))).otherwise(F.lit("{}"))
    ans = out.select(F.col("request_id").cast("bigint"), "order_code", "status", "probability", "predicted",
                     rj.alias("reasons_json"))
    return _write_answers(ans, spark, data_dir, "predict")


def _explain_job(spark: SparkSession, data_dir: str, route: str, labels: str, model_type: str) -> DataFrame:
    req, (scores, details) = _scoring(spark, data_dir, route, model_type, True)

    def label_table(ts: T.TrainingSet) -> DataFrame:
        return feature_labels(spark, data_dir, ts) if labels == "feature" else variable_labels(spark, data_dir, ts)

    items = S.explanation_items(details, label_table)
    out = req.select("request_id", "order_code", "month", "version")
    out = _join_answers(out, scores)
    item_type = "array<struct<label:string,weight:double,value:double>>"
    if items is not None:
        out = out.join(items, ["order_code", "version", "month"], "left")
    else:
        out = out.withColumn("items", F.lit(None).cast(item_type))
    empty = F.array().cast(item_type)
    it = F.when(F.col("status") == "scored", F.coalesce(F.col("items"), empty)).otherwise(empty)
    ans = out.select(F.col("request_id").cast("bigint"), "order_code", "status", "probability",
                     F.col("version").alias("model_version"), it.alias("items"))
    return _write_answers(ans, spark, data_dir, route)


def explain_orders_job(spark: SparkSession, data_dir: str, model_type: str = "lgb") -> DataFrame:
    return _explain_job(spark, data_dir, "explain_feature", "feature", model_type)


def explain_orders_variable_job(spark: SparkSession, data_dir: str, model_type: str = "lgb") -> DataFrame:
    return _explain_job(spark, data_dir, "explain_variable", "variable", model_type)
