"""Training feature jobs, model training, cross-validation and the artefact registry.

Layout of the artefact store (``specguard.session.artefact_root``)::

    <store>/<version>/<month>/levels         learned category levels (feature list order)
    <store>/<version>/<month>/features       encoded rows: as_of, order_code, label, split, fold, f_0..f_n
    <store>/<version>/<month>/scaler         feature_name, position, lo, hi
    <store>/<version>/<month>/correlation    feature_name, correlation
    <store>/<version>/<month>/model_<type>   Spark ML model (+ importance, metrics)
    <store>/registry                         run_id, model_type, version, month, artifact, path, created_at

Encoded columns are stored under positional names (``f_<i>``) because level names may hold
spaces; the ``levels`` table maps positions back to feature names.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specguard.operators import encode as E
from specguard.operators import evaluate as V
from specguard.operators.measures import dim_consistency
from specguard.plans import features as FT
from specguard.session import artefact_root, checkpointed, discard, path_exists, stored, write_dropping_shuffles

# Model type names: the registry's short names and the estimator family they select.
MODEL_FAMILY = {"lgb": "gbt", "gbt": "gbt", "rf": "rf", "dec": "tree", "tree": "tree", "svm": "svm", "mlp": "mlp"}


class InconsistentOrdersError(RuntimeError):
    """Raised when order attributes differ across an order's lines."""


# ---------------------------------------------------------------- window dates

def window_dates(run_date: dt.date) -> dict:
    """Dates of a training run: today, today-30, first of this month, last of the previous
    month, first of this month minus 31 days, and the model month tag (yyyyMM of the
    previous month)."""
    first = run_date.replace(day=1)
    last_prev = first - dt.timedelta(days=1)
    return {
        "today": run_date,
        "previous_30_days": run_date - dt.timedelta(days=30),
        "first_day_this_month": first,
        "last_day_previous_month": last_prev,
        "train_from": first - dt.timedelta(days=31),
        "month": last_prev.strftime("%Y%m"),
    }


def month_run_date(month: str) -> dt.date:
    """The run date that trains the model of ``month`` (yyyyMM): first day of the next month."""
    y, m = int(month[:4]), int(month[4:])
    return dt.date(y + (m == 12), m % 12 + 1, 1)


def month_range(month: str) -> tuple[dt.date, dt.date]:
    """Days of the daily training snapshots for a model month (window_dates of its run date)."""
    w = window_dates(month_run_date(month))
    return w["train_from"], w["today"]


# ---------------------------------------------------------------- persistence helpers

def is_complete(spark: SparkSession, path: str) -> bool:
    """A table folder is complete when Spark's success marker is present."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def _done(path: str) -> bool:
    return is_complete(SparkSession.getActiveSession() or SparkSession.builder.getOrCreate(), path)


def write_once(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write a table unless a complete copy exists; ``overwrite`` replaces it. A partial
    write (no success marker) is always replaced, so a stopped job can simply rerun."""
    spark = df.sparkSession
    if _done(path) and not overwrite:
        return spark.read.parquet(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- training sets

class TrainingSet:
    """A saved, encoded training set: feature rows with split and fold, levels, scaler and
    correlation, all under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.levels_df = spark.read.parquet(os.path.join(path, "levels"))
        self.levels = E.collect_levels(self.levels_df)
        self.names = E.feature_list(self.levels)
        self.rows = spark.read.parquet(os.path.join(path, "features"))
        self.scaler = spark.read.parquet(os.path.join(path, "scaler"))
        self.corr = spark.read.parquet(os.path.join(path, "correlation"))
        self._scaler_rows = None

    @staticmethod
    def complete(path: str) -> bool:
        return all(_done(os.path.join(path, p)) for p in ("levels", "features", "scaler", "correlation"))

    def positional(self) -> list[str]:
        return [f"f_{i}" for i in range(len(self.names))]

    def scaler_rows(self) -> list:
        if self._scaler_rows is None:
            rows = self.scaler.orderBy("position").collect()
            self._scaler_rows = [(f"f_{r['position']}", r["lo"], r["hi"]) for r in rows]
        return self._scaler_rows

    def scaled(self, rows: DataFrame | None = None) -> DataFrame:
        """Rows with positional feature columns min-max scaled by the saved scaler."""
        rows = rows if rows is not None else self.rows
        return E.apply_minmax_wide(rows, self.scaler_rows(), self.positional())

    def vectors(self, rows: DataFrame | None = None) -> DataFrame:
        """Scaled rows with an ML ``features`` vector (and ``label`` as double when present)."""
        scaled = self.scaled(rows)
        va = VectorAssembler(inputCols=self.positional(), outputCol="features", handleInvalid="keep")
        out = va.transform(scaled)
        if "label" in out.columns:
            out = out.withColumn("label_d", F.col("label").cast("double"))
        return out

    def dealt(self) -> DataFrame:
        """The rows dealt by their keys. What is then worked out per row, from its long form too, moves no more data:
        a row is sent once instead of each of its values."""
        # A number of tasks, so that these aren't merged by their size on disk: rows grow once values are spread out.
        return self.rows.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), "as_of", "order_code")

    def long_raw(self, rows: DataFrame | None = None) -> DataFrame:
        """Raw encoded values in long form (as_of, order_code, feature_name, value)."""
        return E.to_long(rows if rows is not None else self.rows, self.names, ["as_of", "order_code"])

    def long_scaled(self, rows: DataFrame | None = None) -> DataFrame:
        return E.to_long(self.scaled(rows), self.names, ["as_of", "order_code"])

    def long_both(self, rows: DataFrame, ids: list[str] | None = None) -> DataFrame:
        """Scaled values in long form with the ``raw`` ones beside them."""
        both = rows.select("*", *[F.col(f).alias(f"r{f[1:]}") for f in self.positional()])
        return E.to_long(self.scaled(both), self.names, ids, {"value": "f", "raw": "r"})


def build_training_set(features: DataFrame, path: str, overwrite: bool = False, seed_split: int = 123,
                       seed_fold: int = 12) -> TrainingSet:
    """Encode, split, fold, fit the scaler and the correlations of feature rows, and save
    everything under ``path``. A complete saved set is reused unless ``overwrite``. Features that came from
    :func:`specguard.session.stored` are deleted once they are encoded."""
    spark = features.sparkSession
    if TrainingSet.complete(path) and not overwrite:
        return TrainingSet(spark, path)
    feats = stored(features)
    levels_df = write_once(E.one_hot_levels(feats), os.path.join(path, "levels"), overwrite=True)
    levels = E.collect_levels(levels_df)
    names = E.feature_list(levels)
    wide = E.encode_wide(feats, levels)
    split = E.stratified_split(wide, seed=seed_split)
    train = E.kfold_assign(split.filter(F.col("split") == "train"), seed=seed_fold)
    test = split.filter(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
    rows = train.unionByName(test).select(
        "as_of", "order_code", F.col("label").cast("int"), "split", "fold",
        *[f"f_{i}" for i in range(len(names))],
    )
    rows = write_once(rows, os.path.join(path, "features"), overwrite=True)
    discard(feats)
    positional = [f"f_{i}" for i in range(len(names))]
    pos_name = {f"f_{i}": n for i, n in enumerate(names)}
    fit = E.fit_minmax_wide(rows, positional)
    name_map = F.create_map(*[x for k, v in pos_name.items() for x in (F.lit(k), F.lit(v))])
    scaler = fit.select(
        name_map[F.col("feature_name")].alias("feature_name"),
        F.regexp_extract("feature_name", r"f_(\d+)", 1).cast("int").alias("position"), "lo", "hi",
    )
    write_once(scaler, os.path.join(path, "scaler"), overwrite=True)
    corr = E.corr_wide(rows, positional).select(name_map[F.col("feature_name")].alias("feature_name"), "correlation")
    write_once(corr, os.path.join(path, "correlation"), overwrite=True)
    return TrainingSet(spark, path)


def check_consistency(typed: DataFrame, first_day: dt.date, last_day: dt.date, strict: bool, report_path: str) -> None:
    """Fail (strict) or record to ``report_path`` orders whose attributes differ across lines."""
    span = typed.filter(F.col("date").between(F.lit(first_day - dt.timedelta(days=30)), F.lit(last_day)))
    bad = dim_consistency(span)
    if strict:
        if bad.limit(1).count() > 0:
            raise InconsistentOrdersError("order attributes differ across lines; see dim_consistency")
    else:
        write_dropping_shuffles(bad, report_path)


def training_set_for_range(spark: SparkSession, data_dir: str, typed: DataFrame, first_day: dt.date,
                           last_day: dt.date, overwrite: bool = False, strict: bool = False) -> TrainingSet:
    """Daily-snapshot training set of a day range (shared by the model queries)."""
    path = os.path.join(artefact_root(spark, data_dir), "range", f"{first_day:%Y%m%d}_{last_day:%Y%m%d}")
    if TrainingSet.complete(path) and not overwrite:
        return TrainingSet(spark, path)
    check_consistency(typed, first_day, last_day, strict, os.path.join(path, "inconsistent_orders"))
    return build_training_set(FT.order_features_daily(typed, first_day, last_day), path, overwrite=True)


def training_set_for_model(spark: SparkSession, data_dir: str, typed: DataFrame, version: str, month: str,
                           overwrite: bool = False, strict: bool = False, days: tuple[dt.date, dt.date] | None = None,
                           as_of: dt.date | None = None) -> TrainingSet:
    """Training set of a model generation and month: daily snapshots (v0.0.3 and later) or
    the older single monthly window (v0.0.2).

    ``days`` asks for the daily snapshots of another range, and ``as_of`` for the single window of another run date,
    whatever the version. Such sets have folders of their own below the month's."""
    run_date, path = month_run_date(month), os.path.join(artefact_root(spark, data_dir), version, month)
    if days is not None:
        path = os.path.join(path, f"days_{days[0]:%Y%m%d}_{days[1]:%Y%m%d}")
    elif as_of is not None:
        path = os.path.join(path, f"window_{as_of:%Y%m%d}")
    elif version == "v0.0.2":
        as_of = run_date
    if TrainingSet.complete(path) and not overwrite:
        return TrainingSet(spark, path)
    if as_of is not None:
        first_day, last_day = as_of - dt.timedelta(days=30), as_of
        feats = FT.order_features_month(typed, as_of)
    else:
        first_day, last_day = days or month_range(month)
        feats = FT.order_features_daily(typed, first_day, last_day)
    check_consistency(typed, first_day, last_day, strict, os.path.join(path, "inconsistent_orders"))
    return build_training_set(feats, path, overwrite=True)


# ---------------------------------------------------------------- estimators

def _estimator(family: str, n_features: int, weighted: bool):
    lab, feat = "label_d", "features"
    if family == "gbt":
        est = GBTClassifier(labelCol=lab, featuresCol=feat, stepSize=0.05, subsamplingRate=0.8, maxIter=100,
                            seed=12)
        if weighted:
            est.setWeightCol("w")
        return est
    if family == "rf":
        return RandomForestClassifier(labelCol=lab, featuresCol=feat, numTrees=100, maxDepth=5, seed=123)
    if family == "tree":
        return DecisionTreeClassifier(labelCol=lab, featuresCol=feat, seed=12)
    if family == "mlp":
        return MultilayerPerceptronClassifier(labelCol=lab, featuresCol=feat, layers=[n_features, 128, 64, 32, 2],
                                              seed=12, maxIter=200)
    if family == "svm":
        return LinearSVC(labelCol=lab, featuresCol=feat, maxIter=100, regParam=0.01)
    raise ValueError(f"unknown model family {family}")


def _margin_vector(scored: DataFrame) -> DataFrame:
    """Replace a margin classifier's outputs by its margin as a one-element vector ``_mvf``
    (the input of the logistic calibration curve)."""
    out = scored.withColumn("_margin", vector_to_array(F.col("rawPrediction"))[1]).drop("rawPrediction", "prediction")
    return VectorAssembler(inputCols=["_margin"], outputCol="_mvf").transform(out)


class FittedModel:
    """A fitted classifier that maps feature vectors to P(label = 1)."""

    def __init__(self, family: str, model, calibrator=None):
        self.family = family
        self.model = model
        self.calibrator = calibrator

    def probability(self, vectors: DataFrame) -> DataFrame:
        """Adds ``probability_1`` (chance of label 1) to rows with a ``features`` vector."""
        out = self.model.transform(vectors)
        if self.family == "svm":
            out = _margin_vector(out)
            out = self.calibrator.transform(out)
        return out.withColumn("probability_1", vector_to_array(F.col("probability"))[1])

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(os.path.join(path, "model"))
        if self.calibrator is not None:
            self.calibrator.write().overwrite().save(os.path.join(path, "calibrator"))

    @staticmethod
    def load(family: str, path: str) -> "FittedModel":
        loader = {
            "gbt": GBTClassificationModel, "rf": RandomForestClassificationModel,
            "tree": DecisionTreeClassificationModel, "mlp": MultilayerPerceptronClassificationModel,
            "svm": LinearSVCModel,
        }[family]
        model = loader.load(os.path.join(path, "model"))
        cal = LogisticRegressionModel.load(os.path.join(path, "calibrator")) if family == "svm" else None
        return FittedModel(family, model, cal)


def with_weights(vectors: DataFrame) -> DataFrame:
    """Balanced class weights joined on the label (two rows: broadcast)."""
    w = E.class_weights(vectors.select("label"))
    return vectors.join(F.broadcast(w.select("label", F.col("weight").alias("w"))), "label", "left")


def fit_model(family: str, train_vectors: DataFrame, n_features: int) -> FittedModel:
    est = _estimator(family, n_features, weighted=(family == "gbt"))
    data = with_weights(train_vectors) if family == "gbt" else train_vectors
    model = est.fit(data)
    if family == "svm":
        scored = _margin_vector(model.transform(train_vectors))
        cal = LogisticRegression(labelCol="label_d", featuresCol="_mvf", maxIter=100).fit(scored)
        return FittedModel(family, model, cal)
    return FittedModel(family, model)


def predict_test(ts: TrainingSet, fitted: FittedModel) -> DataFrame:
    """(as_of, order_code, label, probability, predicted) for the test rows."""
    test = ts.vectors(ts.rows.filter(F.col("split") == "test"))
    scored = fitted.probability(test)
    return scored.select("as_of", "order_code", F.col("label").cast("int"),
                         F.col("probability_1").alias("probability"),
                         V.threshold_class(F.col("probability_1")).alias("predicted"))


def model_dir(spark: SparkSession, data_dir: str, version: str, month: str, model_type: str) -> str:
    return os.path.join(artefact_root(spark, data_dir), version, month, f"model_{model_type}")


#: Models of several types may be trained at once; their registrations follow each other.
_REGISTERING = threading.Lock()


def registry_path(spark: SparkSession, data_dir: str) -> str:
    return os.path.join(artefact_root(spark, data_dir), "registry")


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    p = registry_path(spark, data_dir)
    schema = ("run_id bigint, model_type string, version string, month string, artifact string, path string, "
              "created_at timestamp_ntz")
    if path_exists(spark, p):
        return spark.read.schema(schema).parquet(p)
    return spark.createDataFrame([], schema)


def register(spark: SparkSession, data_dir: str, model_type: str, version: str, month: str,
             artifacts: dict[str, str]) -> None:
    """Append artefact rows to the registry (ids continue after the largest one)."""
    with _REGISTERING:
        reg = read_registry(spark, data_dir)
        start = reg.agg(F.max("run_id")).first()[0] or 0
        now = dt.datetime.now().replace(microsecond=0)
        rows = [(start + i + 1, model_type, version, month, a, p, now) for i, (a, p) in enumerate(sorted(artifacts.items()))]
        df = spark.createDataFrame(rows, reg.schema)
        df.write.mode("append").parquet(registry_path(spark, data_dir))


def is_registered(spark: SparkSession, data_dir: str, model_type: str, version: str, month: str) -> bool:
    reg = read_registry(spark, data_dir)
    hit = reg.filter((F.col("model_type") == model_type) & (F.col("version") == version)
                     & (F.col("month") == month) & (F.col("artifact") == "model"))
    return hit.limit(1).count() > 0


def train_and_save(spark: SparkSession, data_dir: str, ts: TrainingSet, model_type: str, version: str,
                   month: str) -> tuple[FittedModel, str]:
    """Fit on all training rows, save under (type, version, month) and register the run.
    An existing saved model is loaded instead of retrained."""
    family = MODEL_FAMILY[model_type]
    path = model_dir(spark, data_dir, version, month, model_type)
    if path_exists(spark, os.path.join(path, "model", "metadata")) and is_registered(spark, data_dir, model_type, version, month):
        return FittedModel.load(family, path), path
    train = ts.vectors(ts.rows.filter(F.col("split") == "train"))
    fitted = fit_model(family, train, len(ts.names))
    fitted.save(path)
    register(spark, data_dir, model_type, version, month, {"model": path, "features": ts.path})
    return fitted, path


def saved_model(spark: SparkSession, data_dir: str, model_type: str, version: str,
                month: str) -> tuple[TrainingSet, FittedModel] | None:
    """A saved model with the feature list and scaler it was trained with; none if either isn't there."""
    ts_path = os.path.join(artefact_root(spark, data_dir), version, month)
    path = model_dir(spark, data_dir, version, month, model_type)
    if not TrainingSet.complete(ts_path) or not path_exists(spark, os.path.join(path, "model", "metadata")):
        return None
    return TrainingSet(spark, ts_path), FittedModel.load(MODEL_FAMILY[model_type], path)


def cross_validate(ts: TrainingSet, model_type: str) -> DataFrame:
    """Per fold: fit on the other folds, score train and held-out rows (AUC for boosting,
    accuracy otherwise)."""
    spark = ts.spark
    family = MODEL_FAMILY[model_type]
    # Read from the saved rows for each fit: another copy would take several times their room.
    train = ts.vectors(ts.rows.filter(F.col("split") == "train")).select("label", "label_d", "fold", "features")

    def score(fold: int) -> tuple[int, float, float]:
        fit_rows, valid = train.filter(F.col("fold") != fold), train.filter(F.col("fold") == fold)
        fitted = fit_model(family, fit_rows, len(ts.names))
        scores = []
        for part in (fit_rows, valid):
            p = fitted.probability(part)
            if family == "gbt":
                scores.append(V.roc_auc(p, "probability_1", "label_d"))
            else:
                acc = p.agg(F.avg((V.threshold_class(F.col("probability_1")) == F.col("label")).cast("double"))).first()[0]
                scores.append(float(acc or 0.0))
        return fold, *scores

    # Folds don't depend on each other, and one fit alone leaves most of a cluster idle.
    with ThreadPoolExecutor(5) as pool:
        out = list(pool.map(inheritable_thread_target(spark)(score), range(5)))
    return spark.createDataFrame(out, "fold int, train_score double, valid_score double")


def held_out_probabilities(vectors: DataFrame, family: str, n_features: int, folds: int = 5) -> DataFrame:
    """Rows with ``fold`` and ``probability_1``, from a model that was trained on the other folds only.

    All rows of an order share a fold. Rows are laid out by their keys, which training may depend on, so an order's
    own label has no way into its probability."""
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = E.kfold_assign(vectors, folds).repartition(parts, "order_code").sortWithinPartitions("as_of", "order_code")
    rows = checkpointed(rows)

    def score(fold: int) -> DataFrame:
        fitted = fit_model(family, rows.filter(F.col("fold") != fold), n_features)
        return fitted.probability(rows.filter(F.col("fold") == fold)).select("as_of", "order_code", "label", "fold", "probability_1")

    with ThreadPoolExecutor(folds) as pool:
        return reduce(DataFrame.union, pool.map(inheritable_thread_target(vectors.sparkSession)(score), range(folds)))


def feature_importance(ts: TrainingSet, fitted: FittedModel) -> DataFrame:
    """Forest importances by feature name, rank 1 = largest (ties by name)."""
    imp = fitted.model.featureImportances.toArray().tolist()
    rows = [(n, float(v)) for n, v in zip(ts.names, imp)]
    df = ts.spark.createDataFrame(rows, "feature_name string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature_name"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def test_metrics(ts: TrainingSet, fitted: FittedModel) -> DataFrame:
    return V.class_metrics(predict_test(ts, fitted))


__all__ = [
    "TrainingSet", "build_training_set", "training_set_for_range", "training_set_for_model", "window_dates",
    "month_range", "fit_model", "predict_test", "train_and_save", "cross_validate", "feature_importance",
    "test_metrics", "read_registry", "register", "is_registered", "FittedModel",
]
