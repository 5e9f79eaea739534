"""Model evaluation over (label, score) rows: classes, metrics, confusion matrix, curves.

Everything is an aggregate over counts: rows are first reduced to per-score or per-cell
counts (partial aggregation), and the running sums of curves are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specguard.operators.running import running_totals

def stub_score() -> Column:
    """Stand-in probability for evaluating the metric operators without a model:
    (order code as an integer mod 100) / 100."""
    return (F.col("order_code").cast("bigint") % 100) / F.lit(100.0)


def threshold_class(p: Column, t: float = 0.5) -> Column:
    """0 below the threshold, otherwise 1 (a probability equal to t gives 1)."""
    return F.when(p < F.lit(t), 0).otherwise(1).cast("int")


def argmax_class(p0: Column, p1: Column) -> Column:
    """Class with the greater probability; a tie gives 0."""
    return F.when(p1 > p0, 1).otherwise(0).cast("int")


def _cells(rows: DataFrame, label: str, pred: str) -> DataFrame:
    """Counts of the four (label, predicted) cells, all present (zero when empty)."""
    counts = rows.groupBy(F.col(label).cast("int").alias("label"), F.col(pred).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = counts.sparkSession.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, predicted int")
    return grid.join(counts, ["label", "predicted"], "left").select(
        "label", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def confusion_matrix(rows: DataFrame, label: str = "label", pred: str = "predicted") -> DataFrame:
    c = _cells(rows, label, pred)
    per_label = F.sum("n").over(Window.partitionBy("label"))
    share = F.coalesce(F.try_divide(F.col("n").cast("double"), per_label), F.lit(0.0))
    return c.select("label", "predicted", "n", share.alias("row_share"))


def class_metrics(rows: DataFrame, label: str = "label", pred: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class plus accuracy, from the four cell
    counts; any 0/0 gives 0."""
    c = _cells(rows, label, pred)
    row = c.agg(*[
        F.sum(F.when((F.col("label") == a) & (F.col("predicted") == b), F.col("n"))).alias(f"n{a}{b}")
        for a in (0, 1) for b in (0, 1)
    ])
    z = F.lit(0.0)

    def div(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), z)

    total = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    acc = div(F.col("n00") + F.col("n11"), total)
    parts = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"n{k}{k}"), F.col(f"n{o}{k}"), F.col(f"n{k}{o}")
        p, r = div(tp, tp + fp), div(tp, tp + fn)
        f1 = div(F.lit(2.0) * p * r, p + r)
        parts.append(F.struct(F.lit(k).alias("class"), p.alias("precision"), r.alias("recall"),
                              f1.alias("f1"), (tp + fn).cast("bigint").alias("support"), acc.alias("accuracy")))
    return row.select(F.explode(F.array(*parts)).alias("m")).select("m.*")


def _score_counts(rows: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct score: true and false positives if it were the threshold, and all positives and negatives."""
    per = rows.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg"),
    )
    summed = running_totals(per, F.desc("threshold"), ["pos", "neg"])
    names = {"pos_upto": "tp", "neg_upto": "fp", "pos_total": "P", "neg_total": "N"}
    return summed.select("threshold", *[F.col(c).cast("bigint").alias(name) for c, name in names.items()])


def pr_curve_points(rows: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    c = _score_counts(rows, score, label)
    fn = (F.col("P") - F.col("tp")).cast("bigint")
    return c.select(
        "threshold", "tp", "fp", fn.alias("fn"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("recall"),
    )


def roc_points(rows: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    c = _score_counts(rows, score, label)
    return c.select(
        "threshold",
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )


def score_histogram(rows: DataFrame, score: str = "score", bins: int = 20) -> DataFrame:
    """Equal-width bins between the observed minimum and maximum; all bins present.
    The last bin also holds the maximum; when all scores are equal every row is in bin 0."""
    s = F.col(score).cast("double")
    lo, hi = rows.agg(F.min(s), F.max(s)).first()
    spark = rows.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(0).cast("bigint").alias("n"))
    width = (hi - lo) / bins
    if hi == lo:
        b = F.lit(0)
    else:
        b = F.least(F.floor((s - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    counts = rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    lower = F.lit(lo) + F.col("bin") * F.lit(width)
    return grid.join(counts, "bin", "left").select(
        "bin", lower.alias("lower"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def roc_auc(rows: DataFrame, score: str, label: str = "label") -> float:
    """Area under the ROC curve (Spark ML evaluator; distributed)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return float(ev.evaluate(rows.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))))


def split_metrics(rows: DataFrame) -> DataFrame:
    """Counts, precision, recall, F1 and accuracy per split and class; both classes of both splits are there, and 0/0 is 0."""
    cells = rows.groupBy("split").agg(*[
        F.sum(F.when((F.col("label") == a) & (F.col("predicted") == b), 1).otherwise(0)).alias(f"n{a}{b}") for a in (0, 1) for b in (0, 1)])
    splits = rows.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    cells = splits.join(cells, "split", "left").na.fill(0)

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    classes = [F.struct(
        F.lit(k).alias("class"), (F.col(f"n0{k}") + F.col(f"n1{k}")).alias("n_predicted"), F.col(f"n{k}{k}").alias("n_correct"),
        (F.col(f"n{k}0") + F.col(f"n{k}1")).alias("support"), (F.col("n00") + F.col("n11")).alias("right"),
        (F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")).alias("all")) for k in (0, 1)]
    counts = cells.select("split", F.inline(F.array(*classes)))
    p, r = share(F.col("n_correct"), F.col("n_predicted")), share(F.col("n_correct"), F.col("support"))
    return counts.select("split", "class", "n_predicted", "n_correct", "support", p.alias("precision"), r.alias("recall"),
                         share(2 * p * r, p + r).alias("f1"), share(F.col("right"), F.col("all")).alias("accuracy"))
