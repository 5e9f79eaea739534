"""Daily features kept up to date with incoming lines, and labels held against models that never saw them."""

import random

import pytest

from specguard.plans import features as FT
from specguard.plans import queries as Q
from specguard.plans import training as T


def rounded(rows):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows.collect()}


def test_no_new_lines_change_nothing(spark, small_dir):
    history = Q.typed_history(spark, small_dir)
    assert FT.changed_features(lambda first, last: history, history.limit(0)).count() == 0


@pytest.mark.parametrize("family", ["tree", "gbt"])
def test_own_label_has_no_part_in_a_probability(spark, family):
    """Made-up orders of one to three days, speculative where a number is high, with one label turned."""
    rng = random.Random(5)
    rows = []
    for k in range(150):
        x = rng.random()
        rows += [(day, f"o{k}", int(x > 0.6), [x, rng.random()]) for day in range(rng.randint(1, 3))]

    def probabilities(rows):
        table = spark.createDataFrame(rows, "as_of int, order_code string, label int, values array<double>")
        vectors = table.selectExpr("*", "cast(label as double) label_d", "values[0] x", "values[1] y")
        vectors = T.VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(vectors)
        return {(r["as_of"], r["order_code"]): r for r in T.held_out_probabilities(vectors, family, 2).collect()}

    before = probabilities(rows)
    after = probabilities([(d, o, 1 - label if o == "o7" else label, v) for d, o, label, v in rows])
    assert len(before) == len(rows)
    assert {r["probability_1"] for k, r in before.items() if k[1] == "o7"} == {r["probability_1"] for k, r in after.items() if k[1] == "o7"}
    assert len({(r["order_code"], r["fold"]) for r in before.values()}) == 150
    for fold in range(5):
        assert abs(sum(r["fold"] == fold for r in before.values()) - len(rows) / 5) <= len(rows) / 100 + 3
    mean = lambda label: sum(r["probability_1"] for r in before.values() if r["label"] == label) / sum(r["label"] == label for r in before.values())
    assert mean(1) > mean(0) + 0.5
