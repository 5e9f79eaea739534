"""Rings, order histories, drift, running totals and incremental scoring against brute force. All rows are made up."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from specguard.operators.drift import feature_distances
from specguard.operators.evaluate import split_metrics
from specguard.operators.history import order_fraud_history, speculation_report
from specguard.operators.rings import order_rings
from specguard.plans import model_queries as MQ
from specguard.plans import queries as Q
from specguard.session import artefact_root

DAY = dt.datetime(2026, 3, 1)


def brute_rings(lines):
    group = {o: o for o, *_ in lines}
    for column in (1, 2):
        for value in {line[column] for line in lines} - {None, ""}:
            joined = {group[line[0]] for line in lines if line[column] == value}
            group = {o: min(joined) if g in joined else g for o, g in group.items()}
    fraud = {line[0] for line in lines if line[3] == "YES"}
    members = {g: [o for o in group if group[o] == g] for g in set(group.values())}
    return {(o, g, len(members[g]), len(fraud & set(members[g]))) for o, g in group.items()}


def test_order_rings(spark):
    rng = random.Random(3)
    chain = [(f"c{k:02}", f"p{(k + 1) // 2}", f"k{k // 2}", None) for k in rng.sample(range(40), 40)]
    pick = lambda mark, n: rng.choice([None, "", f"{mark}{rng.randrange(n)}"])
    mixed = [(f"{rng.randrange(90)}", pick("x", 70), pick("y", 70), rng.choice(["YES", "NO", "yes", None])) for _ in range(130)]
    hot = [(f"h{k}", "shared", None, "YES") for k in range(50)]
    lines = chain + mixed + hot + mixed[:9]
    rows = spark.createDataFrame(lines, "order_code string, phone_delivery string, loyalty_number string, fraud_check string")
    found = {tuple(r) for r in order_rings(rows).collect()}
    assert found == brute_rings(lines)
    assert {r[1:3] for r in found if r[0][0] == "c"} == {("c00", 40)}


def test_order_rings_without_links(spark):
    rows = spark.createDataFrame([("a", None, "", "YES")], "order_code string, phone_delivery string, loyalty_number string, fraud_check string")
    assert [tuple(r) for r in order_rings(rows).collect()] == [("a", "a", 1, 1)]
    assert order_rings(rows.where("false")).count() == 0


def test_feature_distances(spark):
    rng = random.Random(8)
    rows = [(name, value, after) for after in (False, True) for _ in range(200 + 50 * after)
            for name, value in (("flag", float(rng.random() < 0.3 + 0.2 * after)), ("amount", round(rng.gauss(after, 2), 1)), ("same", 4.0))]
    table = spark.createDataFrame(rows, "feature_name string, value double, after boolean")
    found = {r["feature_name"]: r for r in feature_distances(table).collect()}
    turned = {r["feature_name"]: r for r in feature_distances(table.withColumn("after", ~F.col("after"))).collect()}
    for name, r in found.items():
        old, new = ([v for n, v, a in rows if n == name and a == after] for after in (False, True))
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        assert r["distance"] == pytest.approx(max(abs(share(old, x) - share(new, x)) for x in old + new))
        assert (r["mean_before"], r["mean_after"]) == pytest.approx((sum(old) / len(old), sum(new) / len(new)))
        assert turned[name]["distance"] == pytest.approx(r["distance"])
    assert found["flag"]["distance"] == pytest.approx(abs(found["flag"]["mean_before"] - found["flag"]["mean_after"]))
    assert feature_distances(table.where("after")).count() == 0


def test_order_fraud_history(spark):
    rng = random.Random(4)
    pick = lambda mark: rng.choice([None, "", *(f"{mark}{k}" for k in range(6))])
    lines = [(f"o{rng.randrange(60)}", DAY + dt.timedelta(hours=rng.randrange(40)), rng.choice(["YES", "NO", None]), pick("p"), pick("c"), pick("i")) for _ in range(110)]
    table = spark.createDataFrame(lines, "order_code string, ts timestamp_ntz, fraud_check string, phone_delivery string, loyalty_number string, ip_address string")
    at, fraud = {}, {o for o, _, f, *_ in lines if f == "YES"}
    for o, ts, *_ in lines:
        at[o] = min(ts, at.get(o, ts))
    for r in order_fraud_history(table).collect():
        o, last = r["order_code"], []
        assert r["ordered_at"] == at[o]
        for column, kind in ((3, "phone"), (4, "loyalty"), (5, "ip")):
            earlier = [{x[0] for x in lines if x[column] == v and at[x[0]] < at[o]} for v in {x[column] for x in lines if x[0] == o} - {None, ""}]
            assert r[f"{kind}_n_orders"] == max(map(len, earlier), default=0)
            assert r[f"{kind}_n_fraud"] == max((len(e & fraud) for e in earlier), default=0)
            last += [at[x] for e in earlier for x in e & fraud]
        assert r["last_fraud_at"] == max(last, default=None)


def test_speculation_report(spark):
    lines = [  # item, order, day, partner, category, price, quantity, cost, label
        ("1", "a", 0, "p", "x", 10.0, 2.0, 1.0, None), ("1", "a", 0, "p", "x", 10.0, 2.0, 1.0, None), ("2", "a", 0, None, "y", 5.0, None, None, "YES"),
        ("3", "b", 0, None, None, 7.0, 1.0, 0.5, "yes"), ("4", "c", 31, "p", "x", 1.0, 1.0, 0.0, "NO")]
    rows = [(i, o, (DAY + dt.timedelta(days=d)).date(), *rest) for i, o, d, *rest in lines]
    table = spark.createDataFrame(rows, "item_pk string, order_code string, date date, aff_partnername string, code2_main string, "
                                        "offer_final_price double, p_quantity double, aff_est_cost double, fraud_check string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in speculation_report(table).collect()}
    assert found[("month", "202603", None, None)] == (2, 1, 27.0, 20.0, 1.5, 1.0)
    assert found[("partner", "202603", None, None)] == (2, 1, 7.0, 0.0, 0.5, 0.0)
    assert found[("both", "202603", "p", "x")] == (1, 1, 20.0, 20.0, 1.0, 1.0)
    assert found[("category", "202604", None, "x")] == (1, 0, 1.0, 0.0, 0.0, 0.0)
    assert len(found) == 2 + 3 + 4 + 4


def test_split_metrics_have_all_rows(spark):
    table = spark.createDataFrame([("train", 1, 1), ("train", 0, 1), ("train", 0, 0)], "split string, label int, predicted int")
    found = {(r["split"], r["class"]): tuple(r)[2:] for r in split_metrics(table).collect()}
    assert found[("train", 1)] == pytest.approx((2, 1, 1, 0.5, 1.0, 2 / 3, 2 / 3))
    assert found[("test", 0)] == found[("test", 1)] == (0, 0, 0, 0.0, 0.0, 0.0, 0.0)


def test_what_was_learned_belongs_to_the_history_files(spark, tmp_path):
    path = tmp_path / "order_lines.parquet"
    spark.range(5).write.parquet(str(path))
    before = artefact_root(spark, str(tmp_path))
    assert artefact_root(spark, str(tmp_path)) == before
    spark.range(1).write.mode("append").parquet(str(path))
    assert artefact_root(spark, str(tmp_path)) != before


def test_training_features_of_other_days(spark, small_dir):
    """The two jobs give the rows that were asked for, whatever the version's own kind of window is."""
    first, last = dt.date(2026, 4, 10), dt.date(2026, 4, 12)
    daily = MQ.build_training_features_daily(spark, small_dir, "202604", first_day=first, last_day=last)
    assert daily.select("as_of", "order_code").distinct().count() == Q.order_features_daily(spark, small_dir, first, last).count()
    monthly = MQ.build_training_features_month(spark, small_dir, "202604", version="v0.0.3", as_of=dt.date(2026, 4, 1))
    assert {r["as_of"] for r in monthly.select("as_of").distinct().collect()} == {dt.date(2026, 4, 1)}
