"""Hand-written edge tables for the rules that change numbers (nulls, ties, bounds)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import typed_rows
from specguard.functions.columns import distinct_with_null, eq_flag, payment_group
from specguard.operators import encode as E
from specguard.operators import evaluate as V
from specguard.operators import measures as M
from specguard.operators import profiles as P
from specguard.plans import features as FT
from specguard.sources.typed import bad_order_dates, typed_lines


def test_distinct_counts_null_as_extra_value(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", None), ("b", None), ("b", "x"), ("c", "x"), ("c", "y"), (None, "z")], "k string, x string"
    )
    got = {r["k"]: r["n"] for r in df.groupBy("k").agg(distinct_with_null(F.col("x")).alias("n")).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, None: 1}


def test_payment_rules_first_match_case_sensitive(spark):
    modes = ["DISCOUNT_10", "Tra gop 6T", "INVOICE_NAPAS", "VISA_NAPAS", "EWallet_A", "CARD_ONEPAY", "COD ",
             "discount_5", "", None, "INVOICE", "ONEPAY_INTL"]
    df = spark.createDataFrame([(m,) for m in modes], "m string")
    got = {r["m"]: r["g"] for r in df.select("m", payment_group(F.col("m")).alias("g")).collect()}
    assert got == {"DISCOUNT_10": "DISCOUNT", "Tra gop 6T": "TRA_GOP", "INVOICE_NAPAS": "INVOICE",
                   "VISA_NAPAS": "NAPAS", "EWallet_A": "EWALLET", "CARD_ONEPAY": "ONEPAY", "COD ": "COD ",
                   "discount_5": "discount_5", "": "", None: None, "INVOICE": "INVOICE", "ONEPAY_INTL": "ONEPAY"}


def test_equality_flags_with_nulls(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), (None, "a"), (None, None), ("A@x", "a@X")], "a string, b string")
    got = [r[0] for r in df.select(eq_flag(F.lower("a"), F.lower("b"))).collect()]
    assert got == [1, 0, 0, 0, 1]


def test_bad_order_dates_quarantined(spark):
    raw = spark.createDataFrame(
        [("2026-01-05 10:00:00", "1", "p1"), ("2026-13-05 10:00:00", "2", "p2"), ("2026-01-05", "3", "p3"),
         ("2026-01-05T10:00:00", "4", "p4"), (None, "5", "p5"), ("2026-02-30 10:00:00", "6", "p6")],
        "order_date string, order_code string, item_pk string",
    )
    bad = {r["order_code"]: r["reason"] for r in bad_order_dates(raw).collect()}
    assert bad == {"2": "format", "3": "format", "4": "format", "5": "null", "6": "format"}


def test_fee_zero_amount(spark):
    t = typed_rows(spark, [
        {"order_code": "o1", "item_pk": "1", "ts": "2026-01-01 10:00:00", "aff_est_cost": 10.0, "p_totalorderamount": 0.0},
        {"order_code": "o2", "item_pk": "2", "ts": "2026-01-01 10:00:00", "aff_est_cost": 0.0, "p_totalorderamount": 0.0},
        {"order_code": "o3", "item_pk": "3", "ts": "2026-01-01 10:00:00", "aff_est_cost": 5.0, "p_totalorderamount": 50.0},
    ])
    got = {r["order_code"]: r["aff_commission_fee"] for r in M.aff_commission_fee(t).collect()}
    assert got == {"o1": 0.0, "o2": 0.0, "o3": 10.0}


def test_dominant_partner_tie_goes_to_first_name(spark):
    t = typed_rows(spark, [
        {"order_code": "o1", "item_pk": "1", "ts": "2026-01-01 10:00:00", "aff_partnername": "Zeta", "aff_est_cost": 5.0},
        {"order_code": "o1", "item_pk": "2", "ts": "2026-01-01 10:00:00", "aff_partnername": "Alpha", "aff_est_cost": 5.0},
        {"order_code": "o2", "item_pk": "3", "ts": "2026-01-01 10:00:00", "aff_partnername": None, "aff_est_cost": 9.0},
        {"order_code": "o3", "item_pk": "4", "ts": "2026-01-01 10:00:00", "aff_partnername": "B", "aff_est_cost": 1.0},
        {"order_code": "o3", "item_pk": "5", "ts": "2026-01-01 10:00:00", "aff_partnername": "B", "aff_est_cost": 2.0},
        {"order_code": "o3", "item_pk": "6", "ts": "2026-01-01 10:00:00", "aff_partnername": "A", "aff_est_cost": 2.5},
    ])
    got = {r["order_code"]: (r["aff_partnername"], r["cost"]) for r in M.dominant_partner(M.partner_spend(t)).collect()}
    assert got == {"o1": ("Alpha", 5.0), "o3": ("B", 3.0)}


def test_std_single_line_is_null(spark):
    t = typed_rows(spark, [
        {"order_code": "o1", "item_pk": "1", "ts": "2026-01-01 10:00:00", "ip_address": "ip1"},
        {"order_code": "o2", "item_pk": "2", "ts": "2026-01-01 10:00:00", "ip_address": "ip2"},
        {"order_code": "o3", "item_pk": "3", "ts": "2026-01-01 10:00:00", "ip_address": "ip2"},
    ])
    got = {r["key"]: r["std_timeutc"] for r in P.std_time(t).filter("key_type = 'ip'").collect()}
    assert got == {"ip1": None, "ip2": 0.0}


def test_week_blocks_and_thresholds(spark):
    as_of = dt.date(2026, 3, 31)
    start = as_of - dt.timedelta(days=30)
    rows = []
    # ip_a: 5 lines inside block 1; ip_b: 5 lines across the block 0/1 edge;
    # ip_c: 6 lines in the last three days (no block); ip_d: 20 lines spread over the window.
    for i in range(5):
        rows.append({"ip_address": "ip_a", "ts": f"{start + dt.timedelta(days=8):%Y-%m-%d} 10:00:0{i}"})
    for i, d in enumerate([5, 5, 6, 7, 7]):
        rows.append({"ip_address": "ip_b", "ts": f"{start + dt.timedelta(days=d):%Y-%m-%d} 11:00:0{i}"})
    for i in range(6):
        rows.append({"ip_address": "ip_c", "ts": f"{start + dt.timedelta(days=28 + i % 3):%Y-%m-%d} 12:00:0{i}"})
    for i in range(20):
        rows.append({"ip_address": "ip_d", "ts": f"{start + dt.timedelta(days=i):%Y-%m-%d} 13:00:00"})
    for i, r in enumerate(rows):
        r.update({"order_code": f"o{i}", "item_pk": f"p{i}"})
    t = typed_rows(spark, rows)
    w = P.window_lines(t, as_of)
    weeks = {r["ip_address"]: r for r in P.ip_suspect_week(w, start).collect()}
    assert [weeks["ip_a"][f"ip_suspect_week{i}"] for i in range(4)] == [0, 1, 0, 0]
    assert weeks["ip_b"]["ip_suspect_week_num"] == 0
    assert weeks["ip_c"]["ip_suspect_week"] == 0
    assert weeks["ip_d"]["ip_suspect_week_num"] == 3
    flags = {r["ip_address"]: r for r in P.ip_suspect_30(w).collect()}
    assert (flags["ip_c"]["ip_suspect_30_5"], flags["ip_c"]["ip_suspect_30_10"]) == (1, 0)
    assert flags["ip_d"]["ip_suspect_30_20"] == 1


def test_window_bounds_of_daily_features(spark):
    """Lines at as_of-31 stay out, as_of-30 .. as_of (any time of day) count."""
    as_of = dt.date(2026, 3, 31)
    offsets = {"-31": -31, "-30": -30, "-1": -1, "0": 0}
    rows = [{"order_code": f"h{k}", "item_pk": f"p{k}", "ip_address": "ip", "offer_code": f"sku{k}",
             "ts": f"{as_of + dt.timedelta(days=d):%Y-%m-%d} 23:59:59"} for k, d in offsets.items()]
    rows.append({"order_code": "late", "item_pk": "px", "ip_address": "ip", "offer_code": "skux",
                 "ts": f"{as_of + dt.timedelta(days=1):%Y-%m-%d} 00:00:00"})
    t = typed_rows(spark, rows)
    feats = FT.order_features_daily(t, as_of, as_of).collect()
    assert len(feats) == 1 and feats[0]["order_code"] == "h0"
    assert feats[0]["ip_n_offer_code"] == 3


def test_one_hot_and_alignment(spark):
    feats = spark.createDataFrame([("o1", "COD", "PAID", "0.0", "X")], "order_code string, paymentmodes_group string, "
                                  "paymentstatus string, sales_application string, aff_partnername string")
    from specguard.schema import NUMERIC_FEATURES

    for c in NUMERIC_FEATURES:
        feats = feats.withColumn(c, F.lit(1.0))
    levels = [("paymentmodes_group", "COD", "paymentmodes_group_COD"),
              ("paymentmodes_group", "NAPAS", "paymentmodes_group_NAPAS"), ("paymentmodes_group", "cod", "paymentmodes_group_cod")]
    got = {r["feature_name"]: r["value"] for r in E.align_schema(feats, levels).collect()}
    assert got["paymentmodes_group_COD"] == 1.0 and got["paymentmodes_group_NAPAS"] == got["paymentmodes_group_cod"] == 0.0
    assert "paymentstatus_PAID" not in got and "aff_partnername_X" not in got


def test_minmax_constant_and_outside(spark):
    long = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 0.0), ("b", 10.0)], "feature_name string, value double")
    fit = E.fit_minmax(long)
    scaled = E.apply_minmax(long, fit).collect()
    assert sorted((r["feature_name"], r["value"]) for r in scaled) == [("a", -1.0), ("a", -1.0), ("b", -1.0), ("b", 1.0)]
    outside = spark.createDataFrame([("b", 20.0)], "feature_name string, value double")
    assert E.apply_minmax(outside, fit).first()["value"] == 3.0


def test_correlation_constant_and_perfect(spark):
    wide = spark.createDataFrame([(1.0, 0.0, 1.0, 0), (1.0, 1.0, 0.0, 1), (1.0, 2.0, -1.0, 2)],
                                 "c double, up double, down double, label int")
    got = {r["feature_name"]: r["correlation"] for r in E.corr_wide(wide, ["c", "up", "down"]).collect()}
    assert got["c"] == 0.0 and abs(got["up"] - 1) < 1e-12 and abs(got["down"] + 1) < 1e-12


def test_figures_of_many_features_are_compiled(spark):
    """Spark doesn't compile an aggregate with too many running values, which then takes several times longer."""
    names = [f"f_{i}" for i in range(70)]
    wide = spark.range(9).select((F.col("id") % 2).alias("label"), *[(F.col("id") * (i - 30)).cast("double").alias(n) for i, n in enumerate(names)])
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for figures in (E.fit_minmax_wide(wide, names), E.corr_wide(wide, names)):
            steps = [x for x in figures._jdf.queryExecution().executedPlan().toString().splitlines() if "HashAggregate(" in x]
            assert steps and all("*(" in x for x in steps)
        assert {r["feature_name"]: (r["lo"], r["hi"]) for r in E.fit_minmax_wide(wide, names).collect()} == {
            n: tuple(sorted((0.0, 8.0 * (i - 30)))) for i, n in enumerate(names)}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_threshold_and_argmax_ties(spark):
    df = spark.createDataFrame([(0.5,), (0.49,), (0.51,)], "p double")
    got = df.select(V.threshold_class(F.col("p")).alias("t"),
                    V.argmax_class(F.lit(1.0) - F.col("p"), F.col("p")).alias("a")).collect()
    assert [(r["t"], r["a"]) for r in got] == [(1, 0), (0, 0), (1, 1)]


def test_metrics_without_positives(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 1)], "label int, predicted int")
    m = {r["class"]: r for r in V.class_metrics(df).collect()}
    assert m[1]["precision"] == 0.0 and m[1]["recall"] == 0.0 and m[1]["f1"] == 0.0 and m[1]["support"] == 0
    assert abs(m[0]["accuracy"] - 2 / 3) < 1e-12


def test_typed_lines_trim_quantity_and_fill_commission(spark):
    from specguard.schema import ORDER_LINES_SCHEMA

    row = {f.name: None for f in ORDER_LINES_SCHEMA.fields}
    row.update({"order_date": "2026-01-01 00:00:00", "order_code": "1", "item_pk": "1", "p_quantity": " 3.0",
                "offer_price": 10.0, "offer_final_price": 8.0, "aff_commission": None})
    raw = spark.createDataFrame([tuple(row[f.name] for f in ORDER_LINES_SCHEMA.fields)], ORDER_LINES_SCHEMA)
    r = typed_lines(raw).first()
    assert (r["p_quantity"], r["aff_commission"], r["discount_amount"], r["aff_est_cost"], r["timeutc"]) == \
        (3.0, 0.0, 2.0, 0.0, dt.date(2026, 1, 1).toordinal() - dt.date(1970, 1, 1).toordinal())


def test_approximate_profile_stays_close_at_every_size(spark):
    """Keys with few values are counted exactly, also among many keys; a null is one more value."""
    key, attrs = P.PROFILES["ip"]
    rows = spark.range(60000).selectExpr("id", "if(id < 40000, id div 4, -1) as k", "if(id % 4 = 3, null, id) as v")
    values = (F.col("v").cast("string").alias(c) for c in set(attrs.values()))
    lines = rows.select(F.col("k").cast("string").alias(key), F.col("id").alias("timeutc"), *values)
    name = f"ip_{next(iter(attrs))}"
    found = {r[0]: r[1] for r in P.key_profile(lines, "ip", approx_rsd=0.01).select(key, name).collect()}
    assert found.pop("-1") == pytest.approx(15001, rel=0.05)
    assert len(found) == 10000 and set(found.values()) == {4}


def test_order_measures_send_each_line_once(spark):
    lines = typed_rows(spark, [
        {"order_code": "a", "item_pk": f"i{i}", "ts": "2026-01-05 10:00:00", "offer_code": o, "code2_main": None}
        for i, o in enumerate(["x", "x", "y", None])])
    measures = M.order_measures(lines)
    row = measures.first()
    assert (row["n_offer_code"], row["n_code2_main"]) == (3, 1)
    plan = measures._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan
