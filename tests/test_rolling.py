"""Trailing-window profiles: lines travel to their keys once, and busy keys give the same figures as others."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import assert_frames_equal, typed_rows
from specguard.operators import rolling as RO
from specguard.plans import features as FT
from specguard.plans import queries as Q
from specguard.plans.features import with_valid_from
from specguard.plans.training import build_training_set
from specguard.session import checkpoint_root, discard, stored


def _lines(spark):
    """Made-up order lines: two addresses over 70 days, with gaps longer than a window and missing values."""
    rows = []
    for i in range(120):
        day = dt.date(2026, 1, 1) + dt.timedelta(days=(i * 7) % 70 if i % 3 else (i % 2) * 65)
        rows.append({"order_code": f"o{i}", "item_pk": f"i{i}", "ts": f"{day} 10:{i % 60:02d}:00", "ip_address": f"ip{i % 2}",
                     "phone_delivery": f"p{i % 11}", "offer_code": f"s{i % 13}", "code2_main": None if i % 5 == 0 else f"c{i % 4}",
                     "loyalty_number": None if i % 4 else f"l{i % 3}", "ward": f"w{i % 6}"})
    return typed_rows(spark, rows)


def _profiles(lines):
    tagged = with_valid_from(lines)
    targets = lines.select(F.lit("ip").alias("kind"), F.col("ip_address").alias("k"), F.col("date").alias("as_of")).union(
        lines.select(F.lit("phone"), "phone_delivery", "date"))
    return RO.rolling_profiles(tagged, targets)


def test_busy_keys_give_the_same_profiles(spark, monkeypatch):
    lines = _lines(spark)
    usual = _profiles(lines).toPandas()
    monkeypatch.setattr(RO, "BUSY_LINES", 5)
    assert len(usual) > 100
    assert_frames_equal(_profiles(lines).toPandas(), usual)


def test_lines_are_shuffled_only_to_their_keys(spark):
    plan = _profiles(_lines(spark))._jdf.queryExecution().executedPlan().toString()
    # Busy keys, values, day figures, targets and the days of each key.
    assert plan.count("Exchange hashpartitioning") == 5


def test_many_lines_are_worked_out_in_parts(spark, monkeypatch):
    lines, days, taken = _lines(spark), (dt.date(2026, 1, 20), dt.date(2026, 2, 10)), []
    usual = FT.order_features_daily(lines, *days).toPandas()

    def profiles(own, *rest):
        taken.append(own.count())
        return RO.rolling_profiles(own, *rest)

    monkeypatch.setattr(FT, "rolling_profiles", profiles)
    monkeypatch.setattr(FT, "LINES_AT_ONCE", 30)
    assert len(usual) > 20
    assert_frames_equal(FT.order_features_daily(lines, *days).toPandas(), usual)
    n = lines.where(F.col("date").between(days[0] - dt.timedelta(days=30), days[1])).count()
    assert len(taken) > 3 and sum(taken) == 3 * n and min(taken) < n


def test_training_set_leaves_no_copies_behind(spark, small_dir, tmp_path):
    """Feature rows are worked out in steps; what a step stored goes once the next one has used it."""
    def copies():
        return {name for name in os.listdir(checkpoint_root(spark).removeprefix("file:")) if name.startswith("stored-")}

    before, day = copies(), dt.date(2026, 4, 12)
    features = Q.order_features_daily(spark, small_dir, day, day)
    assert len(copies() - before) == 1
    n = features.count()
    assert build_training_set(features, str(tmp_path / "set")).rows.count() == n > 0
    assert copies() == before


def test_only_stored_tables_are_discarded(spark, tmp_path):
    path = str(tmp_path / "kept")
    spark.range(3).write.parquet(path)
    kept = spark.read.parquet(path)
    copy = stored(kept)
    files = [f.removeprefix("file://") for f in copy.inputFiles()]
    assert stored(copy) is copy and files and all(map(os.path.exists, files))
    discard(kept, copy)
    assert kept.count() == 3 and not any(map(os.path.exists, files))
