"""Reading only the days needed, answers to incomplete requests, and scores of lines that arrive in parts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from specguard.plans import model_queries as MQ
from specguard.plans import queries as Q
from specguard.sources.typed import parsed_ts

DAY = dt.date(2026, 3, 31)


@pytest.mark.parametrize(
    "query",
    [
        lambda s, d: Q.ip_profile(s, d, as_of=DAY),
        lambda s, d: Q.ip_suspect_30(s, d, as_of=DAY),
        lambda s, d: Q.scan_items_last_month(s, d, run_date=DAY),
        lambda s, d: Q.scan_items_by_date(s, d, DAY, DAY + dt.timedelta(days=2)),
    ],
)
def test_days_reach_the_scan(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date,2026-03" in plan and "LessThan(order_date,2026-0" in plan


def test_days_read_are_those_of_the_typed_table(spark, small_dir):
    expected = Q.typed_history(spark, small_dir).filter(F.col("date") == F.lit(DAY)).count()
    assert Q.typed_history(spark, small_dir, DAY, DAY).count() == expected > 0


def test_order_times_have_no_zone(spark):
    """02:30 doesn't exist on this day in New York; the time is made up for the test."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2026-03-08 02:30:00",), ("2026-02-30 10:00:00",), ("2026-03-08",)], "t string")
        assert [str(r[0]) for r in rows.select(parsed_ts(F.col("t"))).collect()] == ["2026-03-08 02:30:00", "None", "None"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_requests_with_nulls_get_their_answer(spark):
    requests = spark.createDataFrame([(1, None, "202604", "v1"), (2, "A", None, "v1")], "request_id long, order_code string, month string, version string")
    answers = spark.createDataFrame([(None, "202604", "v1", "x"), ("A", None, "v1", "y")], "order_code string, month string, version string, status string")
    assert {r["request_id"]: r["status"] for r in MQ._join_answers(requests, answers).collect()} == {1: "x", 2: "y"}
