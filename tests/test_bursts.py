"""Bursts of orders per phone against a plain loop, also when their lines arrive late and in parts."""

import datetime as dt
from collections import defaultdict

from specguard.operators.bursts import phone_bursts


def expected(lines, gap=dt.timedelta(hours=6)):
    by_phone = defaultdict(set)
    for r in lines:
        if r["phone_delivery"] and r["ts"]:
            by_phone[r["phone_delivery"]].add((r["ts"], r["order_code"], r["item_pk"]))
    found = set()
    for phone, rows in by_phone.items():
        burst = []
        for row in [*sorted(rows), (dt.datetime.max, "", "")]:
            if burst and row[0] - burst[-1][0] >= gap:
                found.add((phone, burst[0][0], burst[-1][0], len({x[1] for x in burst}), len({x[2] for x in burst})))
                burst = []
            burst.append(row)
    return found


def test_bursts_over_days_and_at_the_limit(spark):
    """Phones and orders are made up for the test."""
    day = dt.datetime(2026, 3, 1)
    hours = {"a": [0, 5, 5, 10.999, 17, 23, 28, 33.5, 80], "b": [23.9, 24.1, 30.1, 60], "": [1, 2], None: [3]}
    rows = [(phone, day + dt.timedelta(hours=h), f"o{k // 2}", f"i{phone}{k}") for phone, at in hours.items() for k, h in enumerate(at)]
    rows += [rows[1], ("a", None, "o9", "i9")]
    lines = spark.createDataFrame(rows, "phone_delivery string, ts timestamp_ntz, order_code string, item_pk string")
    found = phone_bursts(lines).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(lines.collect())
    assert phone_bursts(lines.limit(0)).count() == 0
