"""Visits: gaps, midnight, ties and a busy visitor, on made-up page views."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pageledger.operators.spans import visits

START = datetime(2024, 1, 1, 22, 10)


def plain_visits(rows):
    """First and last id and number of views of each visit, by walking each visitor's views."""
    found, last = [], {}
    for event_id, visitor, ts, path, ref in sorted(rows, key=lambda row: (row[1], row[2], row[0])):
        if visitor in last and ts - last[visitor] <= timedelta(minutes=30):
            found[-1][2:] = [found[-1][2] + 1, path]
        else:
            found.append([event_id, ref or "(direct)", 1, path])
        last[visitor] = ts
    return sorted(map(tuple, found))


def test_visits_equal_a_plain_walk(spark):
    pick = random.Random(2)
    rows = [(k, 7 if k % 3 else k % 11, START + timedelta(minutes=pick.randrange(3000)), f"/{k}/", pick.choice([None, "a.example"])) for k in range(400)]
    rows += [(900, 50, START, "/a/", None), (901, 50, START + timedelta(minutes=30), "/b/", None), (902, 50, START + timedelta(minutes=60, seconds=1), "/c/", "x")]
    df = spark.createDataFrame(rows, "event_id long, visitor_id long, ts timestamp, path string, referrer_domain string")
    got = sorted((row.first_id, row.source, row.views, row.exit_path) for row in visits(df).collect())
    assert got == plain_visits(rows)
    assert {(900, "(direct)", 2, "/b/"), (902, "x", 1, "/c/")} <= set(got)
