"""Fetch plans against every possible choice of starts."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone
from itertools import combinations

from gaugeflow import schemas
from gaugeflow.plans import fetching

AS_OF = datetime(2025, 11, 30, 12, tzinfo=timezone.utc)


def surplus(needed, starts):
    return sum(n * (minute - max(s for s in starts if s <= minute)) for minute, n in needed.items())


def test_starts_leave_the_least_surplus():
    draw = random.Random(5)
    for _ in range(300):
        needed = {draw.randrange(1000, 1060): draw.randrange(1, 9) for _ in range(draw.randrange(1, 12))}
        most = draw.randrange(1, 5)
        least = min(surplus(needed, (min(needed), *others)) for others in combinations(needed, min(most, len(needed)) - 1))
        starts = fetching.request_starts(needed, most)
        assert len(starts) <= most and surplus(needed, starts) == least


def test_a_silent_gauge_widens_no_other_request(spark):
    rows = [("new", 3), ("new", 90), ("newer", 1), ("late", 300), ("silent", 5000), ("ahead", -60), ("untimed", None)]
    store = spark.createDataFrame([(site, "", None if age is None else AS_OF - timedelta(minutes=age, seconds=30), 1.0, None, None,
                                    1, AS_OF) for site, age in rows], schemas.GAUGE_READINGS)
    got = {r.site_no: [round((AS_OF.replace(tzinfo=None) - t).total_seconds() / 60) for t in r[1:]]
           for r in fetching.gauge_fetch_plan(store, AS_OF).collect()}
    assert got == {"new": [4, 4], "newer": [2, 4], "late": [301, 301], "silent": [1440, 1440], "ahead": [1440, 1440],
                   "untimed": [1440, 1440]}
    assert fetching.gauge_fetch_plan(store.limit(0), AS_OF).count() == 0


def test_stored_readings(spark, data_dir):
    plan = fetching.gauge_fetch_plan_job(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert plan and all(r.request_from_utc <= r.needed_from_utc for r in plan) and len({r.request_from_utc for r in plan}) <= 3
