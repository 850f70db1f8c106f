"""Scheduled refreshes: a failed fetch is asked for again, late gauges leave no hole, the first run backfills."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gaugeflow import schemas
from gaugeflow.plans.refresh import Warehouse
from gaugeflow.plans.scheduled import FetchFailed, Service, fetch_start, remote_service, scheduled_refresh
from gaugeflow.sources import versions

DAY = datetime(2025, 11, 30, tzinfo=timezone.utc)
READINGS = ("site_no string, site_name string, timestamp_utc timestamp, flow_cfs double, latitude double, "
            "longitude double, fetch_id bigint, fetched_at timestamp")


def _hours(warehouse, spark):
    store = versions.read_current(spark, warehouse.table("store"), schemas.GAUGE_READINGS)
    rows = store.select("site_no", (F.unix_seconds("timestamp_utc") - int(DAY.timestamp())) / 3600).collect()
    return sorted((site, int(hour)) for site, hour in rows)


def test_failed_fetch_is_repeated_and_late_gauge_completed(spark, tmp_path):
    held = spark.createDataFrame([(site, site, DAY + timedelta(hours=h), 1.0, 38.0, -78.0, 1, DAY)
                                  for site in ("now", "late") for h in range(-30, 25)], READINGS)
    history = spark.createDataFrame([("now", "now", date(2024, 11, 30), 0.5, 38.0)], schemas.DAILY_FLOWS)
    asked, backfills = [], []

    def readings(start, end):
        asked.append(((start - DAY) // timedelta(hours=1), (end - DAY) // timedelta(hours=1)))
        if end == DAY + timedelta(hours=12):
            raise FetchFailed("made-up outage")
        arrived = F.when(F.col("site_no") == "late", F.lit(end - timedelta(hours=3))).otherwise(F.lit(end))
        return held.filter((F.col("timestamp_utc") >= F.lit(start)) & (F.col("timestamp_utc") <= arrived))

    def daily(start, end):
        backfills.append((start, end))
        return history.filter(F.col("date").between(start, end))

    warehouse = Warehouse(str(tmp_path))
    snapshots = [scheduled_refresh(spark, warehouse, Service(readings, daily), DAY + timedelta(hours=h))
                 for h in (6, 12, 18)]
    assert asked == [(-18, 6), (0, 12), (0, 18)]
    assert snapshots[1] is None and snapshots[2].count() == 2
    assert _hours(warehouse, spark) == [("late", h) for h in range(-6, 16)] + [("now", h) for h in range(-6, 19)]
    assert len(backfills) == 4 and backfills[0][0] == date(2005, 12, 5) and backfills[-1][1] == date(2025, 11, 30)
    failed = versions.read_current(spark, warehouse.table("failed_fetches"), "from_utc timestamp, to_utc timestamp")
    assert failed.isEmpty()
    assert versions.read_current(spark, warehouse.table("run_log"), schemas.RUN_LOG).count() == 2


def test_fetch_starts_at_the_horizon_without_a_store_or_readings(spark):
    empty = spark.createDataFrame([], schemas.GAUGE_READINGS)
    assert fetch_start(None, None, DAY) == fetch_start(empty, None, DAY) == DAY - timedelta(hours=24)


def test_remote_service_flattens_answers_and_reports_failures(spark, tmp_path):
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "fake_service.py"))
    options = {"transport": "fake_service:fetch", "pause_seconds": "0"}
    source = remote_service(spark, Warehouse(str(tmp_path)), **options)
    rows = source.readings(DAY, DAY + timedelta(hours=12)).orderBy("timestamp_utc").collect()
    assert [(r.site_no, r.timestamp_utc.hour, r.flow_cfs) for r in rows] == [("00000001", 0, 42.0), ("00000001", 6, 42.0)]
    assert source.daily(date(2025, 1, 1), date(2025, 1, 31)).count() <= 1
    with pytest.raises(FetchFailed):
        remote_service(spark, Warehouse(str(tmp_path)), states="VA,XX", **options).readings(DAY, DAY + timedelta(hours=1))
