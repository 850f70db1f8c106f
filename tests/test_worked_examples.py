"""Audits, episodes and column helpers on small made-up tables, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from gaugeflow import schemas
from gaugeflow.operators import audit, baseline, columns
from gaugeflow.operators import readings as rd
from gaugeflow.plans import ingest, regional, snapshot, store

T0 = datetime(2025, 11, 20, 12, 0)
DAY = 324


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def stored(spark, rows):
    """Store rows from ``(site, minutes after T0, flow, latitude, fetch_id)``."""
    return spark.createDataFrame([(s, f"G {s}", None if m is None else at(m), f, lat, -78.0, fetch, T0)
                                  for s, m, f, lat, fetch in rows], schemas.GAUGE_READINGS)


def thresholds(spark, rows):
    return spark.createDataFrame([(s, f"G {s}", "north", day, p90) for s, day, p90 in rows], schemas.P90_BASELINE)


def values(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeated_deliveries(spark):
    got = audit.store_duplicates(stored(spark, [
        ("1", 0, 5.0, 38.0, 1), ("1", 0, 6.0, 38.0, 2), ("1", 5, 5.0, 38.0, 1), ("1", 5, 5.0, 38.0, 1),
        ("1", 10, 5.0, 38.0, 1), ("2", 0, 7.0, 38.0, 1), ("2", 0, None, 38.0, 3), ("2", None, 1.0, 38.0, 1)]))
    assert values(got) == [("1", at(0), 2, 2, True, 6.0), ("1", at(5), 2, 1, False, 5.0), ("2", at(0), 2, 2, True, None)]


def test_latest_known_location(spark):
    got = audit.gauge_regions(stored(spark, [
        ("1", 0, 1.0, 39.0, 1), ("1", 5, 1.0, 36.5, 2), ("1", 10, 1.0, None, 3), ("2", 0, 1.0, None, 1)]))
    assert [(r.site_no, r.latitude, r.region) for r in got.orderBy("site_no").collect()][0] == ("1", 36.5, "south")
    assert got.where("site_no = '2'").first().latitude is None


def test_gaps_longer_than_two_hours(spark):
    got = audit.reading_gaps(stored(spark, [
        ("1", 0, 1.0, 38.0, 1), ("1", 120, 1.0, 38.0, 1), ("1", 241, None, 38.0, 1), ("1", 241 + 2880, 1.0, 38.0, 1),
        ("2", 100, 1.0, 38.0, 1)]))
    assert values(got) == [("1", at(120), at(241), 7260), ("1", at(241), at(3121), 172800)]


def test_readings_that_find_a_threshold(spark):
    valid = rd.valid_readings(stored(spark, [("1", 0, 1.0, 38.0, 1), ("1", 5, 1.0, 38.0, 1), ("1", 1440, 1.0, 38.0, 1),
                                             ("1", 2880, 1.0, 38.0, 1), ("2", 0, 1.0, 38.0, 1), ("1", 9, None, 38.0, 1)]))
    got = audit.baseline_coverage(valid, thresholds(spark, [("1", DAY, 10.0), ("1", DAY, 0.0), ("1", DAY + 1, 0.0)]))
    assert values(got) == [("1", 4, 3, 1, 2, True), ("2", 1, 0, 1, 0, False)]


def test_requests_with_a_likely_gauge(spark):
    requests = spark.createDataFrame([(1, "00123", "detail", T0, "UTC"), (2, " 123 ", "detail", T0, "UTC"),
                                      (3, "9", "download_csv", T0, "UTC")], schemas.SITE_REQUESTS)
    got = audit.unmatched_requests(requests, stored(spark, [("00123", 0, 1.0, 38.0, 1)]))
    assert [tuple(r) for r in got.orderBy("request_id").collect()] == [(2, " 123 ", "detail", "00123"),
                                                                       (3, "9", "download_csv", None)]


def test_episodes_and_days_at_high_flow(spark):
    readings = stored(spark, [("1", m, f, 38.0, 1) for m, f in [(0, 10.0), (5, 30.0), (10, None), (15, 20.0), (20, 9.0),
                                                               (25, 11.0)]] + [("2", 0, 99.0, 38.0, 1)])
    got = store.exceedance_episodes(readings, thresholds(spark, [("1", DAY, 10.0)]))
    assert sorted((r.site_no, r.start_utc, r.end_utc, r.readings, r.peak_ratio) for r in got.collect()) == [
        ("1", at(0), at(15), 3, 3.0), ("1", at(25), at(25), 1, 1.1)]
    history = spark.createDataFrame([("1", at(0), "north", True), ("1", at(5), "north", True), ("2", at(0), "north", False),
                                     ("2", at(1440), "south", True)],
                                    "site_no string, timestamp_utc timestamp, region string, high_flow boolean")
    assert values(regional.daily_exceedance_counts(history)) == [
        (date(2025, 11, 20), "north", 2, 1), (date(2025, 11, 21), "south", 1, 1)]


def test_detail_page_shows_the_gauges_own_last_six_hours(spark):
    readings = stored(spark, [("1", 0, 5.0, 38.0, 1), ("1", 1, 6.0, 38.0, 1), ("1", 361, 8.0, 38.0, 1),
                              ("1", 361, 7.0, 38.0, 2), ("2", 5000, 1.0, 38.0, 1)])
    requests = spark.createDataFrame([(1, "1", "detail", T0, "America/New_York"), (2, "1", "detail", T0, "No/Where"),
                                      (3, "1", "download_csv", T0, "UTC"), (4, "3", "detail", T0, "UTC")],
                                     schemas.SITE_REQUESTS)
    page = snapshot.site_detail(requests, readings, snapshot.site_snapshot(readings, thresholds(spark, [("1", DAY, 7.0)])))
    got = page.select("request_id", "timestamp_utc", "flow_cfs", "p90_flow_cfs",
                      page.local_time.cast("string").alias("local")).orderBy("request_id", "timestamp_utc").collect()
    assert [tuple(r)[:4] for r in got] == [(i, at(m), f, 7.0) for i in (1, 2) for m, f in ((1, 6.0), (361, 7.0))]
    assert got[0].local.startswith("2025-11-20 07:01") and got[2].local is None


def test_extreme_flows_keep_a_daily_mean(spark):
    got = store.daily_means_from_readings(stored(spark, [("1", 0, 1e30, 38.0, 1), ("1", 5, 3e30, 38.0, 1),
                                                         ("2", 0, 0.1, 38.0, 1), ("2", 5, 0.2, 38.0, 1),
                                                         ("3", 0, float("inf"), 38.0, 1)]))
    mean = {r.site_no: r.mean_flow_cfs for r in got.collect()}
    assert mean == {"1": pytest.approx(2e30), "2": pytest.approx(0.15), "3": float("inf")}


def test_column_helpers(spark):
    df = spark.createDataFrame([("2", at(0)), (None, at(0)), ("1", None), ("1", at(5)), ("1", at(0))],
                               "site_no string, timestamp_utc timestamp")
    assert [tuple(r) for r in columns.time_ordered(df).collect()] == [
        ("1", at(0)), ("1", at(5)), ("1", None), ("2", at(0)), (None, at(0))]
    assert columns.time_ordered(df, by_site=False).collect()[-1].timestamp_utc is None
    shown = columns.select_present(df, ["p90_flow_cfs", "ratio", "site_no"])
    assert shown.dtypes == [("p90_flow_cfs", "double"), ("site_no", "string")]
    assert columns.select_present(df, ["timestamp_utc"]).columns == ["timestamp_utc"]


def test_names_come_from_the_first_table_that_has_them(spark):
    both = spark.createDataFrame([(None, "old")], "site_name string, site_name_hist string")
    assert baseline.resolve_site_name(both).first().site_name is None
    assert baseline.resolve_site_name(both.drop("site_name")).first().site_name == "old"
    assert baseline.resolve_site_name(both.select()).first().site_name == "unknown"


def test_appending_without_de_duplication_keeps_every_delivery(spark):
    old = stored(spark, [("1", 0, 1.0, 38.0, 1), ("1", 0, 1.0, 38.0, 1), ("1", -60, 1.0, 38.0, 1)])
    new = old.limit(1).selectExpr("* except (ingested_at)", "ingested_at AS fetched_at")
    as_of = at(60 * 24).replace(tzinfo=timezone.utc)
    assert ingest.merge_store(old, new, as_of, dedupe=False).count() == 3
    assert ingest.merge_store(old, new, as_of).count() == 1
