"""Snapshot, map and regional rules on small made-up stores."""

from __future__ import annotations

from datetime import datetime, timedelta

from gaugeflow import schemas
from gaugeflow.plans import regional, snapshot

T0 = datetime(2025, 11, 1)


def store(spark, flows_by_site, step=timedelta(minutes=5)):
    rows = []
    for site, flows in flows_by_site.items():
        for i, flow in enumerate(flows):
            rows.append((site, f"GAUGE {site}", T0 + i * step, flow, 38.0, -78.0, i, T0 + i * step))
    return spark.createDataFrame(rows, schemas.GAUGE_READINGS)


def empty_baseline(spark):
    return spark.createDataFrame([], schemas.P90_BASELINE)


def test_latest_valid_row_and_lags(spark):
    readings = store(spark, {"01": [float(i) for i in range(1, 74)], "02": [5.0, 8.0, None],
                             "03": [9.0, 8.0, -2.0], "04": [None, None]})
    snap = {r.site_no: r for r in snapshot.site_snapshot(readings, empty_baseline(spark)).collect()}
    assert set(snap) == {"01", "02", "03"}
    last = snap["01"]
    assert (round(last.pct_change_1h, 6), round(last.pct_change_3h, 6), last.pct_change_6h) == (
        19.672131, 97.297297, 7200.0)
    assert snap["02"].flow_cfs == 8.0
    assert snap["03"].flow_cfs == -2.0
    layer = {r.site_no for r in snapshot.map_layer(snapshot.site_snapshot(readings, empty_baseline(spark))).collect()}
    assert layer == {"01", "02"}


def test_72_rows_leave_six_hour_change_empty(spark):
    readings = store(spark, {"01": [float(i) for i in range(1, 73)]})
    row = snapshot.site_snapshot(readings, empty_baseline(spark)).first()
    assert row.pct_change_6h is None and row.pct_change_3h is not None


def test_baseline_choice_and_guard(spark):
    readings = store(spark, {"01": [50.0], "02": [50.0]})
    doy = int(T0.strftime("%j"))
    baseline = spark.createDataFrame([("01", "A", "north", doy, 10.0), ("01", "B", "north", doy, 40.0),
                                      ("02", "B", "south", doy, -5.0)], schemas.P90_BASELINE)
    snap = {r.site_no: r for r in snapshot.site_snapshot(readings, baseline).collect()}
    assert (snap["01"].site_name_hist, snap["01"].p90_flow_cfs, snap["01"].ratio) == ("B", 40.0, 1.25)
    assert snap["01"].high_flow and snap["01"].percentile == 125.0
    assert (snap["02"].p90_flow_cfs, snap["02"].ratio, snap["02"].high_flow, snap["02"].percentile) == (
        None, None, False, 0.0)


def test_snapshot_ignores_partitioning(spark):
    readings = store(spark, {"01": [float(i % 7) for i in range(200)], "02": [1.0, 0.0, 3.0]})
    base = snapshot.site_snapshot(readings, empty_baseline(spark)).collect()
    shuffled = snapshot.site_snapshot(readings.repartition(7), empty_baseline(spark), bucket="10 minutes").collect()
    assert sorted(base) == sorted(shuffled)


def test_recession_after_peak(spark):
    from gaugeflow.plans import store

    doy = int(T0.strftime("%j"))
    baseline = spark.createDataFrame([("01", "GAUGE 01", "north", doy, 10.0)], schemas.P90_BASELINE)
    # Made-up flows: one episode peaking twice at 40 (earliest wins), then falling to 16 an hour later;
    # a second episode of a single reading (12 after a non-high 5).
    flows = [5.0, 40.0, 30.0, 40.0, 16.0, 5.0, 12.0, 5.0]
    readings = spark.createDataFrame(
        [("01", "GAUGE 01", T0 + timedelta(minutes=20 * i), f, 38.0, -78.0, i, T0) for i, f in enumerate(flows)],
        schemas.GAUGE_READINGS)
    got = sorted(store.site_recession_rate(readings, baseline).collect(), key=lambda r: r.start_utc)
    first, second = got
    assert first.peak_utc == T0 + timedelta(minutes=20) and first.peak_flow_cfs == 40.0
    assert first.end_utc == T0 + timedelta(minutes=80) and first.end_flow_cfs == 16.0
    assert first.hours_after_peak == 1.0 and first.fall_cfs_per_hour == 24.0
    assert second.hours_after_peak == 0.0 and second.fall_cfs_per_hour is None
