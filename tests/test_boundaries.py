"""Boundary cases of cursors, retention, windows and regional reports on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from gaugeflow import schemas
from gaugeflow.operators import audit
from gaugeflow.operators import readings as rd
from gaugeflow.plans import regional

AS_OF = datetime(2025, 12, 1, 12, 0)


def store(spark, rows):
    return spark.createDataFrame(
        [(site, f"G {site}", ts, flow, 38.0, -78.0, i, ts) for i, (site, ts, flow) in enumerate(rows)],
        schemas.GAUGE_READINGS)


def test_ingest_cursor_latest_plus_one_second_or_lookback(spark):
    rows = [("A", datetime(2025, 12, 1, 10, 0), 1.0), ("B", datetime(2025, 12, 1, 10, 30), 1.0),
            ("C", datetime(2035, 1, 1), 1.0)]
    assert audit.ingest_cursor(store(spark, rows), AS_OF).first().cursor == datetime(2025, 12, 1, 10, 30, 1)
    empty = spark.createDataFrame([], schemas.GAUGE_READINGS)
    assert audit.ingest_cursor(empty, AS_OF).first().cursor == AS_OF - timedelta(hours=24)
    per_site = {r.site_no: r for r in audit.site_ingest_cursor(store(spark, rows), AS_OF).collect()}
    assert per_site["A"].cursor == datetime(2025, 12, 1, 10, 0, 1)
    assert per_site["B"].fetch_start == datetime(2025, 12, 1, 10, 0, 1)
    assert "C" not in per_site


def test_retention_and_trailing_window_cut_off_is_inclusive(spark):
    cut = AS_OF - timedelta(hours=24)
    rows = [("A", cut, 1.0), ("A", cut - timedelta(seconds=1), 2.0), ("A", AS_OF + timedelta(days=400), 3.0)]
    kept = {r.flow_cfs for r in rd.retain_recent(store(spark, rows), AS_OF).collect()}
    assert kept == {1.0, 3.0}
    newest = datetime(2025, 12, 1, 9, 0)
    window_rows = [("A", newest, 1.0), ("A", newest - timedelta(hours=6), None),
                   ("A", newest - timedelta(hours=6, microseconds=1), 3.0), ("B", newest - timedelta(days=2), 4.0)]
    series_df = rd.delivered_series(store(spark, window_rows))
    got = sorted((r.site_no, r.timestamp_utc) for r in rd.trailing_window(series_df).collect())
    assert got == [("A", newest - timedelta(hours=6)), ("A", newest), ("B", newest - timedelta(days=2))]


def test_seasonal_quantile_interpolates(spark):
    from datetime import date

    from gaugeflow.plans import history

    # 1 March is day 60 in 2001, 2002, 2003 and 2005 (no leap years): one group of four values.
    rows = [("01", "G", date(year, 3, 1), float(v), 38.0)
            for year, v in zip([2001, 2002, 2003, 2005], [10, 20, 30, 40])]
    # 1 May is day 122 in leap year 2000 and day 121 in 2001-2003; a sentinel is not a value.
    rows += [("02", "H", date(2000, 5, 1), 10.0, 36.0)]
    rows += [("02", "H", date(2000 + k, 5, 1), float(v), 36.0) for k, v in [(1, 20), (2, 30), (3, 40)]]
    rows += [("03", "K", date(2021, 5, 1), 7.0, 36.0), ("03", "K", date(2022, 5, 1), -999999.0, 36.0)]
    got = {(r.site_no, r.north_south, r.day_of_year): r.p90_flow_cfs
           for r in history.build_baseline(spark.createDataFrame(rows, schemas.DAILY_FLOWS)).collect()}
    assert got == {("01", "north", 60): 37.0, ("02", "south", 122): 10.0, ("02", "south", 121): 38.0,
                   ("03", "south", 121): 7.0}
