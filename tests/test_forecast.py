"""Flow forecasts: hand-worked gauges, no use of later readings, and errors below repeating the last flow."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gaugeflow import schemas
from gaugeflow.plans import forecast

START = datetime(2025, 11, 1, tzinfo=timezone.utc)


def _readings(spark, flows):
    rows = [(site, "A", START + timedelta(hours=h), float(f), None, None, 1, START) for site, h, f in flows]
    return spark.createDataFrame(rows, "site_no string, site_name string, timestamp_utc timestamp, flow_cfs double, "
                                       "latitude double, longitude double, fetch_id bigint, ingested_at timestamp")


def test_past_and_actual_stay_within_six_hours(spark):
    rows = forecast.with_past_and_actual(_readings(spark, [("1", 0, 1), ("1", 5, 2), ("1", 6, 3), ("1", 13, 4),
                                                           ("1", 23, 5), ("1", 25, 6), ("1", 29, 7), ("1", 30, 8)]))
    got = [(r.flow_cfs, r.past_cfs, r.actual_cfs) for r in rows.orderBy("timestamp_utc").collect()]
    assert got == [(1, None, 3), (2, None, 3), (3, 1, None), (4, 3, None), (5, 4, 7), (6, 4, 8), (7, 5, 8), (8, 5, None)]


def test_steady_rise_is_carried_on_and_a_new_gauge_repeats_its_flow(spark):
    rise = [("1", h, 10 * h) for h in range(0, 48, 6)]
    rows = forecast.with_past_and_actual(_readings(spark, [*rise, ("2", 0, 7)]))
    model = forecast.fit_trend_shares(rows)
    assert [tuple(r) for r in model.collect()] == [("1", 1.0)]
    baseline = spark.createDataFrame([("1", "A", "north", 305, 100.0), ("1", "A", "north", 306, 100.0)],
                                     schemas.P90_BASELINE)
    out = forecast.flow_forecast(rows, model, baseline)
    got = {(r.site_no, r.flow_cfs): (r.forecast_cfs, r.forecast_high) for r in out.collect()}
    assert got[("1", 0.0)] == (0.0, False) and got[("1", 60.0)] == (120.0, True) and got[("2", 7.0)] == (7.0, False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_beat_repeating_the_last_flow(spark, data_dir, folder):
    out = forecast.flow_forecast_job(spark, f"{data_dir}/{folder}")
    error = forecast.forecast_error(out).first()
    assert error.readings > 1000 and error.forecast_error < error.last_flow_error
    assert out.filter(F.col("forecast_cfs").isNull() | F.isnan("forecast_cfs")).isEmpty()
    assert out.groupBy("site_no", "timestamp_utc").count().filter("count > 1").isEmpty()
