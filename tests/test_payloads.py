"""Flattening service responses and quarantining unusable ones.

The response bodies below are made up for the test.
"""

from __future__ import annotations

import json
from datetime import date, datetime

from gaugeflow import schemas
from gaugeflow.sources import payloads

BODY = json.dumps({"value": {"timeSeries": [{
    "sourceInfo": {"siteName": "ALDER RUN AT RT 1/2, VA", "siteCode": [{"value": "00000101"}],
                   "geoLocation": {"geogLocation": {"latitude": 37.5, "longitude": -78.25}}},
    "values": [
        {"value": [{"value": "12.5", "dateTime": "2025-03-01T22:00:00.000-05:00"},
                   {"value": "-9999", "dateTime": "2025-03-01T22:15:00.000-05:00"},
                   {"value": "Ice", "dateTime": "2025-03-01T22:30:00.000-05:00"},
                   {"value": "-3.0", "dateTime": "2025-03-01T22:45:00.000-05:00"}]},
        {"value": [{"value": "99", "dateTime": "2025-03-01T22:00:00.000-05:00"}]}]}]}})

NO_VALUES = json.dumps({"value": {"timeSeries": [{"sourceInfo": {"siteName": "X", "siteCode": [{"value": "1"}]},
                                                  "values": []}]}})


def landed(spark, bodies):
    rows = [(i, "VA", "2025-03-01T00:00", "2025-03-02T00:00", datetime(2025, 3, 2), status, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.IV_PAYLOADS)


def test_instant_payload_flattens_first_block(spark):
    df = payloads.flatten_instant(landed(spark, [(200, BODY)]))
    rows = sorted(df.collect(), key=lambda r: r.timestamp_utc)
    assert [r.flow_cfs for r in rows] == [12.5, None, None, -3.0]
    assert rows[0].timestamp_utc == datetime(2025, 3, 2, 3, 0)
    assert {r.site_no for r in rows} == {"00000101"}
    assert rows[0].latitude == 37.5 and rows[0].site_name == "ALDER RUN AT RT 1/2, VA"


def test_daily_payload_drops_unmeasured(spark):
    df = landed(spark, [(200, BODY)]).drop("fetch_id", "http_status")
    rows = sorted(payloads.flatten_daily(df).collect(), key=lambda r: r.flow_cfs)
    assert [(r.flow_cfs, r.date) for r in rows] == [(-3.0, date(2025, 3, 1)), (12.5, date(2025, 3, 1))]
    kept = payloads.flatten_daily(df, sentinels=()).collect()
    assert sorted(r.flow_cfs for r in kept) == [-9999.0, -3.0, 12.5]


def test_empty_and_broken_bodies(spark):
    df = landed(spark, [(200, "{}"), (200, NO_VALUES), (200, '{"value":{"timeS'), (503, "<html>busy</html>"),
                        (200, "")])
    assert payloads.flatten_instant(df).count() == 0
    reasons = {r.fetch_id: r.reason for r in payloads.payload_quarantine(df).collect()}
    assert reasons == {2: "unparseable", 3: "http_status", 4: "unparseable"}


def test_window_gaps(spark):
    rows = [(1, "VA", "2025-11-28T22:00", "2025-11-29T03:00"), (2, "VA", "2025-11-29T03:00", "2025-11-29T06:00"),
            (3, "VA", "2025-11-29T05:00", "2025-11-29T07:00"), (4, "VA", "2025-11-29T09:30", "2025-11-29T10:00")]
    df = spark.createDataFrame([(*r, datetime(2025, 12, 1), 200, "{}") for r in rows], schemas.IV_PAYLOADS)
    got = {r.fetch_id: (r.prev_end, r.gap_minutes) for r in payloads.window_gaps(df).collect()}
    assert got == {2: ("2025-11-29T03:00", 0), 3: ("2025-11-29T06:00", -60), 4: ("2025-11-29T07:00", 150)}


def test_one_bad_field_costs_its_own_value_only(spark):
    body = ('{"value":{"timeSeries":[{"sourceInfo":{"siteName":"A","siteCode":[{"value":"01"}],"geoLocation":'
            '{"geogLocation":{"latitude":"38.5","longitude":"x"}}},"values":[{"value":[{"value":"1","dateTime":'
            '"2025-03-01T22:00-05"}]}]}]}}')
    df = landed(spark, [(200, body), (200, body + " x"), (200, "[]"), (200, "123"), (200, '{"value":"no data"}'),
                        (200, ""), (200, None)])
    got = payloads.flatten_instant(df, keep=()).collect()
    assert [(r.latitude, r.longitude, r.flow_cfs, r.timestamp_utc.isoformat()) for r in got] == [
        (38.5, None, 1.0, "2025-03-02T03:00:00")]
    assert sum(r.reason == "unparseable" for r in payloads.payload_quarantine(df).collect()) == 3


def test_text_after_the_document_is_not_valid(spark):
    # Made-up bodies: each would pass if only what follows one closing bracket went unread.
    good = '{"value": {"timeSeries": []}}'
    bodies = [good, f" {good}\n", "{}", f"{good}] x", f"{good}}} x", f"{good}],[1", f'{good},"e":1', f"{good}}},{{1", f"{good} x", "", " ", None]
    df = spark.createDataFrame([(k, "VA", "", "", None, 200, text) for k, text in enumerate(bodies)], schemas.IV_PAYLOADS)
    reasons = {r.fetch_id: r.reason for r in payloads.payload_quarantine(df).collect()}
    assert reasons == dict.fromkeys(range(3, len(bodies)), "unparseable")
    usable = payloads.parse_bodies(df).where(payloads.is_usable()).collect()
    assert [r.fetch_id for r in usable] == [0, 1, 2]
