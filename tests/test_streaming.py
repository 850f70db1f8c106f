"""Streams over landed responses: increments, restarts and repeats equal the batch result.

The response bodies are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gaugeflow import schemas
from gaugeflow.plans import ingest
from gaugeflow.plans.snapshot import site_snapshot
from gaugeflow.streaming import ingest as st

AS_OF = datetime(2025, 12, 1, 12, 0)


def body(site, start, flows):
    points = [{"value": str(f), "dateTime": (start + timedelta(minutes=15 * i)).strftime("%Y-%m-%dT%H:%M:%S.000Z")}
              for i, f in enumerate(flows)]
    return json.dumps({"value": {"timeSeries": [{
        "sourceInfo": {"siteName": f"GAUGE {site}", "siteCode": [{"value": site}],
                       "geoLocation": {"geogLocation": {"latitude": 38.0, "longitude": -78.0}}},
        "values": [{"value": points}]}]}})


def responses(spark):
    t = datetime(2025, 11, 30, 18, 0)
    rows = [
        (1, "VA", "", "", datetime(2025, 12, 1, 1), 200, body("01000001", t, [1.0, 2.0, 3.0])),
        (2, "VA", "", "", datetime(2025, 12, 1, 2), 503, "<html>busy</html>"),
        (3, "VA", "", "", datetime(2025, 12, 1, 3), 200, body("01000001", t + timedelta(minutes=30), [9.0, 4.0])),
        (4, "VA", "", "", datetime(2025, 12, 1, 4), 200, '{"value": {"timeSe'),
        (5, "VA", "", "", datetime(2025, 12, 1, 5), 200, body("01000002", t, [0.0, 5.0])),
    ]
    return spark.createDataFrame(rows, schemas.IV_PAYLOADS)


def old_store(spark):
    t = datetime(2025, 11, 30, 18, 0)
    rows = [("01000001", "GAUGE 01000001", t, 7.0, 38.0, -78.0, 10, t),
            ("01000001", "GAUGE 01000001", t - timedelta(days=3), 1.0, 38.0, -78.0, 9, t),
            ("01000003", "GAUGE 01000003", t, float("nan"), None, None, 11, t)]
    return spark.createDataFrame(rows, schemas.GAUGE_READINGS)


def land(df, folder, ids):
    df.filter(F.col("fetch_id").isin(ids)).write.mode("append").parquet(folder)


def test_stream_readings_resume_without_loss_or_repeat(spark):
    ws = st.workspace(spark, "test_stream_readings")
    payload = responses(spark)
    for ids in ([1, 2], [3], [], [4, 5], [1]):
        if ids:
            land(payload, ws["landing"], ids)
        q = st.stream_readings(spark, ws["landing"], ws["readings"], ws["quarantine"], ws["checkpoint"])
        q.awaitTermination()
    got = sorted(st.read_streamed_readings(spark, ws["readings"]).collect())
    want = sorted(ingest.ingest_readings(payload).collect())
    assert got == want
    quarantined = spark.read.parquet(f"{ws['quarantine']}/batch=*").select("fetch_id").collect()
    assert sorted(r.fetch_id for r in quarantined) == [2, 4]


def test_stream_rolling_store_and_snapshot_equal_batch(spark):
    ws = st.workspace(spark, "test_stream_store")
    payload, initial = responses(spark), old_store(spark)
    baseline = spark.createDataFrame([], schemas.P90_BASELINE)
    for ids in ([1], [2, 3], [4, 5]):
        land(payload, ws["landing"], ids)
        st.stream_snapshot(spark, ws["landing"], initial, baseline, ws["store"], ws["snapshot"], ws["checkpoint"],
                           AS_OF).awaitTermination()
    streamed = st.current_store(spark, ws["store"], initial)
    batch = ingest.refresh_rolling_store(initial, payload, AS_OF)
    cols = ingest.READING_COLUMNS
    assert sorted(streamed.select(cols).collect()) == sorted(batch.select(cols).collect())
    keys = streamed.groupBy("site_no", "timestamp_utc").count().filter("count > 1").count()
    assert keys == 0
    assert streamed.filter(F.col("timestamp_utc") < F.lit(AS_OF - timedelta(hours=24))).count() == 0
    snap = st.current_snapshot(spark, ws["snapshot"])
    assert sorted(snap.collect()) == sorted(site_snapshot(batch, baseline).collect())


def test_same_reading_in_two_batches_is_stored_once(spark):
    ws = st.workspace(spark, "test_stream_repeat")
    t = datetime(2025, 12, 1, 6, 0)
    rows = [(1, "VA", "", "", datetime(2025, 12, 1, 7), 200, body("01000009", t, [1.0])),
            (2, "VA", "", "", datetime(2025, 12, 1, 8), 200, body("01000009", t, [2.0]))]
    payload = spark.createDataFrame(rows, schemas.IV_PAYLOADS)
    empty = spark.createDataFrame([], schemas.GAUGE_READINGS)
    for ids in ([1], [2]):
        land(payload, ws["landing"], ids)
        st.stream_rolling_store(spark, ws["landing"], empty, ws["store"], ws["checkpoint"], AS_OF).awaitTermination()
    got = st.current_store(spark, ws["store"], empty).collect()
    assert [(r.site_no, r.flow_cfs) for r in got] == [("01000009", 2.0)]


def test_response_landed_twice_is_taken_once(spark):
    ws = st.workspace(spark, "test_stream_relanded")
    payload = responses(spark)
    land(payload, ws["landing"], [1])
    st.stream_readings(spark, ws["landing"], ws["readings"], ws["quarantine"], ws["checkpoint"]).awaitTermination()
    land(payload, ws["landing"], [1, 3])
    st.stream_readings(spark, ws["landing"], ws["readings"], ws["quarantine"], ws["checkpoint"]).awaitTermination()
    got = sorted(st.read_streamed_readings(spark, ws["readings"]).collect())
    assert got == sorted(ingest.ingest_readings(payload.filter(F.col("fetch_id").isin(1, 3))).collect())


def test_late_responses_count_whatever_the_order_of_landing(spark):
    ws = st.workspace(spark, "test_stream_late")
    t = datetime(2025, 12, 1, 6, 0)
    rows = [(k, "VA", "", "", landed, 200, body("01000009", t, [float(k)]))
            for k, landed in ((1, datetime(2025, 12, 10)), (2, datetime(2025, 11, 30)), (3, datetime(2025, 12, 9)))]
    payload = spark.createDataFrame(rows, schemas.IV_PAYLOADS)
    empty = spark.createDataFrame([], schemas.GAUGE_READINGS)
    for k in (1, 2, 3):
        land(payload, ws["landing"], [k])
        st.stream_readings(spark, ws["landing"], ws["readings"], ws["quarantine"], ws["checkpoint"]).awaitTermination()
        st.stream_rolling_store(spark, ws["landing"], empty, ws["store"], ws["checkpoint"] + "-store",
                                lambda: AS_OF).awaitTermination()
    assert sorted(r.fetch_id for r in st.read_streamed_readings(spark, ws["readings"]).collect()) == [1, 2, 3]
    assert [r.flow_cfs for r in st.current_store(spark, ws["store"], empty).collect()] == [1.0]


def test_increment_without_readings_publishes_what_the_batch_gives(spark):
    ws = st.workspace(spark, "test_stream_unusable")
    payload, initial = responses(spark), old_store(spark)
    baseline = spark.createDataFrame([], schemas.P90_BASELINE)

    def run():
        st.stream_snapshot(spark, ws["landing"], initial, baseline, ws["store"], ws["snapshot"], ws["checkpoint"],
                           AS_OF).awaitTermination()

    run()  # nothing has landed yet
    land(payload, ws["landing"], [2, 4])
    run()
    batch = ingest.refresh_rolling_store(initial, payload.filter("fetch_id in (2, 4)"), AS_OF)
    cols = ingest.READING_COLUMNS
    assert sorted(st.current_store(spark, ws["store"], initial).select(cols).collect(), key=str) == sorted(
        batch.select(cols).collect(), key=str)
    assert sorted(st.current_snapshot(spark, ws["snapshot"]).collect()) == sorted(site_snapshot(batch, baseline).collect())


def update_rows(spark):
    """Responses that revise, blank and repeat readings, come late, or bring none."""
    t = datetime(2025, 11, 30, 0, 0)

    def at(hours):
        return t + timedelta(hours=hours)

    rows = [(1, at(2), body("01000001", t, [5.0, 50.0, 1.0])), (2, at(3), body("01000001", at(0.25), [50.0, "Ice"])),
            (3, at(3), body("01000002", at(2), [90.0])), (4, at(4), "{}"), (5, at(5), body("01000001", at(0.25), ["Ice"])),
            (6, at(24.25), body("01000003", at(-40), [90.0])), (7, at(24.3), body("01000002", at(2), [90.0, 2.0])),
            (8, at(60), body("01000003", at(59), [3.0, 70.0])), (9, at(61), body("01000003", at(59.25), [7.0]))]
    return spark.createDataFrame([(k, "VA", "", "", fetched, 200, text) for k, fetched, text in rows], schemas.IV_PAYLOADS)


# Counts after each update above, worked out by hand: readings, stored readings, gauges, gauges at high flow.
UPDATES = {1: (3, 3, 1, 0), 2: (2, 3, 1, 1), 3: (1, 4, 2, 2), 5: (1, 4, 2, 1), 6: (1, 3, 2, 1), 7: (2, 3, 2, 0), 8: (2, 2, 1, 1),
           9: (1, 2, 1, 0)}


def test_update_history_whatever_the_increments(spark):
    payload = update_rows(spark)
    days = [(f"0100000{k}", "", "north", day, 10.0) for k in (1, 2, 3) for day in (334, 335, 336)]
    baseline = spark.createDataFrame(days, schemas.P90_BASELINE)
    for n, increments in enumerate(([[1, 2, 3, 4, 5, 6, 7, 8, 9]], [[1, 2], [3, 4, 5, 6], [7, 8, 9]], [[7, 1], [4], [9, 3, 5], [2, 8, 6]])):
        ws = st.workspace(spark, "test_update_history")
        for ids in increments:
            land(payload, ws["landing"], ids)
            st.stream_update_history(spark, ws["landing"], baseline, ws["history"], ws["checkpoint"]).awaitTermination()
        got = {r.fetch_id: tuple(r)[2:] for r in st.read_update_history(spark, ws["history"]).collect()}
        assert got == UPDATES, n


def test_store_increment_reads_only_the_version_before_it(spark):
    ws = st.workspace(spark, "test_stream_increment")
    payload, empty = update_rows(spark), spark.createDataFrame([], schemas.GAUGE_READINGS)
    clock = [datetime(2025, 11, 30, 5)]
    for ids in ([5], [2, 1], [3]):
        land(payload, ws["landing"], ids)
        st.stream_rolling_store(spark, ws["landing"], empty, ws["store"], ws["checkpoint"], lambda: clock[0]).awaitTermination()
    merged = ingest.refresh_rolling_store(empty, payload.where("fetch_id in (1, 2, 3, 5)"), clock[0])
    cols = ingest.READING_COLUMNS
    assert sorted(st.current_store(spark, ws["store"], empty).select(cols).collect(), key=str) == sorted(
        merged.select(cols).collect(), key=str)
    # Later, everything stored has aged out, and what was merged before is not read again.
    clock[0] = datetime(2025, 12, 2, 12)
    land(payload, ws["landing"], [8])
    st.stream_rolling_store(spark, ws["landing"], empty, ws["store"], ws["checkpoint"], lambda: clock[0]).awaitTermination()
    assert {r.fetch_id for r in st.current_store(spark, ws["store"], empty).collect()} == {8}
