"""The service source, versioned tables and CSV publishing."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from gaugeflow import schemas
from gaugeflow.sources import payloads, service, versions

HERE = os.path.dirname(os.path.abspath(__file__))


def test_daily_chunks_follow_each_other_and_clip():
    as_of = date(2025, 9, 30)
    start = as_of - timedelta(days=7300)
    chunks = service.daily_chunks(as_of)
    spans = [((date.fromisoformat(a) - start).days, (date.fromisoformat(b) - start).days) for a, b in chunks]
    assert spans == [(0, 1825), (1826, 3651), (3652, 5477), (5478, 7300)]


def test_instant_slices_cover_range():
    start = datetime(2025, 11, 29, tzinfo=timezone.utc)
    slices = service.instant_slices(start, start + timedelta(hours=13), 360)
    assert slices == [("2025-11-29T00:00", "2025-11-29T06:00"), ("2025-11-29T06:00", "2025-11-29T12:00"),
                      ("2025-11-29T12:00", "2025-11-29T13:00")]


def test_service_source_fetches_in_parallel_and_flattens(spark):
    spark.sparkContext.addPyFile(os.path.join(HERE, "fake_service.py"))
    start = datetime(2025, 11, 29, tzinfo=timezone.utc)
    df = service.fetch_instant(spark, start, start + timedelta(hours=12), states="VA,XX", slice_minutes=360,
                               transport="fake_service:fetch")
    assert df.rdd.getNumPartitions() == 4
    rows = df.collect()
    assert sorted((r.state_cd, r.http_status) for r in rows) == [("VA", 200), ("VA", 200), ("XX", 503), ("XX", 503)]
    landed = df.withColumn("fetch_id", F.monotonically_increasing_id())
    flat = payloads.flatten_instant(landed).collect()
    assert sorted(r.timestamp_utc for r in flat) == [datetime(2025, 11, 29, 0), datetime(2025, 11, 29, 6)]
    daily = service.fetch_daily(spark, date(2025, 9, 30), transport="fake_service:fetch", pause_seconds="0",
                                max_parallel=2)
    assert daily.rdd.getNumPartitions() == 2 and daily.count() == 4


def test_backfill_asks_for_some_gauges_at_a_time(spark):
    spark.sparkContext.addPyFile(os.path.join(HERE, "fake_service.py"))
    # Made-up gauges, each listed twice.
    gauges = spark.range(500).select(F.lit("VA").alias("state_cd"), F.format_string("%08d", F.col("id") % 250).alias("site_no"))
    answers = service.fetch_daily_of(gauges, date(2025, 9, 30), max_parallel=2, transport="fake_service:fetch_sites",
                                     pause_seconds="0")
    assert answers.schema == service.RESPONSE_SCHEMA and answers.rdd.getNumPartitions() == 2
    asked = {}
    for row in answers.collect():
        sites = row.body.split(",")
        assert row.state_cd == "VA" and len(sites) <= service.GAUGES_PER_REQUEST
        asked.setdefault((row.start_dt, row.end_dt), []).extend(sites)
    assert sorted(asked) == service.daily_chunks(date(2025, 9, 30))
    assert all(sorted(sites) == [f"{n:08d}" for n in range(250)] for sites in asked.values())


def test_instant_values_of_some_gauges_at_a_time(spark):
    spark.sparkContext.addPyFile(os.path.join(HERE, "fake_service.py"))
    start = datetime(2025, 11, 29, tzinfo=timezone.utc)
    answers = service.fetch_instant(spark, start, start + timedelta(hours=12), states="VA,XX", slice_minutes=360,
                                    gauges_per_request="100", transport="fake_service:fetch_listed")
    assert answers.rdd.getNumPartitions() == 4
    asked = {}
    for row in answers.collect():
        if row.state_cd == "XX":
            assert row.http_status == 503
        asked.setdefault((row.state_cd, row.start_dt, row.end_dt), []).append(row.body.split(","))
    assert sorted(asked) == [(state, *window) for state in ("VA", "XX") for window in service.instant_slices(
        start, start + timedelta(hours=12), 360)]
    for (state, *_), bodies in asked.items():
        if state == "VA":
            assert [len(sites) for sites in bodies] == [100, 100, 50]
            assert [site for sites in bodies for site in sites] == [f"{n:08d}" for n in range(250)]


def test_versions_take_newest_complete(spark, tmp_path):
    table = str(tmp_path / "t")
    assert versions.read_current(spark, table, schemas.RUN_LOG) is None
    first = spark.createDataFrame([(1, datetime(2025, 1, 1))], schemas.RUN_LOG)
    versions.publish(first, table)
    second = spark.createDataFrame([(2, datetime(2025, 1, 2))], schemas.RUN_LOG)
    path = versions.publish(second, table)
    os.makedirs(str(tmp_path / "t" / "v=99999999T999999999999-broken"))
    assert versions.current_version(spark, table).endswith(path.rsplit("/", 1)[1])
    assert [r.run_seq for r in versions.read_current(spark, table, schemas.RUN_LOG).collect()] == [2]


def test_service_stream_resumes_from_its_cursor(spark, tmp_path):
    spark.sparkContext.addPyFile(os.path.join(HERE, "fake_service.py"))
    start = datetime(2025, 11, 29, tzinfo=timezone.utc)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")

    def run(until):
        stream = service.stream_instant(spark, start, slice_minutes=60, transport="fake_service:fetch",
                                        until=until.isoformat())
        query = (stream.writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", checkpoint).trigger(processingTime="1 second").start())
        query.processAllAvailable()
        query.stop()

    run(start + timedelta(hours=3))
    run(start + timedelta(hours=5))
    run(start + timedelta(hours=5))
    got = sorted((r.start_dt, r.end_dt) for r in spark.read.parquet(out).collect())
    assert got == [(f"2025-11-29T0{h}:00", f"2025-11-29T0{h + 1}:00") for h in range(5)]
