"""Properties of the published tables over the stored test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaugeflow import schemas, session
from gaugeflow.plans import ingest, refresh, snapshot
from gaugeflow.sources import versions
from gaugeflow.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_one_row_per_gauge_and_score_in_range(spark, data_dir, folder):
    snap = snapshot.site_snapshot_job(spark, f"{data_dir}/{folder}")
    assert snap.count() == snap.select("site_no").distinct().count()
    bad = snap.filter((F.col("percentile") < 0) | (F.col("percentile") > 500) | F.col("percentile").isNull())
    assert bad.count() == 0
    assert snap.filter(F.col("flow_cfs").isNull()).count() == 0


def test_repeated_refresh_changes_only_the_log(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    warehouse = refresh.Warehouse(session.run_dir(spark, "test_warehouse"))

    def run():
        return refresh.refresh(
            spark, warehouse, read_table(spark, root, "iv_payloads"), ingest.REFRESH_AS_OF,
            store=read_table(spark, root, "gauge_readings"), baseline=read_table(spark, root, "p90_baseline"),
            daily=read_table(spark, root, "daily_flows"), dv_payloads=read_table(spark, root, "dv_payloads"),
            run_log=read_table(spark, root, "refresh_log"))

    first = sorted(run().collect())
    store_one = sorted(versions.read_current(spark, warehouse.table("store"), schemas.GAUGE_READINGS)
                       .select(*ingest.READING_COLUMNS).collect())
    log_one = versions.read_current(spark, warehouse.table("run_log"), schemas.RUN_LOG)
    seq_one, rows_one = log_one.agg(F.max("run_seq")).first()[0], log_one.count()
    second = sorted(run().collect())
    store_two = sorted(versions.read_current(spark, warehouse.table("store"), schemas.GAUGE_READINGS)
                       .select(*ingest.READING_COLUMNS).collect())
    log_two = versions.read_current(spark, warehouse.table("run_log"), schemas.RUN_LOG)
    assert first == second
    assert store_one == store_two
    assert log_two.count() == min(rows_one + 1, 100)
    assert log_two.agg(F.max("run_seq")).first()[0] == seq_one + 1


def test_results_ignore_input_order(spark, data_dir):
    readings = read_table(spark, f"{data_dir}/odd", "gauge_readings")
    baseline = read_table(spark, f"{data_dir}/odd", "p90_baseline")
    straight = sorted(snapshot.site_snapshot(readings, baseline).collect())
    shuffled = readings.orderBy(F.rand(7)).repartition(5)
    assert sorted(snapshot.site_snapshot(shuffled, baseline.repartition(3)).collect()) == straight


def test_metrics_are_appended_with_run_time(spark, data_dir):
    before = ingest.read_metrics(spark).count() if _has_metrics(spark) else 0
    counts = ingest.ingest_metrics_job(spark, f"{data_dir}/sf0.01").collect()
    after = ingest.read_metrics(spark)
    assert after.count() == before + len(counts)
    assert after.filter(F.col("run_time").isNull()).count() == 0


def _has_metrics(spark) -> bool:
    import os

    path = session.work_dir(spark, "metrics")
    return any(name.endswith(".parquet") for name in os.listdir(path.replace("file:", "")))


def test_new_high_flow_alerts_cases(spark):
    from datetime import datetime

    t0, t1 = datetime(2025, 11, 30), datetime(2025, 12, 1)

    def snap(rows):
        full = [(s, f"G {s}", t, 10.0, 38.0, -78.0, None, None, None, 335, None, None, 5.0, 2.0, high, 200.0)
                for s, t, high in rows]
        return spark.createDataFrame(full, schemas.SNAPSHOT)

    before = snap([("A", t0, False), ("B", t0, True), ("C", t0, False)])
    after = snap([("A", t1, True), ("B", t1, True), ("C", t1, False), ("D", t1, True)])
    got = {r.site_no: r.previous_timestamp_utc for r in refresh.new_high_flow_alerts(before, after).collect()}
    assert got == {"A": t0, "D": None}


def test_refresh_builds_baseline_only_when_empty(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    warehouse = refresh.Warehouse(session.run_dir(spark, "test_warehouse_baseline"))
    empty = spark.createDataFrame([], schemas.P90_BASELINE)
    refresh.refresh(spark, warehouse, read_table(spark, root, "iv_payloads"), ingest.REFRESH_AS_OF,
                    store=read_table(spark, root, "gauge_readings"), baseline=empty,
                    daily=read_table(spark, root, "daily_flows"), dv_payloads=read_table(spark, root, "dv_payloads"))
    built = versions.read_current(spark, warehouse.table("p90_baseline"), schemas.P90_BASELINE)
    assert built is not None and built.count() > 0
    first_version = versions.current_version(spark, warehouse.table("p90_baseline"))
    refresh.refresh(spark, warehouse, read_table(spark, root, "iv_payloads"), ingest.REFRESH_AS_OF,
                    daily=read_table(spark, root, "daily_flows"))
    assert versions.current_version(spark, warehouse.table("p90_baseline")) == first_version


def test_ordered_jobs_ignore_input_order(spark, data_dir):
    from gaugeflow.operators import audit
    from gaugeflow.operators import readings as rd
    from gaugeflow.plans import store

    readings = read_table(spark, f"{data_dir}/odd", "gauge_readings")
    baseline = read_table(spark, f"{data_dir}/odd", "p90_baseline")
    shuffled = readings.orderBy(F.rand(3)).repartition(6)
    jobs = {
        "rate_of_change": lambda r: rd.rate_of_change(rd.delivered_series(r, co_bucket=True)).drop("_bucket"),
        "time_lag": lambda r: rd.time_lag_rate_of_change(rd.delivered_series(r).select(
            "site_no", "timestamp_utc", "flow_cfs")),
        "episodes": lambda r: store.exceedance_episodes(r, baseline),
        "gaps": audit.reading_gaps,
        "cadence": audit.site_cadence,
    }
    for name, job in jobs.items():
        assert sorted(job(readings).collect()) == sorted(job(shuffled).collect()), name
