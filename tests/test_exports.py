"""Export names, the export manifest and the run log on made-up rows."""

from __future__ import annotations

from datetime import date, datetime

from gaugeflow import schemas
from gaugeflow.operators import runlog

T0 = datetime(2025, 11, 20, 12, 0)


def readings(spark, site="01000001", name="ALDER RUN AT RT 1/2, VA"):
    return spark.createDataFrame([(site, name, T0, 1.0, 38.0, -78.0, 1, T0)], schemas.GAUGE_READINGS)


def listing(spark, names):
    return spark.createDataFrame([(f"downloads/host-a/{n}", 10, T0) for n in names], schemas.EXPORT_FILES)


def requests(spark, n, action="download_csv", site="01000001"):
    return spark.createDataFrame([(i, site, action, T0, "UTC") for i in range(n)], schemas.SITE_REQUESTS)


def test_run_log_keeps_newest_by_append_order(spark):
    lines = [(i, f"2025-11-{(i % 28) + 1:02d} 10:00:00.000001", None, None, None) for i in range(1, 101)]
    lines[50] = (51, "<<<<<<< HEAD", None, None, None)
    log = spark.createDataFrame(lines, schemas.REFRESH_LOG)
    out = runlog.append_run_log(spark, log, datetime(2025, 12, 1, 12, 0)).collect()
    assert len(out) == 100 and max(r.run_seq for r in out) == 101
    assert {r.run_seq for r in out} == set(range(1, 102)) - {51}
    longer = spark.createDataFrame(lines + [(101, "2025-11-30 10:00:00", None, None, None)], schemas.REFRESH_LOG)
    seqs = {r.run_seq for r in runlog.append_run_log(spark, longer, datetime(2025, 12, 1, 12, 0)).collect()}
    assert seqs == set(range(2, 103)) - {51}
    cleaned = {r.line_no: r for r in runlog.clean_run_log(log).collect()}
    assert cleaned[51].is_marker and cleaned[51].run_time is None
    assert cleaned[28].out_of_order and not cleaned[27].out_of_order
