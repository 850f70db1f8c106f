"""One scheduled refresh of the published tables.

A refresh ingests the newly landed responses into the rolling store,
builds the seasonal baseline only when it is absent or empty, recomputes
the per-gauge snapshot, records row counts and appends the run to the run
log.  Every table is published as a new version (see
:mod:`gaugeflow.sources.versions`): a failed step raises and leaves the
previously published versions as they were, and repeating a refresh with
the same inputs publishes the same store and snapshot.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import defaults, schemas, session
from gaugeflow.operators import runlog
from gaugeflow.plans import history, ingest
from gaugeflow.plans.ingest import REFRESHED_STORE_ROWS_SQL
from gaugeflow.plans.snapshot import publish_snapshot, site_snapshot, site_snapshot_sql
from gaugeflow.sources import payloads, versions
from gaugeflow.sources.tables import read_table


@dataclass(frozen=True)
class Warehouse:
    """Folders of the published tables under one root."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _current_or(spark: SparkSession, folder: str, schema, fallback: DataFrame | None) -> DataFrame | None:
    current = versions.read_current(spark, folder, schema)
    return fallback if current is None else current


def refresh(spark: SparkSession, warehouse: Warehouse, iv_payloads: DataFrame, as_of: datetime, *,
            store: DataFrame | None = None, baseline: DataFrame | None = None,
            daily: DataFrame | None = None, dv_payloads: DataFrame | None = None,
            run_log: DataFrame | None = None, retention: timedelta = defaults.RETENTION) -> DataFrame:
    """Run one refresh and return the published snapshot.

    Tables already published in ``warehouse`` take precedence over the
    seeds passed as ``store``, ``baseline`` and ``run_log``.
    """
    session.prepare(spark)
    old_store = _current_or(spark, warehouse.table("store"), schemas.GAUGE_READINGS, store)
    if old_store is None:
        old_store = spark.createDataFrame([], schemas.GAUGE_READINGS)

    quarantined = payloads.payload_quarantine(iv_payloads)
    versions.publish(quarantined, warehouse.table("quarantine"))
    # Flatten the landed responses once; the written readings table cuts the lineage, so the
    # JSON bodies are not parsed again by the merge and the metrics.
    flat = ingest.ingest_readings(iv_payloads, keep=("fetch_id", "fetched_at"))
    readings_path = ingest.write_readings(flat, warehouse.table("readings"))
    new = spark.read.parquet(readings_path).select(*flat.columns)
    new_store = ingest.refresh_from_readings(old_store, new, as_of, retention)
    store_path = versions.publish(new_store, warehouse.table("store"))
    published_store = spark.read.schema(schemas.GAUGE_READINGS).parquet(store_path)

    current = current_baseline(spark, warehouse, baseline, lambda: history.daily_history(
        spark.createDataFrame([], schemas.DAILY_FLOWS) if daily is None else daily, dv_payloads))
    snapshot = publish_snapshot(spark, site_snapshot(published_store, current), warehouse.table("snapshot"))

    metrics = ingest.ingest_metrics(iv_payloads, published_store, current, readings=new)
    metrics.select(F.lit(as_of).alias("run_time"), "metric", "region", "value").write.mode("append") \
        .parquet(warehouse.table("metrics"))
    log_run(spark, warehouse, as_of, run_log)
    return snapshot


def current_baseline(spark: SparkSession, warehouse: Warehouse, seed: DataFrame | None,
                     daily_history: Callable[[], DataFrame]) -> DataFrame:
    """The published baseline, else ``seed``; built from ``daily_history()`` and published if absent or empty."""
    current = _current_or(spark, warehouse.table("p90_baseline"), schemas.P90_BASELINE, seed)
    if current is not None and not current.isEmpty():
        return current
    path = versions.publish(history.build_baseline(daily_history()), warehouse.table("p90_baseline"))
    return spark.read.schema(schemas.P90_BASELINE).parquet(path)


def log_run(spark: SparkSession, warehouse: Warehouse, as_of: datetime, run_log: DataFrame | None = None) -> None:
    """Append the run at ``as_of`` to the published run log (started from ``run_log``), keeping the newest entries."""
    log = _current_or(spark, warehouse.table("run_log"), schemas.RUN_LOG, None)
    if log is None:
        raw = run_log if run_log is not None else spark.createDataFrame([], schemas.REFRESH_LOG)
        appended = runlog.append_run_log(spark, raw, as_of)
    else:
        next_seq = log.select(F.coalesce(F.max("run_seq"), F.lit(0)) + 1).scalar()
        new = spark.range(1).select(next_seq.cast("bigint").alias("run_seq"),
                                    F.lit(as_of).cast("timestamp").alias("timestamp_utc"))
        appended = log.unionByName(new).orderBy(F.col("run_seq").desc()).limit(defaults.RUN_LOG_KEEP)
    versions.publish(appended, warehouse.table("run_log"))


def new_high_flow_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Gauges at high flow in the ``after`` snapshot that were not (or were absent) in ``before``.

    Both snapshots hold one row per gauge, so this is a left join of two
    per-gauge tables.
    """
    prior = before.select("site_no", F.col("high_flow").alias("_was_high"),
                          F.col("timestamp_utc").alias("previous_timestamp_utc"))
    return (after.filter(F.col("high_flow")).join(prior, "site_no", "left")
            .filter(~F.coalesce(F.col("_was_high"), F.lit(False)))
            .select("site_no", "site_name", "timestamp_utc", "flow_cfs", "p90_flow_cfs", "ratio",
                    "pct_change_3h", "previous_timestamp_utc"))


def new_high_flow_alerts_job(spark: SparkSession, root: str, as_of: datetime = ingest.REFRESH_AS_OF) -> DataFrame:
    """Alerts of one refresh: the snapshot of the store before and after taking in the landed responses."""
    session.prepare(spark)
    old = read_table(spark, root, "gauge_readings")
    baseline = read_table(spark, root, "p90_baseline")
    refreshed = ingest.refresh_rolling_store(old, read_table(spark, root, "iv_payloads"), as_of)
    return new_high_flow_alerts(site_snapshot(old, baseline), site_snapshot(refreshed, baseline))


def refresh_run_job(spark: SparkSession, root: str, as_of: datetime = ingest.REFRESH_AS_OF) -> DataFrame:
    """One refresh over the tables under ``root`` into a fresh warehouse; returns the snapshot."""
    session.prepare(spark)
    warehouse = Warehouse(session.run_dir(spark, "warehouse"))
    return refresh(
        spark, warehouse, read_table(spark, root, "iv_payloads"), as_of,
        store=read_table(spark, root, "gauge_readings"), baseline=read_table(spark, root, "p90_baseline"),
        daily=read_table(spark, root, "daily_flows"), dv_payloads=read_table(spark, root, "dv_payloads"),
        run_log=read_table(spark, root, "refresh_log"))


# --- oracle SQL (DuckDB, over tables registered as views under their names) ------------------

# The snapshot of the store after one refresh at 2025-12-01 12:00 UTC (stored baseline present).
REFRESH_RUN_SQL = site_snapshot_sql(f"({REFRESHED_STORE_ROWS_SQL})")

# Gauges high after the refresh at 2025-12-01 12:00 UTC that were not high before it.
NEW_HIGH_FLOW_ALERTS_SQL = f"""
WITH b AS ({site_snapshot_sql()}), a AS ({REFRESH_RUN_SQL})
SELECT a.site_no, a.site_name, a.timestamp_utc, a.flow_cfs, a.p90_flow_cfs, a.ratio, a.pct_change_3h,
       b.timestamp_utc AS previous_timestamp_utc
FROM a LEFT JOIN b ON a.site_no = b.site_no
WHERE a.high_flow AND NOT COALESCE(b.high_flow, false)
"""
