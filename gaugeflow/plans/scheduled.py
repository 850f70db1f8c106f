"""Scheduled refreshes that fetch what the store still lacks.

Each run asks the service for the time from the oldest gap in the store to
now, merges the answer, trims, and publishes a complete store and snapshot.
A failed request changes no published table: its period is recorded, and
the next run asks for it again.  The first run of a new installation finds
neither store nor baseline, so it fetches the whole retention and backfills
the daily history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import defaults, schemas, session
from gaugeflow.plans import ingest
from gaugeflow.plans.refresh import Warehouse, current_baseline, log_run
from gaugeflow.plans.snapshot import publish_snapshot, site_snapshot
from gaugeflow.sources import payloads, service, versions

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
FAILED_SCHEMA = "from_utc timestamp, to_utc timestamp"


class FetchFailed(Exception):
    """The service gave no usable answer for a requested period."""


@dataclass(frozen=True)
class Service:
    """What a refresh asks of the gauge service; both ends of a range are included.

    ``readings(start, end)`` gives reading columns with ``fetch_id`` and
    ``fetched_at``, ``daily(start, end)`` the columns of the daily history.
    Either raises :class:`FetchFailed` when a part of the range is missing.
    """

    readings: Callable[[datetime, datetime], DataFrame]
    daily: Callable[[date, date], DataFrame]


def remote_service(spark: SparkSession, warehouse: Warehouse, **options: str) -> Service:
    """The remote gauge service; every response is kept in the warehouse as it landed."""

    def landed(responses: DataFrame, table: str) -> DataFrame:
        responses = responses.withColumn("fetch_id", F.xxhash64("state_cd", "start_dt", "end_dt"))
        path = versions.publish(responses, warehouse.table(table))
        written = spark.read.schema(responses.schema).parquet(path)
        failed = payloads.payload_quarantine(written)
        if not failed.isEmpty():
            raise FetchFailed(f"{failed.count()} requests without a usable response, see {path}")
        return written

    def readings(start: datetime, end: datetime) -> DataFrame:
        responses = landed(service.fetch_instant(spark, start, end, **options), "iv_payloads")
        return ingest.ingest_readings(responses, keep=("fetch_id", "fetched_at"))

    def daily(start: date, end: date) -> DataFrame:
        # A range within one chunk is one request per state.
        years = -(-(end - start).days // 365)
        chunk = service.fetch_daily(spark, end, years_back=years, chunk_years=max(years, 1), **options)
        return payloads.flatten_daily(landed(chunk, "dv_payloads")).filter(F.col("date").between(start, end))

    return Service(readings, daily)


def _instant(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def fetch_start(store: DataFrame | None, failed: DataFrame | None, as_of: datetime,
                retention: timedelta = defaults.RETENTION, late_by: timedelta = defaults.LATEST_REPORT) -> datetime:
    """Where the next fetch starts: the oldest of what may be missing, but not before the retention horizon.

    That is the newest reading of the gauge that is furthest behind, the
    newest reading of all less ``late_by``, and the start of any failed
    period.  Starts are included, so a reading in the same second is not
    skipped; the merge drops what comes again.
    """
    horizon = as_of - retention
    if store is None:
        return horizon
    newest = (store.filter(F.col("timestamp_utc") <= F.lit(as_of)).groupBy("site_no")
              .agg(F.unix_micros(F.max("timestamp_utc")).alias("newest")))
    behind, ahead = newest.agg(F.min("newest"), F.max("newest")).first()
    if behind is None:
        return horizon
    starts = [_instant(behind), _instant(ahead) - late_by]
    if failed is not None:
        oldest = failed.agg(F.unix_micros(F.min("from_utc"))).first()[0]
        starts += [] if oldest is None else [_instant(oldest)]
    return max(horizon, min(starts))


def fetch_history(source: Service, as_of: date) -> DataFrame:
    """The daily history up to ``as_of``, asked for in consecutive chunks that share no day."""
    chunks = [source.daily(date.fromisoformat(a), date.fromisoformat(b)) for a, b in service.daily_chunks(as_of)]
    return reduce(DataFrame.unionByName, chunks)


def scheduled_refresh(spark: SparkSession, warehouse: Warehouse, source: Service, as_of: datetime, *,
                      baseline: DataFrame | None = None, retention: timedelta = defaults.RETENTION) -> DataFrame | None:
    """Run one refresh at ``as_of``; returns the published snapshot, or None if the fetch failed.

    ``baseline`` is used until the warehouse holds one of its own.
    """
    session.prepare(spark)
    store = versions.read_current(spark, warehouse.table("store"), schemas.GAUGE_READINGS)
    failed = versions.read_current(spark, warehouse.table("failed_fetches"), FAILED_SCHEMA)
    start = fetch_start(store, failed, as_of, retention)
    try:
        path = ingest.write_readings(source.readings(start, as_of), warehouse.table("readings"))
    except FetchFailed:
        period = spark.range(1).select(F.lit(start).alias("from_utc"), F.lit(as_of).alias("to_utc"))
        versions.publish(period if failed is None else failed.unionByName(period), warehouse.table("failed_fetches"))
        return None
    fetched = spark.read.parquet(path).drop("obs_date")
    old = spark.createDataFrame([], schemas.GAUGE_READINGS) if store is None else store
    store_path = versions.publish(ingest.merge_store(old, fetched, as_of, retention), warehouse.table("store"))
    thresholds = current_baseline(spark, warehouse, baseline, lambda: fetch_history(source, as_of.date()))
    published = spark.read.schema(schemas.GAUGE_READINGS).parquet(store_path)
    snapshot = publish_snapshot(spark, site_snapshot(published, thresholds), warehouse.table("snapshot"))
    if failed is not None:
        versions.publish(failed.limit(0), warehouse.table("failed_fetches"))
    log_run(spark, warehouse, as_of)
    return snapshot
