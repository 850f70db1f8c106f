"""Structured Streaming over landed service responses.

Responses land as Parquet files (rows of the payload table) in a landing
folder.  Each stream reads that folder incrementally; its checkpoint
records which files were taken, so a run after a stop or crash resumes
without losing or repeating a response, and a run with nothing new adds
nothing.  Runs use ``availableNow``: take everything landed, then stop.

Every micro-batch writes its outputs into folders named by the batch id,
so a batch retried after a failure overwrites its own partial output and
never duplicates it.  A response landed twice (same ``fetch_id``) is
taken once, and one that lands late is taken like any other: the stream
remembers the ids it has taken instead of waiting for a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gaugeflow import defaults, schemas, session
from gaugeflow.functions import time as tm
from gaugeflow.operators import readings as rd
from gaugeflow.operators import series
from gaugeflow.plans import ingest
from gaugeflow.plans.snapshot import site_snapshot
from gaugeflow.plans.updates import update_history
from gaugeflow.sources import payloads, versions

BATCH_PREFIX = "batch="
# Ends the names of store versions into which landed readings were merged.
MERGED = "merged"
UPDATE_HISTORY = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()), *(
    T.StructField(name, T.LongType()) for name in ("readings", "stored_readings", "gauges", "high_flow_gauges"))])


def landed_responses(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed instantaneous-value responses as a streaming DataFrame, repeats dropped.

    The landing folder is made if nothing has landed yet.
    """
    versions.make_folder(spark, landing_dir)
    reader = spark.readStream.schema(schemas.IV_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).dropDuplicates(["fetch_id"])


def _batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
         name: str) -> StreamingQuery:
    query = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).foreachBatch(handle).start())
    return query


def stream_readings(spark: SparkSession, landing_dir: str, readings_dir: str, quarantine_dir: str,
                    checkpoint: str, sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> StreamingQuery:
    """Flatten each newly landed response once into the readings table; quarantine unusable ones.

    Readings are appended under ``readings_dir/batch=<id>`` (partitioned by
    UTC date), quarantined responses under ``quarantine_dir/batch=<id>``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = ingest.ingest_readings(batch, sentinels)
        flat.withColumn("obs_date", tm.utc_date("timestamp_utc")).write.mode("overwrite") \
            .partitionBy("obs_date").parquet(_batch_path(readings_dir, batch_id))
        payloads.payload_quarantine(batch).write.mode("overwrite").parquet(_batch_path(quarantine_dir, batch_id))

    return _run(landed_responses(spark, landing_dir), checkpoint, handle, "stream_readings")


def read_streamed_readings(spark: SparkSession, readings_dir: str) -> DataFrame:
    """All readings the stream has appended so far."""
    return (spark.read.option("basePath", readings_dir).parquet(f"{readings_dir.rstrip('/')}/{BATCH_PREFIX}*")
            .select(*ingest.INGESTED_COLUMNS))


def _publish_batch_version(df: DataFrame, table_dir: str, batch_id: int, kind: str = "batch") -> str:
    """Write the version of ``batch_id``; a retried batch replaces its own partial write."""
    path = f"{table_dir.rstrip('/')}/v={batch_id:012d}-{kind}"
    df.write.mode("overwrite").parquet(path)
    return path


def _version_before(spark: SparkSession, table_dir: str, batch_id: int) -> str | None:
    """The newest complete version that an earlier batch published."""
    own = f"v={batch_id:012d}"
    earlier = [path for path in versions.complete_versions(spark, table_dir) if path.rsplit("/", 1)[-1] < own]
    return earlier[-1] if earlier else None


def stream_rolling_store(spark: SparkSession, landing_dir: str, initial_store: DataFrame, store_dir: str,
                         checkpoint: str, as_of: datetime | Callable[[], datetime], retention: timedelta = defaults.RETENTION,
                         baseline: DataFrame | None = None, snapshot_dir: str | None = None,
                         sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> StreamingQuery:
    """Maintain the rolling store from the stream of landed responses.

    Each micro-batch merges its readings into the store version before it and
    publishes the next one, so it reads no more than the retained store and
    its own responses, however many came before.  Every stored row keeps the
    time its response was fetched; a response that lands late is ranked by it,
    so the order of landing never matters.  An increment without readings
    publishes a version too.  Until the first readings arrive that is the
    initial store, cleaned but complete.

    ``as_of`` is an instant, or a function that tells the time of each
    increment; readings before ``as_of - retention`` are dropped.  With
    ``baseline`` and ``snapshot_dir`` the per-gauge snapshot of the new store
    is republished after each increment as well.
    """
    stored = T.StructType([*schemas.GAUGE_READINGS.fields, T.StructField(ingest.LANDED, T.BooleanType())])
    flattened = T.StructType([T.StructField("fetched_at", T.TimestampType()),
                              *(f for f in schemas.GAUGE_READINGS.fields if f.name != "ingested_at")])

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(f"{store_dir.rstrip('/')}/increments", batch_id)
        ingest.ingest_readings(batch, sentinels, keep=("fetch_id", "fetched_at")).write.mode("overwrite").parquet(path)
        new = spark.read.schema(flattened).parquet(path)
        before = _version_before(spark, store_dir, batch_id)
        merged = before is not None and before.endswith(MERGED)
        store = initial_store.withColumn(ingest.LANDED, F.lit(False)) if before is None else (
            spark.read.schema(stored).parquet(before))
        if merged or not new.isEmpty():
            now = as_of() if callable(as_of) else as_of
            path = _publish_batch_version(ingest.merge_landed(store, new, now, retention, sentinels), store_dir, batch_id,
                                          MERGED)
        else:
            path = _publish_batch_version(rd.with_clean_flow(rd.with_instant(store), sentinels), store_dir, batch_id)
        if baseline is not None and snapshot_dir is not None:
            _publish_batch_version(site_snapshot(spark.read.schema(schemas.GAUGE_READINGS).parquet(path), baseline),
                                   snapshot_dir, batch_id)

    return _run(landed_responses(spark, landing_dir), checkpoint, handle, "stream_rolling_store")


def current_store(spark: SparkSession, store_dir: str, initial_store: DataFrame) -> DataFrame:
    """The newest complete store version (the initial store if no increment arrived yet)."""
    latest = versions.read_current(spark, store_dir, schemas.GAUGE_READINGS)
    return initial_store if latest is None else latest


def current_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame | None:
    return versions.read_current(spark, snapshot_dir, schemas.SNAPSHOT)


def stream_snapshot(spark: SparkSession, landing_dir: str, initial_store: DataFrame, baseline: DataFrame,
                    store_dir: str, snapshot_dir: str, checkpoint: str, as_of: datetime | Callable[[], datetime],
                    retention: timedelta = defaults.RETENTION) -> StreamingQuery:
    """Keep the rolling store and republish the per-gauge snapshot after every increment."""
    return stream_rolling_store(spark, landing_dir, initial_store, store_dir, checkpoint, as_of, retention,
                                baseline=baseline, snapshot_dir=snapshot_dir)


def stream_update_history(spark: SparkSession, landing_dir: str, baseline: DataFrame, history_dir: str, checkpoint: str,
                          retention: timedelta = defaults.RETENTION,
                          sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> StreamingQuery:
    """Keep the history of the rolling store: after every landed response, what it held (see :mod:`plans.updates`).

    A micro-batch reads the readings of its own responses and, of earlier
    ones, only those within the retention before its first response.  When a
    response lands after later ones, the updates since it are worked out again.
    Unusable responses are kept under ``history_dir/quarantine``.
    """
    root = history_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        payloads.payload_quarantine(batch).write.mode("overwrite").parquet(_batch_path(f"{root}/quarantine", batch_id))
        flat = ingest.ingest_readings(batch, sentinels, keep=("fetch_id", "fetched_at")).withColumn(
            "obs_date", tm.utc_date("timestamp_utc"))
        flat.write.mode("overwrite").partitionBy("obs_date").parquet(_batch_path(f"{root}/deliveries", batch_id))
        own = spark.read.schema(flat.schema).parquet(_batch_path(f"{root}/deliveries", batch_id))
        own.groupBy("fetch_id", "fetched_at").agg(F.count("*").alias("readings")).write.mode("overwrite").parquet(
            _batch_path(f"{root}/updates", batch_id))
        responses = spark.read.schema("fetch_id long, fetched_at timestamp, readings long").parquet(f"{root}/updates")
        since = responses.where(F.col("batch") == batch_id).agg(F.min("fetched_at")).first()[0]
        if since is None:
            return
        kept = F.lit(since - retention)
        delivered = spark.read.schema(flat.schema).parquet(f"{root}/deliveries").where(
            (F.col("obs_date") >= F.to_date(kept)) & (F.col("timestamp_utc") >= kept))
        update_history(delivered, baseline, retention, since, responses).write.mode("overwrite").parquet(
            _batch_path(f"{root}/history", batch_id))

    return _run(landed_responses(spark, landing_dir), checkpoint, handle, "stream_update_history")


def read_update_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The history so far, one row per update, as last worked out."""
    folder = f"{history_dir.rstrip('/')}/history"
    versions.make_folder(spark, folder)
    every = spark.read.schema(UPDATE_HISTORY).parquet(folder)
    if "batch" not in every.columns:
        return every
    return series.latest_row(every, ["fetch_id"], [F.col("batch").desc()]).select(*UPDATE_HISTORY.names)


def workspace(spark: SparkSession, name: str) -> dict[str, str]:
    """Fresh folders (landing, outputs, checkpoint) for one stream under the shared work area."""
    root = session.run_dir(spark, name)
    return {key: f"{root}/{key}" for key in ("landing", "readings", "quarantine", "store", "snapshot",
                                             "history", "checkpoint")}
