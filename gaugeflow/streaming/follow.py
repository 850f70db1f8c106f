"""Following the gauge service without holes.

The service stream asks for one window after another; its checkpoint holds how
far it has come.  What the service answered is kept beside it, failures
included, and these answers are the ledger: a window without a usable one is
asked for again with the next increment, after any restart too, and a window
that was answered never is.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow import schemas
from gaugeflow.functions import time as tm
from gaugeflow.sources import payloads, service, versions

RETRY_PAUSE = timedelta(minutes=1)
_WINDOW = ["state_cd", "start_dt", "end_dt"]


def answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer of the service so far, failed requests included."""
    path = f"{folder.rstrip('/')}/answers"
    versions.make_folder(spark, path)
    return spark.read.schema(schemas.IV_PAYLOADS).parquet(path).select(*schemas.IV_PAYLOADS.names)


def window_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested window: whether it was ``answered``, and its ``failed_requests``."""
    usable = F.coalesce(payloads.is_usable(), F.lit(False))
    return payloads.parse_bodies(answers(spark, folder)).groupBy(*_WINDOW).agg(
        F.max(usable).alias("answered"), F.count(F.when(~usable, 1)).cast("int").alias("failed_requests"))


def unanswered(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    """The windows to ask for again, oldest first."""
    return [tuple(w) for w in window_state(spark, folder).where("not answered").select(*_WINDOW).orderBy(*_WINDOW[::-1]).collect()]


def follow_instant(spark: SparkSession, folder: str, start: datetime, slice_minutes: int = 60,
                   poll: timedelta = timedelta(minutes=5), **options: str) -> StreamingQuery:
    """Follow the instantaneous values from ``start``; ``options`` go to the service source.

    Each increment asks for the windows since the one before it and, once
    more, for those that failed.  A repeated increment keeps the answers it
    already has.
    """
    root = folder.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = f"{root}/answers/batch={batch_id:012d}"
        if versions.is_complete(spark, path):
            return
        again = unanswered(spark, root)
        asked = batch.unionByName(service.fetch_windows(spark, again, **options)) if again else batch
        asked.write.mode("overwrite").parquet(path)

    stream = service.stream_instant(spark, start, slice_minutes=slice_minutes, **options)
    return (stream.writeStream.queryName("follow_instant").option("checkpointLocation", f"{root}/checkpoint")
            .trigger(processingTime=f"{poll.total_seconds()} seconds").foreachBatch(handle).start())


def follow_until(spark: SparkSession, folder: str, start: datetime, until: datetime, slice_minutes: int = 60,
                 finish: bool = True, pause: timedelta = RETRY_PAUSE, **options: str) -> None:
    """Follow the service up to ``until``, going on where an earlier run stopped.

    With ``finish`` it ends only when every window has been answered, the last
    ones included; ``pause`` lies between requests for the same window.
    """
    query = follow_instant(spark, folder, start, slice_minutes, timedelta(seconds=1), until=until.isoformat(), **options)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    while finish and (again := unanswered(spark, folder)):
        time.sleep(pause.total_seconds())
        service.fetch_windows(spark, again, **options).write.parquet(f"{folder.rstrip('/')}/answers/batch=again-{uuid.uuid4().hex}")


def followed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of all answered windows, with ``window_start_utc`` and the window's ``failed_requests``.

    The service includes both ends of a range; a reading belongs to the
    window that starts with it.
    """
    state = window_state(spark, folder).select("state_cd", "start_dt", "end_dt", "failed_requests")
    flat = payloads.flatten_instant(answers(spark, folder), keep=("fetch_id", "fetched_at", *_WINDOW))
    within = (F.col("timestamp_utc") >= tm.utc_minute("start_dt")) & (F.col("timestamp_utc") < tm.utc_minute("end_dt"))
    return flat.where(within).join(state, _WINDOW).select(
        *schemas.READING.names, tm.utc_minute("start_dt").alias("window_start_utc"), "failed_requests")
