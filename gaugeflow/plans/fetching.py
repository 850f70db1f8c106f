"""Which gauges to ask for what, so that one silent gauge does not widen the fetch for all."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import defaults, session
from gaugeflow.sources.tables import read_table

MOST_REQUESTS = 3
MINUTE = 60

# The instant of the refresh that the job over a table folder plans.
PLAN_AS_OF = datetime(2025, 11, 30, 12, 0, tzinfo=timezone.utc)


def needed_from(store: DataFrame, as_of: datetime, retention: timedelta = defaults.RETENTION) -> DataFrame:
    """Per gauge, the minute from which readings are missing: ``site_no, needed_from_utc``.

    That is the second after its newest reading up to ``as_of``, cut to the
    minute, and ``as_of`` less ``retention`` at the earliest.
    """
    known = F.max(F.when(F.col("timestamp_utc") <= F.lit(as_of), F.col("timestamp_utc")))
    minute = F.date_trunc("minute", known + F.expr("INTERVAL 1 SECOND"))
    # greatest() leaves out NULL, a gauge without readings.
    return store.groupBy("site_no").agg(F.greatest(minute, F.lit(as_of - retention)).alias("needed_from_utc"))


def request_starts(needed: dict[int, int], most: int) -> list[int]:
    """The at most ``most`` starts that make gauges fetch the least they already have.

    ``needed`` counts the gauges per minute they need.  Every gauge takes the
    latest start not after its own, so the sorted minutes fall into runs; the
    best runs that end at each minute follow from the best with one run less.
    """
    minutes = np.array(sorted(needed), np.int64)
    if len(minutes) <= most:
        return minutes.tolist()
    gauges = np.array([needed[m] for m in minutes.tolist()], np.int64)
    count = np.concatenate([[0], np.cumsum(gauges)])
    total = np.concatenate([[0], np.cumsum(gauges * (minutes - minutes[0]))])
    # surplus[i, j]: gauges of minutes i .. j - 1 all fetch from minute i on.
    surplus = total[None, :] - total[:-1, None] - (count[None, :] - count[:-1, None]) * (minutes - minutes[0])[:, None]
    surplus = np.where(np.arange(len(count))[None, :] > np.arange(len(minutes))[:, None], surplus, np.iinfo(np.int64).max // 2)
    best, cuts = surplus[0], []
    for _ in range(most - 1):
        longer = best[:-1, None] + surplus
        cuts.append(longer.argmin(axis=0))
        best = longer.min(axis=0)
    starts, end = [], len(minutes)
    for cut in reversed(cuts):
        end = int(cut[end])
        starts.append(int(minutes[end]))
    return [int(minutes[0]), *reversed(starts)]


def gauge_fetch_plan(store: DataFrame, as_of: datetime, most: int = MOST_REQUESTS,
                     retention: timedelta = defaults.RETENTION) -> DataFrame:
    """Per gauge what it lacks and from when its request asks: ``site_no, needed_from_utc, request_from_utc``.

    Gauges with the same ``request_from_utc`` share a request that runs to
    ``as_of``.  The starts are chosen from the number of gauges per minute,
    at most as many numbers as the retention has minutes.
    """
    needed = needed_from(store, as_of, retention)
    per_minute = dict(needed.groupBy((F.unix_seconds("needed_from_utc") / MINUTE).cast("long")).count().collect())
    starts = F.array(*[F.lit(datetime.fromtimestamp(m * MINUTE, timezone.utc)) for m in request_starts(per_minute, most)])
    latest = F.array_max(F.filter(starts, lambda start: start <= F.col("needed_from_utc")))
    return needed.withColumn("request_from_utc", latest.cast("timestamp"))


def gauge_fetch_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """The requests of one refresh of the stored readings, as the store stood then."""
    session.prepare(spark)
    readings = read_table(spark, root, "gauge_readings")
    return gauge_fetch_plan(readings.where(F.col("ingested_at") <= F.lit(PLAN_AS_OF)), PLAN_AS_OF)
