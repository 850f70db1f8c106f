"""Operators on the readings store.

The store holds one row per *delivered* reading: the same gauge and
instant can arrive more than once (re-deliveries, sometimes with a revised
flow, and exact repeats).  Analyses work on the *delivered series*: rows
with an instant, one per ``(site_no, timestamp_utc)`` keeping the latest
delivery, flows cleaned of NaN and sentinels.  Gauge ids are compared as
exact text everywhere; an id stripped of its leading zeros is a different
gauge.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow import defaults
from gaugeflow.functions import flow as fl
from gaugeflow.functions import time as tm
from gaugeflow.operators import series

READING_COLUMNS = ["site_no", "site_name", "timestamp_utc", "flow_cfs", "latitude", "longitude"]
TS = "timestamp_utc"


def with_instant(readings: DataFrame) -> DataFrame:
    """Rows that carry an instant."""
    return readings.filter(F.col(TS).isNotNull())


def with_clean_flow(df: DataFrame, sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    return df.withColumn("flow_cfs", fl.clean_flow("flow_cfs", sentinels))


def delivered_series(readings: DataFrame, sentinels: Iterable[float] = defaults.FLOW_SENTINELS,
                     co_bucket: bool = False, bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """One row per gauge and instant, the latest delivery winning, flows cleaned.

    With ``co_bucket`` the result is partitioned by ``(site_no, time
    bucket)`` and carries the bucket column, ready for ordered operators.
    """
    latest = series.latest_delivery(with_instant(readings), co_bucket=co_bucket, bucket=bucket)
    return with_clean_flow(latest, sentinels)


def valid_readings(readings: DataFrame, sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """Readings that can be analysed, with the UTC ``day_of_year``.

    A row is valid with an instant, a gauge id and a usable flow (zero and
    negatives included).  Repeats are kept as they are.
    """
    return (readings
            .filter(F.col(TS).isNotNull() & F.col("site_no").isNotNull() & fl.is_usable_flow("flow_cfs", sentinels))
            .withColumn("day_of_year", tm.day_of_year(TS)))


def retain_recent(readings: DataFrame, as_of: datetime, retention: timedelta = defaults.RETENTION) -> DataFrame:
    """Rows with ``timestamp_utc >= as_of - retention``; inclusive, no upper bound."""
    return readings.filter(F.col(TS) >= F.lit(as_of - retention))


def latest_per_site(readings: DataFrame, sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """Each gauge's newest reading, whether or not its flow is usable.

    Newest by instant, then greatest ``fetch_id``, then ``ingested_at``;
    NaN and sentinel flows are reported as NULL.
    """
    newest = series.latest_row(series.spread(with_instant(readings)), ["site_no"],
                               [F.col(TS).desc(), *series.delivery_order()])
    return with_clean_flow(newest, sentinels).select(*READING_COLUMNS)


def site_series(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """The readings of the gauges listed in ``sites`` (a semi join on exact ``site_no``).

    ``sites`` is small (the gauges asked for), so the join is a broadcast
    at run time and the readings are only filtered, never shuffled for it.
    """
    return readings.join(sites.select("site_no").distinct(), "site_no", "left_semi")


def trailing_window(series_df: DataFrame, window: timedelta = defaults.DETAIL_WINDOW) -> DataFrame:
    """Rows within ``window`` (inclusive) of *their own gauge's* newest instant.

    The newest instant is a per-gauge aggregate (partially aggregated
    before the shuffle), joined back on ``site_no``; the join is planned
    as a broadcast at run time when the gauge table is small, and is
    split by skew handling otherwise.
    """
    newest = series_df.groupBy("site_no").agg(F.max(TS).alias("_newest"))
    return (series_df.join(newest, "site_no")
            .filter(F.col(TS) >= F.col("_newest") - F.lit(window))
            .drop("_newest"))


def delivered_window(readings: DataFrame, window: timedelta = defaults.DETAIL_WINDOW,
                     sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """The delivered series within ``window`` of each gauge's newest instant.

    Repeated deliveries never change the newest instant, so the window is cut
    first and only its rows are compared for repeats.
    """
    recent = trailing_window(with_instant(readings), window)
    return with_clean_flow(series.latest_row(recent, ["site_no", TS], series.delivery_order()), sentinels)


def rate_of_change(series_df: DataFrame, lags: Mapping[str, int] = defaults.ROW_LAGS,
                   order: list[Column] | None = None, keys: tuple[str, ...] = ("site_no",),
                   bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """Add ``pct_change_<label>`` for each row lag, per gauge in time order.

    ``(flow - prev) / prev * 100`` with ``prev`` the flow ``n`` rows
    earlier.  Rows with a missing flow keep their place.  Lags count rows,
    whatever the gauge's reporting interval.
    """
    order = order or [F.col(TS).asc()]
    prev = {f"_prev_{label}": ("flow_cfs", n) for label, n in lags.items()}
    lagged = series.ordered_lags(series_df, list(keys), order, prev, bucket=bucket)
    for label in lags:
        lagged = lagged.withColumn(f"pct_change_{label}", fl.pct_change("flow_cfs", f"_prev_{label}"))
    return lagged.drop(*prev)


def time_lag_rate_of_change(series_df: DataFrame,
                            lags: Mapping[str, timedelta] = defaults.TIME_LAGS,
                            bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """Add ``pct_change_<label>`` against the flow actually ``lag`` earlier.

    ``prev`` is the non-NULL flow of the gauge's latest reading at or
    before ``t - lag``, however long before: a range-frame lookback per
    gauge and time bucket (see :func:`series.time_lookback`).
    """
    micros = {f"_prev_{label}": int(lag.total_seconds() * 1_000_000) for label, lag in lags.items()}
    looked = series.time_lookback(series_df, ["site_no"], "flow_cfs", micros, bucket=bucket)
    for label in lags:
        looked = looked.withColumn(f"pct_change_{label}", fl.pct_change("flow_cfs", f"_prev_{label}"))
    return looked.drop(*micros)
