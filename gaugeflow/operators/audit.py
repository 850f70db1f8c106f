"""Data-quality views of the readings store and the baseline.

Every audit is a grouped aggregate (partially aggregated before its
shuffle, so a gauge with a large share of all rows costs one row per map
task) or an ordered pass on the bucketed series of
:mod:`gaugeflow.operators.series`.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow import defaults
from gaugeflow.functions import flow as fl
from gaugeflow.operators import readings as rd
from gaugeflow.operators import series, stats

TS = "timestamp_utc"


def _seconds_between(later: str | Column, earlier: str | Column) -> Column:
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000


def _newest_delivery() -> Column:
    """Struct that is greatest for the newest delivery (see ``series.delivery_order``).

    Struct ordering puts NULL fields lowest, matching "NULL last" when the
    greatest is taken.
    """
    return F.struct("fetch_id", "ingested_at", "flow_cfs", "site_name", "latitude", "longitude")


def row_counts(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Row counts of a table, overall or per ``by`` group, as a ``count`` column."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def store_duplicates(readings: DataFrame) -> DataFrame:
    """Gauge and instant pairs delivered more than once.

    ``revised`` compares flows with NULL equal to NULL and NaN equal to NaN
    (Spark orders NaN above every number, so min/max see it).  ``fetches``
    is an exact distinct count, planned as a two-level aggregate that stays
    balanced however many copies one reading has.
    """
    flow = F.col("flow_cfs")
    some_null = F.count(F.lit(1)) > F.count(flow)
    some_value = F.count(flow) > 0
    differs = F.coalesce(F.min(flow) != F.max(flow), F.lit(False))
    # Rows are moved before the aggregate sorts them; the copies of one reading still go to several tasks.
    moved = rd.with_instant(readings).repartition("site_no", TS, "fetch_id")
    return (moved.groupBy("site_no", TS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("fetch_id").alias("fetches"),
                 ((some_null & some_value) | differs).alias("revised"),
                 F.max_by(flow, _newest_delivery()).alias("_last"))
            .filter(F.col("copies") > 1)
            .select("site_no", TS, "copies", "fetches", "revised",
                    fl.clean_flow("_last", ()).alias("last_flow")))


def site_name_changes(readings: DataFrame) -> DataFrame:
    """Gauges reported under two or more exact names, with when each was seen."""
    per_name = (readings.groupBy("site_no", "site_name")
                .agg(F.count(F.lit(1)).alias("rows"), F.min(TS).alias("first_seen"),
                     F.max(TS).alias("last_seen")))
    names = per_name.groupBy("site_no").agg(F.count(F.lit(1)).alias("_names")).filter("_names > 1")
    return per_name.join(names.select("site_no"), "site_no", "left_semi")


def gauge_regions(readings: DataFrame, split: float = defaults.NORTH_SOUTH_SPLIT) -> DataFrame:
    """Each gauge's latest known location and its region.

    The location comes from the gauge's row with a latitude having the
    greatest instant (rows without one last), then ``fetch_id``, then
    ``ingested_at``.  Rows without a latitude do not vote.
    """
    newest_first = F.when(F.col("latitude").isNotNull(),
                          F.struct(F.col(TS).isNotNull().alias("_has_ts"), F.col(TS).alias("_ts"),
                                   _newest_delivery().alias("_delivery")))
    # Aggregating structures sorts the rows, so they are spread over the tasks before.
    located = (series.spread(readings).groupBy("site_no")
               .agg(F.max_by(F.struct("latitude", "longitude"), newest_first).alias("_loc")))
    return located.select("site_no", F.col("_loc.latitude").alias("latitude"),
                          F.col("_loc.longitude").alias("longitude"),
                          fl.latitude_region(F.col("_loc.latitude"), split).alias("region"))


def ingest_latency(readings: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per gauge: how late readings arrive after their instant, in seconds."""
    latency = _seconds_between("ingested_at", TS)
    return (rd.with_instant(readings).withColumn("_lat", latency).groupBy("site_no")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("_lat") > late_after_s, 1)).alias("late_rows"),
                 F.max("_lat").alias("max_latency_s"), F.min("_lat").alias("min_latency_s")))


def sentinel_audit(readings: DataFrame) -> DataFrame:
    """Per gauge, how stored flows split into missing, NaN, sentinel, negative, zero, positive."""
    flow = F.col("flow_cfs")
    nan = F.isnan(flow)
    s4, s6 = -9999.0, -999999.0
    kinds = {
        "null_flow": flow.isNull(),
        "nan_flow": nan,
        "sentinel_9999": flow == s4,
        "sentinel_999999": flow == s6,
        "negative_flow": (flow < 0) & ~flow.isin(s4, s6),
        "zero_flow": flow == 0,
        "positive_flow": (flow > 0) & ~nan,
    }
    return readings.groupBy("site_no").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in kinds.items()])


def strip_zeros(c: Column) -> Column:
    return F.regexp_replace(c, r"^0+", "")


def stripped_id_pairs(readings: DataFrame) -> DataFrame:
    """Ids that also occur with their leading zeros stripped (one gauge split into two keys)."""
    ids = readings.groupBy("site_no").agg(F.count(F.lit(1)).alias("rows"))
    full = (ids.filter(F.col("site_no").startswith("0"))
            .select(F.col("site_no").alias("full_id"), F.col("rows").alias("full_rows"),
                    strip_zeros(F.col("site_no")).alias("short_id")))
    short = ids.select(F.col("site_no").alias("short_id"), F.col("rows").alias("short_rows"))
    return (full.join(short, "short_id").filter(F.col("short_id") != F.col("full_id"))
            .select("short_id", "full_id", "short_rows", "full_rows"))


def distinct_instants(readings: DataFrame, co_bucket: bool = False,
                      bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """Distinct non-NULL instants per gauge.

    With ``co_bucket`` the de-duplication runs on the ``(site_no, time
    bucket)`` partitioning that a following ordered operator reuses, so
    both cost one shuffle.
    """
    instants = rd.with_instant(readings).select("site_no", TS)
    if not co_bucket:
        return instants.distinct()
    return series.latest_delivery(instants, newest_first=[F.col(TS)], co_bucket=True, bucket=bucket)


def _previous_instant(instants: DataFrame, bucket: str) -> DataFrame:
    return series.ordered_lags(instants, ["site_no"], [F.col(TS).asc()], {"_prev": (TS, 1)},
                               bucket=bucket).drop(series.BUCKET)


def reading_gaps(readings: DataFrame, longer_than: timedelta = timedelta(hours=2),
                 bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """Holes longer than ``longer_than`` between consecutive instants of a gauge."""
    prev = _previous_instant(distinct_instants(readings, co_bucket=True, bucket=bucket), bucket)
    return (prev.filter(F.col(TS) - F.col("_prev") > F.lit(longer_than))
            .select("site_no", F.col("_prev").alias("gap_start"), F.col(TS).alias("gap_end"),
                    F.floor(_seconds_between(TS, "_prev")).cast("bigint").alias("gap_seconds")))


def site_cadence(readings: DataFrame, bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """Each gauge's number of instants, first and last, and median interval in seconds.

    The exact median comes from two histogram passes (see
    :func:`gaugeflow.operators.stats.exact_median_micros`), so even a gauge
    with irregular sub-second intervals is never gathered in one task.
    """
    instants = distinct_instants(readings, co_bucket=True, bucket=bucket)
    prev = _previous_instant(instants, bucket)
    gaps = prev.select("site_no", (F.unix_micros(TS) - F.unix_micros("_prev")).alias("_gap_us"))
    median = stats.exact_median_micros(gaps, ["site_no"], "_gap_us", "_median_us")
    counts = instants.groupBy("site_no").agg(F.count(F.lit(1)).alias("instants"), F.min(TS).alias("first_utc"),
                                             F.max(TS).alias("last_utc"))
    return (counts.join(median, "site_no", "left")
            .select("site_no", "instants", "first_utc", "last_utc",
                    (F.col("_median_us") / 1_000_000).alias("median_interval_s")))


def approx_site_flow_quantiles(series_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate flow quartiles and 90th percentile per gauge, from mergeable sketches."""
    qs = [0.25, 0.5, 0.75, 0.9]
    usable = series_df.filter(F.col("flow_cfs").isNotNull())
    agg = usable.groupBy("site_no").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("flow_cfs", qs, accuracy).alias("_q"))
    return agg.select("site_no", "n_values",
                      *[F.col("_q")[i].alias(f"q{int(q * 100)}") for i, q in enumerate(qs)])


def ingest_cursor(readings: DataFrame, as_of: datetime,
                  lookback: timedelta = defaults.RETENTION) -> DataFrame:
    """One row: one second after the newest stored instant not after ``as_of``.

    Future-dated readings (bad clocks) are ignored; an empty store gives
    ``as_of - lookback``.
    """
    newest = F.max(F.when(F.col(TS) <= F.lit(as_of), F.col(TS)))
    return readings.agg(F.coalesce(newest + F.expr("INTERVAL 1 SECOND"),
                                   F.lit(as_of - lookback)).alias("cursor"))


def site_ingest_cursor(readings: DataFrame, as_of: datetime,
                       retention: timedelta = defaults.RETENTION) -> DataFrame:
    """Per-gauge cursors and the common fetch start that skips no late gauge.

    ``fetch_start`` is the earliest cursor, but not before the retention
    horizon; it is a scalar subquery, evaluated once and shared by all rows.
    """
    cursors = (readings.filter(F.col(TS) <= F.lit(as_of)).groupBy("site_no")
               .agg((F.max(TS) + F.expr("INTERVAL 1 SECOND")).alias("cursor")))
    earliest = cursors.select(F.min("cursor")).scalar()
    return cursors.withColumn("fetch_start", F.greatest(earliest, F.lit(as_of - retention)))


def baseline_key_conflicts(baseline: DataFrame) -> DataFrame:
    """Gauge and day keys with more than one stored threshold."""
    return (baseline.groupBy("site_no", "day_of_year")
            .agg(F.count(F.lit(1)).alias("baseline_rows"), F.countDistinct("site_name").alias("names"),
                 F.min("p90_flow_cfs").alias("min_p90"), F.max("p90_flow_cfs").alias("max_p90"))
            .filter("baseline_rows > 1"))


def baseline_coverage(valid: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per gauge: valid readings, how many find a threshold, how many a usable (> 0) one.

    Readings are first counted per gauge and day (pre-aggregated), so the
    join with the baseline keys works on gauge-days, not readings.
    """
    per_day = valid.groupBy("site_no", "day_of_year").agg(F.count(F.lit(1)).alias("_n"))
    keys = (baseline.groupBy("site_no", "day_of_year")
            .agg(F.max(F.col("p90_flow_cfs") > 0).alias("_usable")).withColumn("_matched", F.lit(True)))
    sites = baseline.select("site_no").distinct().withColumn("has_baseline", F.lit(True))
    per_site = (per_day.join(keys, ["site_no", "day_of_year"], "left").groupBy("site_no")
                .agg(F.sum("_n").alias("valid_readings"),
                     F.sum(F.when(F.col("_matched"), F.col("_n")).otherwise(0)).alias("matched"),
                     F.sum(F.when(F.col("_usable"), F.col("_n")).otherwise(0)).alias("usable")))
    return (per_site.join(sites, "site_no", "left")
            .select("site_no", "valid_readings", "matched",
                    (F.col("valid_readings") - F.col("matched")).alias("unmatched"), "usable",
                    F.coalesce("has_baseline", F.lit(False)).alias("has_baseline")))


def normal_id(c: Column) -> Column:
    """An id with outer white space and then all leading zeros removed."""
    return strip_zeros(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Requests naming no stored gauge exactly, with the stored id they most likely meant."""
    ids = readings.select("site_no").distinct()
    missing = requests.join(ids, "site_no", "left_anti")
    candidates = (ids.groupBy(normal_id(F.col("site_no")).alias("_norm"))
                  .agg(F.max_by("site_no", F.length("site_no")).alias("candidate_site_no")))
    return (missing.withColumn("_norm", normal_id(F.col("site_no")))
            .join(candidates, "_norm", "left")
            .select("request_id", "site_no", "action", "candidate_site_no"))


def history_coverage(daily: DataFrame, sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """Per gauge: span, rows, measured days, calendar days and distinct names of its history."""
    return (daily.groupBy("site_no")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("day_rows"),
                 F.count(F.when(fl.is_usable_flow("flow_cfs", sentinels), 1)).alias("measured_days"),
                 F.countDistinct("site_name").alias("names"))
            .select("site_no", "first_date", "last_date", "day_rows", "measured_days",
                    (F.datediff("last_date", "first_date") + 1).cast("bigint").alias("calendar_days"),
                    "names"))
