"""The per-gauge snapshot and the tables the dashboard draws from it.

The snapshot answers, for every gauge: what is its latest valid flow, how
fast has it changed over the last 12, 36 and 72 readings, and how does it
compare with its seasonal threshold for this day of the year?

Plan shape: the store is shuffled once, by ``(site_no, time bucket)``;
de-duplication and the three lags run on that partitioning, the edge
repair touches only rows near bucket edges, and "latest valid row per
gauge" is a window group limit that keeps one row per gauge per task
before its (tiny) shuffle.  The baseline is reduced to one row per
``(site_no, day_of_year)`` and joined to one row per gauge.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import defaults, schemas, session
from gaugeflow.functions import flow as fl
from gaugeflow.functions import labels as lb
from gaugeflow.functions import time as tm
from gaugeflow.operators import baseline as bl
from gaugeflow.operators import readings as rd
from gaugeflow.operators import series
from gaugeflow.sources import files, versions
from gaugeflow.sources.tables import read_table
from gaugeflow.plans.common_sql import CHOSEN_BASELINE_SQL, DELIVERED_SERIES_SQL, rate_of_change_sql

SNAPSHOT_COLUMNS = [f.name for f in schemas.SNAPSHOT.fields]

# The past instant that the audit job over a table folder looks at.
AUDIT_AS_OF = datetime(2025, 11, 15, 12, 0, tzinfo=timezone.utc)


def changes_series(readings: DataFrame, lags: Mapping[str, int] = defaults.ROW_LAGS,
                   sentinels: Iterable[float] = defaults.FLOW_SENTINELS,
                   bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """The delivered series with ``pct_change_*`` on every reading (one shuffle)."""
    deliveries = rd.delivered_series(readings, sentinels, co_bucket=True, bucket=bucket)
    return rd.rate_of_change(deliveries, lags, bucket=bucket).drop(series.BUCKET)


def site_snapshot(readings: DataFrame, baseline: DataFrame, lags: Mapping[str, int] = defaults.ROW_LAGS,
                  sentinels: Iterable[float] = defaults.FLOW_SENTINELS,
                  bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """Each gauge's latest valid reading with rates of change and threshold comparison.

    Rates of change are computed over the whole delivered series *before*
    dropping missing flows, so a missing reading keeps its place.  The
    threshold is the chosen baseline row for the reading's UTC day of
    year; thresholds <= 0 are blanked together with the ratio.
    """
    return snapshot_from_changes(changes_series(readings, lags, sentinels, bucket), baseline)


def snapshot_from_changes(changed: DataFrame, baseline: DataFrame) -> DataFrame:
    """The snapshot from a delivered series that already carries its rates of change."""
    latest = series.latest_row(changed.filter(F.col("flow_cfs").isNotNull()), ["site_no"],
                               [F.col("timestamp_utc").desc()])
    latest = latest.withColumn("day_of_year", tm.day_of_year("timestamp_utc"))
    joined = latest.join(bl.choose_baseline(baseline), ["site_no", "day_of_year"], "left")
    return bl.compare_to_threshold(joined, "positive").select(*SNAPSHOT_COLUMNS)


def snapshot_as_of(readings: DataFrame, baseline: DataFrame, as_of: datetime) -> DataFrame:
    """The snapshot as the store stood at ``as_of``: only deliveries that had arrived by then count.

    The thresholds are the ones stored now.
    """
    return site_snapshot(readings.filter(F.col("ingested_at") <= F.lit(as_of)), baseline)


def reading_exceedance(readings: DataFrame, baseline: DataFrame,
                       sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """Every valid delivered reading compared with its chosen threshold."""
    valid = (rd.delivered_series(readings, sentinels)
             .filter(F.col("flow_cfs").isNotNull())
             .select("site_no", "timestamp_utc", "flow_cfs",
                     tm.day_of_year("timestamp_utc").alias("day_of_year")))
    chosen = bl.choose_baseline(baseline).select("site_no", "day_of_year", "p90_flow_cfs")
    joined = valid.join(chosen, ["site_no", "day_of_year"], "left")
    return bl.compare_to_threshold(joined, "positive").select(
        "site_no", "timestamp_utc", "flow_cfs", "day_of_year", "p90_flow_cfs", "ratio", "high_flow",
        "percentile")


def gauge_status_timeline(readings: DataFrame, baseline: DataFrame,
                          sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """Per gauge and UTC hour, the hour's last valid reading compared with its chosen threshold.

    Hours without a valid reading have no row.  De-duplication and the
    hourly aggregate share one shuffle by gauge and day; only one row per
    gauge and hour meets the baseline.
    """
    valid = rd.delivered_series(readings, sentinels, co_bucket=True).filter(F.col("flow_cfs").isNotNull())
    hourly = (valid.groupBy("site_no", series.BUCKET, tm.utc_hour("timestamp_utc").alias("hour_utc"))
              .agg(F.max_by("flow_cfs", "timestamp_utc").alias("flow_cfs"),
                   F.max("timestamp_utc").alias("timestamp_utc"))
              .withColumn("day_of_year", tm.day_of_year("timestamp_utc")))
    chosen = bl.choose_baseline(baseline).select("site_no", "day_of_year", "p90_flow_cfs")
    compared = bl.compare_to_threshold(hourly.join(chosen, ["site_no", "day_of_year"], "left"), "positive")
    return compared.select("site_no", "hour_utc", "timestamp_utc", "flow_cfs", "p90_flow_cfs", "ratio", "high_flow")


def map_layer(snapshot: DataFrame) -> DataFrame:
    """Mappable gauges (latest valid flow >= 0) with trend colour, size class and status."""
    return (snapshot.filter(F.col("flow_cfs") >= 0)
            .select("site_no", "site_name", "latitude", "longitude", "flow_cfs", "pct_change_3h",
                    "p90_flow_cfs", "high_flow",
                    fl.trend_class("pct_change_3h").alias("trend_color"),
                    fl.flow_size_class("flow_cfs").alias("size_class"),
                    fl.flow_status("flow_cfs", "p90_flow_cfs").alias("status")))


def _exact_mean(c: str) -> F.Column:
    """Mean of a coordinate from an exact decimal sum (independent of summation order); NULLs left out."""
    return (F.sum(F.col(c).cast("decimal(38,12)")) / F.count(c)).cast("double")


def map_center(layer: DataFrame) -> DataFrame:
    """Plain mean latitude and longitude of the map layer's gauges."""
    return layer.agg(_exact_mean("latitude").alias("center_latitude"),
                     _exact_mean("longitude").alias("center_longitude"))


def rising_high_sites(snapshot: DataFrame) -> DataFrame:
    """Alert list: gauges at high flow now that rose sharply over the 3-hour lag."""
    return (snapshot.filter(F.col("high_flow") & fl.is_sharp_rise("pct_change_3h"))
            .select("site_no", "site_name", "timestamp_utc", "flow_cfs", "p90_flow_cfs", "ratio",
                    "pct_change_3h"))


def region_status_counts(snapshot: DataFrame) -> DataFrame:
    """Per region: gauges, gauges at high flow, gauges rising sharply."""
    return (snapshot.groupBy(fl.latitude_region("latitude").alias("region"))
            .agg(F.count(F.lit(1)).alias("sites"),
                 F.count(F.when(F.col("high_flow"), 1)).alias("sites_high"),
                 F.count(F.when(fl.is_sharp_rise("pct_change_3h"), 1)).alias("sites_rising")))


def snapshot_labels(snapshot: DataFrame) -> DataFrame:
    """Fixed-decimal display text of the snapshot's numbers."""
    return snapshot.select(
        "site_no",
        lb.fixed("flow_cfs", 3).alias("flow_label"),
        lb.fixed("pct_change_3h", 3, signed=True).alias("change_3h_signed"),
        lb.fixed("pct_change_1h", 1, suffix="%").alias("change_1h_label"),
        lb.fixed("pct_change_3h", 1, suffix="%").alias("change_3h_label"),
        lb.fixed("pct_change_6h", 1, suffix="%").alias("change_6h_label"),
        lb.fixed("p90_flow_cfs", 3).alias("threshold_label"),
    )


def site_detail(requests: DataFrame, readings: DataFrame, snapshot: DataFrame,
                window: timedelta = defaults.DETAIL_WINDOW) -> DataFrame:
    """Detail-page rows for every ``detail`` request naming a snapshot gauge.

    ``readings`` is the store as delivered.  Rows are the gauge's readings
    within ``window`` of its own newest reading, with wall-clock time in the
    viewer's zone and the snapshot's changes, threshold and status.  The
    window is cut out of the store once per requested gauge, then fanned out
    to requests.
    """
    wanted = (requests.filter(F.col("action") == "detail")
              .select("request_id", "site_no", "tz_name"))
    snap = snapshot.select("site_no", "pct_change_1h", "pct_change_3h", "pct_change_6h",
                           "p90_flow_cfs",
                           fl.flow_status("flow_cfs", "p90_flow_cfs", defaults.STATUS_NORMAL_DETAIL)
                           .alias("status"))
    recent = rd.delivered_window(rd.site_series(readings, wanted), window)
    rows = (wanted.join(snap, "site_no")
            .join(recent.select("site_no", "site_name", "timestamp_utc", "flow_cfs"), "site_no"))
    return rows.select("request_id", "site_no", "site_name", "timestamp_utc",
                       tm.wall_time("timestamp_utc", F.col("tz_name")).alias("local_time"),
                       "flow_cfs", "pct_change_1h", "pct_change_3h", "pct_change_6h",
                       "p90_flow_cfs", "status")


def seasonal_flow_rank(snapshot: DataFrame, daily: DataFrame,
                       sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """How unusual each gauge's latest flow is for the day of the year.

    ``history_values`` counts the gauge's measured daily values on the
    snapshot's day of year (all names and years); ``rank`` is the share of
    them at or below the latest flow (NULL without history).  The snapshot
    has one row per gauge, so the join is a broadcast at run time and the
    history is aggregated map-side per gauge.
    """
    values = bl.seasonal_values(daily, sentinels).select("site_no", "day_of_year", F.col("flow_cfs").alias("_v"))
    latest = snapshot.select("site_no", "day_of_year", "flow_cfs")
    counted = (values.join(latest, ["site_no", "day_of_year"])
               .groupBy("site_no")
               .agg(F.count(F.lit(1)).alias("history_values"),
                    F.count(F.when(F.col("_v") <= F.col("flow_cfs"), 1)).alias("_below")))
    return (latest.join(counted, "site_no", "left")
            .select("site_no", "day_of_year", "flow_cfs",
                    F.coalesce("history_values", F.lit(0)).cast("bigint").alias("history_values"),
                    (F.col("_below") / F.col("history_values")).alias("rank")))


# --- jobs over a folder of tables ------------------------------------------------------------

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return read_table(spark, root, "gauge_readings"), read_table(spark, root, "p90_baseline")


def publish_snapshot(spark: SparkSession, snapshot: DataFrame, table_dir: str | None = None) -> DataFrame:
    """Write the snapshot as a new table version (readers keep the previous one until it is complete).

    Returns the published version read back.
    """
    path = versions.publish(snapshot, table_dir or session.work_dir(spark, "snapshot"))
    return spark.read.schema(schemas.SNAPSHOT).parquet(path)


def site_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Compute and publish the snapshot of the store under ``root``."""
    readings, baseline = _inputs(spark, root)
    return publish_snapshot(spark, site_snapshot(readings, baseline))


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return site_snapshot(*_inputs(spark, root))


def reading_exceedance_job(spark: SparkSession, root: str) -> DataFrame:
    """Every valid delivered reading against its chosen threshold."""
    return reading_exceedance(*_inputs(spark, root))


def snapshot_as_of_job(spark: SparkSession, root: str, as_of: datetime = AUDIT_AS_OF) -> DataFrame:
    """The snapshot as the store stood at a past instant."""
    return snapshot_as_of(*_inputs(spark, root), as_of)


def gauge_status_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly status history of every gauge."""
    return gauge_status_timeline(*_inputs(spark, root))


def map_layer_job(spark: SparkSession, root: str) -> DataFrame:
    """The map layer of the current snapshot."""
    return map_layer(_snapshot(spark, root))


def map_center_job(spark: SparkSession, root: str) -> DataFrame:
    """The centre of the map layer."""
    return map_center(map_layer(_snapshot(spark, root)))


def rising_high_sites_job(spark: SparkSession, root: str) -> DataFrame:
    """Gauges at high flow that rose sharply over the 3-hour lag."""
    return rising_high_sites(_snapshot(spark, root))


def region_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot counts per region."""
    return region_status_counts(_snapshot(spark, root))


def snapshot_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Display labels of the snapshot's numbers."""
    return snapshot_labels(_snapshot(spark, root))


def seasonal_flow_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each gauge's latest flow is for the day of the year."""
    return seasonal_flow_rank(_snapshot(spark, root), read_table(spark, root, "daily_flows"))


def site_detail_job(spark: SparkSession, root: str) -> DataFrame:
    """Detail-page rows for every detail request."""
    readings, baseline = _inputs(spark, root)
    requests = read_table(spark, root, "site_requests")
    return site_detail(requests, readings, site_snapshot(readings, baseline))


def publish_snapshot_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the snapshot as headed CSV (a new version, replacing the previous for readers) and read it back."""
    path = versions.publish(_snapshot(spark, root), session.work_dir(spark, "snapshot_csv"), fmt="csv",
                            options=files.CSV_OPTIONS)
    return files.read_csv(spark, path, schemas.SNAPSHOT)


# --- oracle SQL (DuckDB, over tables registered as views under their names) ------------------

def site_snapshot_sql(source: str = "gauge_readings") -> str:
    """The snapshot of a store relation: latest valid reading per gauge, changes, threshold comparison."""
    return f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_no ORDER BY timestamp_utc DESC) AS rn
                 FROM ({rate_of_change_sql(source)}) WHERE flow_cfs IS NOT NULL)
  WHERE rn = 1),
joined AS (
  SELECT l.*, CAST(dayofyear(l.timestamp_utc AT TIME ZONE 'UTC') AS INTEGER) AS day_of_year
  FROM latest l),
compared AS (
  SELECT j.site_no, j.site_name, j.timestamp_utc, j.flow_cfs, j.latitude, j.longitude,
         j.pct_change_1h, j.pct_change_3h, j.pct_change_6h, j.day_of_year,
         b.site_name_hist, b.north_south,
         CASE WHEN b.p90_flow_cfs > 0 THEN b.p90_flow_cfs END AS p90_flow_cfs
  FROM joined j LEFT JOIN ({CHOSEN_BASELINE_SQL}) b
    ON j.site_no = b.site_no AND j.day_of_year = b.day_of_year)
SELECT *, COALESCE(ratio >= 1, false) AS high_flow,
       CASE WHEN ratio IS NULL THEN 0.0 ELSE least(greatest(ratio * 100, 0.0), 500.0) END AS percentile
FROM (SELECT *, flow_cfs / p90_flow_cfs AS ratio FROM compared)
"""


# The snapshot of the stored readings.
SITE_SNAPSHOT_SQL = site_snapshot_sql()

# Every valid delivered reading against its chosen threshold.
READING_EXCEEDANCE_SQL = f"""
SELECT *, COALESCE(ratio >= 1, false) AS high_flow,
       CASE WHEN ratio IS NULL THEN 0.0 ELSE least(greatest(ratio * 100, 0.0), 500.0) END AS percentile
FROM (SELECT v.site_no, v.timestamp_utc, v.flow_cfs, v.day_of_year,
             CASE WHEN b.p90_flow_cfs > 0 THEN b.p90_flow_cfs END AS p90_flow_cfs,
             v.flow_cfs / CASE WHEN b.p90_flow_cfs > 0 THEN b.p90_flow_cfs END AS ratio
      FROM (SELECT site_no, timestamp_utc, flow_cfs,
                   CAST(dayofyear(timestamp_utc AT TIME ZONE 'UTC') AS INTEGER) AS day_of_year
            FROM ({DELIVERED_SERIES_SQL}) WHERE flow_cfs IS NOT NULL) v
      LEFT JOIN ({CHOSEN_BASELINE_SQL}) b ON v.site_no = b.site_no AND v.day_of_year = b.day_of_year)
"""

# The snapshot from the deliveries that had arrived by 2025-11-15 12:00 UTC.
SNAPSHOT_AS_OF_SQL = site_snapshot_sql(
    "(SELECT * FROM gauge_readings WHERE ingested_at <= TIMESTAMPTZ '2025-11-15 12:00:00+00')")

# The last valid reading of every gauge and UTC hour against its threshold.
GAUGE_STATUS_TIMELINE_SQL = f"""
SELECT site_no, time_bucket(INTERVAL 1 HOUR, timestamp_utc) AS hour_utc, max(timestamp_utc) AS timestamp_utc,
       arg_max(flow_cfs, timestamp_utc) AS flow_cfs, arg_max_null(p90_flow_cfs, timestamp_utc) AS p90_flow_cfs,
       arg_max_null(ratio, timestamp_utc) AS ratio, arg_max(high_flow, timestamp_utc) AS high_flow
FROM ({READING_EXCEEDANCE_SQL}) GROUP BY ALL
"""

# The map layer: mappable snapshot gauges with colour, size and status.
MAP_LAYER_SQL = f"""
SELECT site_no, site_name, latitude, longitude, flow_cfs, pct_change_3h, p90_flow_cfs, high_flow,
       CASE WHEN pct_change_3h <= 0 THEN '#A18F65' WHEN pct_change_3h > 25 THEN '#942719'
            ELSE '#5279A8' END AS trend_color,
       CAST(CASE WHEN flow_cfs <= 50 THEN 10 WHEN flow_cfs <= 200 THEN 20 ELSE 30 END AS INTEGER) AS size_class,
       CASE WHEN flow_cfs >= p90_flow_cfs THEN 'HIGH FLOW' ELSE 'Normal Flow' END AS status
FROM ({SITE_SNAPSHOT_SQL}) WHERE flow_cfs >= 0
"""

# Mean position of the map layer.
MAP_CENTER_SQL = f"""
SELECT CAST(sum(CAST(latitude AS DECIMAL(38, 12))) / count(latitude) AS DOUBLE) AS center_latitude,
       CAST(sum(CAST(longitude AS DECIMAL(38, 12))) / count(longitude) AS DOUBLE) AS center_longitude
FROM ({SITE_SNAPSHOT_SQL}) WHERE flow_cfs >= 0
"""

# High-flow gauges rising sharply.
RISING_HIGH_SITES_SQL = f"""
SELECT site_no, site_name, timestamp_utc, flow_cfs, p90_flow_cfs, ratio, pct_change_3h
FROM ({SITE_SNAPSHOT_SQL}) WHERE high_flow AND pct_change_3h > 25
"""

# Snapshot counts per region.
REGION_STATUS_COUNTS_SQL = f"""
SELECT CASE WHEN latitude >= 37.5 THEN 'north' ELSE 'south' END AS region, count(*) AS sites,
       count(*) FILTER (WHERE high_flow) AS sites_high,
       count(*) FILTER (WHERE pct_change_3h > 25) AS sites_rising
FROM ({SITE_SNAPSHOT_SQL}) GROUP BY 1
"""


def _label_sql(x: str, decimals: int, signed: bool = False, suffix: str = "") -> str:
    """Fixed-decimal text: half away from zero on the decimal value, infinities spelled out."""
    sign = "+" if signed else ""
    pos_inf = f"'{sign}Infinity{suffix}'"
    fmt = f"'%{sign}.{decimals}f{suffix.replace('%', '%%')}'"
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} = 'inf'::DOUBLE THEN {pos_inf} "
            f"WHEN {x} = '-inf'::DOUBLE THEN '-Infinity{suffix}' "
            f"ELSE printf({fmt}, round(CAST({x} AS DECIMAL(38, 9)), {decimals})) END")


# Display labels of the snapshot's numbers.
SNAPSHOT_LABELS_SQL = f"""
SELECT site_no, {_label_sql('flow_cfs', 3)} AS flow_label,
       {_label_sql('pct_change_3h', 3, signed=True)} AS change_3h_signed,
       {_label_sql('pct_change_1h', 1, suffix='%')} AS change_1h_label,
       {_label_sql('pct_change_3h', 1, suffix='%')} AS change_3h_label,
       {_label_sql('pct_change_6h', 1, suffix='%')} AS change_6h_label,
       {_label_sql('p90_flow_cfs', 3)} AS threshold_label
FROM ({SITE_SNAPSHOT_SQL})
"""

# Detail-page rows per detail request.
SITE_DETAIL_SQL = f"""
WITH snap AS ({SITE_SNAPSHOT_SQL}),
d AS (SELECT *, max(timestamp_utc) OVER (PARTITION BY site_no) AS newest FROM ({DELIVERED_SERIES_SQL}))
SELECT r.request_id, r.site_no, d.site_name, d.timestamp_utc,
       CASE WHEN r.tz_name IS NOT NULL THEN timezone(r.tz_name, d.timestamp_utc) END AS local_time,
       d.flow_cfs, s.pct_change_1h, s.pct_change_3h, s.pct_change_6h, s.p90_flow_cfs,
       CASE WHEN s.flow_cfs >= s.p90_flow_cfs THEN 'HIGH FLOW' ELSE 'Normal' END AS status
FROM site_requests r JOIN snap s ON r.site_no = s.site_no
JOIN d ON d.site_no = r.site_no AND d.timestamp_utc >= d.newest - INTERVAL 6 HOUR
WHERE r.action = 'detail'
"""

# How unusual each snapshot gauge's latest flow is against its history for the same day of year.
SEASONAL_FLOW_RANK_SQL = f"""
WITH s AS ({SITE_SNAPSHOT_SQL}),
h AS (SELECT site_no, CAST(dayofyear(date) AS INTEGER) AS day_of_year, flow_cfs AS v FROM daily_flows
      WHERE flow_cfs IS NOT NULL AND NOT isnan(flow_cfs) AND flow_cfs NOT IN (-9999, -999999))
SELECT s.site_no, s.day_of_year, s.flow_cfs, count(h.v) AS history_values,
       CASE WHEN count(h.v) > 0 THEN count(h.v) FILTER (WHERE h.v <= s.flow_cfs) / count(h.v) END AS rank
FROM s LEFT JOIN h ON s.site_no = h.site_no AND s.day_of_year = h.day_of_year
GROUP BY s.site_no, s.day_of_year, s.flow_cfs
"""
