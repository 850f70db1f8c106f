"""Jobs over the readings store: series views, audits and exceedance episodes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import defaults, session
from gaugeflow.functions import time as tm
from gaugeflow.operators import audit
from gaugeflow.operators import baseline as bl
from gaugeflow.operators import readings as rd
from gaugeflow.operators import series
from gaugeflow.plans.common_sql import (CHOSEN_BASELINE_SQL, CLEAN_FLOW_SQL, DELIVERED_SERIES_SQL,
                                         DELIVERY_ORDER_SQL, RATE_OF_CHANGE_SQL, pct_change_sql)
from gaugeflow.sources.tables import read_table

TS = "timestamp_utc"

# Instants used by the store jobs when run over a table folder.
STORE_AS_OF = datetime(2025, 12, 1, 0, 0, tzinfo=timezone.utc)
DETAIL_ZONE = "America/New_York"


def exceedance_episodes(readings: DataFrame, baseline: DataFrame,
                        sentinels: Iterable[float] = defaults.FLOW_SENTINELS,
                        bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """Each gauge's maximal runs of consecutive valid readings at or above its threshold.

    Gaps and islands on the bucketed series: the running count of readings
    that are *not* high is the same for every reading of one run of high
    readings and differs between runs, so it numbers the episodes.  A
    grouped aggregate (partial before its shuffle) then gives start, end,
    length and peak ratio.
    """
    rows = _episode_rows(_compared_series(readings, baseline, sentinels, bucket), bucket)
    return (rows.groupBy("site_no", "_episode")
            .agg(F.min(TS).alias("start_utc"), F.max(TS).alias("end_utc"),
                 F.count(F.lit(1)).alias("readings"), F.max("ratio").alias("peak_ratio"))
            .drop("_episode"))


def _compared_series(readings: DataFrame, baseline: DataFrame, sentinels: Iterable[float],
                     bucket: str) -> DataFrame:
    valid = (rd.delivered_series(readings, sentinels, co_bucket=True, bucket=bucket)
             .filter(F.col("flow_cfs").isNotNull())
             .withColumn("day_of_year", tm.day_of_year(TS)))
    chosen = bl.choose_baseline(baseline).select("site_no", "day_of_year", "p90_flow_cfs")
    return bl.compare_to_threshold(valid.join(chosen, ["site_no", "day_of_year"], "left"), "positive")


def _episode_rows(compared: DataFrame, bucket: str) -> DataFrame:
    """The high readings, each with ``_episode``: the running count of non-high readings before it."""
    numbered = series.running_total(compared, ["site_no"], [F.col(TS).asc()],
                                    (~F.col("high_flow")).cast("int"), "_episode", bucket=bucket)
    return numbered.filter("high_flow")


def site_recession_rate(readings: DataFrame, baseline: DataFrame,
                        sentinels: Iterable[float] = defaults.FLOW_SENTINELS,
                        bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """How fast each high-flow episode recedes after its peak.

    Per exceedance episode: the peak (the reading with the greatest ratio,
    the earliest on ties) and its flow, the episode's last reading and its
    flow, the hours from peak to end, and the mean fall in cfs per hour over
    them (NULL when the episode ends at its peak).
    """
    rows = _episode_rows(_compared_series(readings, baseline, sentinels, bucket), bucket)
    peak_order = F.struct(F.col("ratio"), (-F.unix_micros(TS)).alias("_earlier"))
    agg = rows.groupBy("site_no", "_episode").agg(
        F.min(TS).alias("start_utc"), F.max(TS).alias("end_utc"),
        F.max_by(TS, peak_order).alias("peak_utc"), F.max_by("flow_cfs", peak_order).alias("peak_flow_cfs"),
        F.max_by("flow_cfs", F.col(TS)).alias("end_flow_cfs"))
    hours = (F.unix_micros("end_utc") - F.unix_micros("peak_utc")) / 3_600_000_000
    return agg.select("site_no", "start_utc", "peak_utc", "end_utc", "peak_flow_cfs", "end_flow_cfs",
                      hours.alias("hours_after_peak"),
                      F.when(hours > 0, (F.col("peak_flow_cfs") - F.col("end_flow_cfs")) / hours)
                      .alias("fall_cfs_per_hour"))


def daily_means_from_readings(readings: DataFrame,
                              sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """Per gauge and UTC date, the store's own daily values from its delivered readings.

    Mean, minimum and maximum of the valid flows and how many readings stand
    behind them, comparable with the daily-value service's daily means.  A
    grouped aggregate, partially aggregated before its shuffle; the mean
    comes from an exact decimal sum, so it does not depend on the order in
    which partial sums are combined.  A day with a flow too large for that
    gets the ordinary mean.
    """
    exact = F.col("flow_cfs").try_cast("decimal(38,9)")
    valid = rd.delivered_series(readings, sentinels).filter(F.col("flow_cfs").isNotNull())
    return (valid.groupBy("site_no", tm.utc_date(TS).alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.coalesce(F.when(F.count(exact) == F.count(F.lit(1)),
                                   (F.try_sum(exact) / F.count(F.lit(1))).cast("double")), F.avg("flow_cfs"))
                 .alias("mean_flow_cfs"),
                 F.min("flow_cfs").alias("min_flow_cfs"), F.max("flow_cfs").alias("max_flow_cfs")))


# --- jobs over a folder of tables ------------------------------------------------------------

def _readings(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, "gauge_readings")


def valid_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Store readings that can be analysed, with their UTC day of year."""
    return rd.valid_readings(_readings(spark, root))


def attach_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings with every stored threshold of their gauge and day."""
    valid = rd.valid_readings(_readings(spark, root))
    return bl.attach_baseline(valid, read_table(spark, root, "p90_baseline"))


def rate_of_change_job(spark: SparkSession, root: str) -> DataFrame:
    """Rates of change over 12, 36 and 72 readings for every delivered reading."""
    deliveries = rd.delivered_series(_readings(spark, root), co_bucket=True)
    return rd.rate_of_change(deliveries).select(
        "site_no", TS, "flow_cfs", "pct_change_1h", "pct_change_3h", "pct_change_6h")


def time_lag_rate_of_change_job(spark: SparkSession, root: str) -> DataFrame:
    """Rates of change against the flow one, three and six hours earlier."""
    deliveries = rd.delivered_series(_readings(spark, root)).select("site_no", TS, "flow_cfs")
    return rd.time_lag_rate_of_change(deliveries).select(
        "site_no", TS, "flow_cfs", "pct_change_1h", "pct_change_3h", "pct_change_6h")


def latest_per_site_job(spark: SparkSession, root: str) -> DataFrame:
    """Each gauge's newest stored reading."""
    return rd.latest_per_site(_readings(spark, root))


def trailing_window_job(spark: SparkSession, root: str) -> DataFrame:
    """Each gauge's readings within six hours of its own newest reading."""
    return rd.delivered_window(_readings(spark, root), defaults.DETAIL_WINDOW).select(
        "site_no", "site_name", TS, "flow_cfs")


def retain_recent_job(spark: SparkSession, root: str) -> DataFrame:
    """Store rows inside the 24-hour horizon before ``STORE_AS_OF``."""
    return rd.retain_recent(_readings(spark, root), STORE_AS_OF, defaults.RETENTION)


def local_time_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered reading with its New York wall-clock time."""
    deliveries = rd.delivered_series(_readings(spark, root))
    return deliveries.select("site_no", TS, tm.wall_time(TS, DETAIL_ZONE).alias("local_time"),
                             "flow_cfs")


def store_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Gauge and instant pairs delivered more than once."""
    return audit.store_duplicates(_readings(spark, root))


def site_name_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Gauges seen under more than one exact name."""
    return audit.site_name_changes(_readings(spark, root))


def gauge_regions_job(spark: SparkSession, root: str) -> DataFrame:
    """Each gauge's latest known location and region."""
    return audit.gauge_regions(_readings(spark, root))


def ingest_latency_job(spark: SparkSession, root: str) -> DataFrame:
    """How late readings arrive after their instant, per gauge."""
    return audit.ingest_latency(_readings(spark, root))


def sentinel_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """How stored flows split into missing, NaN, sentinel, negative, zero and positive."""
    return audit.sentinel_audit(_readings(spark, root))


def stripped_id_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Gauge ids that also occur with their leading zeros stripped."""
    return audit.stripped_id_pairs(_readings(spark, root))


def reading_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Holes longer than two hours in each gauge's readings."""
    return audit.reading_gaps(_readings(spark, root))


def site_cadence_job(spark: SparkSession, root: str) -> DataFrame:
    """Each gauge's number of instants, first and last, and median interval."""
    return audit.site_cadence(_readings(spark, root))


def approx_site_flow_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate flow quartiles and 90th percentile per gauge."""
    return audit.approx_site_flow_quantiles(rd.delivered_series(_readings(spark, root)))


def ingest_cursor_job(spark: SparkSession, root: str) -> DataFrame:
    """The instant the next fetch starts from."""
    return audit.ingest_cursor(_readings(spark, root), STORE_AS_OF)


def site_ingest_cursor_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-gauge fetch cursors and the common fetch start."""
    return audit.site_ingest_cursor(_readings(spark, root), STORE_AS_OF)


def baseline_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Gauge and day keys with more than one stored threshold."""
    session.prepare(spark)
    return audit.baseline_key_conflicts(read_table(spark, root, "p90_baseline"))


def baseline_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """How many valid readings per gauge find a (usable) threshold."""
    valid = rd.valid_readings(_readings(spark, root))
    return audit.baseline_coverage(valid, read_table(spark, root, "p90_baseline"))


def unmatched_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard requests naming no stored gauge, with the likely id."""
    readings = _readings(spark, root)
    return audit.unmatched_requests(read_table(spark, root, "site_requests"), readings)


def daily_means_from_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean, minimum and maximum flow per gauge and UTC date."""
    return daily_means_from_readings(_readings(spark, root))


def site_recession_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """How fast each high-flow episode recedes after its peak."""
    return site_recession_rate(_readings(spark, root), read_table(spark, root, "p90_baseline"))


def exceedance_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Each gauge's runs of consecutive readings at or above its threshold."""
    return exceedance_episodes(_readings(spark, root), read_table(spark, root, "p90_baseline"))


# --- oracle SQL (DuckDB, over tables registered as views under their names) ------------------

_USABLE = "flow_cfs IS NOT NULL AND NOT isnan(flow_cfs) AND flow_cfs NOT IN (-9999, -999999)"
_UTC_DOY = "CAST(dayofyear(timestamp_utc AT TIME ZONE 'UTC') AS INTEGER)"

# Valid readings with their UTC day of year; repeats kept.
VALID_READINGS_SQL = f"""
SELECT *, {_UTC_DOY} AS day_of_year FROM gauge_readings
WHERE timestamp_utc IS NOT NULL AND site_no IS NOT NULL AND {_USABLE}
"""

# Valid readings left-joined with every threshold of their gauge and day.
ATTACH_BASELINE_SQL = f"""
SELECT v.*, b.site_name AS site_name_hist, b.north_south, b.p90_flow_cfs
FROM ({VALID_READINGS_SQL}) v
LEFT JOIN p90_baseline b ON v.site_no = b.site_no AND v.day_of_year = b.day_of_year
"""

# Each gauge's newest stored row, any flow.
LATEST_PER_SITE_SQL = f"""
SELECT site_no, site_name, timestamp_utc, {CLEAN_FLOW_SQL} AS flow_cfs, latitude, longitude
FROM (SELECT *, row_number() OVER (PARTITION BY site_no
              ORDER BY timestamp_utc DESC, {DELIVERY_ORDER_SQL}) AS rn
      FROM gauge_readings WHERE timestamp_utc IS NOT NULL)
WHERE rn = 1
"""

# Rows inside the retention horizon before 2025-12-01 00:00 UTC.
RETAIN_RECENT_SQL = """
SELECT * FROM gauge_readings
WHERE timestamp_utc >= TIMESTAMPTZ '2025-12-01 00:00:00+00' - INTERVAL 24 HOUR
"""

# Gauge and instant pairs delivered more than once.
STORE_DUPLICATES_SQL = f"""
SELECT site_no, timestamp_utc, count(*) AS copies, count(DISTINCT fetch_id) AS fetches,
       (count(*) > count(flow_cfs) AND count(flow_cfs) > 0)
         OR COALESCE(count(DISTINCT CASE WHEN isnan(flow_cfs) THEN 'nan'
                                         ELSE CAST(flow_cfs AS VARCHAR) END) > 1, false) AS revised,
       max(CASE WHEN pick = 1 AND NOT isnan(flow_cfs) THEN flow_cfs END) AS last_flow
FROM (SELECT *, row_number() OVER (PARTITION BY site_no, timestamp_utc ORDER BY {DELIVERY_ORDER_SQL}) AS pick
      FROM gauge_readings WHERE timestamp_utc IS NOT NULL)
GROUP BY site_no, timestamp_utc HAVING count(*) > 1
"""

# Gauges seen under more than one exact name.
SITE_NAME_CHANGES_SQL = """
WITH per_name AS (
  SELECT site_no, site_name, count(*) AS rows, min(timestamp_utc) AS first_seen,
         max(timestamp_utc) AS last_seen
  FROM gauge_readings GROUP BY site_no, site_name)
SELECT * FROM per_name
WHERE site_no IN (SELECT site_no FROM per_name GROUP BY site_no HAVING count(*) > 1)
"""

# Latest known location and region per gauge.
GAUGE_REGIONS_SQL = f"""
WITH located AS (
  SELECT site_no, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY site_no
                ORDER BY timestamp_utc DESC NULLS LAST, {DELIVERY_ORDER_SQL}) AS rn
    FROM gauge_readings WHERE latitude IS NOT NULL) WHERE rn = 1)
SELECT s.site_no, l.latitude, l.longitude,
       CASE WHEN l.latitude >= 37.5 THEN 'north' ELSE 'south' END AS region
FROM (SELECT DISTINCT site_no FROM gauge_readings) s LEFT JOIN located l USING (site_no)
"""

# Arrival latency per gauge.
INGEST_LATENCY_SQL = """
SELECT site_no, count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(timestamp_utc)) / 1e6 > 3600) AS late_rows,
       max((epoch_us(ingested_at) - epoch_us(timestamp_utc)) / 1e6) AS max_latency_s,
       min((epoch_us(ingested_at) - epoch_us(timestamp_utc)) / 1e6) AS min_latency_s
FROM gauge_readings WHERE timestamp_utc IS NOT NULL GROUP BY site_no
"""

# Breakdown of stored flows per gauge.
SENTINEL_AUDIT_SQL = """
SELECT site_no, count(*) AS rows,
       count(*) FILTER (WHERE flow_cfs IS NULL) AS null_flow,
       count(*) FILTER (WHERE isnan(flow_cfs)) AS nan_flow,
       count(*) FILTER (WHERE flow_cfs = -9999) AS sentinel_9999,
       count(*) FILTER (WHERE flow_cfs = -999999) AS sentinel_999999,
       count(*) FILTER (WHERE flow_cfs < 0 AND NOT isnan(flow_cfs) AND flow_cfs NOT IN (-9999, -999999))
         AS negative_flow,
       count(*) FILTER (WHERE flow_cfs = 0) AS zero_flow,
       count(*) FILTER (WHERE flow_cfs > 0 AND NOT isnan(flow_cfs)) AS positive_flow
FROM gauge_readings GROUP BY site_no
"""

# Ids that also appear with leading zeros stripped.
STRIPPED_ID_PAIRS_SQL = """
WITH ids AS (SELECT site_no, count(*) AS rows FROM gauge_readings GROUP BY site_no)
SELECT s.site_no AS short_id, f.site_no AS full_id, s.rows AS short_rows, f.rows AS full_rows
FROM ids f JOIN ids s ON s.site_no = regexp_replace(f.site_no, '^0+', '')
WHERE f.site_no LIKE '0%' AND s.site_no <> f.site_no
"""

_PREV_INSTANT = """
SELECT site_no, timestamp_utc, lag(timestamp_utc) OVER (PARTITION BY site_no ORDER BY timestamp_utc) AS prev
FROM (SELECT DISTINCT site_no, timestamp_utc FROM gauge_readings WHERE timestamp_utc IS NOT NULL)
"""

# Holes longer than two hours between consecutive instants.
READING_GAPS_SQL = f"""
SELECT site_no, prev AS gap_start, timestamp_utc AS gap_end,
       CAST(floor((epoch_us(timestamp_utc) - epoch_us(prev)) / 1e6) AS BIGINT) AS gap_seconds
FROM ({_PREV_INSTANT}) WHERE timestamp_utc - prev > INTERVAL 2 HOUR
"""

# Reporting cadence per gauge.
SITE_CADENCE_SQL = f"""
SELECT site_no, count(*) AS instants, min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc,
       quantile_cont((epoch_us(timestamp_utc) - epoch_us(prev)) / 1e6, 0.5) AS median_interval_s
FROM ({_PREV_INSTANT}) GROUP BY site_no
"""

# The next fetch cursor as of 2025-12-01 00:00 UTC.
INGEST_CURSOR_SQL = """
SELECT COALESCE(max(timestamp_utc) FILTER (WHERE timestamp_utc <= TIMESTAMPTZ '2025-12-01 00:00:00+00')
                + INTERVAL 1 SECOND,
                TIMESTAMPTZ '2025-12-01 00:00:00+00' - INTERVAL 24 HOUR) AS cursor
FROM gauge_readings
"""

# Per-gauge cursors and the shared fetch start.
SITE_INGEST_CURSOR_SQL = """
WITH c AS (SELECT site_no, max(timestamp_utc) + INTERVAL 1 SECOND AS cursor FROM gauge_readings
           WHERE timestamp_utc <= TIMESTAMPTZ '2025-12-01 00:00:00+00' GROUP BY site_no)
SELECT site_no, cursor,
       greatest((SELECT min(cursor) FROM c),
                TIMESTAMPTZ '2025-12-01 00:00:00+00' - INTERVAL 24 HOUR) AS fetch_start
FROM c
"""

# Baseline keys holding more than one threshold.
BASELINE_KEY_CONFLICTS_SQL = """
SELECT site_no, day_of_year, count(*) AS baseline_rows, count(DISTINCT site_name) AS names,
       min(p90_flow_cfs) AS min_p90, max(p90_flow_cfs) AS max_p90
FROM p90_baseline GROUP BY site_no, day_of_year HAVING count(*) > 1
"""

# Threshold coverage of valid readings per gauge.
BASELINE_COVERAGE_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
k AS (SELECT site_no, day_of_year, bool_or(p90_flow_cfs > 0) AS usable
      FROM p90_baseline GROUP BY site_no, day_of_year)
SELECT v.site_no, count(*) AS valid_readings, count(k.site_no) AS matched,
       count(*) - count(k.site_no) AS unmatched,
       count(*) FILTER (WHERE k.usable) AS usable,
       v.site_no IN (SELECT site_no FROM p90_baseline) AS has_baseline
FROM v LEFT JOIN k ON v.site_no = k.site_no AND v.day_of_year = k.day_of_year
GROUP BY v.site_no
"""

# Requests naming no stored gauge, with the likely id.
UNMATCHED_REQUESTS_SQL = """
WITH ids AS (SELECT DISTINCT site_no FROM gauge_readings),
cand AS (SELECT regexp_replace(site_no, '^0+', '') AS norm, arg_max(site_no, length(site_no)) AS candidate_site_no
         FROM ids GROUP BY 1)
SELECT r.request_id, r.site_no, r.action, c.candidate_site_no
FROM site_requests r LEFT JOIN cand c
  ON c.norm = regexp_replace(regexp_replace(r.site_no, '^\\s+|\\s+$', '', 'g'), '^0+', '')
WHERE r.site_no NOT IN (SELECT site_no FROM ids)
"""

# Rates of change per delivered reading (12, 36, 72 rows back).
SERIES_RATE_OF_CHANGE_SQL = f"""
SELECT site_no, timestamp_utc, flow_cfs, pct_change_1h, pct_change_3h, pct_change_6h
FROM ({RATE_OF_CHANGE_SQL})
"""

# Delivered readings within six hours of their gauge's newest instant.
TRAILING_WINDOW_SQL = f"""
SELECT site_no, site_name, timestamp_utc, flow_cfs
FROM (SELECT *, max(timestamp_utc) OVER (PARTITION BY site_no) AS newest FROM ({DELIVERED_SERIES_SQL}))
WHERE timestamp_utc >= newest - INTERVAL 6 HOUR
"""

# Delivered readings with New York wall-clock time.
LOCAL_TIME_SERIES_SQL = f"""
SELECT site_no, timestamp_utc, timezone('America/New_York', timestamp_utc) AS local_time, flow_cfs
FROM ({DELIVERED_SERIES_SQL})
"""

# Rates of change against the last flow at least 1, 3 and 6 hours earlier.
TIME_LAG_RATE_OF_CHANGE_SQL = f"""
WITH d AS (SELECT site_no, timestamp_utc, flow_cfs FROM ({DELIVERED_SERIES_SQL})),
f AS (SELECT site_no, timestamp_utc AS t, flow_cfs AS prev FROM d WHERE flow_cfs IS NOT NULL),
a AS (SELECT d.*, f1.prev AS p1 FROM d ASOF LEFT JOIN f f1
        ON d.site_no = f1.site_no AND d.timestamp_utc - INTERVAL 1 HOUR >= f1.t),
b AS (SELECT a.*, f3.prev AS p3 FROM a ASOF LEFT JOIN f f3
        ON a.site_no = f3.site_no AND a.timestamp_utc - INTERVAL 3 HOUR >= f3.t),
c AS (SELECT b.*, f6.prev AS p6 FROM b ASOF LEFT JOIN f f6
        ON b.site_no = f6.site_no AND b.timestamp_utc - INTERVAL 6 HOUR >= f6.t)
SELECT site_no, timestamp_utc, flow_cfs, {pct_change_sql('flow_cfs', 'p1')} AS pct_change_1h,
       {pct_change_sql('flow_cfs', 'p3')} AS pct_change_3h,
       {pct_change_sql('flow_cfs', 'p6')} AS pct_change_6h
FROM c
"""

# Runs of consecutive valid readings at or above the chosen threshold.
EXCEEDANCE_EPISODES_SQL = f"""
WITH v AS (SELECT *, CAST(dayofyear(timestamp_utc AT TIME ZONE 'UTC') AS INTEGER) AS day_of_year
           FROM ({DELIVERED_SERIES_SQL}) WHERE flow_cfs IS NOT NULL),
r AS (SELECT v.site_no, v.timestamp_utc,
             flow_cfs / CASE WHEN b.p90_flow_cfs > 0 THEN b.p90_flow_cfs END AS ratio
      FROM v LEFT JOIN ({CHOSEN_BASELINE_SQL}) b ON v.site_no = b.site_no AND v.day_of_year = b.day_of_year),
h AS (SELECT *, COALESCE(ratio >= 1, false) AS high,
             row_number() OVER (PARTITION BY site_no ORDER BY timestamp_utc) AS i FROM r),
g AS (SELECT *, i - row_number() OVER (PARTITION BY site_no ORDER BY timestamp_utc) AS island
      FROM h WHERE high)
SELECT site_no, min(timestamp_utc) AS start_utc, max(timestamp_utc) AS end_utc, count(*) AS readings,
       max(ratio) AS peak_ratio
FROM g GROUP BY site_no, island
"""


# Daily mean, minimum and maximum of each gauge's delivered valid flows per UTC date.
DAILY_MEANS_FROM_READINGS_SQL = f"""
SELECT site_no, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS readings,
       CAST(sum(CAST(flow_cfs AS DECIMAL(38, 9))) / count(*) AS DOUBLE) AS mean_flow_cfs,
       min(flow_cfs) AS min_flow_cfs, max(flow_cfs) AS max_flow_cfs
FROM ({DELIVERED_SERIES_SQL}) WHERE flow_cfs IS NOT NULL GROUP BY 1, 2
"""

# Peak, end and fall rate of each exceedance episode.
SITE_RECESSION_RATE_SQL = f"""
WITH v AS (SELECT *, CAST(dayofyear(timestamp_utc AT TIME ZONE 'UTC') AS INTEGER) AS day_of_year
           FROM ({DELIVERED_SERIES_SQL}) WHERE flow_cfs IS NOT NULL),
r AS (SELECT v.site_no, v.timestamp_utc, v.flow_cfs,
             flow_cfs / CASE WHEN b.p90_flow_cfs > 0 THEN b.p90_flow_cfs END AS ratio
      FROM v LEFT JOIN ({CHOSEN_BASELINE_SQL}) b ON v.site_no = b.site_no AND v.day_of_year = b.day_of_year),
h AS (SELECT *, COALESCE(ratio >= 1, false) AS high,
             row_number() OVER (PARTITION BY site_no ORDER BY timestamp_utc) AS i FROM r),
g AS (SELECT *, i - row_number() OVER (PARTITION BY site_no ORDER BY timestamp_utc) AS island
      FROM h WHERE high),
e AS (SELECT site_no, min(timestamp_utc) AS start_utc, max(timestamp_utc) AS end_utc,
             arg_max(timestamp_utc, (ratio, -epoch_us(timestamp_utc))) AS peak_utc,
             arg_max(flow_cfs, (ratio, -epoch_us(timestamp_utc))) AS peak_flow_cfs,
             arg_max(flow_cfs, timestamp_utc) AS end_flow_cfs
      FROM g GROUP BY site_no, island)
SELECT site_no, start_utc, peak_utc, end_utc, peak_flow_cfs, end_flow_cfs,
       (epoch_us(end_utc) - epoch_us(peak_utc)) / 3600000000 AS hours_after_peak,
       CASE WHEN epoch_us(end_utc) > epoch_us(peak_utc)
            THEN (peak_flow_cfs - end_flow_cfs) / ((epoch_us(end_utc) - epoch_us(peak_utc)) / 3600000000) END
         AS fall_cfs_per_hour
FROM e
"""
