"""Ingest jobs: landed responses into readings, the rolling store, compaction, metrics.

The rolling store keeps the readings of the last ``retention`` hours.  A
refresh flattens newly landed responses, appends them to the store, keeps
one row per gauge and instant (the last arrival wins), trims to the
retention horizon and publishes a new store version; readers of the old
version are not disturbed and a rerun with the same inputs gives the same
store.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow import defaults, schemas, session
from gaugeflow.functions import flow as fl
from gaugeflow.functions import time as tm
from gaugeflow.operators import audit
from gaugeflow.operators import readings as rd
from gaugeflow.operators import series
from gaugeflow.sources import files, payloads, versions
from gaugeflow.plans.common_sql import (CLEAN_FLOW_SQL, DELIVERED_SERIES_SQL, DELIVERY_ORDER_SQL,
                                         PARSED_FLOW_SQL, PARSED_INSTANT_SQL, series_points_sql)
from gaugeflow.sources.tables import read_table

TS = "timestamp_utc"
READING_COLUMNS = rd.READING_COLUMNS
# Marks the store rows that came from landed responses.
LANDED = "landed"
INGESTED_COLUMNS = ["fetch_id", "site_no", "site_name", TS, "flow_cfs", "latitude", "longitude"]

# The instant of the refresh the jobs over a table folder replay.
REFRESH_AS_OF = datetime(2025, 12, 1, 12, 0, tzinfo=timezone.utc)

METRICS_SCHEMA = T.StructType([
    T.StructField("run_time", T.TimestampType()), T.StructField("metric", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("value", T.LongType())])


def ingest_readings(iv_payloads: DataFrame, sentinels: Iterable[float] = defaults.FLOW_SENTINELS,
                    keep: tuple[str, ...] = ("fetch_id",)) -> DataFrame:
    """Readings of every usable instantaneous-value response (status 200, valid JSON)."""
    flat = payloads.flatten_instant(iv_payloads, keep=keep, sentinels=sentinels)
    return flat.select(*keep, *[c for c in INGESTED_COLUMNS if c not in keep])


def write_readings(df: DataFrame, table_dir: str) -> str:
    """Publish readings as a new table version partitioned by UTC date."""
    return versions.publish(df.withColumn("obs_date", tm.utc_date(TS)), table_dir, ("obs_date",))


def merge_store(old: DataFrame, new: DataFrame, as_of: datetime,
                retention: timedelta = defaults.RETENTION,
                sentinels: Iterable[float] = defaults.FLOW_SENTINELS, dedupe: bool = True) -> DataFrame:
    """Append ``new`` readings to the ``old`` store, keep the last arrival per gauge and instant, trim.

    ``new`` carries ``fetch_id`` and ``fetched_at`` of its response; every
    new row arrives after every old row.  Among new rows the later
    response (``fetched_at``, then ``fetch_id``) wins; among old rows the
    greater ``fetch_id``, then ``ingested_at``.  The result has the store
    columns; new rows take ``fetched_at`` as their ``ingested_at``.  With
    ``dedupe=False`` the batch is only appended and trimmed, every delivery
    kept.
    """
    return merge_landed(old.withColumn(LANDED, F.lit(False)), new, as_of, retention, sentinels, dedupe).drop(LANDED)


def merge_landed(store: DataFrame, new: DataFrame, as_of: datetime, retention: timedelta = defaults.RETENTION,
                 sentinels: Iterable[float] = defaults.FLOW_SENTINELS, dedupe: bool = True) -> DataFrame:
    """:func:`merge_store` for a store that tells by ``landed`` which rows earlier merges brought.

    Those rank by the ``fetched_at`` of their response, which they keep as
    ``ingested_at``, so merging responses one after another, in any order,
    gives the same store as merging them at once.
    """
    columns = [*READING_COLUMNS, "fetch_id", "ingested_at", LANDED]
    new_rows = new.withColumns({"ingested_at": F.col("fetched_at"), LANDED: F.lit(True)}).select(*columns)
    both = rd.with_clean_flow(store.select(*columns).unionByName(new_rows), sentinels)
    kept = both.filter(F.col(TS).isNotNull() & (F.col(TS) >= F.lit(as_of - retention)))
    if not dedupe:
        return kept
    fetched = F.when(F.col(LANDED), F.col("ingested_at"))
    newest_first = [F.col(LANDED).desc(), fetched.desc_nulls_last(), *series.delivery_order()]
    return series.latest_delivery(kept, newest_first=newest_first).select(*columns)


def refresh_from_readings(old: DataFrame, new: DataFrame, as_of: datetime,
                          retention: timedelta = defaults.RETENTION,
                          sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """The refreshed store from the current store and already flattened new readings.

    An empty new batch leaves the store as it is: cleaned, untrimmed,
    not de-duplicated.  The emptiness test is one small Spark job.
    """
    if new.isEmpty():
        return rd.with_clean_flow(rd.with_instant(old), sentinels).select(
            *READING_COLUMNS, "fetch_id", "ingested_at")
    return merge_store(old, new, as_of, retention, sentinels)


def refresh_rolling_store(old: DataFrame, iv_payloads: DataFrame, as_of: datetime,
                          retention: timedelta = defaults.RETENTION,
                          sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """The refreshed store (store columns) from the current store and landed responses."""
    new = ingest_readings(iv_payloads, sentinels, keep=("fetch_id", "fetched_at"))
    return refresh_from_readings(old, new, as_of, retention, sentinels)


def compact(readings: DataFrame, sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """The whole store with one row per gauge and instant, latest delivery, and its UTC date.

    One shuffle, range-partitioned by ``(obs_date, site_no, timestamp_utc)``:
    it groups the deliveries of each reading for de-duplication and leaves
    each task with a contiguous, sorted slice of one or two dates, so the
    date-partitioned write produces few, well-ordered files per date while
    a busy date is still split over several tasks.
    """
    dated = rd.with_instant(readings).withColumn("obs_date", tm.utc_date(TS))
    ranged = dated.repartitionByRange("obs_date", "site_no", TS)
    latest = series.latest_delivery(ranged, keys=("obs_date", "site_no", TS))
    return (rd.with_clean_flow(latest, sentinels)
            .select(*READING_COLUMNS, "fetch_id", "ingested_at", "obs_date"))


def regional_extract(iv_payloads: DataFrame, as_of: datetime, window: timedelta = defaults.RETENTION,
                     split: float = defaults.NORTH_SOUTH_SPLIT,
                     sentinels: Iterable[float] = defaults.FLOW_SENTINELS, flattened: bool = False) -> DataFrame:
    """The last ``window`` of landed readings, one per gauge and instant, tagged north or south.

    Rows between ``as_of - window`` and ``as_of`` (both inclusive); for a
    gauge and instant the row of the latest response wins.  With
    ``flattened`` the input is already readings with ``fetch_id`` and
    ``fetched_at`` (see :func:`ingest_readings`).
    """
    new = iv_payloads if flattened else ingest_readings(iv_payloads, sentinels, keep=("fetch_id", "fetched_at"))
    recent = new.filter(F.col(TS).between(F.lit(as_of - window), F.lit(as_of)))
    newest_first = [F.col("fetched_at").desc(), F.col("fetch_id").desc(), F.col("flow_cfs").desc_nulls_last(),
                    F.col("site_name").desc_nulls_last(), F.col("latitude").desc_nulls_last()]
    latest = series.latest_delivery(recent, newest_first=newest_first)
    return latest.select(fl.latitude_region("latitude", split).alias("north_south"),
                         "site_no", "site_name", TS, "flow_cfs")


def _counts(df: DataFrame, named: dict[tuple[str, str], object]) -> DataFrame:
    """One pass over ``df`` counting rows per condition, unpivoted to ``(metric, region, value)``."""
    aggs = [(F.count(F.lit(1)) if cond is None else F.count(F.when(cond, 1))).cast("bigint").alias(f"c{i}")
            for i, cond in enumerate(named.values())]
    one_row = df.agg(*aggs)
    pairs = ", ".join(f"'{m}', '{r}', c{i}" for i, (m, r) in enumerate(named))
    return one_row.selectExpr(f"stack({len(named)}, {pairs}) AS (metric, region, value)")


def ingest_metrics(iv_payloads: DataFrame, store: DataFrame, baseline: DataFrame,
                   split: float = defaults.NORTH_SOUTH_SPLIT, readings: DataFrame | None = None) -> DataFrame:
    """Row counts of one refresh, one row per ``(metric, region)``; zero counts keep their row.

    One aggregate pass per table.  ``readings`` are the flattened new
    readings when the caller already has them (otherwise the responses are
    flattened here).
    """
    if readings is None:
        readings = ingest_readings(iv_payloads)
    region = fl.latitude_region("latitude", split)
    parts = [
        _counts(payloads.parse_bodies(iv_payloads),
                {("responses", "all"): None, ("usable_responses", "all"): payloads.is_usable()}),
        _counts(readings, {("readings", "all"): None,
                           ("readings_with_flow", "all"): F.col("flow_cfs").isNotNull()}),
        _counts(store, {("store_rows", "all"): None, ("store_rows", "north"): region == "north",
                        ("store_rows", "south"): region == "south"}),
        _counts(baseline, {("baseline_rows", "all"): None,
                           ("baseline_rows", "north"): F.col("north_south") == "north",
                           ("baseline_rows", "south"): F.col("north_south") == "south"}),
        (audit.row_counts(baseline.filter(~F.col("north_south").isin("north", "south")
                                          | F.col("north_south").isNull()), by=("north_south",))
         .select(F.lit("baseline_rows").alias("metric"), F.col("north_south").alias("region"),
                 F.col("count").alias("value"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_metrics(spark: SparkSession) -> DataFrame:
    """Everything appended to the shared metrics table so far."""
    return spark.read.schema(METRICS_SCHEMA).parquet(session.work_dir(spark, "metrics"))


def append_metrics(spark: SparkSession, metrics: DataFrame, run_time: datetime) -> DataFrame:
    """Append metrics to the shared metrics table with the run time; returns what was appended."""
    path = versions.publish(metrics, session.work_dir(spark, "run_metrics"))
    counted = spark.read.schema(metrics.schema).parquet(path)
    stamped = counted.select(F.lit(run_time).alias("run_time"), "metric", "region", "value")
    stamped.write.mode("append").parquet(session.work_dir(spark, "metrics"))
    return counted


# --- jobs over a folder of tables ------------------------------------------------------------

def _prepared(spark: SparkSession) -> SparkSession:
    return session.prepare(spark)


def ingest_instant_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Flatten landed responses, quarantine unusable ones, publish the readings table."""
    _prepared(spark)
    landed = read_table(spark, root, "iv_payloads")
    quarantined = payloads.payload_quarantine(landed)
    versions.publish(quarantined, session.work_dir(spark, "quarantine"))
    path = write_readings(ingest_readings(landed), session.work_dir(spark, "readings"))
    written = spark.read.parquet(path).select(*INGESTED_COLUMNS)
    counts = _counts(payloads.parse_bodies(landed),
                     {("responses", "all"): None, ("usable_responses", "all"): payloads.is_usable()})
    counts = counts.unionByName(_counts(written, {("readings", "all"): None,
                                                  ("readings_with_flow", "all"): F.col("flow_cfs").isNotNull()}))
    append_metrics(spark, counts, datetime.now(timezone.utc))
    return written


def _landed_readings(spark: SparkSession, landed: DataFrame) -> DataFrame:
    """Flatten landed responses once into a new readings version and read it back (cutting lineage)."""
    flat = ingest_readings(landed, keep=("fetch_id", "fetched_at"))
    path = write_readings(flat, session.work_dir(spark, "readings"))
    return spark.read.parquet(path).select(*flat.columns)


def payload_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses that cannot be flattened, with the reason."""
    _prepared(spark)
    return payloads.payload_quarantine(read_table(spark, root, "iv_payloads"))


def fetch_window_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Gaps and overlaps between consecutive requested windows per state."""
    _prepared(spark)
    return payloads.window_gaps(read_table(spark, root, "iv_payloads"))


def refetch_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Periods of the response backlog to be requested again."""
    _prepared(spark)
    return payloads.refetch_plan(read_table(spark, root, "iv_backlog"))


def refresh_rolling_store_job(spark: SparkSession, root: str, as_of: datetime = REFRESH_AS_OF) -> DataFrame:
    """Refresh the store from landed responses and publish it as a new version."""
    _prepared(spark)
    old = read_table(spark, root, "gauge_readings")
    cursor = audit.ingest_cursor(old, as_of)
    append_metrics(spark, cursor.select(F.lit("cursor_epoch_s").alias("metric"), F.lit("all").alias("region"),
                                        F.unix_seconds("cursor").alias("value")), as_of)
    new = _landed_readings(spark, read_table(spark, root, "iv_payloads"))
    store = refresh_from_readings(old, new, as_of)
    path = versions.publish(store, session.work_dir(spark, "store"))
    return spark.read.schema(schemas.GAUGE_READINGS).parquet(path).select(*READING_COLUMNS)


def compact_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the store as a date-partitioned table; the old version stays until the new is complete."""
    _prepared(spark)
    compacted = compact(read_table(spark, root, "gauge_readings"))
    path = versions.publish(compacted, session.work_dir(spark, "compact_store"), ("obs_date",))
    schema = T.StructType(schemas.GAUGE_READINGS.fields + [T.StructField("obs_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def ingest_metrics_job(spark: SparkSession, root: str, as_of: datetime = REFRESH_AS_OF) -> DataFrame:
    """Row counts of one refresh, appended to the metrics table."""
    _prepared(spark)
    landed = read_table(spark, root, "iv_payloads")
    new = _landed_readings(spark, landed)
    store = refresh_from_readings(read_table(spark, root, "gauge_readings"), new, as_of)
    metrics = ingest_metrics(landed, store, read_table(spark, root, "p90_baseline"),
                             readings=new.select(*INGESTED_COLUMNS))
    return append_metrics(spark, metrics, as_of)


def landed_extract(spark: SparkSession, root: str, as_of: datetime = REFRESH_AS_OF) -> DataFrame:
    """The last 24 hours of the landed responses under ``root``, by region."""
    _prepared(spark)
    return regional_extract(_landed_readings(spark, read_table(spark, root, "iv_payloads")), as_of, flattened=True)


def regional_extract_job(spark: SparkSession, root: str, as_of: datetime = REFRESH_AS_OF) -> DataFrame:
    """Extract the last 24 hours and write one headed CSV output per region."""
    extract = landed_extract(spark, root, as_of)
    path = session.run_dir(spark, "regional_extract")
    if not files.write_by_region(extract, path):
        return extract
    schema = T.StructType(schemas.REGIONAL_FILE.fields + [T.StructField("north_south", T.StringType())])
    return files.read_csv(spark, path, schema).select("north_south", "site_no", "site_name", TS, "flow_cfs")


# --- oracle SQL (DuckDB, over tables registered as views under their names) ------------------

# Readings of every usable instantaneous-value response.
INGEST_INSTANT_PAYLOADS_SQL = f"""
SELECT fetch_id, site_no, site_name, {PARSED_INSTANT_SQL} AS timestamp_utc, {PARSED_FLOW_SQL} AS flow_cfs,
       latitude, longitude
FROM ({series_points_sql('iv_payloads', 'fetch_id', 'http_status = 200')})
"""

# Unusable responses with the reason.
PAYLOAD_QUARANTINE_SQL = """
SELECT fetch_id, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status' ELSE 'unparseable' END AS reason,
       http_status, start_dt, end_dt, CAST(length(body) AS BIGINT) AS body_chars
FROM iv_payloads WHERE http_status IS DISTINCT FROM 200 OR NOT json_valid(body)
"""

# Gaps and overlaps between consecutive requested windows per state.
FETCH_WINDOW_GAPS_SQL = """
WITH t AS (SELECT fetch_id, state_cd, start_dt, CAST(start_dt || ':00' AS TIMESTAMP) AS s,
                  max(CAST(end_dt || ':00' AS TIMESTAMP)) OVER (PARTITION BY state_cd ORDER BY start_dt, fetch_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
           FROM iv_payloads)
SELECT fetch_id, state_cd, start_dt, strftime(pe, '%Y-%m-%dT%H:%M') AS prev_end,
       CAST((epoch(s) - epoch(pe)) / 60 AS BIGINT) AS gap_minutes
FROM t WHERE pe IS NOT NULL
"""

# Periods of each state's span without a usable response, and how often they were requested in vain.
REFETCH_PLAN_SQL = """
WITH w AS (SELECT state_cd, s, e, http_status = 200 AND json_valid(body) AS usable
           FROM (SELECT *, TRY_CAST(start_dt || ':00Z' AS TIMESTAMPTZ) AS s, TRY_CAST(end_dt || ':00Z' AS TIMESTAMPTZ) AS e
                 FROM iv_backlog) WHERE e > s),
edges AS (SELECT state_cd, unnest([min(s), max(e)]) AS s FROM w GROUP BY state_cd),
c AS (SELECT state_cd, s, e FROM w WHERE usable UNION ALL SELECT state_cd, s, s FROM edges),
g AS (SELECT state_cd, s AS to_utc, max(e) OVER (PARTITION BY state_cd ORDER BY s, e
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS from_utc FROM c)
SELECT state_cd, from_utc, to_utc,
       (SELECT count(*) FROM w WHERE w.state_cd = g.state_cd AND usable IS NOT TRUE AND w.s < g.to_utc
                                 AND w.e > g.from_utc) AS failed_requests
FROM g WHERE to_utc > from_utc
"""

_NEW_READINGS = f"""
SELECT fetch_id, fetched_at, site_no, site_name, {PARSED_INSTANT_SQL} AS timestamp_utc,
       {PARSED_FLOW_SQL} AS flow_cfs, latitude, longitude
FROM ({series_points_sql('iv_payloads', 'fetch_id, fetched_at', 'http_status = 200')})
"""


# The refreshed store as of 2025-12-01 12:00 UTC with 24 hours of retention, all store columns.
REFRESHED_STORE_ROWS_SQL = f"""
WITH a AS (
  SELECT site_no, site_name, timestamp_utc, {CLEAN_FLOW_SQL} AS flow_cfs, latitude, longitude,
         0 AS arrival, CAST(NULL AS TIMESTAMPTZ) AS fetched, fetch_id, ingested_at FROM gauge_readings
  UNION ALL
  SELECT site_no, site_name, timestamp_utc, flow_cfs, latitude, longitude, 1, fetched_at, fetch_id, fetched_at
  FROM ({_NEW_READINGS}))
SELECT site_no, site_name, timestamp_utc, flow_cfs, latitude, longitude, fetch_id, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY site_no, timestamp_utc
              ORDER BY arrival DESC, fetched DESC NULLS LAST, {DELIVERY_ORDER_SQL}) AS pick
      FROM a WHERE timestamp_utc IS NOT NULL
        AND timestamp_utc >= TIMESTAMPTZ '2025-12-01 12:00:00+00' - INTERVAL 24 HOUR)
WHERE pick = 1
"""

# The refreshed store, reading columns.
REFRESH_ROLLING_STORE_SQL = f"""
SELECT site_no, site_name, timestamp_utc, flow_cfs, latitude, longitude FROM ({REFRESHED_STORE_ROWS_SQL})
"""

# The whole store, one row per gauge and instant, with its UTC date.
COMPACT_STORE_SQL = f"""
SELECT *, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS obs_date FROM ({DELIVERED_SERIES_SQL})
"""

# The last 24 hours of landed readings before 2025-12-01 12:00 UTC, by region.
REGIONAL_EXTRACT_SQL = f"""
SELECT CASE WHEN latitude >= 37.5 THEN 'north' ELSE 'south' END AS north_south, site_no, site_name,
       timestamp_utc, flow_cfs
FROM (SELECT *, row_number() OVER (PARTITION BY site_no, timestamp_utc
              ORDER BY fetched_at DESC, fetch_id DESC, flow_cfs DESC NULLS LAST, site_name DESC NULLS LAST,
                       latitude DESC NULLS LAST) AS pick
      FROM ({_NEW_READINGS})
      WHERE timestamp_utc BETWEEN TIMESTAMPTZ '2025-12-01 12:00:00+00' - INTERVAL 24 HOUR
                              AND TIMESTAMPTZ '2025-12-01 12:00:00+00')
WHERE pick = 1
"""

# Row counts of one refresh.
INGEST_METRICS_SQL = f"""
WITH r AS ({INGEST_INSTANT_PAYLOADS_SQL}), s AS ({REFRESH_ROLLING_STORE_SQL})
SELECT 'responses' AS metric, 'all' AS region, count(*) AS value FROM iv_payloads
UNION ALL SELECT 'usable_responses', 'all', count(*) FILTER (WHERE http_status = 200 AND json_valid(body))
          FROM iv_payloads
UNION ALL SELECT 'readings', 'all', count(*) FROM r
UNION ALL SELECT 'readings_with_flow', 'all', count(flow_cfs) FROM r
UNION ALL SELECT 'store_rows', 'all', count(*) FROM s
UNION ALL SELECT 'store_rows', 'north', count(*) FILTER (WHERE latitude >= 37.5) FROM s
UNION ALL SELECT 'store_rows', 'south', count(*) FILTER (WHERE latitude < 37.5 OR latitude IS NULL) FROM s
UNION ALL SELECT 'baseline_rows', 'all', count(*) FROM p90_baseline
UNION ALL SELECT 'baseline_rows', 'north', count(*) FILTER (WHERE north_south = 'north') FROM p90_baseline
UNION ALL SELECT 'baseline_rows', 'south', count(*) FILTER (WHERE north_south = 'south') FROM p90_baseline
"""
