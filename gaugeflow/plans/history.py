"""Daily history: flattening daily responses, seasonal thresholds and their audits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow import defaults, schemas, session
from gaugeflow.functions import flow as fl
from gaugeflow.operators import audit
from gaugeflow.operators import baseline as bl
from gaugeflow.operators.columns import union_batches
from gaugeflow.sources import payloads, versions
from gaugeflow.plans.common_sql import PARSED_FLOW_SQL, series_points_sql
from gaugeflow.sources.tables import read_table

DAILY_COLUMNS = ["site_no", "site_name", "date", "flow_cfs", "lat"]


def daily_history(daily: DataFrame, dv_payloads: DataFrame | None = None,
                  sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """Stored daily history plus the points of landed daily responses (repeats each count)."""
    values = daily.select(*DAILY_COLUMNS)
    if dv_payloads is None:
        return values
    return union_batches(values, payloads.flatten_daily(dv_payloads, sentinels))


def build_baseline(history: DataFrame, q: float = defaults.BASELINE_QUANTILE,
                   sentinels: Iterable[float] = defaults.FLOW_SENTINELS,
                   split: float = defaults.NORTH_SOUTH_SPLIT) -> DataFrame:
    """Seasonal thresholds from daily history: exact quantile per gauge, name, region and day."""
    return bl.seasonal_quantile(bl.seasonal_values(history, sentinels, split), q).select(
        "site_no", "site_name", "north_south", "day_of_year", "p90_flow_cfs")


def baseline_support(history: DataFrame, sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """How many daily values, over which years, stand behind each threshold group."""
    return (bl.seasonal_values(history, sentinels).groupBy(*bl.GROUP)
            .agg(F.count(F.lit(1)).alias("n_values"), F.min(F.year("date")).alias("first_year"),
                 F.max(F.year("date")).alias("last_year")))


def high_flow_days_per_year(history: DataFrame, q: float = defaults.BASELINE_QUANTILE,
                            sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """Per gauge and year: measured days, and days at or above the gauge's own seasonal threshold.

    The threshold is a window aggregate over the threshold group (one value
    per year of history), so days meet their threshold without a join.
    """
    values = bl.seasonal_values(history, sentinels)
    group = Window.partitionBy(*bl.GROUP)
    with_p90 = values.withColumn("_p90", F.percentile("flow_cfs", F.lit(q)).over(group))
    return (with_p90.groupBy("site_no", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("measured_days"),
                 F.count(F.when(F.col("flow_cfs") >= F.col("_p90"), 1)).alias("high_days")))


def baseline_drift(stored: DataFrame, history: DataFrame, q: float = defaults.BASELINE_QUANTILE,
                   sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """Stored thresholds against thresholds rebuilt from the current daily history.

    One row per threshold group present in either (a full outer join on
    the group): both thresholds, the change (rebuilt minus stored, NULL if
    one is missing) and the change relative to a non-zero stored value.
    Stored copies of one group count once.
    """
    kept = stored.groupBy(*bl.GROUP).agg(F.max("p90_flow_cfs").alias("stored_p90_flow_cfs"))
    rebuilt = build_baseline(history, q, sentinels).withColumnRenamed("p90_flow_cfs", "rebuilt_p90_flow_cfs")
    both = kept.join(rebuilt, bl.GROUP, "full")
    change = F.col("rebuilt_p90_flow_cfs") - F.col("stored_p90_flow_cfs")
    return both.select(*bl.GROUP, "stored_p90_flow_cfs", "rebuilt_p90_flow_cfs", change.alias("change"),
                       F.when(F.col("stored_p90_flow_cfs") != 0, change / F.col("stored_p90_flow_cfs"))
                       .alias("relative_change"))


# --- jobs over a folder of tables ------------------------------------------------------------

def _daily(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, "daily_flows")


def flatten_daily_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the landed daily responses; points read and dropped go to the metrics table."""
    session.prepare(spark)
    landed = read_table(spark, root, "dv_payloads")
    points = payloads.flatten_daily_points(landed).withColumn("_flow", fl.parse_flow("_raw"))
    counts = points.agg(F.count(F.lit(1)).alias("read"), F.count(F.when(F.col("_flow").isNull(), 1)).alias("dropped"))
    stamped = counts.selectExpr("stack(2, 'daily_points_read', 'all', read, 'daily_points_dropped', 'all', dropped) "
                                "AS (metric, region, value)")
    stamped.select(F.current_timestamp().alias("run_time"), "metric", "region", "value").write.mode("append") \
        .parquet(session.work_dir(spark, "metrics"))
    return payloads.flatten_daily(landed)


def seasonal_p90_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact seasonal 90th-percentile thresholds from the stored daily history."""
    return build_baseline(_daily(spark, root))


def approx_seasonal_p90_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate seasonal thresholds (sketches) from the stored daily history."""
    return bl.approx_seasonal_quantile(bl.seasonal_values(_daily(spark, root))).select(
        "site_no", "site_name", "north_south", "day_of_year", "p90_flow_cfs")


def baseline_support_job(spark: SparkSession, root: str) -> DataFrame:
    """How many daily values, over which years, stand behind each threshold group."""
    return baseline_support(_daily(spark, root))


def history_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Span and completeness of each gauge's daily history."""
    return audit.history_coverage(_daily(spark, root))


def high_flow_days_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Measured and high days per gauge and calendar year."""
    return high_flow_days_per_year(_daily(spark, root))


def baseline_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored thresholds against thresholds rebuilt from the daily history."""
    return baseline_drift(read_table(spark, root, "p90_baseline"), _daily(spark, root))


def build_p90_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the baseline from history and landed daily responses and publish it.

    Nothing is written when there is no daily value at all.
    """
    history = daily_history(_daily(spark, root), read_table(spark, root, "dv_payloads"))
    baseline = build_baseline(history)
    if baseline.isEmpty():
        return baseline
    path = versions.publish(baseline, session.work_dir(spark, "p90_baseline"))
    return spark.read.schema(schemas.P90_BASELINE).parquet(path)


# --- oracle SQL (DuckDB, over tables registered as views under their names) ------------------

_USABLE = "flow_cfs IS NOT NULL AND NOT isnan(flow_cfs) AND flow_cfs NOT IN (-9999, -999999)"

# Measured daily values with region and day of year.
_SEASONAL_VALUES = f"""
SELECT site_no, site_name, CASE WHEN lat >= 37.5 THEN 'north' ELSE 'south' END AS north_south,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year, date, flow_cfs
FROM daily_flows WHERE {_USABLE}
"""

# Exact seasonal 90th percentile per gauge, name, region and day.
SEASONAL_P90_SQL = f"""
SELECT site_no, site_name, north_south, day_of_year, quantile_cont(flow_cfs, 0.9) AS p90_flow_cfs
FROM ({_SEASONAL_VALUES}) GROUP BY ALL
"""

# Values behind each threshold group.
BASELINE_SUPPORT_SQL = f"""
SELECT site_no, site_name, north_south, day_of_year, count(*) AS n_values,
       CAST(min(year(date)) AS INTEGER) AS first_year, CAST(max(year(date)) AS INTEGER) AS last_year
FROM ({_SEASONAL_VALUES}) GROUP BY site_no, site_name, north_south, day_of_year
"""

# Span and completeness of each gauge's daily history.
HISTORY_COVERAGE_SQL = f"""
SELECT site_no, min(date) AS first_date, max(date) AS last_date, count(*) AS day_rows,
       count(*) FILTER (WHERE {_USABLE}) AS measured_days,
       CAST(max(date) - min(date) + 1 AS BIGINT) AS calendar_days, count(DISTINCT site_name) AS names
FROM daily_flows GROUP BY site_no
"""

# Measured and high days per gauge and year against the gauge's own thresholds.
HIGH_FLOW_DAYS_PER_YEAR_SQL = f"""
WITH v AS ({_SEASONAL_VALUES}),
p AS (SELECT site_no, site_name, north_south, day_of_year, quantile_cont(flow_cfs, 0.9) AS p90
      FROM v GROUP BY ALL)
SELECT v.site_no, CAST(year(v.date) AS INTEGER) AS year, count(*) AS measured_days,
       count(*) FILTER (WHERE v.flow_cfs >= p.p90) AS high_days
FROM v JOIN p USING (site_no, site_name, north_south, day_of_year)
GROUP BY 1, 2
"""


# Daily responses flattened to dated daily flows, unmeasured values dropped.
FLATTEN_DAILY_PAYLOADS_SQL = f"""
SELECT site_no, site_name, TRY_CAST(left(raw_time, 10) AS DATE) AS date, {PARSED_FLOW_SQL} AS flow_cfs,
       latitude AS lat
FROM ({series_points_sql('dv_payloads', 'request_id')})
WHERE {PARSED_FLOW_SQL} IS NOT NULL
"""

# Thresholds from the stored history plus the landed daily responses.
BUILD_P90_BASELINE_SQL = f"""
WITH h AS (SELECT site_no, site_name, date, flow_cfs, lat FROM daily_flows
           UNION ALL SELECT * FROM ({FLATTEN_DAILY_PAYLOADS_SQL}))
SELECT site_no, site_name, CASE WHEN lat >= 37.5 THEN 'north' ELSE 'south' END AS north_south,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year, quantile_cont(flow_cfs, 0.9) AS p90_flow_cfs
FROM h WHERE {_USABLE} AND site_no IS NOT NULL AND site_name IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

# Stored thresholds against thresholds rebuilt from the daily history.
BASELINE_DRIFT_SQL = f"""
WITH s AS (SELECT site_no, site_name, north_south, day_of_year, max(p90_flow_cfs) AS stored_p90_flow_cfs
           FROM p90_baseline GROUP BY ALL),
r AS (SELECT site_no, site_name, north_south, day_of_year, p90_flow_cfs AS rebuilt_p90_flow_cfs
      FROM ({SEASONAL_P90_SQL}))
SELECT site_no, site_name, north_south, day_of_year, stored_p90_flow_cfs, rebuilt_p90_flow_cfs,
       rebuilt_p90_flow_cfs - stored_p90_flow_cfs AS change,
       CASE WHEN stored_p90_flow_cfs <> 0
            THEN (rebuilt_p90_flow_cfs - stored_p90_flow_cfs) / stored_p90_flow_cfs END AS relative_change
FROM s FULL OUTER JOIN r USING (site_no, site_name, north_south, day_of_year)
"""
