"""Reports over the regional 24-hour reading files (north and south).

Rows are tagged with the region named by their file.  Rates of change run
per gauge over every row, before validity filtering, so a missing reading
keeps its place; thresholds are joined *all* of them (a renamed gauge's
two thresholds give two rows) and only a zero threshold blanks the ratio.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import defaults, schemas, session
from gaugeflow.functions import time as tm
from gaugeflow.operators import baseline as bl
from gaugeflow.operators.columns import select_present, time_ordered
from gaugeflow.operators import readings as rd
from gaugeflow.operators import series
from gaugeflow.sources import files, versions
from gaugeflow.plans import ingest
from gaugeflow.plans.common_sql import CLEAN_FLOW_SQL, pct_change_sql
from gaugeflow.sources.tables import read_table

TS = "timestamp_utc"
CHANGES = ["pct_change_1h", "pct_change_3h", "pct_change_6h"]

# The CSV file of each region's last 24 hours.
REGION_FILES = {"north": "north_va_last24.csv", "south": "south_va_last24.csv"}

# Default lookup of :func:`find_site`: the high-rate tidal gauge.
DEFAULT_LOOKUP = "00099001"


def series_order() -> list:
    """Time order of regional rows: instant (missing last), then flow (missing last), name, region."""
    return [F.col(TS).asc_nulls_last(), F.col("flow_cfs").asc_nulls_last(), F.col("site_name").asc_nulls_last(),
            F.col("region").asc_nulls_last()]


def _valid(tagged: DataFrame) -> DataFrame:
    return (tagged.filter(F.col(TS).isNotNull() & F.col("flow_cfs").isNotNull() & F.col("site_no").isNotNull())
            .withColumn("day_of_year", tm.day_of_year(TS)))


def _compare_all(valid: DataFrame, baseline: DataFrame) -> DataFrame:
    joined = bl.resolve_site_name(bl.attach_baseline(valid, baseline))
    return bl.compare_to_threshold(joined, "nonzero")


def exceedance_history(tagged: DataFrame, baseline: DataFrame,
                       lags: Mapping[str, int] = defaults.ROW_LAGS) -> DataFrame:
    """Every valid regional reading with rates of change, threshold, ratio and flag."""
    changed = rd.rate_of_change(tagged, lags, order=series_order()).drop(series.BUCKET)
    return select_present(_compare_all(_valid(changed), baseline), [
        "site_no", "site_name", TS, "region", "flow_cfs", "p90_flow_cfs", "ratio", "high_flow", *CHANGES])


def high_flow_sites(history: DataFrame) -> DataFrame:
    """Gauges with any high-flow row, each once, named by its earliest high-flow row with a name."""
    named_high = F.col("high_flow") & F.col("site_name").isNotNull()
    return (history.groupBy("site_no")
            .agg(F.max("high_flow").alias("_any"),
                 F.min_by("site_name", F.when(named_high, F.struct(TS, "site_name"))).alias("site_name"))
            .filter("_any").select("site_no", "site_name"))


def exceedance_summary(tagged: DataFrame, baseline: DataFrame) -> DataFrame:
    """Every valid regional reading compared with its thresholds, without rates of change.

    An empty baseline gives an empty result (an EXISTS subquery, evaluated once).
    """
    compared = _compare_all(_valid(tagged), baseline).filter(baseline.exists())
    return select_present(compared, ["site_no", "site_name", TS, "flow_cfs", "p90_flow_cfs", "ratio",
                                     "high_flow", "region"])


def regional_change(tagged: DataFrame, lags: Mapping[str, int] = defaults.ROW_LAGS) -> DataFrame:
    """Per region, each gauge's last row with its rates of change; no filtering, no baseline."""
    keys = ("region", "site_no")
    changed = rd.rate_of_change(tagged, lags, order=series_order(), keys=keys).drop(series.BUCKET)
    newest_first = [F.col(TS).desc_nulls_first(), F.col("flow_cfs").desc_nulls_first(),
                    F.col("site_name").desc_nulls_first()]
    last = series.latest_row(changed, list(keys), newest_first)
    return last.select("region", "site_no", "site_name", TS, "flow_cfs", *CHANGES)


def find_site(tagged: DataFrame, query: str = DEFAULT_LOOKUP) -> DataFrame:
    """Rows whose exact id or exact name is ``query``, from the north if any match there, else the south."""
    matches = tagged.filter((F.col("site_no") == query) | (F.col("site_name") == query))
    in_north = matches.filter(F.col("region") == "north")
    chosen = matches.filter((F.col("region") == "north") | ~in_north.exists())
    return chosen.select("region", "site_no", "site_name", TS, "flow_cfs")


def daily_exceedance_counts(history: DataFrame) -> DataFrame:
    """Per UTC day and region: gauges reporting and gauges reaching high flow."""
    return (history.groupBy(tm.utc_date(TS).alias("obs_date"), "region")
            .agg(F.countDistinct("site_no").alias("sites_reporting"),
                 F.countDistinct(F.when(F.col("high_flow"), F.col("site_no"))).alias("sites_high")))


def write_region_files(extract: DataFrame, folder: str) -> list[str]:
    """Write each region's rows of a written ``extract`` as a headed CSV table under ``folder``; returns the paths.

    A region without rows gets no file.
    """
    for region, name in REGION_FILES.items():
        rows = extract.filter(F.col("north_south") == region).select("site_no", "site_name", TS, "flow_cfs")
        if not rows.isEmpty():
            files.write_csv(rows, f"{folder}/{name}")
    return [f"{folder}/{name}" for name in REGION_FILES.values()]


def read_region_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The region files by declared schema, tagged with their region; missing ones are skipped, empty names NULL."""
    tagged = files.scan_regions(spark, paths, schemas.REGIONAL_FILE)
    return tagged.withColumn("site_name", F.nullif("site_name", F.lit("")))


# --- jobs over a folder of tables ------------------------------------------------------------

def _tagged(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return files.tag_regions(read_table(spark, root, "regional_readings"))


def scan_regional_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Regional readings tagged with the region named by their file."""
    return _tagged(spark, root)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return exceedance_history(_tagged(spark, root), read_table(spark, root, "p90_baseline"))


def exceedance_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the exceedance history and the high-flow gauge list beside it."""
    return _publish_history(spark, _history(spark, root), "exceedance_history")


def _publish_history(spark: SparkSession, history: DataFrame, table: str) -> DataFrame:
    path = versions.publish(history, session.work_dir(spark, table))
    published = spark.read.schema(history.schema).parquet(path)
    versions.publish(high_flow_sites(published), session.work_dir(spark, f"{table}_high_flow_sites"))
    return published


def regional_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed readings to region files to the exceedance report; the gauges at high flow are listed beside it."""
    extract = ingest.landed_extract(spark, root)
    written = spark.read.schema(extract.schema).parquet(
        versions.publish(extract, session.work_dir(spark, "regional_rows")))
    paths = write_region_files(written, session.run_dir(spark, "regional_report_files"))
    report = exceedance_history(read_region_files(spark, paths), read_table(spark, root, "p90_baseline"))
    return _publish_history(spark, report, "regional_report")


def high_flow_sites_job(spark: SparkSession, root: str) -> DataFrame:
    """Gauges that reached high flow at any regional reading."""
    return high_flow_sites(_history(spark, root))


def exceedance_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Every valid regional reading against its thresholds, published as a table."""
    summary = exceedance_summary(_tagged(spark, root), read_table(spark, root, "p90_baseline"))
    path = versions.publish(summary, session.work_dir(spark, "exceedance_summary"))
    return spark.read.parquet(path)


def regional_change_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest row per region and gauge, written as one output per region."""
    change = regional_change(_tagged(spark, root))
    path = session.run_dir(spark, "regional_change")
    change.write.mode("overwrite").partitionBy("region").parquet(path)
    return spark.read.parquet(path).select(
        "region", "site_no", "site_name", TS, "flow_cfs", *CHANGES)


def find_site_job(spark: SparkSession, root: str) -> DataFrame:
    """The regional readings of the default lookup gauge, in time order."""
    return time_ordered(find_site(_tagged(spark, root)), by_site=False)


def daily_exceedance_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Gauges reporting and at high flow per UTC day and region."""
    return daily_exceedance_counts(_history(spark, root))


# --- oracle SQL (DuckDB, over tables registered as views under their names) ------------------


# Regional rows tagged with the region named by their file.
SCAN_REGIONAL_FILES_SQL = f"""
SELECT site_no, site_name, timestamp_utc, {CLEAN_FLOW_SQL} AS flow_cfs,
       CASE WHEN contains(regexp_extract(source_file, '([^/]*)$', 1), 'north') THEN 'north' ELSE 'south' END
         AS region
FROM regional_readings
"""

_ORDER = ("timestamp_utc ASC NULLS LAST, flow_cfs ASC NULLS LAST, site_name ASC NULLS LAST, "
          "region ASC NULLS LAST")


def exceedance_history_sql(source: str) -> str:
    """Every valid reading of a tagged relation with rates of change and every threshold of its day."""
    return f"""
WITH t AS ({source}),
l AS (SELECT *, lag(flow_cfs, 12) OVER w AS p1, lag(flow_cfs, 36) OVER w AS p3, lag(flow_cfs, 72) OVER w AS p6
      FROM t WINDOW w AS (PARTITION BY site_no ORDER BY {_ORDER})),
v AS (SELECT *, CAST(dayofyear(timestamp_utc AT TIME ZONE 'UTC') AS INTEGER) AS day_of_year,
             {pct_change_sql('flow_cfs', 'p1')} AS pct_change_1h, {pct_change_sql('flow_cfs', 'p3')} AS pct_change_3h,
             {pct_change_sql('flow_cfs', 'p6')} AS pct_change_6h
      FROM l WHERE timestamp_utc IS NOT NULL AND flow_cfs IS NOT NULL AND site_no IS NOT NULL)
SELECT v.site_no, v.site_name, v.timestamp_utc, v.region, v.flow_cfs, b.p90_flow_cfs,
       v.flow_cfs / CASE WHEN b.p90_flow_cfs <> 0 THEN b.p90_flow_cfs END AS ratio,
       COALESCE(v.flow_cfs / CASE WHEN b.p90_flow_cfs <> 0 THEN b.p90_flow_cfs END >= 1, false) AS high_flow,
       v.pct_change_1h, v.pct_change_3h, v.pct_change_6h
FROM v LEFT JOIN p90_baseline b ON v.site_no = b.site_no AND v.day_of_year = b.day_of_year
"""


# The regional files' readings against every threshold of their day.
EXCEEDANCE_HISTORY_SQL = exceedance_history_sql(SCAN_REGIONAL_FILES_SQL)

# The last 24 hours of landed readings against every threshold of their day.
REGIONAL_REPORT_SQL = exceedance_history_sql(
    f"SELECT site_no, nullif(site_name, '') AS site_name, timestamp_utc, flow_cfs, north_south AS region "
    f"FROM ({ingest.REGIONAL_EXTRACT_SQL})")

# Gauges with any high-flow row, named by the earliest named high-flow row.
HIGH_FLOW_SITES_SQL = f"""
SELECT site_no, arg_min(site_name, (timestamp_utc, site_name)) FILTER (WHERE high_flow AND site_name IS NOT NULL)
         AS site_name
FROM ({EXCEEDANCE_HISTORY_SQL}) GROUP BY site_no HAVING bool_or(high_flow)
"""

# Valid regional readings against every threshold of their day, without rates of change.
EXCEEDANCE_SUMMARY_SQL = f"""
WITH v AS (SELECT *, CAST(dayofyear(timestamp_utc AT TIME ZONE 'UTC') AS INTEGER) AS day_of_year
           FROM ({SCAN_REGIONAL_FILES_SQL})
           WHERE timestamp_utc IS NOT NULL AND flow_cfs IS NOT NULL AND site_no IS NOT NULL)
SELECT v.site_no, v.site_name, v.timestamp_utc, v.flow_cfs, b.p90_flow_cfs,
       v.flow_cfs / CASE WHEN b.p90_flow_cfs <> 0 THEN b.p90_flow_cfs END AS ratio,
       COALESCE(v.flow_cfs / CASE WHEN b.p90_flow_cfs <> 0 THEN b.p90_flow_cfs END >= 1, false) AS high_flow,
       v.region
FROM v LEFT JOIN p90_baseline b ON v.site_no = b.site_no AND v.day_of_year = b.day_of_year
WHERE EXISTS (SELECT 1 FROM p90_baseline)
"""

# Per region, each gauge's last row with its rates of change.
REGIONAL_CHANGE_SQL = f"""
WITH l AS (SELECT *, lag(flow_cfs, 12) OVER w AS p1, lag(flow_cfs, 36) OVER w AS p3,
                  lag(flow_cfs, 72) OVER w AS p6,
                  row_number() OVER (PARTITION BY region, site_no ORDER BY timestamp_utc DESC NULLS FIRST,
                                     flow_cfs DESC NULLS FIRST, site_name DESC NULLS FIRST) AS last
           FROM ({SCAN_REGIONAL_FILES_SQL}) WINDOW w AS (PARTITION BY region, site_no ORDER BY {_ORDER}))
SELECT region, site_no, site_name, timestamp_utc, flow_cfs, {pct_change_sql('flow_cfs', 'p1')} AS pct_change_1h,
       {pct_change_sql('flow_cfs', 'p3')} AS pct_change_3h, {pct_change_sql('flow_cfs', 'p6')} AS pct_change_6h
FROM l WHERE last = 1
"""

# Rows of gauge 00099001, from the north when it is there.
FIND_SITE_SQL = f"""
WITH m AS (SELECT * FROM ({SCAN_REGIONAL_FILES_SQL})
           WHERE site_no = '{DEFAULT_LOOKUP}' OR site_name = '{DEFAULT_LOOKUP}')
SELECT region, site_no, site_name, timestamp_utc, flow_cfs FROM m
WHERE region = 'north' OR NOT EXISTS (SELECT 1 FROM m WHERE region = 'north')
"""

# Gauges reporting and at high flow per UTC day and region.
DAILY_EXCEEDANCE_COUNTS_SQL = f"""
SELECT CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS obs_date, region, count(DISTINCT site_no) AS sites_reporting,
       count(DISTINCT site_no) FILTER (WHERE high_flow) AS sites_high
FROM ({EXCEEDANCE_HISTORY_SQL}) GROUP BY 1, 2
"""
