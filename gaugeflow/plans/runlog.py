"""Run-log jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas, session
from gaugeflow.operators import runlog
from gaugeflow.sources import versions
from gaugeflow.sources.tables import read_table

# The run the jobs over a table folder append.
RUN_AS_OF = datetime(2025, 12, 1, 12, 0, tzinfo=timezone.utc)


def clean_run_log_job(spark: SparkSession, root: str) -> DataFrame:
    """The raw run log as typed entries."""
    session.prepare(spark)
    return runlog.clean_run_log(read_table(spark, root, "refresh_log"))


def append_run_log_job(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Append this run and publish the new log version."""
    session.prepare(spark)
    log = runlog.append_run_log(spark, read_table(spark, root, "refresh_log"), as_of)
    path = versions.publish(log, session.work_dir(spark, "run_log"))
    return spark.read.schema(schemas.RUN_LOG).parquet(path)


# --- oracle SQL (DuckDB, over tables registered as views under their names) ------------------

_RUN_TIME = ("CASE WHEN regexp_matches(timestamp_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
             "(\\.[0-9]{1,6})?$') THEN TRY_CAST(timestamp_utc || '+00' AS TIMESTAMPTZ) END")

# Typed run-log entries.
CLEAN_RUN_LOG_SQL = f"""
SELECT line_no, run_time, is_marker, status, runtime_sec, message,
       COALESCE(run_time < max(run_time) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                false) AS out_of_order
FROM (SELECT line_no, {_RUN_TIME} AS run_time,
             (starts_with(timestamp_utc, '<<<<<<<') OR starts_with(timestamp_utc, '=======')
              OR starts_with(timestamp_utc, '>>>>>>>')) AS is_marker,
             lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status, runtime_sec, message
      FROM refresh_log)
"""

# The log after appending the run of 2025-12-01 12:00 UTC, newest 100 entries.
APPEND_RUN_LOG_SQL = f"""
SELECT * FROM (
  SELECT line_no AS run_seq, {_RUN_TIME} AS timestamp_utc FROM refresh_log WHERE {_RUN_TIME} IS NOT NULL
  UNION ALL
  SELECT COALESCE(max(line_no), 0) + 1, TIMESTAMPTZ '2025-12-01 12:00:00+00' FROM refresh_log)
ORDER BY run_seq DESC LIMIT 100
"""
