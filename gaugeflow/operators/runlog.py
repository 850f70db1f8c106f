"""The refresh run log: typed entries and the bounded append.

The raw log is text lines in append order, which is not always time order,
and carries version-control conflict lines from a bad merge.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import defaults
from gaugeflow.functions import time as tm
from gaugeflow.operators import series

CONFLICT_MARKERS = ("<<<<<<<", "=======", ">>>>>>>")

# Lines per bucket of the running "latest time so far".
LINES_PER_BUCKET = 10_000


def clean_run_log(log: DataFrame) -> DataFrame:
    """One typed entry per line: parsed run time, conflict marker flag, normalised status.

    ``out_of_order`` is true when the run time is earlier than the latest
    run time on any earlier line; the running maximum is bucketed by line
    number, so a long log is not read by one task.
    """
    raw = F.col("timestamp_utc")
    marker = F.lit(False)
    for prefix in CONFLICT_MARKERS:
        marker = marker | raw.startswith(prefix)
    typed = log.select(
        "line_no", tm.parse_log_time(raw).alias("run_time"), F.coalesce(marker, F.lit(False)).alias("is_marker"),
        F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")).alias("status"), "runtime_sec", "message")
    latest = series.running_aggregate(typed, [], ["line_no"], F.col("run_time"), "_latest_before",
                                      how="max", include_current=False,
                                      bucket_expr=F.floor(F.col("line_no") / LINES_PER_BUCKET))
    return latest.select("line_no", "run_time", "is_marker", "status", "runtime_sec", "message",
                         F.coalesce(F.col("run_time") < F.col("_latest_before"), F.lit(False))
                         .alias("out_of_order"))


def append_run_log(spark: SparkSession, log: DataFrame, as_of: datetime,
                   keep: int = defaults.RUN_LOG_KEEP) -> DataFrame:
    """Append this run at ``as_of`` and keep the newest ``keep`` entries by append order.

    Entries are the lines whose time parses; ``run_seq`` is the line
    number, and the new entry takes the greatest line number plus one.
    """
    entries = log.select(F.col("line_no").alias("run_seq"),
                         tm.parse_log_time("timestamp_utc").alias("timestamp_utc")).filter(
        F.col("timestamp_utc").isNotNull())
    next_seq = log.select(F.coalesce(F.max("line_no"), F.lit(0)) + 1).scalar()
    new = spark.range(1).select(next_seq.cast("bigint").alias("run_seq"),
                                F.lit(as_of).cast("timestamp").alias("timestamp_utc"))
    return entries.unionByName(new).orderBy(F.col("run_seq").desc()).limit(keep)
