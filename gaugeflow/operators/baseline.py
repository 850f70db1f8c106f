"""Seasonal thresholds: building, choosing and attaching them.

A threshold is the 90th percentile of a gauge's daily mean flows on one
day of the year, over its whole history.  Groups are ``(site_no,
site_name, north_south, day_of_year)``; a group holds one value per year
of history (plus repeats across sources), so exact quantiles stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow import defaults
from gaugeflow.functions import flow as fl
from gaugeflow.functions import time as tm
from gaugeflow.operators import series

GROUP = ["site_no", "site_name", "north_south", "day_of_year"]


def seasonal_values(daily: DataFrame, sentinels: Iterable[float] = defaults.FLOW_SENTINELS,
                    split: float = defaults.NORTH_SOUTH_SPLIT) -> DataFrame:
    """Measured daily values with their region and day of year.

    Drops NULL, NaN and sentinel flows; zeros and other negatives count.
    The day of year is the date's own ordinal (no zone shift).
    """
    return (daily.filter(fl.is_usable_flow("flow_cfs", sentinels))
            .select("site_no", "site_name",
                    fl.latitude_region("lat", split).alias("north_south"),
                    tm.day_of_year("date", is_instant=False).alias("day_of_year"),
                    "date", "flow_cfs"))


def seasonal_quantile(values: DataFrame, q: float = defaults.BASELINE_QUANTILE) -> DataFrame:
    """Exact, linearly interpolated quantile of flow per group (position ``q * (n - 1)``)."""
    return (values.dropna(subset=GROUP).groupBy(*GROUP)
            .agg(F.percentile("flow_cfs", F.lit(q)).alias("p90_flow_cfs")))


def approx_seasonal_quantile(values: DataFrame, q: float = defaults.BASELINE_QUANTILE,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantile per group, one of the group's own values.

    A mergeable sketch per group; the rank error is at most ``n /
    accuracy``.  For history too large to keep every value of a group.
    """
    return (values.dropna(subset=GROUP).groupBy(*GROUP)
            .agg(F.percentile_approx("flow_cfs", F.lit(q), F.lit(accuracy)).alias("p90_flow_cfs")))


def choose_baseline(baseline: DataFrame) -> DataFrame:
    """One threshold per ``(site_no, day_of_year)``: greatest ``site_name``, then ``north_south``.

    A renamed gauge has thresholds under both names; joining all of them
    would multiply its readings.
    """
    chosen = series.latest_row(baseline, ["site_no", "day_of_year"],
                               [F.col("site_name").desc(), F.col("north_south").desc()])
    return chosen.select("site_no", "day_of_year", F.col("site_name").alias("site_name_hist"),
                         "north_south", "p90_flow_cfs")


def attach_baseline(readings: DataFrame, baseline: DataFrame) -> DataFrame:
    """Left join of readings with *every* threshold of their gauge and day of year.

    A reading matching ``k`` thresholds appears ``k`` times; one matching
    none appears once with NULL threshold columns.  Thresholds pass through
    unchanged.
    """
    b = baseline.select("site_no", "day_of_year", F.col("site_name").alias("site_name_hist"),
                        "north_south", "p90_flow_cfs")
    return readings.join(b, ["site_no", "day_of_year"], "left").select(
        *readings.columns, "site_name_hist", "north_south", "p90_flow_cfs")


def compare_to_threshold(df: DataFrame, guard: str = "positive") -> DataFrame:
    """Add ``ratio``, ``high_flow`` and (for the snapshot guard) ``percentile``.

    ``positive``: thresholds <= 0 are blanked (ratio and threshold NULL).
    ``nonzero``: only a zero threshold blanks the ratio; the threshold is kept.
    """
    if guard == "positive":
        df = df.withColumn("p90_flow_cfs", fl.positive_threshold("p90_flow_cfs"))
    df = df.withColumn("ratio", fl.flow_ratio("flow_cfs", "p90_flow_cfs", guard))
    df = df.withColumn("high_flow", fl.is_high_flow("ratio"))
    if guard == "positive":
        df = df.withColumn("percentile", fl.threshold_score("ratio"))
    return df


def resolve_site_name(joined: DataFrame, unknown: str = "unknown") -> DataFrame:
    """Name a joined row by the reading's ``site_name``, else the baseline's, else ``unknown``.

    The choice is made by which column exists in the joined table, not row
    by row: when the readings carry names, a missing name stays missing.
    """
    if "site_name" in joined.columns:
        return joined
    if "site_name_hist" in joined.columns:
        return joined.withColumn("site_name", F.col("site_name_hist"))
    return joined.withColumn("site_name", F.lit(unknown))
