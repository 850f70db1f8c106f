"""Six-hour flow forecasts, to warn before a river reaches high flow.

Every gauge carries on with a share of its own last six hours' change.  The
share is fitted per gauge by least squares: rivers in recession or rise
keep some of their trend, tidal gauges turn back.  A gauge whose share did
not beat repeating the last flow on the readings it was fitted to, or
without enough of them, repeats its last flow.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import session
from gaugeflow.functions import time as tm
from gaugeflow.operators import baseline as bl
from gaugeflow.operators import readings as rd
from gaugeflow.operators import series
from gaugeflow.sources import versions
from gaugeflow.sources.tables import read_table

AHEAD = timedelta(hours=6)
MODEL_SCHEMA = "site_no string, trend_share double"

# The week that the job over a table folder forecasts; it learns from what was read before.
FORECAST_FROM = datetime(2025, 11, 24, tzinfo=timezone.utc)
FORECAST_TO = datetime(2025, 12, 1, tzinfo=timezone.utc)


def with_past_and_actual(readings: DataFrame, ahead: timedelta = AHEAD) -> DataFrame:
    """Valid delivered readings with the flow ``ahead`` earlier and the latest one within ``ahead`` after."""
    # Looking back and ahead reads its input several times, so each is written once.
    valid = versions.written(rd.delivered_series(readings).filter(F.col("flow_cfs").isNotNull()).select(
        "site_no", "timestamp_utc", "flow_cfs"), "forecast_readings")
    reach = ahead // timedelta(microseconds=1)
    past = versions.written(series.time_lookback(valid, ["site_no"], "flow_cfs", {"past_cfs": reach}), "forecast_past")
    return series.time_lookahead(past, ["site_no"], "flow_cfs", "actual_cfs", reach)


def forecast_flow() -> Column:
    """The last flow and the gauge's share of its last change; always a number if the last flow is one."""
    carried = F.col("flow_cfs") + F.col("trend_share") * (F.col("flow_cfs") - F.col("past_cfs"))
    return F.when(F.abs(carried) < float("inf"), carried).otherwise(F.col("flow_cfs"))


def fit_trend_shares(examples: DataFrame) -> DataFrame:
    """Per gauge, the share of the last change that best predicts the next one, where it helps."""
    change, trend = F.col("actual_cfs") - F.col("flow_cfs"), F.col("flow_cfs") - F.col("past_cfs")
    known = examples.filter(change.isNotNull() & trend.isNotNull())
    fitted = known.groupBy("site_no").agg(
        F.try_divide(F.sum(change * trend), F.sum(trend * trend)).alias("trend_share"))
    error = F.sum(F.abs(F.col("actual_cfs") - forecast_flow())) - F.sum(F.abs(change))
    helps = known.join(fitted, "site_no").groupBy("site_no", "trend_share").agg(error.alias("_error"))
    return helps.filter("_error < 0").select("site_no", "trend_share")


def flow_forecast(rows: DataFrame, model: DataFrame, baseline: DataFrame, ahead: timedelta = AHEAD) -> DataFrame:
    """Forecasts for ``rows`` (see :func:`with_past_and_actual`), and whether they reach that day's threshold."""
    forecast = (rows.join(model, "site_no", "left").withColumn("forecast_cfs", forecast_flow())
                .withColumn("day_of_year", tm.day_of_year(F.col("timestamp_utc") + F.lit(ahead))))
    chosen = bl.choose_baseline(baseline).filter("p90_flow_cfs > 0").select("site_no", "day_of_year", "p90_flow_cfs")
    return forecast.join(chosen, ["site_no", "day_of_year"], "left").select(
        "site_no", "timestamp_utc", "flow_cfs", "forecast_cfs",
        F.coalesce(F.col("forecast_cfs") >= F.col("p90_flow_cfs"), F.lit(False)).alias("forecast_high"), "actual_cfs")


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts beside that of repeating the last flow."""
    return forecasts.filter("actual_cfs is not null").agg(
        F.count("*").alias("readings"), F.avg(F.abs(F.col("forecast_cfs") - F.col("actual_cfs"))).alias("forecast_error"),
        F.avg(F.abs(F.col("flow_cfs") - F.col("actual_cfs"))).alias("last_flow_error"))


def flow_forecast_job(spark: SparkSession, root: str, start: datetime = FORECAST_FROM,
                      end: datetime = FORECAST_TO) -> DataFrame:
    """Fit on the readings before ``start``, forecast those up to ``end``; model and errors are published beside."""
    session.prepare(spark)
    prepared = with_past_and_actual(read_table(spark, root, "gauge_readings"))
    # Read three times below, so written once.
    rows = spark.read.schema(prepared.schema).parquet(
        versions.publish(prepared, session.work_dir(spark, "forecast_examples")))
    examples = rows.filter(F.col("timestamp_utc") < F.lit(start - AHEAD))
    model = spark.read.schema(MODEL_SCHEMA).parquet(
        versions.publish(fit_trend_shares(examples), session.work_dir(spark, "forecast_model")))
    week = rows.filter((F.col("timestamp_utc") >= F.lit(start)) & (F.col("timestamp_utc") < F.lit(end)))
    forecasts = flow_forecast(week, model, read_table(spark, root, "p90_baseline"))
    published = spark.read.schema(forecasts.schema).parquet(
        versions.publish(forecasts, session.work_dir(spark, "flow_forecast")))
    versions.publish(forecast_error(published), session.work_dir(spark, "forecast_error"))
    return published
