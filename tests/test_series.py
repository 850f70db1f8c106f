"""The bucketed ordered operators equal their single-window definitions.

Buckets are made tiny so that lags, running totals and carried values
cross many bucket edges, including empty stretches and rows without an
instant.
"""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugeflow.operators import series


def random_series(spark, seed: int, n: int = 600):
    rng = random.Random(seed)
    start = datetime(2025, 1, 1)
    rows, t = [], {}
    for i in range(n):
        site = rng.choice(["A", "B", "0C"])
        t[site] = t.get(site, start) + timedelta(seconds=rng.choice([1, 5, 30, 90, 600, 4000]))
        ts = None if rng.random() < 0.02 else t[site]
        value = None if rng.random() < 0.2 else float(rng.randint(-5, 50))
        rows.append((site, ts, value, i))
    return spark.createDataFrame(rows, "site_no string, timestamp_utc timestamp, v double, seq long")


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket, coarser", [("1 minute", (1440,)), ("10 minutes", ()), ("1 day", ()),
                                             ("1 minute", (5, 60, 1440))])
def test_ordered_lags_match_plain_window(spark, seed, bucket, coarser):
    df = random_series(spark, seed)
    order = [F.col("timestamp_utc").asc_nulls_last(), F.col("seq").asc()]
    lags = {"l1": ("v", 1), "l5": ("v", 5), "l12": ("v", 12)}
    got = series.ordered_lags(df, ["site_no"], order, lags, bucket=bucket, coarser=coarser).drop(series.BUCKET)
    w = Window.partitionBy("site_no").orderBy(*order)
    want = df.select("*", *[F.lag(v, n).over(w).alias(o) for o, (v, n) in lags.items()])
    cols = ["site_no", "seq", "l1", "l5", "l12"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


@pytest.mark.parametrize("seed", [4, 5])
def test_running_total_and_max_match_plain_window(spark, seed):
    df = random_series(spark, seed).filter("timestamp_utc IS NOT NULL")
    order = [F.col("timestamp_utc").asc(), F.col("seq").asc()]
    value = F.coalesce(F.col("v"), F.lit(0.0))
    got = series.running_aggregate(df, ["site_no"], order, value, "s", bucket="2 minutes")
    got = series.running_aggregate(got.drop(series.BUCKET), ["site_no"], order, F.col("v"), "m", how="max",
                                   include_current=False, bucket="2 minutes")
    w = Window.partitionBy("site_no").orderBy(*order)
    want = df.select("*", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    cols = ["seq", "s", "m"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_latest_delivery_ignores_input_order(spark):
    rows = [("A", datetime(2025, 1, 1), 1.0, 1, datetime(2025, 1, 1, 0, 5), "N", None, None),
            ("A", datetime(2025, 1, 1), 2.0, 2, datetime(2025, 1, 1, 0, 6), "N", None, None),
            ("A", datetime(2025, 1, 1), None, 2, datetime(2025, 1, 1, 0, 6), "N", None, None)]
    schema = ("site_no string, timestamp_utc timestamp, flow_cfs double, fetch_id long, ingested_at timestamp, "
              "site_name string, latitude double, longitude double")
    for order in (rows, rows[::-1]):
        got = series.latest_delivery(spark.createDataFrame(order, schema).repartition(3)).collect()
        assert [(r.fetch_id, r.flow_cfs) for r in got] == [(2, 2.0)]


@pytest.mark.parametrize("seed", [11, 12, 13])
@pytest.mark.parametrize("bucket", ["10 minutes", "1 hour", "1 day"])
def test_time_lookback_matches_plain_range_window(spark, seed, bucket):
    df = (random_series(spark, seed).filter("timestamp_utc IS NOT NULL")
          .dropDuplicates(["site_no", "timestamp_utc"]))
    lags = {"h1": 600_000_000, "h2": 3_600_000_000, "h3": 7_200_000_000}
    got = series.time_lookback(df, ["site_no"], "v", lags, bucket=bucket)
    t = F.unix_micros("timestamp_utc")
    w = Window.partitionBy("site_no").orderBy(t)
    want = df.select("*", *[F.last("v", ignorenulls=True).over(w.rangeBetween(Window.unboundedPreceding, -lag))
                            .alias(name) for name, lag in lags.items()])
    cols = ["seq", *lags]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


@pytest.mark.parametrize("seed", [21, 22])
def test_exact_median_micros_matches_percentile(spark, seed):
    import random as rnd

    from gaugeflow.operators import stats

    rng = rnd.Random(seed)
    rows = [(rng.choice(["A", "B", "C"]), rng.choice([rng.randint(0, 3_000_000), 300_000_000, 900_000_000]))
            for _ in range(rng.randint(1, 400))]
    rows.append(("D", 5))
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.m for r in stats.exact_median_micros(df, ["k"], "v", "m").collect()}
    want = {r.k: r.m for r in df.groupBy("k").agg(F.percentile("v", F.lit(0.5)).alias("m")).collect()}
    assert got == want


def test_lookahead_does_not_read_a_frame_anew_for_every_row(spark):
    rows = spark.range(3).selectExpr("'a' AS site_no", "timestamp_seconds(id) AS timestamp_utc", "double(id) AS flow")
    ahead = series.time_lookahead(rows, ["site_no"], "flow", "later", 1_000_000)
    assert sorted((r.flow, r.later) for r in ahead.collect()) == [(0.0, 1.0), (1.0, 2.0), (2.0, None)]
    frames = re.findall(r"specifiedwindowframe\(rangeframe, ([^,]*),", ahead._jdf.queryExecution().toString().lower())
    assert frames and all(start.startswith("unboundedpreceding") for start in frames)
