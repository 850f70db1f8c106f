"""Column expressions on small hand-built rows."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gaugeflow.functions import flow as fl
from gaugeflow.functions import labels as lb
from gaugeflow.functions import time as tm

INF = float("inf")


def one_col(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_pct_change_cases(spark):
    rows = [(100.0, None), (125.0, 100.0), (100.0, 125.0), (5.0, 0.0), (0.0, 0.0), (-5.0, 0.0),
            (10.0, -10.0), (None, 1.0), (1.0, None)]
    df = spark.createDataFrame(rows, "flow double, prev double")
    got = [r[0] for r in df.select(fl.pct_change("flow", "prev")).collect()]
    assert got == [None, 25.0, -20.0, INF, None, -INF, -200.0, None, None]


@pytest.mark.parametrize("flow, p90, ratio_pos, high_pos, score, ratio_nz, high_nz", [
    (50.0, 100.0, 0.5, False, 50.0, 0.5, False),
    (100.0, 100.0, 1.0, True, 100.0, 1.0, True),
    (900.0, 100.0, 9.0, True, 500.0, 9.0, True),
    (-20.0, 100.0, -0.2, False, 0.0, -0.2, False),
    (50.0, 0.0, None, False, 0.0, None, False),
    (-20.0, -10.0, None, False, 0.0, 2.0, True),
    (50.0, None, None, False, 0.0, None, False),
])
def test_threshold_comparison(spark, flow, p90, ratio_pos, high_pos, score, ratio_nz, high_nz):
    df = spark.createDataFrame([(flow, p90)], "flow double, p90 double")
    pos = fl.flow_ratio("flow", "p90", "positive")
    nz = fl.flow_ratio("flow", "p90", "nonzero")
    row = df.select(pos, fl.is_high_flow(pos), fl.threshold_score(pos), nz, fl.is_high_flow(nz)).first()
    assert tuple(row) == (ratio_pos, high_pos, score, ratio_nz, high_nz)


def test_clean_and_parse_flow(spark):
    df = one_col(spark, ["12.5", "-9999", "-999999", "Ice", "", None, "NaN", "-3.0", "0"], "string")
    got = [r[0] for r in df.select(fl.parse_flow("x")).collect()]
    assert got == [12.5, None, None, None, None, None, None, -3.0, 0.0]
    kept = [r[0] for r in df.select(fl.parse_flow("x", (-9999.0,))).collect()]
    assert kept[2] == -999999.0 and kept[1] is None


def test_missing_flow_detects_nan(spark):
    df = one_col(spark, [float("nan"), 1.0, None, -9999.0])
    assert [r[0] for r in df.select(fl.is_missing_flow("x")).collect()] == [True, False, True, True]


def test_trend_size_status(spark):
    df = one_col(spark, [0.0, 25.0, 25.01, INF, None, -INF])
    colours = [r[0] for r in df.select(fl.trend_class("x")).collect()]
    assert colours == ["#A18F65", "#5279A8", "#942719", "#942719", "#5279A8", "#A18F65"]
    sizes = [r[0] for r in one_col(spark, [50.0, 50.5, 200.0, 200.5]).select(fl.flow_size_class("x")).collect()]
    assert sizes == [10, 20, 20, 30]
    df2 = spark.createDataFrame([(5.0, 5.0), (4.0, 5.0), (4.0, None)], "f double, p double")
    assert [r[0] for r in df2.select(fl.flow_status("f", "p")).collect()] == ["HIGH FLOW", "Normal Flow",
                                                                             "Normal Flow"]


def test_latitude_region(spark):
    got = [r[0] for r in one_col(spark, [37.5, 37.49, None]).select(fl.latitude_region("x")).collect()]
    assert got == ["north", "south", "south"]


def test_day_of_year(spark):
    df = spark.createDataFrame([(date(2024, 3, 1),), (date(2025, 3, 1),), (date(2024, 12, 31),)], "d date")
    assert [r[0] for r in df.select(tm.day_of_year("d", is_instant=False)).collect()] == [61, 60, 366]


def test_utc_day_of_instant_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 2, 3, 0),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(tm.day_of_year("t")).first()[0] == 61
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_instant_offsets(spark):
    df = one_col(spark, ["2025-03-01T22:00:00.000-05:00", "2025-03-02T03:00:00", "bad", None], "string")
    got = [r[0] for r in df.select(tm.parse_instant("x")).collect()]
    assert got[0] == datetime(2025, 3, 2, 3, 0) and got[1] == datetime(2025, 3, 2, 3, 0)
    assert got[2] is None and got[3] is None


def test_wall_time_repeats_when_clocks_go_back(spark):
    df = spark.createDataFrame([(datetime(2025, 11, 2, 5, 30),), (datetime(2025, 11, 2, 6, 30),)], "t timestamp")
    got = [r[0] for r in df.select(tm.wall_time("t", "America/New_York")).collect()]
    assert got == [datetime(2025, 11, 2, 1, 30), datetime(2025, 11, 2, 1, 30)]


def test_labels(spark):
    df = one_col(spark, [0.25, 2.0, -0.25, INF, -INF, None])
    one = [r[0] for r in df.select(lb.fixed("x", 1, suffix="%")).collect()]
    assert one == ["0.3%", "2.0%", "-0.3%", "Infinity%", "-Infinity%", None]
    signed = [r[0] for r in df.select(lb.fixed("x", 3, signed=True)).collect()]
    assert signed == ["+0.250", "+2.000", "-0.250", "+Infinity", "-Infinity", None]


def test_parse_log_time(spark):
    df = one_col(spark, ["2025-11-17 16:57:21.841056", "2025-11-17 16:57:21", "<<<<<<< HEAD",
                         "2025-11-17T16:57:21", "2025-11-17 16:57:21.1234567"], "string")
    got = [r[0] for r in df.select(tm.parse_log_time("x")).collect()]
    assert got[0] == datetime(2025, 11, 17, 16, 57, 21, 841056)
    assert got[1] == datetime(2025, 11, 17, 16, 57, 21)
    assert got[2:] == [None, None, None]
    assert not math.isnan(0.0)


def test_only_plain_numbers_and_all_iso_times_parse(spark):
    from gaugeflow.functions import flow, time

    texts = ["12", " -1.5e2 ", ".5", "7.", "12d", "0x1p3", "1e400", "NaN", "Infinity", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(flow.parse_flow("t")).collect()] == [12, -150, 0.5, 7] + [None] * 7
    times = ["2025-03-01T22:00:00.000-05", "2025-03-01T22:00", "2025-03-01T22:00z", "2025-03-01T22:00:30+0530",
             "2025-03-01T22:00-05:00", "2025-03-01", "soon"]
    got = spark.createDataFrame([(t,) for t in times], "t string").select(
        time.parse_instant("t").cast("string")).collect()
    assert [r[0] for r in got] == ["2025-03-02 03:00:00", "2025-03-01 22:00:00", "2025-03-01 22:00:00",
                                   "2025-03-01 16:30:30", "2025-03-02 03:00:00", None, None]


def test_unknown_zone_gives_no_wall_time(spark):
    from pyspark.sql import functions as F

    from gaugeflow.functions import time

    df = spark.createDataFrame([("Europe/Paris",), ("Mars/Base",), (None,)], "z string")
    got = df.select(time.wall_time(F.lit("2025-01-01 00:00:00").cast("timestamp"), F.col("z")).cast("string")).collect()
    assert [r[0] for r in got] == ["2025-01-01 01:00:00", None, None]
