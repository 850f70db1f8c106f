"""Shared fixtures: one local Spark session, the table folders, a DuckDB runner and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from gaugeflow import session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gaugeflow-tests-")
    s = session.build_session("local[4]", app_name="gaugeflow-tests", **{
        "spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoint")})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=sort_key)


def duck_rows(folder: str, sql: str) -> tuple[list[tuple], list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    rows = sorted((tuple(normalise(v) for v in r) for r in result.fetchall()), key=sort_key)
    return rows, cols
