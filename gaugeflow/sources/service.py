"""The remote gauge service as a parallel Spark data source.

``spark.read.format("gauge_service")`` plans one input partition per state
and time slice and fetches the slices on the executors, returning one row
per request with the raw response body, shaped like the landed payload
tables (so :mod:`gaugeflow.sources.payloads` flattens either).  A failed
request is a row with its HTTP status and error text, to be quarantined and
fetched again, rather than a failed job.

Options:

* ``service``: ``iv`` (instantaneous values) or ``dv`` (daily values).
* ``states``: comma-separated state codes (default ``VA``).
* ``start``, ``end``: ISO instants (``iv``) or dates (``dv``) of the range.
* ``slice_minutes`` (``iv``): length of one request window.
* ``windows`` (``iv``): instead of states and a range, the very requests to
  make, as ``state,start,end`` separated by semicolons.
* ``gauges_per_request`` (``iv``): ask for so many gauges of a state at a time,
  as the service's list of them (``sites_url``) names them, so that a response
  does not grow with their number.  The responses for a state and window then
  have these in common.
* ``chunk_years`` (``dv``): length of one request, in years of 365 days;
  each chunk starts the day after the previous one ends and the last is
  clipped to ``end``.
* ``max_parallel``: at most this many partitions fetch at once (default:
  one per slice for ``iv``, 4 for ``dv``); slices of a partition are
  fetched one after another with ``pause_seconds`` between.
* ``transport``: ``module:function`` of the fetch function, for testing
  without the network; the default uses HTTP GET.
* ``timeout_seconds``, ``base_url``.
"""

from __future__ import annotations

import importlib
import time
from collections.abc import Iterable, Iterator
from datetime import date, datetime, timedelta, timezone
from itertools import batched, groupby
from urllib.error import HTTPError, URLError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from gaugeflow import defaults, session

SERVICE_URLS = {
    "iv": "https://waterservices.usgs.gov/nwis/iv/",
    "dv": "https://waterservices.usgs.gov/nwis/dv/",
}
SITES_URL = "https://waterservices.usgs.gov/nwis/site/"
TIMEOUTS = {"iv": 30.0, "dv": 60.0}
# The service takes no more gauges in one request.
GAUGES_PER_REQUEST = 100

RESPONSE_SCHEMA = StructType([
    StructField("state_cd", StringType()), StructField("start_dt", StringType()),
    StructField("end_dt", StringType()), StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()), StructField("body", StringType()),
])
_RESPONSE_TYPES = pa.string(), pa.string(), pa.string(), pa.timestamp("us", "UTC"), pa.int32(), pa.string()


def http_get(url: str, params: dict[str, str], timeout: float) -> tuple[int, str]:
    """Fetch ``url`` with query ``params``; returns (status, body text)."""
    try:
        with urlopen(f"{url}?{urlencode(params)}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (URLError, TimeoutError) as err:
        return 599, str(err)


def instant_slices(start: datetime, end: datetime, minutes: int) -> list[tuple[str, str]]:
    """Consecutive request windows ``[a, b]`` covering ``start..end``, in UTC minutes."""
    out, a, step = [], start, timedelta(minutes=minutes)
    while a < end:
        b = min(a + step, end)
        out.append((a.strftime("%Y-%m-%dT%H:%M"), b.strftime("%Y-%m-%dT%H:%M")))
        a = b
    return out


def daily_chunks(as_of: date, years_back: int = defaults.HISTORY_YEARS,
                 chunk_years: int = defaults.CHUNK_YEARS) -> list[tuple[str, str]]:
    """Backfill chunks: each spans ``chunk_years`` of 365 days, starts the day after the previous, clipped."""
    start = as_of - timedelta(days=365 * years_back)
    out, a = [], start
    while a <= as_of:
        b = min(a + timedelta(days=365 * chunk_years), as_of)
        out.append((a.isoformat(), b.isoformat()))
        a = b + timedelta(days=1)
    return out


class ServicePartition(InputPartition):
    def __init__(self, requests: list[tuple[str, str, str]]):
        super().__init__(requests)
        self.requests = requests


def _fetch_function(options: dict[str, str]):
    transport = options.get("transport")
    if transport:
        module, func = transport.split(":")
        return getattr(importlib.import_module(module), func)
    return http_get


def _fetch_rows(options: dict[str, str], service: str, requests: Iterable[tuple]) -> Iterator[tuple]:
    """Fetch ``(state, start, end)`` requests one after another; one row per request.

    A request may name the gauges it wants after these three; the service
    takes either them or a state.
    """
    fetch = _fetch_function(options)
    url = options.get("base_url", SERVICE_URLS[service])
    timeout = float(options.get("timeout_seconds", TIMEOUTS[service]))
    pause = float(options.get("pause_seconds", "1" if service == "dv" else "0"))
    # The service reads an instant without an offset as local time.
    zone = "Z" if service == "iv" else ""
    for k, (state, a, b, *gauges) in enumerate(requests):
        if k and pause:
            time.sleep(pause)
        place = {"sites": ",".join(gauges)} if gauges else {"stateCd": state}
        params = {"format": "json", **place, "startDT": a + zone, "endDT": b + zone,
                  "parameterCd": defaults.FEED["parameterCd"], "siteType": defaults.FEED["siteType"],
                  "siteStatus": defaults.FEED["siteStatus"]}
        status, body = fetch(url, params, timeout)
        yield (state, a, b, datetime.now(timezone.utc), int(status), body)


def _listed_gauges(table: str) -> list[str]:
    """Gauge ids of a tab-separated list with comments, a header and a row of column widths."""
    header, _, *rows = (line.split("\t") for line in table.splitlines() if not line.startswith("#"))
    return [row[header.index("site_no")] for row in rows]


def _fetch_rows_by_gauges(options: dict[str, str], requests: Iterable[tuple]) -> Iterator[tuple]:
    """As :func:`_fetch_rows` for instantaneous values, with one row for each ``gauges_per_request`` gauges of a request."""
    for state, a, b in requests:
        status, answer = _fetch_function(options)(
            options.get("sites_url", SITES_URL), {"format": "rdb", "stateCd": state, "siteType": defaults.FEED["siteType"],
                                                  "siteStatus": defaults.FEED["siteStatus"]},
            float(options.get("timeout_seconds", TIMEOUTS["iv"])))
        if status != 200:
            yield (state, a, b, datetime.now(timezone.utc), int(status), answer)
            continue
        some = batched(_listed_gauges(answer), int(options["gauges_per_request"]))
        yield from _fetch_rows(options, "iv", ((state, a, b, *gauges) for gauges in some))


def _as_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """One response at a time, so that a task never holds several."""
    for row in rows:
        yield pa.record_batch([pa.array([value], kind) for value, kind in zip(row, _RESPONSE_TYPES)], RESPONSE_SCHEMA.names)


class ServiceReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options
        self.service = options.get("service", "iv")

    def _requests(self) -> list[tuple[str, str, str]]:
        if "windows" in self.options:
            return [tuple(window.split(",")) for window in self.options["windows"].split(";")]
        states = [s.strip() for s in self.options.get("states", defaults.FEED["stateCd"]).split(",") if s.strip()]
        if self.service == "iv":
            start = datetime.fromisoformat(self.options["start"]).astimezone(timezone.utc)
            end = datetime.fromisoformat(self.options["end"]).astimezone(timezone.utc)
            windows = instant_slices(start, end, int(self.options.get("slice_minutes", "360")))
        else:
            end = date.fromisoformat(self.options["end"][:10])
            windows = daily_chunks(end, int(self.options.get("years_back", defaults.HISTORY_YEARS)),
                                   int(self.options.get("chunk_years", defaults.CHUNK_YEARS)))
        return [(state, a, b) for state in states for a, b in windows]

    def partitions(self) -> list[InputPartition]:
        requests = self._requests()
        default = len(requests) if self.service == "iv" else 4
        lanes = max(1, min(int(self.options.get("max_parallel", default)), len(requests)))
        return [ServicePartition(requests[i::lanes]) for i in range(lanes) if requests[i::lanes]]

    def read(self, partition: ServicePartition) -> Iterator[pa.RecordBatch]:
        if self.service == "iv" and "gauges_per_request" in self.options:
            return _as_batches(_fetch_rows_by_gauges(self.options, partition.requests))
        return _as_batches(_fetch_rows(self.options, self.service, partition.requests))


def _minute(value: datetime) -> str:
    return value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M")


class ServiceStreamReader(DataSourceStreamReader):
    """Instantaneous values as a stream: the offset is the fetch cursor (a UTC minute).

    Each micro-batch requests the windows from the last committed cursor to
    now (or to the ``until`` option), one partition per state and slice, so
    a restarted query resumes where its checkpoint left off and never asks
    for a window twice.
    """

    def __init__(self, options: dict[str, str]):
        self.options = options

    def initialOffset(self) -> dict:
        return {"cursor": _minute(datetime.fromisoformat(self.options["start"]))}

    def latestOffset(self) -> dict:
        now = datetime.now(timezone.utc)
        if "until" in self.options:
            now = min(now, datetime.fromisoformat(self.options["until"]).astimezone(timezone.utc))
        return {"cursor": _minute(now)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        a = datetime.fromisoformat(start["cursor"]).replace(tzinfo=timezone.utc)
        b = datetime.fromisoformat(end["cursor"]).replace(tzinfo=timezone.utc)
        states = [s.strip() for s in self.options.get("states", defaults.FEED["stateCd"]).split(",") if s.strip()]
        windows = instant_slices(a, b, int(self.options.get("slice_minutes", "360")))
        return [ServicePartition([(state, x, y)]) for state in states for x, y in windows]

    def read(self, partition: ServicePartition) -> Iterator[tuple]:
        return _fetch_rows(self.options, "iv", partition.requests)

    def commit(self, end: dict) -> None:
        return None


class GaugeServiceSource(DataSource):
    """Spark data source ``gauge_service``: requests to the gauge service as rows."""

    @classmethod
    def name(cls) -> str:
        return "gauge_service"

    def schema(self) -> StructType:
        return RESPONSE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return ServiceReader(dict(self.options))

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return ServiceStreamReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("gauge_service")`` available in this session."""
    session.ship_package(spark)
    spark.dataSource.register(GaugeServiceSource)


def fetch_instant(spark, start: datetime, end: datetime, states: str = defaults.FEED["stateCd"],
                  slice_minutes: int = 360, **options: str):
    """Instantaneous-value responses for ``start..end``, one partition per state and window."""
    register(spark)
    return (spark.read.format("gauge_service").option("service", "iv").option("states", states)
            .option("start", start.isoformat()).option("end", end.isoformat())
            .option("slice_minutes", str(slice_minutes)).options(**options).load())


def _with_fetch_id(responses):
    """Responses as landed-payload rows; the id is derived from state and window."""
    return responses.select(F.xxhash64("state_cd", "start_dt", "end_dt").alias("fetch_id"), "state_cd", "start_dt",
                            "end_dt", "fetched_at", "http_status", "body")


def fetch_windows(spark, windows: list[tuple[str, str, str]], **options: str):
    """Responses to the given ``(state, start, end)`` requests, one partition each, as landed-payload rows."""
    register(spark)
    return _with_fetch_id(spark.read.format("gauge_service").option("service", "iv").options(**options)
                          .option("windows", ";".join(map(",".join, windows))).load())


def fetch_daily(spark, as_of: date, years_back: int = defaults.HISTORY_YEARS,
                chunk_years: int = defaults.CHUNK_YEARS, states: str = defaults.FEED["stateCd"],
                max_parallel: int = 4, **options: str):
    """Daily-value backfill in consecutive chunks clipped to ``as_of``, with bounded parallel requests."""
    register(spark)
    return (spark.read.format("gauge_service").option("service", "dv").option("states", states)
            .option("end", as_of.isoformat()).option("years_back", str(years_back))
            .option("chunk_years", str(chunk_years)).option("max_parallel", str(max_parallel))
            .options(**options).load())


def fetch_daily_of(gauges: DataFrame, as_of: date, years_back: int = defaults.HISTORY_YEARS,
                   chunk_years: int = defaults.CHUNK_YEARS, max_parallel: int = 4, **options: str) -> DataFrame:
    """The backfill of :func:`fetch_daily` for ``gauges`` (``state_cd``, ``site_no``), in requests for some of them each.

    Years of a whole state are one response, which grows with the number of
    its gauges; here no response holds more than ``GAUGES_PER_REQUEST``.
    """
    session.ship_package(gauges.sparkSession)
    chunks = daily_chunks(as_of, years_back, chunk_years)

    def requests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for state, of_state in groupby(rows, lambda row: row[0]):
            for some in batched((site_no for _, site_no in of_state), GAUGES_PER_REQUEST):
                yield from ((state, a, b, *some) for a, b in chunks)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _as_batches(_fetch_rows(options, "dv", requests(batches)))

    ordered = gauges.select("state_cd", "site_no").distinct().repartitionByRange(max_parallel, "state_cd", "site_no")
    return ordered.sortWithinPartitions("state_cd", "site_no").mapInArrow(fetch, RESPONSE_SCHEMA)


def stream_instant(spark, start: datetime, states: str = defaults.FEED["stateCd"], slice_minutes: int = 60,
                   **options: str):
    """Instantaneous-value responses as a streaming DataFrame, starting at ``start``.

    Each row gets a ``fetch_id`` derived from its state and window, so the
    rows fit the landed-payload table and its flattening.
    """
    register(spark)
    stream = (spark.readStream.format("gauge_service").option("states", states)
              .option("start", start.isoformat()).option("slice_minutes", str(slice_minutes))
              .options(**options).load())
    return _with_fetch_id(stream)
