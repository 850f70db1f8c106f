"""Landed responses of the gauge service, flattened into tables.

Each landed row holds one raw JSON document.  Bodies are parsed with a
declared schema (only the fields read below, all as text, so that one field
of an unexpected type costs its own value and not the response).  Whether a
body is valid JSON is tested apart from that, so a valid document without
readings, such as ``{}``, is usable.

Per series only the *first* site code and the *first* ``values`` block are
read; a later block is ignored and a series without one gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow import defaults, schemas
from gaugeflow.functions import flow as fl
from gaugeflow.functions import time as tm
from gaugeflow.operators import series

PARSED = "_doc"
VALID = "_valid"


def parse_bodies(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the parsed document of each body by the declared schema, and whether it is valid JSON."""
    options = {"mode": "PERMISSIVE"}
    # An empty body is no element, and text after the document breaks at least one of the two wrappings:
    # a stray bracket that closes the one leaves the other open.
    element = F.json_array_length(F.concat(F.lit("["), F.col(body_col), F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"d":'), F.col(body_col), F.lit("}")))) == 1
    alone = element & member
    return payloads.withColumns({PARSED: F.from_json(F.col(body_col), schemas.PAYLOAD, options),
                                 VALID: F.coalesce(alone, F.lit(False))})


def parses() -> Column:
    """True when the body is one valid JSON document, whatever its shape."""
    return F.col(VALID)


def is_usable(status_col: str | None = "http_status") -> Column:
    """A response that can be flattened: status 200 (when recorded) and valid JSON."""
    ok = parses()
    if status_col is not None:
        ok = ok & (F.col(status_col) == 200)
    return ok


def quarantine_reason(status_col: str = "http_status") -> Column:
    """``http_status`` for a non-200 response, else ``unparseable`` for invalid JSON, else NULL."""
    return (F.when(F.col(status_col).isNull() | (F.col(status_col) != 200), F.lit("http_status"))
             .when(~parses(), F.lit("unparseable")))


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Responses that cannot be flattened, with the reason, so they can be fetched again."""
    parsed = parse_bodies(payloads).withColumn("reason", quarantine_reason())
    return (parsed.filter(F.col("reason").isNotNull())
            .select("fetch_id", "reason", "http_status", "start_dt", "end_dt",
                    F.length("body").cast("bigint").alias("body_chars")))


def _points(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per point of the first values block of every series."""
    each = parsed.select(*keep, F.explode(F.col(f"{PARSED}.value.timeSeries")).alias("_s"))
    info = "_s.sourceInfo"
    return each.select(
        *keep,
        F.get(F.col(f"{info}.siteCode"), 0)["value"].alias("site_no"),
        F.col(f"{info}.siteName").alias("site_name"),
        F.col(f"{info}.geoLocation.geogLocation.latitude").try_cast("double").alias("latitude"),
        F.col(f"{info}.geoLocation.geogLocation.longitude").try_cast("double").alias("longitude"),
        F.explode(F.get(F.col("_s.values"), 0)["value"]).alias("_p"),
    )


def flatten_instant(payloads: DataFrame, keep: Sequence[str] = ("fetch_id",),
                    sentinels: Iterable[float] = defaults.FLOW_SENTINELS,
                    status_col: str | None = "http_status") -> DataFrame:
    """Instantaneous-value responses to readings, one row per point, repeats kept.

    ``flow_cfs`` is NULL for empty or non-numeric text, NaN and sentinels;
    ``timestamp_utc`` is the point time converted to UTC by its offset (no
    offset means UTC), NULL when unparseable.  Columns ``keep`` of the
    response row are carried along.
    """
    keep = list(keep)
    usable = parse_bodies(payloads).filter(is_usable(status_col))
    return _points(usable, keep).select(
        *keep, "site_no", "site_name",
        tm.parse_instant(F.col("_p.dateTime")).alias("timestamp_utc"),
        fl.parse_flow(F.col("_p.value"), sentinels).alias("flow_cfs"),
        "latitude", "longitude")


def flatten_daily_points(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Daily-value responses to raw points: site, name, latitude, date and value text."""
    keep = list(keep)
    usable = parse_bodies(payloads).filter(parses())
    return _points(usable, keep).select(
        *keep, "site_no", "site_name",
        tm.observation_date(F.col("_p.dateTime")).alias("date"),
        F.col("_p.value").alias("_raw"),
        F.col("latitude").alias("lat"))


def flatten_daily(payloads: DataFrame, sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> DataFrame:
    """Daily-value responses to dated daily flows, unmeasured values dropped.

    Values that are NULL, empty, ``Ice`` or other text, NaN or a sentinel
    are dropped; zeros and other negatives are kept.
    """
    points = flatten_daily_points(payloads).withColumn("flow_cfs", fl.parse_flow("_raw", sentinels))
    return points.filter(F.col("flow_cfs").isNotNull()).select(
        "site_no", "site_name", "date", "flow_cfs", "lat")


def window_gaps(payloads: DataFrame) -> DataFrame:
    """Gaps (positive minutes) and overlaps (negative) between consecutive requested windows.

    Requests of a state are ordered by start, then ``fetch_id``; each after
    the first is compared with the greatest end among earlier requests.
    The running maximum is bucketed by request day, so one state holding
    every request still spreads over many tasks.
    """
    timed = payloads.select("fetch_id", "state_cd", "start_dt", tm.utc_minute("start_dt").alias("_start"),
                            tm.utc_minute("end_dt").alias("_end"))
    ran = series.running_aggregate(timed, ["state_cd"], ["_start", "fetch_id"], F.col("_end"), "_prev_end",
                                   how="max", include_current=False, ts_col="_start", bucket="1 day")
    return (ran.filter(F.col("_prev_end").isNotNull())
            .select("fetch_id", "state_cd", "start_dt",
                    F.date_format("_prev_end", "yyyy-MM-dd'T'HH:mm").alias("prev_end"),
                    ((F.unix_seconds("_start") - F.unix_seconds("_prev_end")) / 60).cast("bigint")
                    .alias("gap_minutes")))


def refetch_plan(payloads: DataFrame) -> DataFrame:
    """The periods of each state's requested span that no usable response covers, to be requested again.

    Windows with an unreadable time, or an end not after the start, are
    left out.  ``failed_requests`` counts the unusable responses that share
    more than an instant with the period; 0 means it was never requested.
    Both steps are running aggregates over windows in time order, bucketed
    by day, so one state may hold every request.
    """
    windows = (parse_bodies(payloads)
               .select("state_cd", tm.utc_minute("start_dt").alias("_from"), tm.utc_minute("end_dt").alias("_to"),
                       is_usable().alias("_usable"))
               .filter("_to > _from"))
    # The span's ends count as covered instants, so periods at either end are found too.
    ends = (windows.groupBy("state_cd").agg(F.min("_from").alias("_lo"), F.max("_to").alias("_hi"))
            .select("state_cd", F.explode(F.array("_lo", "_hi")).alias("_from")).withColumn("_to", F.col("_from")))
    covered = windows.filter("_usable").select("state_cd", "_from", "_to").unionByName(ends)
    reached = series.running_aggregate(covered, ["state_cd"], ["_from", "_to"], F.col("_to"), "_reached", how="max",
                                       include_current=False, ts_col="_from", bucket="1 day")
    periods = (reached.filter("_from > _reached")
               .select("state_cd", F.col("_reached").alias("from_utc"), F.col("_from").alias("to_utc")))
    # Failed windows that start before the period ends, less those that end by its start.
    failed = windows.filter(~F.coalesce("_usable", F.lit(False)))
    no_period = F.lit(None).cast("timestamp")
    marks = None
    for edge, sign, window_edge, window_rank in (("to_utc", 1, "_from", 1), ("from_utc", -1, "_to", -1)):
        asked = periods.select("state_cd", F.lit(sign).alias("_sign"), F.col(edge).alias("_at"), F.lit(0).alias("_rank"),
                               "from_utc", "to_utc")
        seen = failed.select("state_cd", F.lit(sign).alias("_sign"), F.col(window_edge).alias("_at"),
                             F.lit(window_rank).alias("_rank"), no_period.alias("from_utc"), no_period.alias("to_utc"))
        part = asked.unionByName(seen)
        marks = part if marks is None else marks.unionByName(part)
    counted = series.running_total(marks, ["state_cd", "_sign"], ["_at", "_rank"], F.col("_rank") != 0, "_seen",
                                   ts_col="_at", bucket="1 day")
    return (counted.filter("_rank = 0").groupBy("state_cd", "from_utc", "to_utc")
            .agg(F.sum(F.col("_sign") * F.col("_seen")).cast("bigint").alias("failed_requests")))
