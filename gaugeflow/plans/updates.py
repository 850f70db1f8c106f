"""What the rolling store held after every update.

An update is a landed response with readings; its clock is the time it was
fetched.  After an update the store holds the last delivered reading of every
gauge and instant within the retention before that clock.

The store is never rebuilt per update.  A reading is in the store from the
update that first delivers it until its time is older than the retention, so
the counts are running sums of entries and exits.  A gauge's newest flow is
found per gauge and slice of a few hours first: within a slice only the
responses that reached it matter, and between slices one reading each.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow import defaults, session
from gaugeflow.functions import time as tm
from gaugeflow.operators import baseline as bl
from gaugeflow.operators import series
from gaugeflow.plans.common_sql import CHOSEN_BASELINE_SQL, PARSED_FLOW_SQL, PARSED_INSTANT_SQL, series_points_sql
from gaugeflow.plans.ingest import ingest_readings
from gaugeflow.sources.tables import read_table
from gaugeflow.sources.versions import written

TS = "timestamp_utc"
SLICE = "3 hours"
COUNTS = ["stored_readings", "gauges", "high_flow_gauges"]
_FIRST, _LAST = -2**63, 2**63 - 1


def _place(time: Column | str, fetch_id: Column | str | int) -> Column:
    """A place in the order of updates; exits at a time come after all updates of that time."""
    fetch_id = F.lit(fetch_id) if isinstance(fetch_id, int) else fetch_id
    return F.struct(F.col(time).alias("time") if isinstance(time, str) else time.alias("time"),
                    (F.col(fetch_id) if isinstance(fetch_id, str) else fetch_id).cast("long").alias("fetch_id"))


def _in_order(deliveries: DataFrame, since: datetime | None) -> DataFrame:
    """One row per gauge, instant and update, with its place ``at``.

    Of the deliveries before ``since`` only the last per gauge and instant is
    kept, all at one place, as the store stood then.
    """
    flow = F.col("flow_cfs").desc_nulls_last()
    per_update = ["site_no", TS, "fetched_at", "fetch_id"]
    if since is None:
        recent = deliveries
    else:
        recent = deliveries.where(F.col("fetched_at") >= F.lit(since))
    recent = series.latest_delivery(recent, per_update, [flow]).withColumn("at", _place("fetched_at", "fetch_id"))
    columns = ["site_no", TS, "flow_cfs", "at"]
    if since is None:
        return recent.select(*columns)
    before = series.latest_delivery(deliveries.where(F.col("fetched_at") < F.lit(since)),
                                    newest_first=[F.col("fetched_at").desc(), F.col("fetch_id").desc(), flow])
    return recent.select(*columns).unionByName(
        before.withColumn("at", _place(F.lit(since), _FIRST)).select(*columns))


def _newest_flows(versions: DataFrame, retention: timedelta) -> DataFrame:
    """Per gauge and update that reached it: ``present_until`` and, if it has a flow, ``newest`` (time and flow)."""
    keep = F.lit(retention)
    slice_of = F.window(TS, SLICE)["start"]
    key = Window.partitionBy("site_no", TS).orderBy("at")
    lives = versions.withColumn("replaced", F.lead("at").over(key)).withColumn("slice", slice_of)
    reached = lives.groupBy("site_no", "slice", "at").agg(F.max(TS).alias("last"))
    changes = reached.withColumn("next", F.lead("at").over(Window.partitionBy("site_no", "slice").orderBy("at")))
    held = lives.where("flow_cfs is not null").select("site_no", "slice", F.col("at").alias("since"), "replaced",
                                                      F.struct(TS, "flow_cfs").alias("reading"))
    heads = (changes.join(held, ["site_no", "slice"])
             .where("since <= at and (replaced is null or replaced > at)")
             .groupBy("site_no", "slice", "at", "next").agg(F.max("reading").alias("reading"))
             .select("site_no", F.col("at").alias("since"), "next", "reading"))

    gauge = Window.partitionBy("site_no").orderBy("at")
    updates = (reached.groupBy("site_no", "at").agg(F.max("last").alias("last"))
               .withColumn("last", F.max("last").over(gauge)).withColumn("next_update", F.lead("at").over(gauge)))
    stored = (F.col("since") <= F.col("at")) & (F.col("next").isNull() | (F.col("next") > F.col("at"))) & (
        F.col(f"reading.{TS}") + keep >= F.col("at.time"))
    newest = (updates.select("site_no", "at").join(heads, "site_no").where(stored)
              .groupBy("site_no", "at").agg(F.max("reading").alias("newest")))
    return updates.join(newest, ["site_no", "at"], "left").select(
        "site_no", "at", "next_update", (F.col("last") + keep).alias("present_until"), "newest")


def _stay(df: DataFrame, until: Column, count: str) -> DataFrame:
    """Entry and exit of what is in the store from ``at`` until its time ``until``, or its gauge's next update."""
    leaves = _place(until, _LAST)
    if "next_update" in df.columns:
        leaves = F.least(leaves, F.col("next_update"))
    change = F.explode(F.array(F.struct(F.col("at"), F.lit(1).alias("n")), F.struct(leaves.alias("at"), F.lit(-1).alias("n"))))
    return (df.where(until >= F.col("at.time")).select(change.alias("change"))
            .select("change.at", *[(F.col("change.n") if c == count else F.lit(0)).cast("long").alias(c) for c in COUNTS]))


def _running_sums(changes: DataFrame) -> DataFrame:
    """``changes`` (one row per place) with each count summed up to its place, hour by hour."""
    hourly = changes.withColumn("hour", F.date_trunc("hour", "at.time"))
    within = Window.partitionBy("hour").orderBy("at")
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # One row per hour, whatever the number of gauges and readings.
    before = hourly.groupBy("hour").agg(*[F.sum(c).alias(c) for c in COUNTS]).select(
        "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in COUNTS])
    return hourly.withColumns({c: F.sum(c).over(within) for c in COUNTS}).join(before, "hour").withColumns(
        {c: F.col(c) + F.col(f"{c}_before") for c in COUNTS})


def update_history(deliveries: DataFrame, baseline: DataFrame, retention: timedelta = defaults.RETENTION,
                   since: datetime | None = None, updates: DataFrame | None = None) -> DataFrame:
    """One row per update: what its response brought and what the store held after it.

    ``deliveries`` are readings with the ``fetch_id`` and ``fetched_at`` of
    their response.  ``readings`` counts all of a response's readings, also
    those without a time.  With ``since`` only updates from then on are given;
    the deliveries may then leave out readings older than ``since`` less the
    retention, if ``updates`` (``fetch_id, fetched_at, readings``) tells the
    size of each response.
    """
    if updates is None:
        updates = deliveries.groupBy("fetch_id", "fetched_at").agg(F.count("*").alias("readings"))
    if since is not None:
        updates = updates.where(F.col("fetched_at") >= F.lit(since))
    versions = written(_in_order(deliveries.where(F.col(TS).isNotNull()), since), "update_history")
    gauges = written(_newest_flows(versions, retention), "update_history")
    chosen = bl.choose_baseline(baseline).select("site_no", "day_of_year", "p90_flow_cfs")
    flows = gauges.where("newest is not null").select(
        "site_no", "at", "next_update", "newest.*", tm.day_of_year(F.col(f"newest.{TS}")).alias("day_of_year"))
    high = bl.compare_to_threshold(flows.join(chosen, ["site_no", "day_of_year"], "left")).where("high_flow")

    first = versions.groupBy("site_no", TS).agg(F.min("at").alias("at"))
    none = [F.lit(0).cast("long").alias(c) for c in COUNTS]
    changes = (_stay(first, F.col(TS) + F.lit(retention), "stored_readings")
               .unionByName(_stay(gauges, F.col("present_until"), "gauges"))
               .unionByName(_stay(high, F.col(TS) + F.lit(retention), "high_flow_gauges"))
               .unionByName(updates.select(_place("fetched_at", "fetch_id").alias("at"), *none)))
    sums = _running_sums(changes.groupBy("at").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    return updates.withColumn("at", _place("fetched_at", "fetch_id")).join(sums, "at").select(
        "fetch_id", "fetched_at", "readings", *COUNTS)


def update_history_job(spark: SparkSession, root: str) -> DataFrame:
    """What the store held after each response of the backlog."""
    session.prepare(spark)
    deliveries = ingest_readings(read_table(spark, root, "iv_backlog"), keep=("fetch_id", "fetched_at"))
    return update_history(written(deliveries, "update_history"), read_table(spark, root, "p90_baseline"))


# The store rebuilt for every update.
UPDATE_HISTORY_SQL = f"""
WITH d AS (SELECT fetch_id, fetched_at, site_no, {PARSED_INSTANT_SQL} AS t, {PARSED_FLOW_SQL} AS flow
           FROM (SELECT p.*, b.fetched_at FROM ({series_points_sql('iv_backlog', 'fetch_id', 'http_status = 200')}) p
                 JOIN iv_backlog b USING (fetch_id))),
u AS (SELECT fetch_id, fetched_at, count(*) AS readings FROM d GROUP BY ALL),
stored AS (SELECT u.fetch_id AS update_id, d.site_no, d.t, d.flow
           FROM u JOIN d ON (d.fetched_at, d.fetch_id) <= (u.fetched_at, u.fetch_id) AND d.t >= u.fetched_at - INTERVAL 24 HOUR
           QUALIFY row_number() OVER (PARTITION BY u.fetch_id, d.site_no, d.t
                                      ORDER BY d.fetched_at DESC, d.fetch_id DESC, d.flow DESC NULLS LAST) = 1),
chosen AS ({CHOSEN_BASELINE_SQL}),
newest AS (SELECT * FROM stored WHERE flow IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY update_id, site_no ORDER BY t DESC) = 1),
high AS (SELECT update_id, count(*) AS n FROM newest n
         JOIN chosen c ON c.site_no = n.site_no AND c.day_of_year = dayofyear(n.t)
         WHERE c.p90_flow_cfs > 0 AND n.flow / c.p90_flow_cfs >= 1 GROUP BY update_id),
held AS (SELECT update_id, count(*) AS n, count(DISTINCT site_no) AS gauges FROM stored GROUP BY update_id)
SELECT u.fetch_id, u.fetched_at, u.readings, coalesce(held.n, 0) AS stored_readings, coalesce(held.gauges, 0) AS gauges,
       coalesce(high.n, 0) AS high_flow_gauges
FROM u LEFT JOIN held ON held.update_id = u.fetch_id LEFT JOIN high ON high.update_id = u.fetch_id
"""
