"""Ordered per-gauge series that stay balanced when one gauge is huge.

A window partitioned by ``site_no`` alone sends every reading of a gauge to
one task; a high-rate gauge holding a large share of the store would then
be one enormous task.  The operators here partition by ``(site_no, time
bucket)`` instead, so the work of one gauge is spread over as many tasks
as it has buckets, and repair what crosses a bucket edge with small
side computations whose size depends on the number of buckets, never on
the number of readings:

* :func:`ordered_lags` - the value ``n`` rows earlier.  Rows within
  ``max(n)`` of a bucket start take their lag from the *edge set* (the
  first and last ``max(n)`` rows of every bucket), which holds every row
  such a lag can reach; the edge set is repaired the same way with coarser
  buckets.
* :func:`running_aggregate` / :func:`running_total` - a running sum or
  maximum in order: within-bucket running values plus the aggregates of
  all earlier buckets, taken from the (small) bucket table.
* :func:`time_lookback` - the last non-NULL value at or before ``t - lag``:
  range frames per bucket, a halo of the previous bucket's tail, and a
  carried value for anything older.
* :func:`latest_delivery` - one row per gauge and instant, the latest
  delivery winning; :func:`latest_row` - the first row per key in an order,
  planned as a window group limit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow import defaults

BUCKET = "_bucket"
_POS = "_pos"
_SIZE = "_size"
_LAST_BUCKET = 2**62  # bucket of rows without an instant; sorts after all others


def interval_micros(interval: str) -> int:
    """Microseconds in an interval such as ``"1 hour"`` or ``"15 minutes"``."""
    amount, unit = interval.split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
             "hour": 3_600_000_000, "day": 86_400_000_000}[unit]
    return int(float(amount) * scale)


def with_bucket(df: DataFrame, ts_col: str = "timestamp_utc", bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """Add the time bucket of each row; rows without an instant share the last bucket."""
    if BUCKET in df.columns:
        return df
    b = F.floor(F.unix_micros(F.col(ts_col)) / interval_micros(bucket))
    return df.withColumn(BUCKET, F.coalesce(b, F.lit(_LAST_BUCKET).cast("bigint")))


def spread(df: DataFrame, key: str = "site_no", ts_col: str = "timestamp_utc",
           bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """Partition ``df`` by ``key`` and time bucket, for operators that sort.

    Readings are stored so compactly that sorting what one task reads takes
    many times its stored size.  What one task gets from a shuffle is bounded
    by its real size.
    """
    return with_bucket(df, ts_col, bucket).repartition(F.col(key), F.col(BUCKET))


def delivery_order() -> list[Column]:
    """Newest delivery first: greatest ``fetch_id``, then ``ingested_at``.

    Deliveries tied on both are normally identical rows; if they are not,
    the greatest flow (NULL last), then name and location decide, so the
    choice never depends on input order or partitioning.
    """
    return [F.col("fetch_id").desc(), F.col("ingested_at").desc(), F.col("flow_cfs").desc_nulls_last(),
            F.col("site_name").desc_nulls_last(), F.col("latitude").desc_nulls_last(),
            F.col("longitude").desc_nulls_last()]


def latest_delivery(df: DataFrame, keys: Sequence[str] = ("site_no", "timestamp_utc"),
                    newest_first: Sequence[Column] | None = None, co_bucket: bool = False,
                    ts_col: str = "timestamp_utc", bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """One row per ``keys``: the delivery with the greatest ``fetch_id``, then ``ingested_at``.

    Remaining ties are identical rows, so any of them may be kept.  Rows are
    moved before they are sorted (see :func:`spread`).  With ``co_bucket``
    they are hash-partitioned by ``(site_no, bucket)``; a following
    :func:`ordered_lags` then reuses that partitioning and the whole series
    costs a single shuffle.
    """
    if newest_first is None:
        newest_first = delivery_order()
    parts = list(keys)
    if co_bucket:
        df = spread(df, keys[0], ts_col, bucket)
        parts = [keys[0], BUCKET, *keys[1:]]
    else:
        df = df.repartition(*keys)
    w = Window.partitionBy(*parts).orderBy(*newest_first)
    return df.withColumn("_delivery", F.row_number().over(w)).filter("_delivery = 1").drop("_delivery")


def ordered_lags(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 lags: Mapping[str, tuple[str, int]], ts_col: str = "timestamp_utc",
                 bucket: str = defaults.SERIES_BUCKET, coarser: Sequence[int] = defaults.EDGE_LEVELS,
                 _level: int = 0) -> DataFrame:
    """Add ``out = lag(value, n)`` per ``keys`` in ``order``, for each ``out: (value, n)``.

    ``order`` must start with ``ts_col`` (rows without an instant sort
    last).  Equivalent to ``F.lag(value, n).over(partitionBy(keys).orderBy(order))``
    but never puts a whole gauge in one task.  The edge set is repaired the
    same way with buckets ``coarser[0]``, ``coarser[1]``, ... times wider,
    so the final plain window per gauge sees at most ``2 * max(n)`` rows
    per coarsest bucket.
    """
    if _level == 0:
        df = with_bucket(df, ts_col, bucket)
        bucket_col = BUCKET
    else:
        # A coarser bucket is a run of whole level-0 buckets: floor(bucket / factor) is the
        # bucket `factor` times as wide.
        bucket_col = f"{BUCKET}{_level}"
        last = F.lit(_LAST_BUCKET).cast("bigint")
        df = df.withColumn(bucket_col, F.when(F.col(BUCKET) == last, last)
                           .otherwise(F.floor(F.col(BUCKET) / F.lit(coarser[0]))))
        coarser = list(coarser[1:])
    depth = max(n for _, n in lags.values())
    in_bucket = Window.partitionBy(*keys, bucket_col).orderBy(*order)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base_cols = [c for c in df.columns if c not in lags]
    pos, size = f"{_POS}{_level}", f"{_SIZE}{_level}"
    staged = df.select(
        *base_cols,
        F.row_number().over(in_bucket).alias(pos),
        F.count(F.lit(1)).over(whole_bucket).alias(size),
        *[F.lag(value, n).over(in_bucket).alias(out) for out, (value, n) in lags.items()],
    )
    # Rows far enough from their bucket start: the in-bucket lag is the lag.
    body = staged.filter(F.col(pos) > depth)
    # Edge set: first and last `depth` rows of every bucket.  For a row among
    # the first `depth` of its bucket, all of its `depth` predecessors are
    # in the edge set and nothing else lies between them.
    edge_rows = (staged.filter((F.col(pos) <= depth) | (F.col(pos) > F.col(size) - depth))
                 .drop(*lags))
    if coarser:
        repaired = ordered_lags(edge_rows, keys, order, lags, ts_col, bucket, coarser, _level + 1)
        repaired = repaired.drop(f"{BUCKET}{_level + 1}")
    else:
        across = Window.partitionBy(*keys).orderBy(F.col(bucket_col), *order)
        repaired = edge_rows.select(
            *edge_rows.columns, *[F.lag(value, n).over(across).alias(out) for out, (value, n) in lags.items()])
    edge = repaired.filter(F.col(pos) <= depth)
    return body.unionByName(edge).drop(pos, size)


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column,
                      out: str, how: str = "sum", include_current: bool = True,
                      ts_col: str = "timestamp_utc", bucket: str = defaults.SERIES_BUCKET,
                      bucket_expr: Column | None = None) -> DataFrame:
    """Add ``out`` = running ``sum`` or ``max`` of ``value`` per ``keys`` in ``order``.

    With ``include_current=False`` only strictly earlier rows count (NULL
    for the first row).  Within-bucket running aggregates plus the
    aggregates of all earlier buckets, taken from the bucket table (one row
    per key and bucket).  ``bucket_expr`` replaces the time bucket, for
    series ordered by something other than an instant.
    """
    if bucket_expr is not None:
        df = df.withColumn(BUCKET, bucket_expr)
    else:
        df = with_bucket(df, ts_col, bucket)
    agg = {"sum": F.sum, "max": F.max}[how]
    df = df.withColumn("_v", value)
    upto = Window.currentRow if include_current else -1
    in_bucket = (Window.partitionBy(*keys, BUCKET).orderBy(*_sort_cols(order))
                 .rowsBetween(Window.unboundedPreceding, upto))
    staged = df.withColumn("_in", agg("_v").over(in_bucket))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys, BUCKET).agg(agg("_v").alias("_total"))
                 .withColumn("_offset", agg("_total").over(earlier))
                 .drop("_total"))
    joined = staged.join(offsets, [*keys, BUCKET], "inner")
    if how == "sum":
        combined = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
        if not include_current:
            combined = F.when(F.col("_offset").isNotNull() | F.col("_in").isNotNull(), combined)
    else:
        combined = F.greatest(F.col("_offset"), F.col("_in"))
    return joined.withColumn(out, combined).drop("_v", "_in", "_offset")


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column,
                  out: str, ts_col: str = "timestamp_utc", bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows up to and including this one, per ``keys`` in ``order``."""
    return running_aggregate(df, keys, order, value.cast("bigint"), out, "sum", True, ts_col, bucket)


def latest_row(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``newest_first`` order.

    Planned as a window group limit: each map task keeps only its own first
    row per key before the shuffle, so a huge key sends one row per task.
    Each task sorts all its rows for that; :func:`spread` a table of readings first.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn("_newest", F.row_number().over(w)).filter("_newest = 1").drop("_newest")


def time_lookback(df: DataFrame, keys: Sequence[str], value: str, lags: Mapping[str, int],
                  ts_col: str = "timestamp_utc", bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """Add ``out`` = the last non-NULL ``value`` at or before ``ts - lag`` (micros), per ``keys``.

    Rows must be unique per key and instant.  Partitioned by ``(keys,
    bucket)`` (never narrower than the longest lag) with range frames on the instant; each bucket also
    receives, as a halo, the rows of the previous bucket's last
    ``max(lag)``, and anything older comes from a per-bucket table carried
    forward, so no gauge is processed in one task and the data is shuffled
    once.
    """
    reach = max(lags.values())
    width = max(interval_micros(bucket), reach)
    ts = F.unix_micros(F.col(ts_col))
    rows = (df.withColumn("_t", ts).withColumn(BUCKET, F.floor(ts / width).cast("bigint"))
            .withColumn("_halo", F.lit(False)))
    # Rows within `reach` of their bucket's end also serve the next bucket.
    tail_start = (F.col(BUCKET) + 1) * width - reach
    halo = (rows.filter(F.col(value).isNotNull() & (F.col("_t") >= tail_start))
            .withColumn(BUCKET, F.col(BUCKET) + 1).withColumn("_halo", F.lit(True)))
    merged = rows.unionByName(halo)
    w = Window.partitionBy(*keys, BUCKET).orderBy("_t")
    looked = merged.select(
        "*", *[F.last(value, ignorenulls=True).over(w.rangeBetween(Window.unboundedPreceding, -lag)).alias(f"_in_{out}")
               for out, lag in lags.items()]).filter(~F.col("_halo"))
    # Per bucket: the last value of the bucket, and the last one before the part that is
    # handed on as the next bucket's halo.
    has = F.col(value).isNotNull()
    early = has & (F.col("_t") < tail_start)
    table = (rows.groupBy(*keys, BUCKET)
             .agg(F.max_by(F.when(has, F.col(value)), F.when(has, F.col("_t"))).alias("_last"),
                  F.max_by(F.when(early, F.col(value)), F.when(early, F.col("_t"))).alias("_early")))
    two_back = (Window.partitionBy(*keys).orderBy(BUCKET)
                .rangeBetween(Window.unboundedPreceding, -2))
    carried = table.select(*keys, BUCKET, F.last("_last", ignorenulls=True).over(two_back).alias("_older"))
    previous = table.select(*keys, (F.col(BUCKET) + 1).alias(BUCKET), F.col("_early").alias("_prev_early"))
    carry = (carried.join(previous, [*keys, BUCKET], "left")
             .select(*keys, BUCKET, F.coalesce("_prev_early", "_older").alias("_carry")))
    out = looked.join(carry, [*keys, BUCKET], "left")
    for name in lags:
        out = out.withColumn(name, F.coalesce(F.col(f"_in_{name}"), F.col("_carry")))
    return out.drop("_t", "_halo", "_carry", BUCKET, *[f"_in_{name}" for name in lags])


def time_lookahead(df: DataFrame, keys: Sequence[str], value: str, out: str, reach: int,
                   ts_col: str = "timestamp_utc", bucket: str = defaults.SERIES_BUCKET) -> DataFrame:
    """Add ``out`` = the last ``value`` after ``ts`` and at most ``reach`` (micros) later, per ``keys``; NULL if none.

    Partitioned by ``(keys, bucket)``; each bucket also receives the first
    ``reach`` of the next one.
    """
    width = max(interval_micros(bucket), reach)
    rows = (df.withColumn("_t", F.unix_micros(F.col(ts_col)))
            .withColumn(BUCKET, F.floor(F.col("_t") / width).cast("bigint")).withColumn("_halo", F.lit(False)))
    halo = (rows.filter(F.col("_t") - F.col(BUCKET) * width < reach)
            .withColumn(BUCKET, F.col(BUCKET) - 1).withColumn("_halo", F.lit(True)))
    # Counted from the bucket's start, the frame only grows; one that slid along would be read anew for every row.
    until = Window.partitionBy(*keys, BUCKET).orderBy("_t").rangeBetween(Window.unboundedPreceding, reach)
    last = F.when(F.last("_t").over(until) > F.col("_t"), F.last(value).over(until))
    return rows.unionByName(halo).withColumn(out, last).filter(~F.col("_halo")).drop("_t", "_halo", BUCKET)
