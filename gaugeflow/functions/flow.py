"""Column expressions on discharge values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  Missing values are SQL NULL, never NaN: in Spark
``NaN >= 1`` is true, so NaN is turned into NULL on input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow import defaults

ColumnOrName = Column | str

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_flow(flow: ColumnOrName, sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> Column:
    """True when the flow is NULL, NaN or a "no value" sentinel."""
    flow = _col(flow)
    missing = flow.isNull() | F.isnan(flow)
    sentinels = list(sentinels)
    if sentinels:
        missing = missing | flow.isin(sentinels)
    return missing


def is_usable_flow(flow: ColumnOrName, sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> Column:
    """True when the flow is a real measurement (zero and negatives included)."""
    return ~is_missing_flow(flow, sentinels)


def clean_flow(flow: ColumnOrName, sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> Column:
    """The flow, with NaN and sentinels as NULL."""
    flow = _col(flow)
    return F.when(is_usable_flow(flow, sentinels), flow).cast("double")


def parse_flow(raw: ColumnOrName, sentinels: Iterable[float] = defaults.FLOW_SENTINELS) -> Column:
    """Service text (``"12.5"``, ``"Ice"``, ``""``, ``"-9999"``) to a cleaned double.

    Only plain decimal numbers count: ``12d``, ``0x1p3`` and numbers beyond
    the range of a double give NULL.
    """
    raw = _col(raw)
    number = F.when(raw.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), raw.try_cast("double"))
    return clean_flow(F.when(F.abs(number) < POS_INF, number), sentinels)


def pct_change(flow: ColumnOrName, prev: ColumnOrName) -> Column:
    """``(flow - prev) / prev * 100``.

    The denominator keeps its sign.  A rise from zero is +/-infinity by the
    sign of ``flow`` and 0/0 is NULL, so a dry stream starting to flow is
    not hidden.  NULL if either side is NULL.
    """
    flow, prev = _col(flow), _col(prev)
    from_zero = (F.when(flow > 0, F.lit(POS_INF))
                  .when(flow < 0, F.lit(NEG_INF)))
    return (F.when(flow.isNull() | prev.isNull(), F.lit(None).cast("double"))
             .when(prev == 0, from_zero)
             .otherwise((flow - prev) / prev * 100))


def latitude_region(lat: ColumnOrName, split: float = defaults.NORTH_SOUTH_SPLIT) -> Column:
    """``north`` at or above the split latitude, else ``south`` (NULL too)."""
    return F.when(_col(lat) >= split, F.lit("north")).otherwise(F.lit("south"))


def positive_threshold(p90: ColumnOrName) -> Column:
    """The threshold when it is above zero, else NULL."""
    p90 = _col(p90)
    return F.when(p90 > 0, p90)


def flow_ratio(flow: ColumnOrName, p90: ColumnOrName, guard: str = "positive") -> Column:
    """``flow / p90``.

    ``guard="positive"`` (the snapshot) gives NULL unless ``p90 > 0``;
    ``guard="nonzero"`` (the regional reports) only blanks ``p90 == 0`` and
    keeps negative thresholds.
    """
    flow, p90 = _col(flow), _col(p90)
    if guard == "positive":
        ok = p90 > 0
    elif guard == "nonzero":
        ok = p90 != 0
    else:
        raise ValueError(f"unknown guard {guard!r}")
    return F.when(ok, flow / p90)


def is_high_flow(ratio: ColumnOrName, threshold: float = defaults.HIGH_FLOW_RATIO) -> Column:
    """``ratio >= threshold``; a missing ratio is not high flow."""
    return F.coalesce(_col(ratio) >= threshold, F.lit(False))


def threshold_score(ratio: ColumnOrName, cap: float = defaults.SCORE_CAP) -> Column:
    """The ``percentile`` column: ``ratio * 100`` clamped to 0..cap, 0 when missing.

    It is a percentage of the threshold, not a rank.  The NULL guard comes
    first because ``least(NULL, cap)`` is ``cap``.
    """
    ratio = _col(ratio)
    return (F.when(ratio.isNull() | F.isnan(ratio), F.lit(0.0))
             .otherwise(F.least(F.greatest(ratio * 100, F.lit(0.0)), F.lit(float(cap)))))


def trend_class(pct_3h: ColumnOrName) -> Column:
    """Map colour by 3-hour change: falling/steady, sharp rise, else moderate (NULL too)."""
    pct = _col(pct_3h)
    return (F.when(pct <= 0, F.lit(defaults.TREND_FALLING))
             .when(pct > defaults.SHARP_RISE_PCT, F.lit(defaults.TREND_SHARP))
             .otherwise(F.lit(defaults.TREND_MODERATE)))


def is_sharp_rise(pct_3h: ColumnOrName) -> Column:
    """3-hour change above the sharp-rise bound (+infinity included, NULL not)."""
    return F.coalesce(_col(pct_3h) > defaults.SHARP_RISE_PCT, F.lit(False))


def flow_size_class(flow: ColumnOrName) -> Column:
    """Map marker size class by flow."""
    flow = _col(flow)
    (b1, s1), (b2, s2) = defaults.SIZE_BOUNDS
    return (F.when(flow <= b1, F.lit(s1))
             .when(flow <= b2, F.lit(s2))
             .otherwise(F.lit(defaults.SIZE_LARGEST))).cast("int")


def flow_status(flow: ColumnOrName, p90: ColumnOrName, normal: str = defaults.STATUS_NORMAL_MAP) -> Column:
    """``HIGH FLOW`` when flow reaches the threshold, else ``normal`` (missing too)."""
    return F.when(_col(flow) >= _col(p90), F.lit(defaults.STATUS_HIGH)).otherwise(F.lit(normal))
