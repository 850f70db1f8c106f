"""Default parameters of the gauge analytics.

Every job takes these as keyword arguments; the values here are the
defaults the dashboard and refresh use.
"""

from datetime import timedelta

# Flow values the gauge service uses to mean "no value".
FLOW_SENTINELS = (-9999.0, -999999.0)

# Rate-of-change lags, counted in readings (rows), not in time: a reading
# 12 rows back is "1 hour" earlier only for a 5-minute gauge.
ROW_LAGS = {"1h": 12, "3h": 36, "6h": 72}

# True time lags for the time-based rate of change.
TIME_LAGS = {"1h": timedelta(hours=1), "3h": timedelta(hours=3), "6h": timedelta(hours=6)}

# Latitude splitting the state into a north and a south region.
NORTH_SOUTH_SPLIT = 37.5

# Seasonal threshold quantile.
BASELINE_QUANTILE = 0.9

# Flow / threshold ratio at which a gauge counts as high flow, and the cap
# of the threshold score (ratio * 100).
HIGH_FLOW_RATIO = 1.0
SCORE_CAP = 500.0

# Map trend colours by 3-hour change: falling or steady, moderate rise,
# sharp rise; and the sharp-rise bound in percent.
TREND_FALLING = "#A18F65"
TREND_MODERATE = "#5279A8"
TREND_SHARP = "#942719"
SHARP_RISE_PCT = 25.0

# Map marker size classes: flow bounds (cfs) and sizes.
SIZE_BOUNDS = ((50.0, 10), (200.0, 20))
SIZE_LARGEST = 30

# Status labels.
STATUS_HIGH = "HIGH FLOW"
STATUS_NORMAL_MAP = "Normal Flow"
STATUS_NORMAL_DETAIL = "Normal"

# Rolling store retention, detail-page window, run-log length.
RETENTION = timedelta(hours=24)
DETAIL_WINDOW = timedelta(hours=6)
RUN_LOG_KEEP = 100

# How late a gauge may report: every fetch asks again for at least this long before the newest reading, so
# that a late gauge without stored readings is not skipped.
LATEST_REPORT = timedelta(hours=6)

# History backfill: span and chunk, in years of 365 days.
HISTORY_YEARS = 20
CHUNK_YEARS = 5

# Feed selection of the instantaneous and daily services.
FEED = {"stateCd": "VA", "parameterCd": "00060", "siteType": "ST", "siteStatus": "active"}

# Time bucket used to split each gauge's ordered series across tasks.  A day
# of readings is bounded by how often a gauge can report, however long the
# store reaches back, so no task grows with the history of one gauge.
SERIES_BUCKET = "1 day"

# Coarser buckets, each as a multiple of the one before (thirty days, then
# about a year), used to repair lags that cross bucket edges.  The last repair
# is a plain window over at most 2 x (largest lag) rows per gauge and year.
EDGE_LEVELS = (30, 12)
