"""Declared schemas of every table the library reads or writes.

Types are never inferred: gauge ids are text (they carry leading zeros and
run to 15 digits), instants are ``TIMESTAMP`` in UTC, flows are doubles.
"""

from pyspark.sql import types as T

S, D, L, I, B, TS = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The rolling readings store, one row per delivered reading.
GAUGE_READINGS = _struct(("site_no", S), ("site_name", S), ("timestamp_utc", TS), ("flow_cfs", D),
                         ("latitude", D), ("longitude", D), ("fetch_id", L), ("ingested_at", TS))

# The six reading columns every report carries.
READING = _struct(("site_no", S), ("site_name", S), ("timestamp_utc", TS), ("flow_cfs", D),
                  ("latitude", D), ("longitude", D))

# Landed responses of the instantaneous-value service.
IV_PAYLOADS = _struct(("fetch_id", L), ("state_cd", S), ("start_dt", S), ("end_dt", S),
                      ("fetched_at", TS), ("http_status", I), ("body", S))

# Landed responses of the daily-value service.
DV_PAYLOADS = _struct(("request_id", L), ("state_cd", S), ("start_dt", S), ("end_dt", S),
                      ("fetched_at", TS), ("body", S))

# Flattened daily-mean history.
DAILY_FLOWS = _struct(("site_no", S), ("site_name", S), ("date", T.DateType()), ("flow_cfs", D),
                      ("lat", D))

# Seasonal thresholds.
P90_BASELINE = _struct(("site_no", S), ("site_name", S), ("north_south", S), ("day_of_year", I),
                       ("p90_flow_cfs", D))

# Regional 24 h files, read together, with the file each row came from.
REGIONAL_READINGS = _struct(("source_file", S), ("site_no", S), ("site_name", S),
                            ("timestamp_utc", TS), ("flow_cfs", D))

# The columns of one regional CSV file.
REGIONAL_FILE = _struct(("site_no", S), ("site_name", S), ("timestamp_utc", TS), ("flow_cfs", D))

# The raw run log.
REFRESH_LOG = _struct(("line_no", L), ("timestamp_utc", S), ("status", S), ("runtime_sec", D),
                      ("message", S))

# Dashboard actions on a gauge.
SITE_REQUESTS = _struct(("request_id", L), ("site_no", S), ("action", S), ("requested_at", TS),
                        ("tz_name", S))

# Listing of the download folders.
EXPORT_FILES = _struct(("path", S), ("size_bytes", L), ("modified_at", TS))

# Per-gauge snapshot.
SNAPSHOT = _struct(("site_no", S), ("site_name", S), ("timestamp_utc", TS), ("flow_cfs", D),
                   ("latitude", D), ("longitude", D), ("pct_change_1h", D), ("pct_change_3h", D),
                   ("pct_change_6h", D), ("day_of_year", I), ("site_name_hist", S),
                   ("north_south", S), ("p90_flow_cfs", D), ("ratio", D), ("high_flow", B),
                   ("percentile", D))

# Run log entries.
RUN_LOG = _struct(("run_seq", L), ("timestamp_utc", TS))

# Service payload: only the fields the flattening reads.  ``_corrupt``
# receives the text of a body that is not valid JSON.
PAYLOAD = T.StructType([
    T.StructField("value", T.StructType([
        T.StructField("timeSeries", T.ArrayType(T.StructType([
            T.StructField("sourceInfo", T.StructType([
                T.StructField("siteName", S),
                T.StructField("siteCode", T.ArrayType(_struct(("value", S)))),
                T.StructField("geoLocation", T.StructType([
                    T.StructField("geogLocation", _struct(("latitude", S), ("longitude", S))),
                ])),
            ])),
            T.StructField("values", T.ArrayType(T.StructType([
                T.StructField("value", T.ArrayType(_struct(("value", S), ("dateTime", S)))),
            ]))),
        ]))),
    ])),
])

TABLES = {
    "gauge_readings": GAUGE_READINGS,
    "iv_payloads": IV_PAYLOADS,
    "iv_backlog": IV_PAYLOADS,
    "dv_payloads": DV_PAYLOADS,
    "daily_flows": DAILY_FLOWS,
    "p90_baseline": P90_BASELINE,
    "regional_readings": REGIONAL_READINGS,
    "refresh_log": REFRESH_LOG,
    "site_requests": SITE_REQUESTS,
    "export_files": EXPORT_FILES,
}
