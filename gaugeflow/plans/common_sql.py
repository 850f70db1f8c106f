"""SQL fragments shared by the oracle queries of several jobs.

Oracle queries are DuckDB SQL over the stored tables registered as
views under their own names; tests compare each job with its query.
"""

# A flow with NaN and the "no value" sentinels as NULL.
CLEAN_FLOW_SQL = ("CASE WHEN flow_cfs IS NULL OR isnan(flow_cfs) OR flow_cfs IN (-9999, -999999) THEN NULL "
                  "ELSE flow_cfs END")

# Newest delivery first; full tie-break so the pick never depends on row order.
DELIVERY_ORDER_SQL = ("fetch_id DESC, ingested_at DESC, flow_cfs DESC NULLS LAST, site_name DESC NULLS LAST, "
                      "latitude DESC NULLS LAST, longitude DESC NULLS LAST")

def delivered_series_sql(source: str = "gauge_readings") -> str:
    """Delivered series of a store relation: one row per gauge and instant, latest delivery, flows cleaned."""
    return f"""
SELECT site_no, site_name, timestamp_utc, {CLEAN_FLOW_SQL} AS flow_cfs,
       latitude, longitude, fetch_id, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY site_no, timestamp_utc
                                   ORDER BY {DELIVERY_ORDER_SQL}) AS delivery
      FROM {source} WHERE timestamp_utc IS NOT NULL)
WHERE delivery = 1
"""


# Delivered series of the stored readings.
DELIVERED_SERIES_SQL = delivered_series_sql()


def pct_change_sql(flow: str, prev: str) -> str:
    """SQL text of the guarded rate of change."""
    return (f"CASE WHEN {flow} IS NULL OR {prev} IS NULL THEN NULL "
            f"WHEN {prev} = 0 THEN CASE WHEN {flow} > 0 THEN 'inf'::DOUBLE "
            f"WHEN {flow} < 0 THEN '-inf'::DOUBLE END "
            f"ELSE ({flow} - {prev}) / {prev} * 100 END")


def rate_of_change_sql(source: str = "gauge_readings") -> str:
    """Rates of change over 12, 36 and 72 rows for every delivered reading of a store relation."""
    return f"""
SELECT site_no, site_name, timestamp_utc, flow_cfs, latitude, longitude,
       {pct_change_sql('flow_cfs', 'p1')} AS pct_change_1h,
       {pct_change_sql('flow_cfs', 'p3')} AS pct_change_3h,
       {pct_change_sql('flow_cfs', 'p6')} AS pct_change_6h
FROM (SELECT *, lag(flow_cfs, 12) OVER w AS p1, lag(flow_cfs, 36) OVER w AS p3,
             lag(flow_cfs, 72) OVER w AS p6
      FROM ({delivered_series_sql(source)}) WINDOW w AS (PARTITION BY site_no ORDER BY timestamp_utc))
"""


# Rates of change of the stored readings.
RATE_OF_CHANGE_SQL = rate_of_change_sql()

# One threshold per gauge and day of year: greatest site_name, then north_south.
CHOSEN_BASELINE_SQL = """
SELECT site_no, day_of_year, site_name AS site_name_hist, north_south, p90_flow_cfs
FROM (SELECT *, row_number() OVER (PARTITION BY site_no, day_of_year
                                   ORDER BY site_name DESC, north_south DESC) AS pick
      FROM p90_baseline)
WHERE pick = 1
"""


def series_points_sql(table: str, id_col: str, where: str = "TRUE") -> str:
    """Points of the first values block of every series of every parseable body of ``table``."""
    return f"""
SELECT {id_col}, json_extract_string(s, '$.sourceInfo.siteCode[0].value') AS site_no,
       json_extract_string(s, '$.sourceInfo.siteName') AS site_name,
       TRY_CAST(json_extract(s, '$.sourceInfo.geoLocation.geogLocation.latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract(s, '$.sourceInfo.geoLocation.geogLocation.longitude') AS DOUBLE) AS longitude,
       json_extract_string(p, '$.value') AS raw_value, json_extract_string(p, '$.dateTime') AS raw_time
FROM (SELECT *, unnest(CAST(json_extract(s, '$.values[0].value') AS JSON[])) AS p
      FROM (SELECT {id_col}, unnest(CAST(json_extract(body, '$.value.timeSeries') AS JSON[])) AS s
            FROM {table} WHERE json_valid(body) AND {where}))
"""


# Point value text to a flow: NULL for text, NaN and sentinels.
PARSED_FLOW_SQL = ("CASE WHEN TRY_CAST(raw_value AS DOUBLE) IS NULL OR isnan(TRY_CAST(raw_value AS DOUBLE)) "
                   "OR TRY_CAST(raw_value AS DOUBLE) IN (-9999, -999999) THEN NULL "
                   "ELSE TRY_CAST(raw_value AS DOUBLE) END")

# Point time to an instant: converted by its offset, no offset meaning UTC.
PARSED_INSTANT_SQL = ("CASE WHEN regexp_matches(raw_time, '[T ].*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') "
                      "THEN TRY_CAST(raw_time AS TIMESTAMPTZ) ELSE TRY_CAST(raw_time || 'Z' AS TIMESTAMPTZ) END")
