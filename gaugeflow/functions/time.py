"""Column expressions on instants and dates.

Instants are ``TIMESTAMP`` values (UTC instants).  UTC dates are derived
from the epoch microseconds, so they do not depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    """The start of the UTC hour that holds an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_minute(raw: ColumnOrName) -> Column:
    """A requested window's ``yyyy-MM-ddTHH:mm`` as a UTC instant; NULL when it is anything else."""
    return F.try_to_timestamp(F.concat(_col(raw), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mmX"))


def day_of_year(date_or_ts: ColumnOrName, is_instant: bool = True) -> Column:
    """Ordinal day 1..366 of the UTC date of an instant (or of a date).

    Leap years shift every day after February by one.
    """
    c = _col(date_or_ts)
    return F.dayofyear(utc_date(c) if is_instant else c).cast("int")


def parse_instant(raw: ColumnOrName) -> Column:
    """ISO 8601 text with any UTC offset to an instant; no offset means UTC.

    Offsets may be hours alone, and seconds may be left out.  Unparseable
    text gives NULL.
    """
    raw = F.regexp_replace(F.trim(_col(raw)), "z$", "Z")
    raw = F.regexp_replace(raw, r"([T ]\d{2}:\d{2})(?=$|Z|[+-])", "$1:00")
    raw = F.regexp_replace(raw, r"([T ]\d{2}:\d{2}:[\d.]+[+-]\d{2})$", "$1:00")
    has_zone = raw.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    return F.try_to_timestamp(F.when(has_zone, raw).otherwise(F.concat(raw, F.lit("Z"))))


def observation_date(raw: ColumnOrName) -> Column:
    """First ten characters of a service time as a date, with no zone shift."""
    return F.try_to_date(F.substring(_col(raw), 1, 10), "yyyy-MM-dd")


def wall_time(ts: ColumnOrName, zone: str | Column) -> Column:
    """UTC instant to wall-clock time (``TIMESTAMP_NTZ``) in an IANA zone.

    ``zone`` is a zone name, or a Column of zone names (NULL and
    unknown names give NULL).  Wall time repeats when clocks go back, so sort and filter on the
    instant.  Needs the session zone to be UTC (see ``gaugeflow.session``).
    """
    if isinstance(zone, str):
        zone = F.lit(zone)
    else:
        zone = F.when(F.try_to_timestamp(F.concat(F.lit("2000-01-01 00:00:00 "), zone)).isNotNull(), zone)
    return F.convert_timezone(F.lit("UTC"), zone, _col(ts).cast("timestamp_ntz"))


def parse_log_time(raw: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to six digits, as UTC."""
    raw = _col(raw)
    ok = raw.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
    return F.when(ok, F.try_to_timestamp(F.concat(raw, F.lit("Z"))))
