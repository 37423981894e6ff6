"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from custpulse.functions.text import ColumnOrName, _col

_MICROS_PER_DAY = 86_400_000_000


def to_date_value(value: str | dt.date) -> dt.date:
    """Accept 'yyyy-MM-dd' text or a date."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_before(run_date: str | dt.date) -> dt.date:
    """The calendar day before ``run_date`` (a driver-side parameter, not data)."""
    return to_date_value(run_date) - dt.timedelta(days=1)


def previous_day(c: ColumnOrName) -> Column:
    """The calendar day before a DATE column (month, year and leap days included)."""
    return F.date_sub(_col(c), 1)


def format_date(c: ColumnOrName, pattern: str = "yyyy-MM-dd") -> Column:
    """Format a DATE column, e.g. 'yyyy-MM-dd' or 'MM-dd-yyyy', zero-padded."""
    return F.date_format(_col(c), pattern)


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a TIMESTAMP instant in UTC, whatever the session zone is."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_in_zone(ts: ColumnOrName, zone: str) -> Column:
    """Calendar date of a TIMESTAMP instant in ``zone``, with its daylight-saving rules."""
    if zone.upper() == "UTC":
        return utc_date(ts)
    # from_utc_timestamp shifts the instant by the zone's offset at that instant, so
    # the UTC day of the shifted value is the local day in `zone`.
    return utc_date(F.from_utc_timestamp(_col(ts), zone))


def timestamp_literal(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time, independent of the session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_literal(value: str | dt.date) -> Column:
    """A DATE literal."""
    return F.lit(to_date_value(value))


def hour_start(ts: ColumnOrName) -> Column:
    """Start of the UTC hour holding the instant."""
    micros = F.unix_micros(_col(ts))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(micros / hour) * hour)
