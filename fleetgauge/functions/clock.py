"""Date and time arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers are independent of that zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def time_literal(moment: datetime | None) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def utc_date(ts: Column) -> Column:
    """Return the calendar date of ``ts``."""
    return ts.cast("date")


def day_start(moment: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return moment.cast("date").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return day_start(ts) + F.hour(ts) * F.lit(HOUR)


def week_start(ts: Column) -> Column:
    """Return the Monday on or before the date of ``ts``."""
    return F.date_sub(utc_date(ts), F.weekday(utc_date(ts)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return _interval_to_seconds(end - start).cast("double")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return (_interval_to_seconds(end - start) * 1_000_000).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Convert ``ts`` to microseconds since the Unix epoch."""
    return micros_between(time_literal(EPOCH), ts)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; the inverse of :func:`epoch_micros`."""
    return time_literal(EPOCH) + micros * F.lit(MICROSECOND)


def to_zoned_timestamp(ts: Column) -> Column:
    """Return the same instant as a zoned ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(ts))


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18,6)")
