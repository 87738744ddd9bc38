"""Date and timestamp arithmetic in integer microseconds.

``date_trunc``, ``to_date`` and ``date_format`` interpret timestamps in the session time zone. These functions take
the time zone as an argument instead, so reports do not depend on the session configuration.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.numbers import integer_divide

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a timedelta to microseconds, or a datetime to microseconds since the Unix epoch."""
    duration = value - _EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def floor_to(time_micros: Column, width: int) -> Column:
    return time_micros - F.pmod(time_micros, F.lit(width))


def add_micros(timestamp: Column | str, offset_micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + offset_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_floor(timestamp: Column | str, width: int) -> Column:
    """Floor a timestamp to a bucket of ``width`` microseconds, with buckets aligned to UTC midnight."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), width))


def to_local_micros(timestamp: Column | str, zone: str) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, as microseconds since local 1970-01-01 00:00."""
    return F.unix_micros(F.from_utc_timestamp(timestamp, zone))


def micros_to_timestamp_ntz(time_micros: Column) -> Column:
    """Convert the output of :func:`to_local_micros` to a ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND", time_micros, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return F.concat(timestamp_ntz.cast("string"), F.lit("Z")).cast("timestamp")


def local_day(timestamp: Column | str, zone: str) -> Column:
    return F.date_from_unix_date(
        integer_divide(floor_to(to_local_micros(timestamp, zone), DAY), DAY).cast("int")
    )


def local_hour_of_day(timestamp: Column | str, zone: str) -> Column:
    return integer_divide(
        F.pmod(to_local_micros(timestamp, zone), F.lit(DAY)), HOUR
    ).cast("int")


def format_local_minute(timestamp: Column | str, zone: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in ``zone``."""
    return F.substring_index(
        micros_to_timestamp_ntz(to_local_micros(timestamp, zone)).cast("string"), ":", 2
    )


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(day.cast("string"), "-", 2)


def clamp_to_python_date_range(day: Column) -> Column:
    """Clamp to Python's date range, mapping null to ``date.min``. Sentinel timestamps can be a day out of range."""
    return F.least(
        F.greatest(day, F.expr("DATE '0001-01-01'")), F.expr("DATE '9999-12-31'")
    )


def start_of_day(day: Column | str, zone: str) -> Column:
    """Return the inclusive start timestamp of a local date."""
    return F.to_utc_timestamp(F.timestamp_micros(F.unix_date(day) * DAY), zone)


def end_of_day(day: Column | str, zone: str) -> Column:
    """Return the exclusive end timestamp of a local date."""
    return start_of_day(F.date_add(day, 1), zone)
