"""Timestamp expressions that use UTC calendar boundaries regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import pmod, timestamp_micros, unix_micros

HOUR_MICROS = 3_600_000_000
WEEK_MICROS = 7 * 24 * HOUR_MICROS
_FIRST_MONDAY_MICROS = 4 * 24 * HOUR_MICROS


def period_start(timestamp: Column, minutes: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC tumbling window of length ``minutes``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, minutes * HOUR_MICROS // 60))


def week_end(timestamp: Column) -> Column:
    """Return the first Monday 00:00 UTC strictly after ``timestamp``."""
    micros = unix_micros(timestamp)
    week_offset = pmod(micros - _FIRST_MONDAY_MICROS, WEEK_MICROS)
    return timestamp_micros(micros - week_offset + WEEK_MICROS)


def is_later_by_more_than(end: Column, start: Column, hours: int) -> Column:
    """Return whether the time elapsed from ``start`` to ``end`` exceeds ``hours``."""
    return unix_micros(end) - unix_micros(start) > hours * HOUR_MICROS
