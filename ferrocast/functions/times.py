"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_microseconds(period))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return trunc(utc_date(timestamp), "week")


def elapsed_microseconds(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
