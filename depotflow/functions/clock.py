"""Expressions for ``HH:mm:ss`` time strings and wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

CLOCK_PATTERN = r"^([01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def clock_time(text: ColumnOrName) -> Column:
    """Zero-pad a time so that ``8:05:00`` and ``08:05:00`` match as keys. Return null if it is invalid."""
    return F.when(as_column(text).rlike(CLOCK_PATTERN), F.lpad(text, 8, "0"))


def clock_hour(clock: ColumnOrName) -> Column:
    return F.substring(clock, 1, 2).cast("int")


def clock_seconds(clock: ColumnOrName) -> Column:
    """Convert a time string to seconds since midnight."""
    minutes, seconds = (F.substring(clock, start, 2).cast("int") for start in (4, 7))
    return clock_hour(clock) * SECONDS_PER_HOUR + minutes * 60 + seconds


def wrap_seconds(difference: Column) -> Column:
    """Wrap a time difference into [-43200, 43200) seconds to handle midnight rollover."""
    return (
        F.pmod(difference + SECONDS_PER_DAY // 2, F.lit(SECONDS_PER_DAY))
        - SECONDS_PER_DAY // 2
    )


def add_seconds(start: ColumnOrName, seconds: Column | int) -> Column:
    """Add ``seconds`` to a wall-clock timestamp. A date is treated as midnight at the start of that day."""
    return F.timestamp_add(
        "SECOND", F.lit(seconds), as_column(start).cast("timestamp_ntz")
    )


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return add_seconds(
        as_column(timestamp).cast("date"), F.hour(timestamp) * SECONDS_PER_HOUR
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole wall-clock seconds since 1970-01-01 00:00:00."""
    return (as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "bigint"
    )


def to_hours(seconds: Column) -> Column:
    return seconds.cast("double") / SECONDS_PER_HOUR


def am_pm_label(hour: Column) -> Column:
    """Map an hour to its dispatch shift label, ``AM`` or ``PM``."""
    return F.when(hour < 12, "AM").otherwise("PM")
