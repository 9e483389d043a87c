"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the calendar months from date `start` to date `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def trailing_days_window(date_column: str, num_days: int | None) -> WindowSpec:
    """Return a window of `num_days` calendar days through the row's date, or cumulative if None.

    The window is unpartitioned, so use it only on tables aggregated to one row per day.
    """
    frame_start = Window.unboundedPreceding if num_days is None else 1 - num_days
    return Window.orderBy(F.unix_date(date_column)).rangeBetween(
        frame_start, Window.currentRow
    )
