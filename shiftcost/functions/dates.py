"""Dates, calendar keys and wall-clock timestamps.

No expression uses a time-zone-aware timestamp, so daylight saving time cannot affect results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftcost.functions.punches import DAY, HOUR

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text: Column, pattern: str = ISO_DATE_PATTERN) -> Column:
    """Parse a date; null unless it fully matches ``pattern`` and is valid, in year 1 or later."""
    return F.when(text.rlike(rf"\A(?!0000){pattern}\z"), text.try_cast("date"))


def month_of(date: Column | str) -> Column:
    """Truncate a date to the first of its month, a cheap grouping key."""
    return F.trunc(date, "month")


def week_of(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def year_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(F.to_date(date).cast("string"), "-", 2)


def compact_date(date: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``, as used to label a run's files."""
    return F.replace(F.to_date(date).cast("string"), F.lit("-"))


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive; null for an empty range."""
    return F.when(start <= end, F.sequence(start, end))


def timestamp_at_second(date: Column, seconds: Column) -> Column:
    """Return the wall-clock timestamp ``seconds`` after the start of ``date``."""
    return F.timestamp_add("SECOND", seconds, date.cast("timestamp_ntz"))


def hour_of(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_at_second(timestamp.cast("date"), F.hour(timestamp) * HOUR)


def to_clock_seconds(date: Column, seconds: Column) -> Column:
    """Convert a date and an offset in seconds to wall-clock seconds since 1970-01-01."""
    return F.unix_date(date).cast("bigint") * DAY + seconds


def from_clock_seconds(seconds: Column) -> Column:
    """Convert the result of :func:`to_clock_seconds` back to a wall-clock timestamp."""
    return timestamp_at_second(F.date_from_unix_date(F.lit(0)), seconds)
