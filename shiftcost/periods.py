"""Run dates and date ranges. Jobs take the date as a parameter and never read the system clock."""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftcost.errors import RunDateError

RUN_DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def parse_run_date(value: date | str) -> date:
    """Parse and validate a year-month-day date. Zero padding is optional for month and day."""
    text = str(value)
    if not re.fullmatch(RUN_DATE_PATTERN, text):
        raise RunDateError(f"{value!r} is not a date of the form yyyy-mm-dd")
    try:
        return date(*map(int, text.split("-")))
    except ValueError as error:
        raise RunDateError(f"{value!r} is not a real date: {error}") from None


def add_days(day: date, days: int) -> date:
    """Add days, clamping to ``date.min`` and ``date.max`` so sentinel dates do not overflow."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def month_label(day: date) -> str:
    """Format the date's month as ``yyyy-MM``."""
    return f"{day.year:04}-{day.month:02}"


@dataclass(frozen=True)
class DateRange(Collection):
    """An inclusive range of dates from ``first`` through ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise RunDateError(
                f"the range ends on {self.last}, before its start {self.first}"
            )

    @classmethod
    def parse(cls, first: date | str, last: date | str) -> "DateRange":
        return cls(parse_run_date(first), parse_run_date(last))

    def shifted(self, days: int) -> "DateRange":
        return DateRange(add_days(self.first, days), add_days(self.last, days))

    def __contains__(self, day: object) -> bool:
        return isinstance(day, date) and self.first <= day <= self.last

    def __iter__(self) -> Iterator[date]:
        return (add_days(self.first, offset) for offset in range(len(self)))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1


def dates_around(
    dates: Iterable[date], first_offset: int, last_offset: int
) -> Collection[date]:
    """Return every date that is ``first_offset`` to ``last_offset`` days after any of ``dates``."""
    if isinstance(dates, DateRange):
        return DateRange(
            add_days(dates.first, first_offset), add_days(dates.last, last_offset)
        )
    offsets = range(first_offset, last_offset + 1)
    return {add_days(day, offset) for day in dates for offset in offsets}


# Dates skipped by the Julian-to-Gregorian cutover. A mistyped date can fall in this gap, where both
# ``lit`` and Parquet predicate pushdown would interpret it as a later date.
_GREGORIAN_CUTOVER_GAP = DateRange(date(1582, 10, 5), date(1582, 10, 14))


def date_literal(day: date) -> Column:
    """Return a date literal that is correct even within the Gregorian cutover gap."""
    return F.expr(f"DATE '{day}'")


def build_date_predicate(column: str, dates: Collection[date | None]) -> Column:
    """Build a date filter that supports predicate pushdown. ``None`` in ``dates`` matches null."""
    is_range = isinstance(dates, DateRange)
    literal_dates = (
        (dates.first, dates.last) if is_range else sorted(filter(None, dates))
    )
    can_push_down = not any(day in _GREGORIAN_CUTOVER_GAP for day in literal_dates)
    column_sql = f"`{column}`" if can_push_down else f"date_add(`{column}`, 0)"
    literals = [f"DATE '{day}'" for day in literal_dates]
    if is_range:
        return F.expr(f"{column_sql} BETWEEN {' AND '.join(literals)}")
    in_predicate = (
        F.expr(f"{column_sql} IN ({', '.join(literals)})") if literals else F.lit(False)
    )
    return in_predicate | F.col(column).isNull() if None in dates else in_predicate


def received_before(cutoff: date | datetime | str) -> Column:
    """Return whether a row arrived before a wall-clock ``cutoff``. A date means 00:00 that day."""
    return F.col("received_at") < F.lit(str(cutoff)).cast("timestamp_ntz")
