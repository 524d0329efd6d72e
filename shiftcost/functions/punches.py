"""Parse clock punches such as ``08:30:00`` or ``8:5:9``. Malformed values count as missing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# A 24-hour H:M:S time with one or two ASCII digits per field and no surrounding characters.
PUNCH_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"
# Fast path for the common HH:MM:SS format, since every job spends much of its time parsing punches.
# It matches without backtracking and is parsed with a single cast.
_PADDED_PATTERN = r"\A[0-2][0-9]:[0-5][0-9]:[0-5][0-9]\z"


def is_punch(text: Column) -> Column:
    """Check whether the text is a valid punch; null for null input."""
    return (text.rlike(_PADDED_PATTERN) & (text < "24")) | text.rlike(PUNCH_PATTERN)


def second_of_day(column: str) -> Column:
    """Parse the named column into seconds since midnight; null unless it is a valid punch.

    Replacing each colon with three zeros turns a zero-padded punch into a base-100,000 number.
    Taking it modulo (100,000 - 60) gives the value of the same digits in base 60.
    """
    hour, minute, second = (
        f"try_cast(split_part({column}, ':', {n}) AS int)" for n in (1, 2, 3)
    )
    return F.expr(f"""CASE
        WHEN {column} RLIKE r'{_PADDED_PATTERN}' AND {column} < '24' THEN
            int(try_cast(replace({column}, ':', '000') AS bigint) % 99940)
        WHEN {column} RLIKE r'{PUNCH_PATTERN}' THEN
            {hour} * {HOUR} + {minute} * {MINUTE} + {second}
        END""")


def seconds_between(start_secs: Column, end_secs: Column) -> Column:
    """Return the duration in seconds (0 to 86399); an end before the start is on the next day."""
    return F.pmod(end_secs - start_secs, F.lit(DAY)).cast("bigint")


def clock_angle(seconds: Column) -> Column:
    """Convert a time of day to radians, so times on either side of midnight are close together."""
    return seconds * (math.tau / DAY)


def has_both_punches() -> Column:
    """Check whether a timesheet row has a valid check-in and check-out; never null."""
    return F.coalesce(
        is_punch(F.col("checkin")) & is_punch(F.col("checkout")), F.lit(False)
    )


def has_invalid_punch() -> Column:
    """Check whether a timesheet row has a non-null but malformed punch; never null."""
    return F.coalesce(
        ~is_punch(F.col("checkin")) | ~is_punch(F.col("checkout")), F.lit(False)
    )
