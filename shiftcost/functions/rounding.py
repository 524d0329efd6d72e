"""Rounding to two decimal places, and the sums and ratios built on it.

Hours are rounded per shift, and one duration in 36 falls exactly between two hundredths of an hour,
so the rounding mode affects every total: 29,250 seconds is 8.13 hours with half-up and 8.12 with
half-even. Totals are summed as integer hundredths, so they do not depend on row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplying by 2**27 + 1 splits a double into two halves of at most 26 bits (Dekker, 1971).
_SPLITTER = float(2**27 + 1)


def hundredths(value: Column) -> Column:
    """Convert a double already rounded to two decimals to exact integer hundredths."""
    return F.rint(value * 100).cast("bigint")


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative integers exactly, rounding half-up to hundredths; null for divisor 0."""
    divisor = F.nullif(divisor, F.lit(0))
    quotient = F.call_function("div", dividend, divisor)
    fraction = F.call_function("div", dividend % divisor * 200 + divisor, divisor * 2)
    return (quotient * 100 + fraction) / 100


def round_scaled(value: Column) -> Column:
    """Multiply by 100 in doubles, round half-even and divide again, as ``numpy.round`` does."""
    return F.rint(value * 100) / 100


def round_binary(value: Column) -> Column:
    """Round a double by its exact binary value, ties to even, as Python's ``round`` does.

    Multiplying by 100 can produce a tie where the exact product has none. The floating-point
    error of that multiplication is recovered exactly, and its sign breaks such false ties.
    """
    scaled = value * 100
    high = value * _SPLITTER - (value * _SPLITTER - value)
    error = (high * 100 - scaled) + (value - high) * 100
    correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) / 2
    ).otherwise(0.0)
    return F.rint(scaled + correction) / 100


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Limit a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def sum_hours(hours: Column | str = "work_hours") -> Column:
    """Return the exact sum of hours already rounded to two decimals; null if there are none."""
    return F.sum(hundredths(F.col(hours) if isinstance(hours, str) else hours)) / 100


def hourly_rate(pay: Column, hours: Column) -> Column:
    """Compute pay per hour, rounded half-even; null if either input is null or hours is 0.

    Both operands are scaled to integers before a single division, which preserves exact ties.
    """
    return F.rint(F.try_divide(pay.cast("double") * 10000, hundredths(hours))) / 100
