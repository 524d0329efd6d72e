"""Detect likely shared badges: employee ids with an implausible share of a month's shifts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.dates import month_of
from shiftcost.operators.joins import join_calendar
from shiftcost.operators.rates import format_year_month
from shiftcost.operators.shifts import filter_non_null_employee_and_date


def find_heavy_hitters(
    timesheets: DataFrame, share: float, tolerance: float
) -> DataFrame:
    """Return the ids that account for at least ``share - tolerance`` of a month's rows.

    The counts are exact. Map-side aggregation reduces a shared badge to one row per task before
    the shuffle, and the monthly totals reuse that shuffle.
    """
    counts = (
        filter_non_null_employee_and_date(timesheets)
        .groupBy(month_of("date").alias("month_start"), "employee_id")
        .agg(F.count("*").alias("estimated_rows"))
    )
    monthly_totals = counts.groupBy("month_start").agg(
        F.sum("estimated_rows").alias("month_rows")
    )
    return format_year_month(
        join_calendar(counts, monthly_totals, "month_start")
        .filter(F.col("estimated_rows") >= F.col("month_rows") * (share - tolerance))
        .select("month_start", "employee_id", "month_rows", "estimated_rows")
    )
