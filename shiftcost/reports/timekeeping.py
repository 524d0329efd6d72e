"""Timekeeping reports on late starts and the impact of punch rounding."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import month_of
from shiftcost.functions.punches import DAY, HOUR, MINUTE, second_of_day
from shiftcost.operators.rates import format_year_month
from shiftcost.operators.shifts import (
    filter_non_null_employee_and_date,
    get_branch_shifts,
)

# A start further than this from the usual time counts as a different shift, not a late start.
DIFFERENT_SHIFT_THRESHOLD_SECS = 3 * HOUR


def summarize_late_starts(timesheets: DataFrame, grace_minutes: int) -> DataFrame:
    """Summarize late starts per month and employee, relative to the employee's usual start time.

    No schedule is available, so the usual start is the median of each day's first check-in. It is
    computed on offsets from the most frequent start hour to handle wraparound at midnight. Rows are
    pre-aggregated to one per day, which bounds the window partition size even for shared badges.
    """
    start = F.col("start")
    delay = F.col("delay")
    employee_window = Window.partitionBy("employee_id")
    modal_hour = F.mode(start - start % HOUR, deterministic=True).over(employee_window)
    offset = F.pmod(start - F.col("anchor") + DAY // 2, F.lit(DAY)) - DAY // 2
    is_other_shift = F.abs(delay) > DIFFERENT_SHIFT_THRESHOLD_SECS
    is_late = (delay > grace_minutes * MINUTE) & ~is_other_shift
    return format_year_month(
        filter_non_null_employee_and_date(timesheets)
        .groupBy("employee_id", "date")
        .agg(F.min(second_of_day("checkin")).alias("start"))
        .dropna(subset="start")
        .withColumn("anchor", modal_hour)
        .withColumn("delay", offset - F.median(offset).over(employee_window))
        .withColumn("usual_start_secs", F.pmod(start - delay, F.lit(DAY)))
        .groupBy(
            month_of("date").alias("month_start"), "employee_id", "usual_start_secs"
        )
        .agg(
            F.count("*").alias("days"),
            F.count_if(is_other_shift).alias("other_shift_days"),
            F.count_if(is_late).alias("late_days"),
            F.zeroifnull(F.sum(F.when(is_late, delay))).alias("late_secs"),
        )
    )


def compute_rounding_impact(
    timesheets: DataFrame, employees: DataFrame, minutes: int
) -> DataFrame:
    """Compute the impact of rounding punches to the nearest ``minutes``, per month and branch.

    Rounding is fair only if it is neutral for each employee, so time gained and lost is netted per
    employee and month before being summed by branch. Punches are rounded half up.
    """

    def round_punch(punch_secs: Column) -> Column:
        interval_secs = minutes * MINUTE
        return (
            F.floor((punch_secs + interval_secs // 2) / interval_secs) * interval_secs
        )

    start = F.col("start_secs")
    duration = F.col("measured_secs")
    gain = F.col("gain")
    employee_totals = (
        get_branch_shifts(timesheets, employees)
        .withColumn(
            "gain", round_punch(start + duration) - round_punch(start) - duration
        )
        .groupBy(month_of("date").alias("month_start"), "branch_id", "employee_id")
        .agg(F.sum(duration).alias("measured_secs"), F.sum(gain).alias("gain"))
    )
    return format_year_month(
        employee_totals.groupBy("month_start", "branch_id").agg(
            F.count("*").alias("employee_count"),
            F.count_if(gain < 0).alias("employees_losing"),
            F.sum(duration).alias("measured_secs"),
            F.sum(F.greatest(gain, F.lit(0))).alias("gained_secs"),
            F.sum(F.greatest(-gain, F.lit(0))).alias("lost_secs"),
        )
    )
