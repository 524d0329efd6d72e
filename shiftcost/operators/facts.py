"""The timesheet fact table: every shift with its branch, salary, duration and hours.

A shift without two valid punches is imputed with the mean duration for its date, across all
branches. The full refresh and the daily job use different rules and produce different results:

===================  ===============================  =====================================
                     full refresh                     daily job
===================  ===============================  =====================================
personnel source     keyed table                      export, which may have duplicate ids
unknown employee     dropped, also from the mean      kept, with null branch and salary
rounding             half-up, in exact arithmetic     half-even, in doubles
===================  ===============================  =====================================
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.punches import HOUR
from shiftcost.functions.rounding import (
    divide_half_up,
    hundredths,
    round_binary,
    round_scaled,
)
from shiftcost.operators.joins import (
    fits_broadcast,
    join_calendar,
    join_lookup,
    join_non_unique_lookup,
)
from shiftcost.operators.shifts import filter_non_null_date, with_measured_duration
from shiftcost.operators.versions import get_latest_timesheets
from shiftcost.sources.scratch import Scratch


@dataclass(frozen=True)
class RoundingPolicy:
    """A job's rounding rules for computing mean durations and converting seconds to hours."""

    mean: Callable[[Column, Column], Column]
    hours: Callable[[Column], Column]

    def mean_of(self, seconds: Column) -> Column:
        """Return an aggregate expression for the rounded mean of the non-null ``seconds``."""
        return self.mean(F.sum(seconds), F.count(seconds))


FULL_ROUNDING = RoundingPolicy(
    mean=divide_half_up,
    hours=lambda seconds: divide_half_up(hundredths(seconds), F.lit(HOUR * 100)),
)
DAILY_ROUNDING = RoundingPolicy(
    mean=lambda total, count: round_scaled(F.try_divide(total, count)),
    hours=lambda seconds: round_binary(seconds / HOUR),
)


def _select_pay_columns(personnel: DataFrame) -> DataFrame:
    return personnel.select(
        "employee_id", "branch_id", F.col("salary").alias("monthly_salary")
    )


def join_employees(
    shifts: DataFrame, employees: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Join ``branch_id`` and ``monthly_salary`` from the keyed table, dropping unmatched shifts."""
    pay_lookup = _select_pay_columns(employees)
    return join_lookup(
        shifts,
        pay_lookup,
        ["employee_id"],
        spread_by=["timesheet_id"],
        sample_from=sample_from,
    )


def join_export(
    shifts: DataFrame, export: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Left join branch and salary from the export. Duplicate export ids fan out the shift."""
    return join_non_unique_lookup(
        shifts,
        _select_pay_columns(export),
        ["employee_id"],
        spread_by=["timesheet_id"],
        sample_from=sample_from,
    )


def daily_means(shifts: DataFrame, rounding: RoundingPolicy) -> DataFrame:
    """Compute ``mean_secs`` for each work date; null if the date has no measured shifts."""
    mean = rounding.mean_of(F.col("measured_secs"))
    return filter_non_null_date(shifts).groupBy("date").agg(mean.alias("mean_secs"))


def join_daily_means(shifts: DataFrame, rounding: RoundingPolicy) -> DataFrame:
    """Join each date's ``mean_secs``. A window would shuffle all of a date's rows to one task."""
    return join_calendar(shifts, daily_means(shifts, rounding), "date", "left")


def fill_durations(shifts: DataFrame, rounding: RoundingPolicy) -> DataFrame:
    """Add ``work_duration_secs`` and ``work_hours``, imputing the daily mean where unmeasured."""
    return (
        join_daily_means(shifts, rounding)
        .withColumn("work_duration_secs", F.coalesce("measured_secs", "mean_secs"))
        .withColumn("work_hours", rounding.hours(F.col("work_duration_secs")))
    )


def with_calendar_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the ``year`` and ``month`` numbers of a date column."""
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def full_fact(
    timesheets: DataFrame, employees: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Build the full-refresh fact table: join the keyed employees, then impute durations.

    The means reuse the join's shuffle only if the consumer reads the same few columns. A job that
    writes the whole table passes ``scratch`` so that shifts are still parsed and shuffled once.
    """
    matched = join_employees(with_measured_duration(timesheets), employees)
    if scratch and not fits_broadcast(_select_pay_columns(employees)):
        matched = scratch.keep(matched.drop("received_at"))
    return fill_durations(matched, FULL_ROUNDING)


def corrected_fact(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Build the full-refresh fact table from the latest version of each shift record."""
    latest = with_measured_duration(get_latest_timesheets(timesheets))
    matched = join_employees(latest, employees, sample_from=timesheets)
    return fill_durations(matched, FULL_ROUNDING)


def daily_fact(timesheets: DataFrame, export: DataFrame) -> DataFrame:
    """Build the daily fact table for every input date: impute durations, then join the export.

    Dates are independent of each other, so filter ``timesheets`` by date to build a subset.
    """
    imputed = fill_durations(
        with_measured_duration(filter_non_null_date(timesheets)), DAILY_ROUNDING
    )
    return join_export(with_calendar_parts(imputed), export, sample_from=timesheets)


def condensed_daily_fact(timesheets: DataFrame, export: DataFrame) -> DataFrame:
    """Build a compact daily fact table with the same payroll and hours totals per branch.

    The export is pre-aggregated by employee and branch, and hours are weighted by the row count.
    This avoids join fan-out on heavily duplicated ids in reports that only need totals.
    """
    export_agg = export.groupBy("employee_id", "branch_id").agg(
        F.sum_distinct("salary").alias("monthly_salary"), F.count("*").alias("copies")
    )
    imputed = fill_durations(
        with_measured_duration(filter_non_null_date(timesheets)), DAILY_ROUNDING
    )
    joined = join_lookup(
        imputed,
        export_agg,
        ["employee_id"],
        spread_by=["timesheet_id"],
        sample_from=timesheets,
    )
    weighted_hours = (F.col("work_hours") * F.col("copies")).alias("work_hours")
    return joined.select(
        "employee_id", "branch_id", "monthly_salary", "date", weighted_hours
    )


def compare_daily_means(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Compare each date's mean in the daily job (all shifts) and full refresh (known employees)."""
    known_ids = employees.select("employee_id", F.lit(True).alias("known"))
    shifts = join_lookup(
        with_measured_duration(filter_non_null_date(timesheets)),
        known_ids,
        ["employee_id"],
        "left",
        spread_by=["timesheet_id"],
    )
    all_secs = F.col("measured_secs")
    known_secs = F.when(F.col("known"), all_secs)
    return shifts.groupBy("date").agg(
        F.count(all_secs).alias("shifts_all"),
        DAILY_ROUNDING.mean_of(all_secs).alias("mean_secs_all"),
        F.count(known_secs).alias("shifts_known"),
        FULL_ROUNDING.mean_of(known_secs).alias("mean_secs_known"),
    )
