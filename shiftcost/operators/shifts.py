"""Transform raw timesheet rows into shifts with measured durations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.errors import MalformedRecordError
from shiftcost.functions.dates import timestamp_at_second, month_of
from shiftcost.functions.punches import (
    DAY,
    has_both_punches,
    has_invalid_punch,
    second_of_day,
    seconds_between,
)
from shiftcost.operators.columns import evaluate_once
from shiftcost.operators.joins import join_lookup
from shiftcost.operators.spreading import aggregate_with_skew_handling

SHIFT_TIME_COLUMNS = ("date", "start_secs", "measured_secs")


def require_valid_punches(timesheets: DataFrame) -> None:
    """Raise ``MalformedRecordError`` if any punch is malformed. Missing punches are allowed."""
    if invalid_row := timesheets.filter(has_invalid_punch()).first():
        raise MalformedRecordError(
            f"timesheet {invalid_row.timesheet_id} has an invalid punch: "
            f"checkin {invalid_row.checkin!r:.40}, checkout {invalid_row.checkout!r:.40}"
        )


def filter_non_null_date(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null work date."""
    return df.filter(F.col("date").isNotNull())


def filter_non_null_employee_and_date(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``employee_id`` and work date."""
    return filter_non_null_date(df).filter(F.col("employee_id").isNotNull())


def get_active_months(timesheets: DataFrame) -> DataFrame:
    """Return the distinct employee and month pairs in the timesheets."""
    month = month_of("date").alias("month_start")
    return (
        filter_non_null_employee_and_date(timesheets)
        .select("employee_id", month)
        .distinct()
    )


def first_work_date(timesheets: DataFrame) -> Column:
    """Return the earliest work date as a scalar subquery."""
    return timesheets.agg(F.min("date")).scalar()


def last_work_date(timesheets: DataFrame) -> Column:
    """Return the latest work date as a scalar subquery."""
    return timesheets.agg(F.max("date")).scalar()


def arrival_lag_days() -> Column:
    """Return the calendar days from work date to ``received_at``; negative for early arrivals."""
    return F.datediff(F.col("received_at").cast("date"), "date")


def is_late() -> Column:
    """Return whether a row arrived after the day on which the daily job loads its work date."""
    return arrival_lag_days() > 1


def with_measured_duration(timesheets: DataFrame) -> DataFrame:
    """Add the shift duration as ``measured_secs``, which is null unless both punches are valid."""
    duration = seconds_between(second_of_day("checkin"), second_of_day("checkout"))
    return timesheets.withColumn("measured_secs", duration)


def _with_parsed_punches(timesheets: DataFrame) -> DataFrame:
    parsed = evaluate_once(
        timesheets,
        start_secs=second_of_day("checkin"),
        checkout_secs=second_of_day("checkout"),
    )
    duration = seconds_between(F.col("start_secs"), F.col("checkout_secs"))
    return parsed.withColumn("measured_secs", duration)


def get_complete_shifts(timesheets: DataFrame) -> DataFrame:
    """Keep rows with two valid punches; add ``start_secs`` (time of day) and ``measured_secs``."""
    parsed = _with_parsed_punches(timesheets).drop("checkout_secs")
    return parsed.filter(F.col("measured_secs").isNotNull())


def incomplete_shifts(timesheets: DataFrame) -> DataFrame:
    """Return the rows whose duration must be imputed."""
    return timesheets.filter(~has_both_punches())


def with_punch_timestamps(timesheets: DataFrame) -> DataFrame:
    """Return both punches as timestamps on the work date, plus the overnight-adjusted shift end."""
    work_date = F.col("date")
    start = F.col("start_secs")
    duration = F.col("measured_secs")
    return _with_parsed_punches(timesheets).select(
        "timesheet_id",
        "employee_id",
        timestamp_at_second(work_date, start).alias("checkin_ts"),
        timestamp_at_second(work_date, F.col("checkout_secs")).alias("checkout_ts"),
        timestamp_at_second(work_date, start + duration).alias("shift_end_ts"),
        F.when(work_date.isNotNull(), duration).alias("duration_secs"),
    )


def deduplicate_shifts(
    timesheets: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Deduplicate complete shifts by employee, work date, start time and duration."""
    shifts = get_complete_shifts(filter_non_null_employee_and_date(timesheets)).select(
        "employee_id", *SHIFT_TIME_COLUMNS
    )
    sample_source = timesheets if sample_from is None else sample_from
    return aggregate_with_skew_handling(
        shifts,
        shifts.columns,
        lambda df: df.distinct(),
        filter_non_null_employee_and_date(sample_source),
    )


def get_branch_employees(employees: DataFrame) -> DataFrame:
    """Return ``employee_id`` and ``branch_id`` for employees assigned to a branch."""
    return employees.filter(F.col("branch_id").isNotNull()).select(
        "employee_id", "branch_id"
    )


def with_branch(
    timesheets: DataFrame, employees: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Join ``branch_id`` onto the timesheets, dropping rows whose employee has no branch."""
    branch_employees = get_branch_employees(employees)
    return join_lookup(
        timesheets,
        branch_employees,
        ["employee_id"],
        spread_by=["timesheet_id"],
        sample_from=sample_from,
    )


def get_branch_shifts(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the distinct shifts of employees assigned to a branch, with their ``branch_id``."""
    return join_lookup(
        deduplicate_shifts(timesheets),
        get_branch_employees(employees),
        ["employee_id"],
        spread_by=SHIFT_TIME_COLUMNS,
        sample_from=timesheets,
    )


def split_at_midnight(shifts: DataFrame) -> DataFrame:
    """Split shifts into one segment per ``calendar_date``, from ``from_secs`` up to ``to_secs``.

    Zero-length shifts are dropped. A shift that ends at midnight has no segment on the next day.
    """
    start = F.col("start_secs").cast("bigint")
    end = start + F.col("measured_secs")
    day_offsets = F.when(end > DAY, F.lit([0, 1])).otherwise(F.lit([0]))
    midnight = F.col("day_no") * DAY
    return (
        shifts.filter(F.col("measured_secs") > 0)
        .withColumn("day_no", F.explode(day_offsets))
        .withColumns(
            {
                "calendar_date": F.date_add("date", "day_no"),
                "from_secs": F.greatest(start - midnight, F.lit(0)),
                "to_secs": F.least(end - midnight, F.lit(DAY)),
            }
        )
        .drop("day_no")
    )
