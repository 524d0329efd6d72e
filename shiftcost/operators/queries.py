"""Each step of the full refresh and the daily job as a query over a directory of input tables.

The jobs fuse these steps into a few stages. Run individually, they trace the lineage of a published
metric from the raw rows to the rate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.functions.dates import compact_date, parse_date, year_month
from shiftcost.functions.punches import HOUR
from shiftcost.functions.rounding import round_scaled, sum_hours
from shiftcost.operators import facts, rates, run_dates, shifts, snapshots
from shiftcost.operators.facts import DAILY_ROUNDING, FULL_ROUNDING
from shiftcost.operators.joins import join_calendar
from shiftcost.operators.snapshots import (
    LAST_30_DAYS,
    MONTH_TO_DATE,
    RateWindow,
    TrailingDays,
)
from shiftcost.periods import parse_run_date
from shiftcost.sources.tables import InputTables

RUN_DATE = "2020-02-11"

_SHIFT_KEY = ("timesheet_id", "employee_id", "date")
_BRANCH_MONTH = ["year_month", "branch_id"]


def _select_shift_records(tables: InputTables) -> DataFrame:
    return tables.timesheets.select(*schemas.SHIFT_RECORDS.names)


def _get_previous_day_records(tables: InputTables, run_date: str) -> DataFrame:
    return snapshots.filter_to_window(
        _select_shift_records(tables), TrailingDays(1), parse_run_date(run_date)
    )


def _get_matched_shifts(tables: InputTables) -> DataFrame:
    return facts.join_employees(
        shifts.with_measured_duration(tables.timesheets), tables.employees
    )


def _build_full_fact(tables: InputTables) -> DataFrame:
    return facts.full_fact(tables.timesheets, tables.employees)


def _build_window_fact(
    tables: InputTables, window: RateWindow, run_date: str
) -> DataFrame:
    timesheets = snapshots.filter_to_window(
        tables.timesheets, window, parse_run_date(run_date)
    )
    return facts.daily_fact(timesheets, tables.employee_export).select(
        *schemas.DAILY_FACT.names
    )


# Dates and date keys


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each employee's join and resign dates; null unless a valid yyyy-MM-dd date."""
    parsed = (
        parse_date(F.col(name)).alias(name) for name in ("join_date", "resign_date")
    )
    return InputTables(spark, data_dir).employees.select("employee_id", *parsed)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's year and month as stored in the daily fact table."""
    return facts.with_calendar_parts(
        InputTables(spark, data_dir).timesheets.select(*_SHIFT_KEY)
    )


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's month and day keys, and the key of the run that exports it."""
    return InputTables(spark, data_dir).timesheets.select(
        *_SHIFT_KEY,
        year_month("date").alias("year_month"),
        F.col("date").cast("string").alias("day_key"),
        compact_date(F.date_add("date", 1)).alias("run_key"),
    )


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and window bounds for each run date that has rows to load."""
    row_counts = (
        shifts.filter_non_null_date(InputTables(spark, data_dir).timesheets)
        .groupBy(F.date_add("date", 1).alias("run_date"))
        .agg(F.count("*").alias("row_count"))
    )
    return run_dates.with_window_bounds(row_counts)


def run_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each requested range into run dates with window bounds, or a rejection reason."""
    return run_dates.run_date_spine(InputTables(spark, data_dir).run_requests)


# Filtering shifts and computing durations


def filter_previous_day(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return the timesheet rows that a daily run loads: those dated the day before ``run_date``."""
    return _get_previous_day_records(InputTables(spark, data_dir), run_date)


def filter_complete_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timesheet rows with two valid punches."""
    records = _select_shift_records(InputTables(spark, data_dir))
    return shifts.get_complete_shifts(records).select(*records.columns)


def filter_missing_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timesheet rows with a missing or malformed punch."""
    return shifts.incomplete_shifts(_select_shift_records(InputTables(spark, data_dir)))


def punch_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's punches as timestamps, with the shift's actual end time and duration."""
    return shifts.with_punch_timestamps(InputTables(spark, data_dir).timesheets)


def shift_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shift durations in seconds, wrapping at midnight; null without two valid punches."""
    return shifts.with_measured_duration(
        _select_shift_records(InputTables(spark, data_dir))
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measured shift's hours under the three rounding modes that the jobs use."""
    seconds = F.col("measured_secs")
    return shifts.get_complete_shifts(InputTables(spark, data_dir).timesheets).select(
        "timesheet_id",
        seconds,
        FULL_ROUNDING.hours(seconds).alias("hours_half_up"),
        DAILY_ROUNDING.hours(seconds).alias("hours_binary"),
        round_scaled(seconds / HOUR).alias("hours_scaled"),
    )


# Joining employees and imputing durations


def join_employees_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join branch and salary from the keyed table, dropping shifts of unknown employees."""
    tables = InputTables(spark, data_dir)
    return facts.join_employees(_select_shift_records(tables), tables.employees)


def join_employees_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join branch and salary from the export. Duplicate export ids fan out the shift."""
    tables = InputTables(spark, data_dir)
    return facts.join_export(_select_shift_records(tables), tables.employee_export)


def daily_mean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-date mean that each job uses to impute missing durations."""
    tables = InputTables(spark, data_dir)
    return facts.compare_daily_means(tables.timesheets, tables.employees)


def batch_mean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean shift duration of each daily batch, before the employee join."""
    return facts.daily_means(
        shifts.with_measured_duration(InputTables(spark, data_dir).timesheets),
        DAILY_ROUNDING,
    )


def join_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shift of a known employee to the mean duration for its date."""
    joined = facts.join_daily_means(
        _get_matched_shifts(InputTables(spark, data_dir)), FULL_ROUNDING
    )
    return joined.select(*_SHIFT_KEY, "measured_secs", "mean_secs")


def impute_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's duration in the full refresh, before and after imputation."""
    fact = _build_full_fact(InputTables(spark, data_dir))
    return fact.select(*_SHIFT_KEY, "measured_secs", "work_duration_secs")


def union_measured_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily job's measured and imputed shifts, labelled by ``origin``."""
    records = shifts.filter_non_null_date(InputTables(spark, data_dir).timesheets)
    measured = shifts.get_complete_shifts(records)
    means = facts.daily_means(measured, DAILY_ROUNDING)
    imputed = join_calendar(shifts.incomplete_shifts(records), means, "date", "left")

    def select_with_origin(df: DataFrame, seconds_col: str, origin: str) -> DataFrame:
        duration = F.col(seconds_col).cast("double").alias("work_duration_secs")
        return df.select(*_SHIFT_KEY, duration, F.lit(origin).alias("origin"))

    return select_with_origin(measured, "measured_secs", "measured").unionByName(
        select_with_origin(imputed, "mean_secs", "imputed")
    )


def work_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's hours in the full refresh, rounded before aggregation."""
    fact = _build_full_fact(InputTables(spark, data_dir))
    return fact.select(*_SHIFT_KEY, "work_duration_secs", "work_hours")


# From the full fact table to the monthly report


def hours_by_branch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum work hours by month and branch."""
    fact = rates.filter_non_null_branch(
        shifts.filter_non_null_date(_build_full_fact(InputTables(spark, data_dir)))
    )
    month = year_month("date").alias("year_month")
    return fact.groupBy(month, "branch_id").agg(sum_hours().alias("work_hours"))


def distinct_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's payroll roster: the distinct employees with a shift in that month."""
    roster = rates.build_monthly_roster(_build_full_fact(InputTables(spark, data_dir)))
    return rates.format_year_month(roster).drop("work_hours")


def payroll_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum roster salaries by month and branch."""
    roster = rates.filter_non_null_branch(distinct_roster(spark, data_dir))
    return roster.groupBy(*_BRANCH_MONTH).agg(F.sum("monthly_salary").alias("salary"))


def join_hours_payroll_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join separately aggregated payroll and hours on month and branch."""
    hours = hours_by_branch_month(spark, data_dir)
    return payroll_by_branch(spark, data_dir).join(hours, _BRANCH_MONTH)


def coalesce_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join non-null payroll and hours, coalescing the month and branch keys."""
    payroll = payroll_by_branch(spark, data_dir).dropna()
    return payroll.join(
        hours_by_branch_month(spark, data_dir).dropna(), _BRANCH_MONTH, "full"
    )


def salary_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly report directly from the inputs, without materializing anything."""
    return rates.monthly_report(_build_full_fact(InputTables(spark, data_dir)))


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the monthly report in its published order: by month, then branch."""
    return salary_per_hour(spark, data_dir).orderBy(*_BRANCH_MONTH)


# From the daily fact table to a snapshot


def filter_month_to_date(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return the fact rows for a run's month-to-date snapshot."""
    return _build_window_fact(InputTables(spark, data_dir), MONTH_TO_DATE, run_date)


def filter_last_30_days(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return the fact rows for a run's last-30-days snapshot."""
    return _build_window_fact(InputTables(spark, data_dir), LAST_30_DAYS, run_date)


def hours_by_branch(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Sum each branch's hours over the 30 days before a run; 0 if all are null."""
    fact = rates.filter_non_null_branch(filter_last_30_days(spark, data_dir, run_date))
    return fact.groupBy("branch_id").agg(
        F.zeroifnull(sum_hours()).alias("l30d_work_hours")
    )


def join_hours_payroll_branch(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Join each branch's separately aggregated payroll and hours for the 30 days before a run."""
    roster = rates.build_roster(filter_last_30_days(spark, data_dir, run_date))
    payroll = F.zeroifnull(F.sum("monthly_salary")).alias("monthly_salary")
    hours = hours_by_branch(spark, data_dir, run_date)
    return roster.groupBy("branch_id").agg(payroll).join(hours, "branch_id")


def stamp_snapshot(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Add the run date and the window's start and end dates to the 30-day branch totals."""
    totals = join_hours_payroll_branch(spark, data_dir, run_date)
    return snapshots.with_snapshot_metadata(
        totals, LAST_30_DAYS, parse_run_date(run_date)
    )
