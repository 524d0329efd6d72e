"""Query entry points that build each report from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shiftcost.operators.facts import condensed_daily_fact, corrected_fact, full_fact
from shiftcost.operators.personnel import filter_effective_changes, to_opening_records
from shiftcost.operators.rates import monthly_report
from shiftcost.operators.shifts import last_work_date
from shiftcost.operators.snapshots import LAST_30_DAYS
from shiftcost.periods import DateRange
from shiftcost.reports import bridges, cost, timekeeping, workforce, working_time
from shiftcost.reports.retroactive_pay import compute_pay_differences
from shiftcost.sources.csv_input import (
    EMPLOYEE_LAYOUT,
    TIMESHEET_LAYOUT,
    parse_and_validate_lines,
)
from shiftcost.sources.scratch import materialize
from shiftcost.sources.tables import InputTables


def _build_full_fact(tables: InputTables) -> DataFrame:
    return full_fact(tables.timesheets, tables.employees)


def _build_personnel_log(tables: InputTables) -> DataFrame:
    return to_opening_records(tables.employees).unionByName(
        filter_effective_changes(tables.employee_changes)
    )


def employee_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary, days worked, hours and salary per hour for each employee and month."""
    return cost.compute_employee_monthly_rates(
        _build_full_fact(InputTables(spark, data_dir))
    )


def hourly_salary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rates with shift records deduplicated to their latest version."""
    tables = InputTables(spark, data_dir)
    return monthly_report(corrected_fact(tables.timesheets, tables.employees))


def hourly_salary_effective_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rates using the branch and salary in effect on each shift date."""
    tables = InputTables(spark, data_dir)
    return cost.compute_effective_dated_rates(
        tables.timesheets, _build_personnel_log(tables)
    )


def hourly_salary_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rates with salaries prorated for hires, leavers and an incomplete month."""
    tables = InputTables(spark, data_dir)
    return cost.compute_prorated_rates(
        _build_full_fact(tables), tables.employees, last_work_date(tables.timesheets)
    )


def hourly_salary_with_overtime(
    spark: SparkSession, data_dir: str, limit_hours: float = 40.0, premium: float = 1.5
) -> DataFrame:
    """Return each branch's cost per hour if overtime were paid, using the latest records."""
    tables = InputTables(spark, data_dir)
    fact = corrected_fact(tables.timesheets, tables.employees)
    return cost.compute_rates_with_overtime(fact, limit_hours, premium)


def hourly_salary_with_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rates for regular staff and for seasonal staff parsed from raw CSV lines."""
    tables = InputTables(spark, data_dir)
    seasonal_shifts = parse_and_validate_lines(
        tables.timesheet_lines, TIMESHEET_LAYOUT
    ).filter("accepted")
    seasonal_employees = parse_and_validate_lines(
        tables.employee_lines, EMPLOYEE_LAYOUT
    ).filter("accepted")
    return cost.compute_rates_by_staff_group(
        regular=condensed_daily_fact(tables.timesheets, tables.employee_export),
        seasonal=condensed_daily_fact(
            materialize(seasonal_shifts.select(*TIMESHEET_LAYOUT.fields)),
            seasonal_employees,
        ),
    )


def hourly_salary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary per hour by month, quarter and year, per branch and company-wide."""
    return cost.compute_rate_rollup(_build_full_fact(InputTables(spark, data_dir)))


def hourly_salary_trailing_windows(
    spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (7, 30, 90)
) -> DataFrame:
    """Return each branch's daily rate history over trailing windows of the given lengths."""
    tables = InputTables(spark, data_dir)
    fact = condensed_daily_fact(tables.timesheets, tables.employee_export)
    return cost.compute_trailing_rates(fact, lengths, last_work_date(tables.timesheets))


def hourly_salary_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each branch's month-over-month rate change into payroll and hours effects."""
    return cost.compute_month_over_month_change(
        _build_full_fact(InputTables(spark, data_dir))
    )


def company_rate_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in the company rate into rate, mix and entry/exit effects."""
    return bridges.build_company_rate_bridge(
        _build_full_fact(InputTables(spark, data_dir))
    )


def payroll_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly branch payroll changes by hired, returned, resigned and idle employees."""
    tables = InputTables(spark, data_dir)
    return bridges.build_branch_payroll_bridge(tables.timesheets, tables.employees)


def recorded_time_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's time before and after removing superseded records and overlaps."""
    tables = InputTables(spark, data_dir)
    return bridges.build_recorded_time_bridge(tables.timesheets, tables.employees)


def transfers_and_raises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly personnel changes between and within branches, and their salary impact."""
    return bridges.summarize_personnel_changes(
        _build_personnel_log(InputTables(spark, data_dir))
    )


def retroactive_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly underpayments and overpayments caused by backdated personnel changes."""
    tables = InputTables(spark, data_dir)
    return compute_pay_differences(
        tables.employees, tables.employee_changes, tables.change_entries
    )


def hourly_salary_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide monthly salary per hour by years of tenure."""
    tables = InputTables(spark, data_dir)
    return cost.compute_rates_by_tenure(_build_full_fact(tables), tables.employees)


def branch_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by rate per month, with the median rate and previous month's rank."""
    return cost.rank_branches(_build_full_fact(InputTables(spark, data_dir)))


def costliest_employees(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the employees with the highest salary per hour in each branch and month."""
    return cost.costliest_employees(
        _build_full_fact(InputTables(spark, data_dir)), places
    )


def overlap_free_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each employee's shifts into continuous intervals, with gross and net seconds."""
    return working_time.merge_overlapping_shifts(
        InputTables(spark, data_dir).timesheets
    )


def hours_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate branch hours to the calendar day worked, reporting night work separately."""
    tables = InputTables(spark, data_dir)
    return working_time.compute_calendar_day_hours(tables.timesheets, tables.employees)


def staffing_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's staffing by weekday and hour."""
    tables = InputTables(spark, data_dir)
    return working_time.compute_hourly_staffing(tables.timesheets, tables.employees)


def peak_staff_on_duty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent shifts per branch and day, and when it occurred."""
    tables = InputTables(spark, data_dir)
    return working_time.compute_daily_peak_staffing(tables.timesheets, tables.employees)


def branch_cover_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily branch opening and closing times, with single-staffed and unstaffed durations."""
    tables = InputTables(spark, data_dir)
    return working_time.compute_daily_coverage(tables.timesheets, tables.employees)


def weekly_overtime(
    spark: SparkSession, data_dir: str, limit_hours: float = 40.0
) -> DataFrame:
    """Return hours above the weekly limit per branch, using the latest version of each record."""
    tables = InputTables(spark, data_dir)
    fact = corrected_fact(tables.timesheets, tables.employees)
    return working_time.weekly_overtime(fact, limit_hours)


def sustained_long_weeks(
    spark: SparkSession, data_dir: str, weeks: int = 17, limit_hours: float = 48.0
) -> DataFrame:
    """Find employees whose rolling mean weekly hours exceed the limit, using the latest records."""
    tables = InputTables(spark, data_dir)
    fact = corrected_fact(tables.timesheets, tables.employees)
    return working_time.sustained_long_weeks(fact, weeks, limit_hours)


def short_rest_periods(
    spark: SparkSession, data_dir: str, rest_hours: float = 11.0
) -> DataFrame:
    """Find workdays that started after less than ``rest_hours`` of rest."""
    return working_time.find_short_rest_periods(
        InputTables(spark, data_dir).timesheets, rest_hours
    )


def work_streaks(
    spark: SparkSession, data_dir: str, minimum_days: int = 7
) -> DataFrame:
    """Find each employee's streaks of at least ``minimum_days`` consecutive days worked."""
    return working_time.find_work_streaks(
        InputTables(spark, data_dir).timesheets, minimum_days
    )


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and duration of each employee's absences on their usual workdays."""
    return working_time.summarize_absences(InputTables(spark, data_dir).timesheets)


def late_starts(
    spark: SparkSession, data_dir: str, grace_minutes: int = 15
) -> DataFrame:
    """Summarize each employee's late days and total delay relative to their usual start time."""
    return timekeeping.summarize_late_starts(
        InputTables(spark, data_dir).timesheets, grace_minutes
    )


def punch_rounding_impact(
    spark: SparkSession, data_dir: str, minutes: int = 15
) -> DataFrame:
    """Return the time each branch's employees would gain and lose if punches were rounded."""
    tables = InputTables(spark, data_dir)
    return timekeeping.compute_rounding_impact(
        tables.timesheets, tables.employees, minutes
    )


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 5000
) -> DataFrame:
    """Return approximate shift duration quantiles per branch and month."""
    tables = InputTables(spark, data_dir)
    return working_time.estimate_duration_quantiles(
        tables.timesheets, tables.employees, accuracy
    )


def headcount_turnover(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-07-01",
    end: str = "2020-03-31",
) -> DataFrame:
    """Return monthly headcount, hires, leavers and turnover per branch."""
    date_range = DateRange.parse(start, end)
    return workforce.compute_headcount(
        InputTables(spark, data_dir).employees, date_range.first, date_range.last
    )


def hire_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention of each monthly hire cohort, based on recorded shifts."""
    tables = InputTables(spark, data_dir)
    return workforce.compute_cohort_retention(tables.timesheets, tables.employees)


def payroll_without_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payroll excluded from monthly rates because employees recorded no shifts."""
    tables = InputTables(spark, data_dir)
    return workforce.compute_idle_payroll(tables.timesheets, tables.employees)


def pay_position_in_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's salary percentile and ratio to the median within their branch."""
    return workforce.compute_salary_percentiles(InputTables(spark, data_dir).employees)


def approx_active_employees_l30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active employees per branch in the 30 days before each run date.

    An approximation would suffice, but counting window entries and exits is exact and as cheap as
    using sketches.
    """
    tables = InputTables(spark, data_dir)
    return workforce.active_employees(tables.timesheets, tables.employees, LAST_30_DAYS)
