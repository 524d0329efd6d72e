"""Query entry points that run the audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shiftcost.audits import clock_feed, imputation, published_rates, records
from shiftcost.audits.buddy_punching import find_punch_groups
from shiftcost.audits.shared_badges import find_heavy_hitters
from shiftcost.audits.two_way_fit import two_way_estimates
from shiftcost.audits.vintages import compute_rate_vintages
from shiftcost.operators.facts import condensed_daily_fact, full_fact
from shiftcost.periods import DateRange
from shiftcost.sources.tables import InputTables


def timesheet_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per work date with each data quality issue that distorts the cost reports."""
    tables = InputTables(spark, data_dir)
    return records.count_daily_faults(tables.timesheets, tables.employees)


def employee_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose records differ between the keyed table and the file export."""
    tables = InputTables(spark, data_dir)
    return records.compare_personnel_sources(tables.employees, tables.employee_export)


def unknown_employee_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shifts the full refresh drops because the employee is missing from the keyed table."""
    tables = InputTables(spark, data_dir)
    return records.find_unknown_employees(
        tables.timesheets, tables.employees, tables.employee_export
    )


def shifts_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shifts recorded before an employee joined or after they resigned."""
    tables = InputTables(spark, data_dir)
    return records.find_shifts_outside_employment(tables.timesheets, tables.employees)


def shift_duration_outliers(
    spark: SparkSession, data_dir: str, fence: float = 3.0
) -> DataFrame:
    """Find per-employee shift duration outliers, such as missed checkouts and double punches."""
    return records.find_length_outliers(InputTables(spark, data_dir).timesheets, fence)


def audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of shift records, stratified by branch and month."""
    tables = InputTables(spark, data_dir)
    return records.sample_records(
        tables.timesheets, tables.employees, sample_size, seed
    )


def approx_shared_badges(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.02,
    tolerance: float = 0.004,
) -> DataFrame:
    """Find employee ids whose share of a month's rows is high enough to indicate a shared badge."""
    return find_heavy_hitters(
        InputTables(spark, data_dir).timesheets, min_share, tolerance
    )


def buddy_punch_groups(
    spark: SparkSession, data_dir: str, min_dates: int = 5
) -> DataFrame:
    """Find groups of employees who repeatedly punch in and out at exactly the same second."""
    tables = InputTables(spark, data_dir)
    return find_punch_groups(tables.timesheets, tables.employees, min_dates)


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness by arrival lag, to help decide when a month can be closed."""
    return clock_feed.completeness_by_lag(InputTables(spark, data_dir).timesheets)


def clock_fault_days(
    spark: SparkSession, data_dir: str, alpha: float = 1e-5
) -> DataFrame:
    """Find dates on which a branch's missing-punch rate indicates a time clock fault."""
    tables = InputTables(spark, data_dir)
    return clock_feed.find_fault_days(tables.timesheets, tables.employees, alpha)


def missing_feed_days(
    spark: SparkSession, data_dir: str, alpha: float = 1e-4
) -> DataFrame:
    """Find dates on which a branch's low row count indicates missing or late-arriving data."""
    tables = InputTables(spark, data_dir)
    return clock_feed.find_low_volume_days(tables.timesheets, tables.employees, alpha)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize corrected records and the time added or removed, by month and branch."""
    tables = InputTables(spark, data_dir)
    return clock_feed.corrections(tables.timesheets, tables.employees)


def full_vs_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the full refresh's monthly report with the daily job's month-end snapshots."""
    tables = InputTables(spark, data_dir)
    return published_rates.compare_full_to_daily(
        full_fact(tables.timesheets, tables.employees),
        condensed_daily_fact(tables.timesheets, tables.employee_export),
    )


def snapshot_late_drift(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-07-02",
    end: str = "2020-03-16",
) -> DataFrame:
    """Measure drift in the last-30-days rates caused by the daily job never loading late rows."""
    tables = InputTables(spark, data_dir)
    run_dates = DateRange.parse(start, end)
    return published_rates.measure_late_arrival_drift(
        tables.timesheets, tables.employee_export, run_dates
    )


def monthly_rate_vintages(
    spark: SparkSession, data_dir: str, lag_days: tuple[int, ...] = (1, 3, 7, 14, 30)
) -> DataFrame:
    """Return each monthly rate as of ``lag_days`` after month end, and its subsequent revision."""
    tables = InputTables(spark, data_dir)
    return compute_rate_vintages(tables.timesheets, tables.employees, lag_days)


def snapshot_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each snapshot kind's error against the month's final rate, by day of month."""
    tables = InputTables(spark, data_dir)
    return published_rates.accuracy_by_day(tables.timesheets, tables.employee_export)


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of imputed durations on each branch's monthly hours and rate."""
    tables = InputTables(spark, data_dir)
    return imputation.measure_imputation_impact(
        full_fact(tables.timesheets, tables.employees)
    )


def hourly_salary_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Estimate a confidence interval for each monthly rate had no punches been missing."""
    tables = InputTables(spark, data_dir)
    return imputation.estimate_rate_intervals(
        full_fact(tables.timesheets, tables.employees), confidence
    )


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily mean against branch and employee means on shifts of known duration."""
    tables = InputTables(spark, data_dir)
    return imputation.backtest(tables.timesheets, tables.employees)


def clipped_daily_mean(
    spark: SparkSession, data_dir: str, num_stddevs: int = 3
) -> DataFrame:
    """Compute a daily mean duration that is robust to zero-length shifts and missed checkouts."""
    return imputation.compute_clipped_means(
        InputTables(spark, data_dir).timesheets, num_stddevs
    )


def impute_by_employee_and_date(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Impute missing shift durations with a two-way model of date and employee effects."""
    return two_way_estimates(InputTables(spark, data_dir).timesheets, iterations)
