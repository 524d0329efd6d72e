"""Queries that run the models on a directory of input tables. Predictions include the actuals."""

from pyspark.sql import DataFrame, SparkSession

from shiftcost.models import (
    anomalies,
    durations,
    forecasts,
    late_hours,
    patterns,
    resignations,
)
from shiftcost.operators.facts import full_fact
from shiftcost.periods import DateRange, parse_run_date
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.tables import InputTables


def learned_duration_imputation(
    spark: SparkSession, data_dir: str, cutoff: str = "2020-02-01"
) -> DataFrame:
    """Predict shift durations on or after ``cutoff`` from earlier data, with a daily mean baseline."""
    model = durations.DurationModel(spark, Scratch(spark).path)
    return durations.evaluate_holdout(
        model, InputTables(spark, data_dir).timesheets, parse_run_date(cutoff)
    )


def branch_hours_forecast(
    spark: SparkSession,
    data_dir: str,
    start: str = "2020-03-02",
    end: str = "2020-03-15",
) -> DataFrame:
    """Return each branch's forecast, actual and baseline hours over a date range."""
    tables = InputTables(spark, data_dir)
    fact = full_fact(tables.timesheets, tables.employees)
    return forecasts.backtest_hours(fact, DateRange.parse(start, end))


def month_end_rate_forecast(
    spark: SparkSession, data_dir: str, run_date: str = "2020-02-11"
) -> DataFrame:
    """Forecast each branch's month-end hourly rate, which the month-to-date rate overstates."""
    tables = InputTables(spark, data_dir)
    parsed_date = parse_run_date(run_date)
    return forecasts.forecast_month_end_rates(
        tables.timesheets, tables.employee_export, parsed_date
    )


def late_hours_nowcast(
    spark: SparkSession, data_dir: str, run_date: str = "2020-02-11"
) -> DataFrame:
    """Estimate each branch's last-30-days hours as of ``run_date``, including late-arriving rows."""
    tables = InputTables(spark, data_dir)
    return late_hours.backtest(
        tables.timesheets, tables.employee_export, parse_run_date(run_date)
    )


def resignation_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2020-01-01",
    horizon_days: int = 60,
) -> DataFrame:
    """Return each active employee's risk of resigning within the horizon and the actual outcome."""
    tables = InputTables(spark, data_dir)
    return resignations.predict_resignation_risks(
        tables.timesheets, tables.employees, parse_run_date(as_of), horizon_days
    )


def shift_pattern_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Cluster employees into shift patterns by start time and duration."""
    model = patterns.ShiftPatterns(spark, Scratch(spark).path)
    model.rebuild(InputTables(spark, data_dir).timesheets, clusters)
    return model.members.read()


def attendance_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employee-months by anomaly score across hours, starts, missing punches and corrections."""
    tables = InputTables(spark, data_dir)
    return anomalies.compute_anomaly_scores(tables.timesheets, tables.employees)
