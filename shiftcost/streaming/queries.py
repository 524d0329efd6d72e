"""Runs each streaming job as a query by replaying an input table into a fresh store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.tables import InputTables
from shiftcost.streaming.arrival_lag import ArrivalLag
from shiftcost.streaming.attendance_board import AttendanceBoard
from shiftcost.streaming.csv_ingest import CsvIngest
from shiftcost.streaming.daily_increment import DailyIncrement
from shiftcost.streaming.dedup import TimesheetDedup
from shiftcost.streaming.job import StreamJob
from shiftcost.streaming.missing_punches import MissingPunchAlerts
from shiftcost.streaming.monthly_report import MonthlyReport
from shiftcost.streaming.overtime import OvertimeAlerts
from shiftcost.streaming.salary_history import LiveSalaryHistory


def _replay_timesheets(job: StreamJob, tables: InputTables) -> DataFrame:
    day_received = F.unix_date(F.col("received_at").cast("date"))
    return job.replay(tables.path("timesheets"), schemas.TIMESHEETS, day_received)


def stream_daily_increment(
    spark: SparkSession, data_dir: str, as_of: str = "2020-03-16"
) -> DataFrame:
    """Return both snapshot histories, updated per batch as new and late shifts arrive."""
    tables = InputTables(spark, data_dir)
    job = DailyIncrement(spark, Scratch(spark).path, tables.employee_export, as_of)
    return _replay_timesheets(job, tables)


def stream_hourly_salary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report, updated as corrections replace earlier shift versions."""
    tables = InputTables(spark, data_dir)
    return _replay_timesheets(
        MonthlyReport(spark, Scratch(spark).path, tables.employees), tables
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skipped, accepted and rejected line counts for each raw timesheet file."""
    lines_path = InputTables(spark, data_dir).path("timesheet_lines")
    return CsvIngest(spark, Scratch(spark).path).replay(
        lines_path, schemas.FILE_LINES, F.col("line_id")
    )


def stream_timesheet_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated shift records."""
    return _replay_timesheets(
        TimesheetDedup(spark, Scratch(spark).path), InputTables(spark, data_dir)
    )


def stream_branch_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shift counts, employee counts and measured seconds per branch and work date."""
    tables = InputTables(spark, data_dir)
    return _replay_timesheets(
        AttendanceBoard(spark, Scratch(spark).path, tables.employees), tables
    )


def stream_missing_punch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shift records still missing a punch 72 hours after they first arrived."""
    job = MissingPunchAlerts(spark, Scratch(spark).path)
    return _replay_timesheets(job, InputTables(spark, data_dir))


def stream_overtime_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee weeks over 40 measured hours and when each exceeded the limit."""
    return _replay_timesheets(
        OvertimeAlerts(spark, Scratch(spark).path), InputTables(spark, data_dir)
    )


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of received rows and of rows too late for the daily job, per arrival hour."""
    return _replay_timesheets(
        ArrivalLag(spark, Scratch(spark).path), InputTables(spark, data_dir)
    )


def stream_salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's branch and salary periods, updated as personnel changes arrive."""
    tables = InputTables(spark, data_dir)
    job = LiveSalaryHistory(spark, Scratch(spark).path)
    job.history.seed(tables.employees)
    return job.replay(
        tables.path("employee_changes"), schemas.EMPLOYEE_CHANGES, F.col("change_id")
    )
