"""Command-line interface. Each command becomes a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftcost import catalog, schemas
from shiftcost.errors import InputError
from shiftcost.models.durations import DurationModel
from shiftcost.models.patterns import ShiftPatterns
from shiftcost.operators.shifts import incomplete_shifts
from shiftcost.periods import DateRange, parse_run_date
from shiftcost.plans import csv_jobs, personnel
from shiftcost.plans.current_timesheets import CurrentTimesheets
from shiftcost.plans.daily import DailyStore, run_backfill, run_daily
from shiftcost.plans.erasure import RetentionStore, erase_leavers
from shiftcost.plans.full_refresh import ReportStore, refresh_since, run_full_refresh
from shiftcost.plans.publication import control_totals
from shiftcost.plans.requested_ranges import run_requests
from shiftcost.plans.restatement import restate_since
from shiftcost.plans.verification import faulty_dates, repair_store
from shiftcost.session import build_session, local_session
from shiftcost.sources.csv_input import EMPLOYEE_LAYOUT, TIMESHEET_LAYOUT, read_lines
from shiftcost.sources.stored import list_tables
from shiftcost.sources.tables import read_employee_export, read_table
from shiftcost.streaming.arrival_lag import ArrivalLag
from shiftcost.streaming.attendance_board import AttendanceBoard
from shiftcost.streaming.csv_ingest import CsvIngest
from shiftcost.streaming.daily_increment import DailyIncrement
from shiftcost.streaming.dedup import TimesheetDedup
from shiftcost.streaming.feeds import read_parquet_stream, read_text_stream
from shiftcost.streaming.job import StreamJob
from shiftcost.streaming.missing_punches import MissingPunchAlerts
from shiftcost.streaming.monthly_report import MonthlyReport
from shiftcost.streaming.overtime import OvertimeAlerts
from shiftcost.streaming.salary_history import LiveSalaryHistory


def refresh(
    spark: SparkSession,
    timesheets: str,
    employees: str,
    output: str,
    since: str,
    database: str = "",
):
    """Refresh a partitioned report store with rows received since a date, and list the changes."""
    since_date = parse_run_date(since)
    timesheets_df = read_table(spark, timesheets, schemas.TIMESHEETS)
    employees_df = read_table(spark, employees, schemas.EMPLOYEES)
    store = ReportStore.open(spark, output, partitioned=True)
    changes_df = refresh_since(store, timesheets_df, employees_df, since_date)
    store.publish(database)
    return changes_df


def restate(
    spark: SparkSession,
    timesheets: str,
    employee_export: str,
    output: str,
    start: str,
    end: str,
    since: str,
    database: str = "",
):
    """Restate a range of daily runs with rows received since a date, and list the changes."""
    run_dates = DateRange.parse(start, end)
    since_date = parse_run_date(since)
    timesheets_df = read_table(spark, timesheets, schemas.TIMESHEETS)
    export_df = read_employee_export(spark, employee_export)
    store = DailyStore.open(spark, output)
    changes_df = restate_since(store, timesheets_df, export_df, run_dates, since_date)
    store.publish(database)
    return changes_df


def verify(
    spark: SparkSession,
    timesheets: str,
    employee_export: str,
    output: str,
    start: str,
    end: str,
    repair: bool = False,
):
    """List the work dates on which a daily store differs from its inputs; --repair fixes them."""
    run_dates = DateRange.parse(start, end)
    timesheets_df = read_table(spark, timesheets, schemas.SHIFT_RECORDS)
    export_df = read_employee_export(spark, employee_export)
    check = repair_store if repair else faulty_dates
    return check(
        DailyStore.open(spark, output), timesheets_df, export_df, run_dates
    ).orderBy("date")


def run_queue(
    spark: SparkSession,
    requests: str,
    timesheets: str,
    employee_export: str,
    output: str,
):
    """Process a table of requested date ranges, and list the rejected requests."""
    requests_df = read_table(spark, requests, schemas.RUN_REQUESTS)
    timesheets_df = read_table(spark, timesheets, schemas.SHIFT_RECORDS)
    export_df = read_employee_export(spark, employee_export)
    return run_requests(
        DailyStore(spark, output), requests_df, timesheets_df, export_df
    )


def import_timesheets(
    spark: SparkSession, folder: str, output: str, strict: bool = False
):
    """Load a folder of raw timesheet CSV files into a typed table and a quarantine table."""
    table = csv_jobs.CsvImport(spark, output, TIMESHEET_LAYOUT)
    table.load(read_lines(spark, folder), strict=strict)


def import_employees(
    spark: SparkSession, folder: str, output: str, strict: bool = False
):
    """Load a folder of raw personnel CSV files into a typed table and a quarantine table."""
    table = csv_jobs.CsvImport(spark, output, EMPLOYEE_LAYOUT)
    table.load(read_lines(spark, folder), strict=strict)


def export_csv(spark: SparkSession, store: str, output: str, start: str, end: str):
    """Write a daily store's fact table and snapshots as CSV files, one set per run date."""
    run_dates = DateRange.parse(start, end)
    csv_jobs.DailyCsvOutputs(spark, output).export(
        DailyStore.open(spark, store), run_dates
    )


def register(spark: SparkSession, store: str, database: str = "default"):
    """Register a store's tables in the catalog for SQL access. Rerun to add new partitions."""
    tables = list_tables(spark, store)
    if not tables:
        raise InputError(f"{store} holds no tables")
    for table in tables:
        table.register(database)


def merge_timesheets(spark: SparkSession, timesheets: str, output: str):
    """Upsert new, re-sent and corrected shift records into the current timesheets table."""
    timesheets_df = read_table(spark, timesheets, schemas.TIMESHEETS)
    CurrentTimesheets(spark, output).merge(timesheets_df)


def load_employees(spark: SparkSession, batches: str, output: str, initial: str = ""):
    """Load insert batches into the keyed employee table; --initial recreates it first."""
    inserts_df = read_table(spark, batches, schemas.EMPLOYEE_BATCHES)
    initial_df = read_table(spark, initial, schemas.EMPLOYEES) if initial else None
    table = personnel.KeyedEmployees(spark, output)
    if initial_df is not None:
        table.create(initial_df)
    table.load(inserts_df)


def merge_employees(spark: SparkSession, changes: str, output: str, initial: str = ""):
    """Apply a personnel change log to the current employees; --initial seeds the table."""
    _apply_changes(spark, personnel.CurrentEmployees, output, changes, initial)


def salary_history(spark: SparkSession, changes: str, output: str, initial: str = ""):
    """Apply a personnel change log to the salary history; --initial seeds the table."""
    _apply_changes(spark, personnel.SalaryHistory, output, changes, initial)


def _apply_changes(
    spark: SparkSession, table_class: type, output: str, changes: str, initial: str
) -> None:
    changes_df = read_table(spark, changes, schemas.EMPLOYEE_CHANGES)
    initial_df = read_table(spark, initial, schemas.EMPLOYEES) if initial else None
    table = table_class(spark, output)
    if initial_df is not None:
        table.seed(initial_df)
    table.apply(changes_df)
    table.publish()


def clean_export(
    spark: SparkSession, employee_export: str, timesheets: str, output: str
):
    """Deduplicate the personnel export by id, and save it with a report of its conflicts."""
    export_df = read_employee_export(spark, employee_export)
    timesheets_df = read_table(spark, timesheets, schemas.SHIFT_RECORDS)
    personnel.DeduplicatedExport(spark, output).rebuild(export_df, timesheets_df)


def retain(spark: SparkSession, timesheets: str, employees: str, store: str):
    """Populate a retention store with personal data and its fact table, for erase-leavers."""
    timesheets_df = read_table(spark, timesheets, schemas.TIMESHEETS)
    employees_df = read_table(spark, employees, schemas.EMPLOYEES)
    RetentionStore(spark, store).fill(timesheets_df, employees_df)


def train_durations(spark: SparkSession, timesheets: str, model: str):
    """Train a shift duration model on the measured rows, and save it."""
    DurationModel(spark, model).fit(
        read_table(spark, timesheets, schemas.SHIFT_RECORDS)
    )


def fill_durations(spark: SparkSession, timesheets: str, model: str):
    """Use a saved model to predict the duration of every shift with a missing punch."""
    timesheets_df = read_table(spark, timesheets, schemas.SHIFT_RECORDS)
    return DurationModel.open(spark, model).score(incomplete_shifts(timesheets_df))


def find_patterns(spark: SparkSession, timesheets: str, output: str, clusters: int = 6):
    """Cluster employees by working pattern, save the assignments, and list the centroids."""
    patterns = ShiftPatterns(spark, output)
    patterns.rebuild(read_table(spark, timesheets, schemas.SHIFT_RECORDS), clusters)
    return patterns.centres.read()


def stream_daily(
    spark: SparkSession,
    feed: str,
    employee_export: str,
    output: str,
    as_of: str,
    every: str = "",
    advance: bool = False,
):
    """Incrementally update a daily store from a folder of incoming timesheet files.

    With --every or --advance, the as-of date advances to the latest date a row was received.
    """
    export_df = read_employee_export(spark, employee_export)
    _run_stream(
        DailyIncrement(spark, output, export_df, as_of, advance or bool(every)),
        feed,
        every,
    )


def stream_monthly(
    spark: SparkSession, feed: str, employees: str, output: str, every: str = ""
):
    """Incrementally update the monthly report as corrections arrive."""
    employees_df = read_table(spark, employees, schemas.EMPLOYEES)
    _run_stream(MonthlyReport(spark, output, employees_df), feed, every)


def stream_board(
    spark: SparkSession, feed: str, employees: str, output: str, every: str = ""
):
    """Incrementally update the attendance board for each branch and date."""
    employees_df = read_table(spark, employees, schemas.EMPLOYEES)
    _run_stream(AttendanceBoard(spark, output, employees_df), feed, every)


def stream_dedup(spark: SparkSession, feed: str, output: str, every: str = ""):
    """Deduplicate a stream of shift records."""
    _run_stream(TimesheetDedup(spark, output), feed, every)


def stream_missing_punches(
    spark: SparkSession, feed: str, output: str, every: str = ""
):
    """Raise alerts on missing punches that are not corrected in time."""
    _run_stream(MissingPunchAlerts(spark, output), feed, every)


def stream_overtime(spark: SparkSession, feed: str, output: str, every: str = ""):
    """Raise alerts when measured hours exceed the weekly limit."""
    _run_stream(OvertimeAlerts(spark, output), feed, every)


def stream_arrivals(spark: SparkSession, feed: str, output: str, every: str = ""):
    """Monitor arrivals by hour, and list the work dates that need reloading."""
    _run_stream(ArrivalLag(spark, output), feed, every)


def stream_csv(spark: SparkSession, feed: str, output: str, every: str = ""):
    """Import raw timesheet CSV files as they arrive."""
    CsvIngest(spark, output).start(
        read_text_stream(spark, feed), every
    ).awaitTermination()


def stream_salary_history(spark: SparkSession, feed: str, output: str, every: str = ""):
    """Incrementally update the salary history from a folder of incoming personnel changes."""
    changes_df = read_parquet_stream(spark, feed, schemas.EMPLOYEE_CHANGES)
    job = LiveSalaryHistory(spark, output)
    job.start(changes_df, every).awaitTermination()
    job.history.publish()


def _run_stream(job: StreamJob, feed: str, every: str) -> None:
    job.start(read_parquet_stream(job.spark, feed), every).awaitTermination()


COMMANDS = {
    "full-refresh": run_full_refresh,
    "refresh": refresh,
    "daily": run_daily,
    "backfill": run_backfill,
    "restate": restate,
    "verify": verify,
    "run-requests": run_queue,
    "csv-job": csv_jobs.run_csv_job,
    "csv-daily": csv_jobs.run_csv_increment,
    "import-timesheets": import_timesheets,
    "import-employees": import_employees,
    "export-csv": export_csv,
    "register": register,
    "control-totals": control_totals,
    "merge-timesheets": merge_timesheets,
    "load-employees": load_employees,
    "merge-employees": merge_employees,
    "salary-history": salary_history,
    "clean-export": clean_export,
    "retain": retain,
    "erase-leavers": erase_leavers,
    "train-durations": train_durations,
    "fill-durations": fill_durations,
    "find-patterns": find_patterns,
    "stream-daily": stream_daily,
    "stream-monthly": stream_monthly,
    "stream-board": stream_board,
    "stream-dedup": stream_dedup,
    "stream-missing-punches": stream_missing_punches,
    "stream-overtime": stream_overtime,
    "stream-arrivals": stream_arrivals,
    "stream-csv": stream_csv,
    "stream-salary-history": stream_salary_history,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shiftcost", description="Timesheet and payroll analytics."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        _add_command(subparsers, name, command)
    query_parser = subparsers.add_parser(
        "query", help="Run a query over a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, command in catalog.discover_all_queries().items():
        _add_command(query_subparsers, name, command)
    return parser


def _add_command(subparsers, name: str, command: Callable) -> None:
    description = inspect.getdoc(command).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(option, required=True)
        elif default is False:
            parser.add_argument(option, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                option, nargs="+", type=type(default[0]), default=default
            )
        else:
            parser.add_argument(option, type=type(default), default=default)
    parser.add_argument(
        "--save", help="write listed rows to this new folder, as Parquet"
    )


def _create_session(cores: int | None, conf_pairs: Sequence[str]) -> SparkSession:
    settings = {
        key: value for key, _, value in (pair.partition("=") for pair in conf_pairs)
    }
    return local_session(cores, settings=settings) if cores else build_session(settings)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 2 if the request or the input is invalid."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shiftcost").setLevel(logging.INFO)
    spark = _create_session(options.pop("local"), options.pop("conf"))
    try:
        result = command(spark, **options)
    except InputError as error:
        print(f"shiftcost: {error}", file=sys.stderr)
        return 2
    if isinstance(result, DataFrame):
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(truncate=40)
    return 0
