"""Batch jobs exposed as queries over a directory of input tables.

Each query is a dry run: it runs its job against a new store in scratch space and returns the stored
output, without modifying any published data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.operators.queries import RUN_DATE
from shiftcost.operators.snapshots import LAST_30_DAYS, MONTH_TO_DATE, RateWindow
from shiftcost.periods import DateRange, add_days, parse_run_date, received_before
from shiftcost.plans import csv_jobs, daily, full_refresh, personnel
from shiftcost.plans.current_timesheets import CurrentTimesheets
from shiftcost.plans.erasure import RetentionStore
from shiftcost.plans.publication import control_totals
from shiftcost.plans.requested_ranges import run_requests
from shiftcost.plans.restatement import restate_since
from shiftcost.plans.verification import verify_fact
from shiftcost.session import run_concurrently
from shiftcost.sources.csv_input import EMPLOYEE_LAYOUT, TIMESHEET_LAYOUT
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.tables import InputTables, conform_to_schema

BACKFILL_START = "2019-08-01"
BACKFILL_END = "2020-01-01"


def fact_timesheets_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every shift of a known employee, with branch, salary, duration and hours."""
    data = InputTables(spark, data_dir)
    store = full_refresh.ReportStore(spark, Scratch(spark).path)
    full_refresh.rebuild_fact(store, data.timesheets, data.employees)
    return store.fact.read()


def hourly_salary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh and return the salary cost per hour worked by month and branch."""
    data = InputTables(spark, data_dir)
    store = full_refresh.run_full_refresh(
        spark, data.path("timesheets"), data.path("employees"), Scratch(spark).path
    )
    return store.report.read()


def monthly_report_refresh(
    spark: SparkSession, data_dir: str, since: str = "2020-03-01"
) -> DataFrame:
    """Return the monthly report rows added or changed by shifts received on or after ``since``."""
    data = InputTables(spark, data_dir)
    store = full_refresh.ReportStore(spark, Scratch(spark).path, partitioned=True)
    full_refresh.rebuild_fact(
        store, data.timesheets.filter(received_before(since)), data.employees
    )
    full_refresh.rebuild_report(store)
    return full_refresh.refresh_since(store, data.timesheets, data.employees, since)


def fact_timesheets_daily(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return the fact rows loaded by one daily run: yesterday's shifts joined to the export."""
    yesterday = add_days(parse_run_date(run_date), -1)
    data = InputTables(spark, data_dir)
    store = daily.DailyStore(spark, Scratch(spark).path)
    daily.load_work_dates(store, data.timesheets, data.employee_export, {yesterday})
    return store.fact.read()


def hourly_salary_mtd(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return each branch's month-to-date salary per hour as of the day before the run date."""
    return _build_published_snapshot(
        InputTables(spark, data_dir), MONTH_TO_DATE, parse_run_date(run_date)
    )


def hourly_salary_l30d(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return each branch's salary per hour over the 30 days before the run date."""
    return _build_published_snapshot(
        InputTables(spark, data_dir), LAST_30_DAYS, parse_run_date(run_date)
    )


def _build_published_snapshot(
    data: InputTables, window: RateWindow, run_date: date
) -> DataFrame:
    store = daily.DailyStore(data.spark, Scratch(data.spark).path)
    daily.load_work_dates(
        store, data.timesheets, data.employee_export, window.work_dates(run_date)
    )
    daily.publish_snapshots(store, run_date, [window])
    return store.histories[window].read()


def run_daily_increment(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[str, ...] = (
        "2020-02-29",
        "2020-03-01",
        "2020-03-02",
        "2020-03-01",
    ),
) -> DataFrame:
    """Return the snapshots that daily runs, including a rerun, add to a store with full history."""
    days = [parse_run_date(run_date) for run_date in run_dates]
    data = InputTables(spark, data_dir)
    store = daily.DailyStore(spark, Scratch(spark).path)
    history = DateRange(date.min, add_days(min(days), -2))
    daily.load_work_dates(store, data.timesheets, data.employee_export, history)
    for day in days:
        daily.run_daily_job(store, data.timesheets, data.employee_export, day)
    return store.snapshots()


def backfill_snapshots(
    spark: SparkSession,
    data_dir: str,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
) -> DataFrame:
    """Backfill an empty store over a range of run dates and return both snapshot histories."""
    data = InputTables(spark, data_dir)
    inputs = data.path("timesheets"), data.path("employee_export")
    return daily.run_backfill(
        spark, *inputs, Scratch(spark).path, start, end
    ).snapshots()


def snapshot_restatement(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-07-02",
    end: str = "2020-03-01",
) -> DataFrame:
    """Return the published snapshots in a range that change when late-arriving rows are loaded."""
    data = InputTables(spark, data_dir)
    run_dates = DateRange.parse(start, end)
    store = daily.DailyStore(spark, Scratch(spark).path)
    initial_timesheets = data.timesheets.filter(received_before(run_dates.last))
    daily.load_work_dates(
        store, initial_timesheets, data.employee_export, run_dates.shifted(-1)
    )
    daily.restate_snapshots(store, run_dates)
    return restate_since(
        store, data.timesheets, data.employee_export, run_dates, run_dates.last
    )


def daily_store_check(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-07-02",
    end: str = "2020-03-16",
    loaded_on: str = "2020-03-01",
) -> DataFrame:
    """Classify work dates as current, stale or missing in a store last loaded on ``loaded_on``."""
    data = InputTables(spark, data_dir)
    run_dates = DateRange.parse(start, end)
    store = daily.DailyStore(spark, Scratch(spark).path)
    loaded_range = DateRange.parse(start, loaded_on)
    initial_timesheets = data.timesheets.filter(received_before(loaded_range.last))
    daily.load_work_dates(
        store, initial_timesheets, data.employee_export, loaded_range.shifted(-1)
    )
    return verify_fact(store, data.timesheets, data.employee_export, run_dates)


def run_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all requested date ranges in order against one store and return the final snapshots."""
    data = InputTables(spark, data_dir)
    store = daily.DailyStore(spark, Scratch(spark).path)
    run_requests(store, data.run_requests, data.timesheets, data.employee_export)
    return store.snapshots()


def write_daily_csv(
    spark: SparkSession,
    data_dir: str,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
) -> DataFrame:
    """Write the dated CSV outputs for a range of runs and read the fact rows back."""
    data = InputTables(spark, data_dir)
    outputs = csv_jobs.DailyCsvOutputs(spark, Scratch(spark).path)
    outputs.compute(data.timesheets, data.employee_export, DateRange.parse(start, end))
    return outputs.fact.read()


def daily_job_from_csv(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-07-02",
    end: str = "2020-03-16",
) -> DataFrame:
    """Run the file-to-file job on the raw CSV lines and read both snapshot histories back."""
    data = InputTables(spark, data_dir)
    outputs = csv_jobs.process_lines(
        data.timesheet_lines,
        data.employee_lines,
        Scratch(spark).path,
        DateRange.parse(start, end),
    )
    return outputs.snapshots()


def daily_increment_from_csv(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-07-02",
    run_dates: tuple[str, ...] = (
        "2020-03-14",
        "2020-03-15",
        "2020-03-16",
        "2020-03-15",
    ),
) -> DataFrame:
    """Backfill from ``start``, run the CSV job for each run date and read the snapshot files back.

    Run dates after the first use the export deduplicated by employee ID.
    """
    first_date, *remaining_dates = map(parse_run_date, run_dates)
    data = InputTables(spark, data_dir)
    root = Scratch(spark).path
    shifts, export = csv_jobs.import_lines(
        data.timesheet_lines, data.employee_lines, root
    )
    outputs = csv_jobs.DailyCsvOutputs(spark, f"{root}/delivered")

    def run(employees: DataFrame, dates: DateRange) -> None:
        csv_jobs.run_and_export(
            daily.DailyStore(spark, root), outputs, shifts, employees, dates
        )

    run(export, DateRange.parse(start, add_days(first_date, -1)))
    run(export, DateRange(first_date, first_date))
    deduplicated = personnel.DeduplicatedExport(spark, root)
    deduplicated.rebuild(
        conform_to_schema(export, schemas.EMPLOYEES, "imported employees"), shifts
    )
    for day in remaining_dates:
        run(deduplicated.keyed.read(), DateRange(day, day))
    return outputs.snapshots()


def publish_sql_tables(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-07-02",
    first_round: str = "2020-03-01",
    end: str = "2020-03-16",
) -> DataFrame:
    """Run both jobs twice and return control totals of the five catalog tables after each round."""
    data = InputTables(spark, data_dir)
    scratch = Scratch(spark)
    database = scratch.name.replace("-", "_")
    initial_view = f"{database}_early"
    initial_timesheets = data.timesheets.filter(
        received_before(parse_run_date(first_round))
    )

    def run_round(round_no: int, timesheets: str, *run_dates: str) -> DataFrame:
        refresh_args = timesheets, data.path("employees"), f"{scratch.path}/full"
        backfill_args = (
            timesheets,
            data.path("employee_export"),
            f"{scratch.path}/daily",
            *run_dates,
        )
        run_concurrently(
            spark,
            lambda: full_refresh.run_full_refresh(
                spark, *refresh_args, database=database
            ),
            lambda: daily.run_backfill(spark, *backfill_args, database=database),
        )
        totals = control_totals(spark, database)
        return scratch.keep(totals.select(F.lit(round_no).alias("round_no"), "*"))

    sql_args = {"name": database, "place": f"{scratch.full_path()}/database"}
    spark.sql("CREATE DATABASE IDENTIFIER(:name) LOCATION :place", args=sql_args)
    try:
        initial_timesheets.createTempView(initial_view)
        initial_totals = run_round(1, initial_view, start, first_round)
        return initial_totals.unionByName(
            run_round(2, data.path("timesheets"), first_round, end)
        )
    finally:
        spark.catalog.dropTempView(initial_view)
        spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", args=sql_args)


def leaver_data_erasure(
    spark: SparkSession,
    data_dir: str,
    cut_offs: tuple[str, ...] = ("2019-10-01", "2020-01-01"),
) -> DataFrame:
    """Erase former employees' personal data and return the rebuilt monthly report."""
    data = InputTables(spark, data_dir)
    store = RetentionStore(spark, Scratch(spark).path)
    store.fill(data.timesheets, data.employees)
    for cut_off in map(parse_run_date, cut_offs):
        store.erase(cut_off)
    return store.report()


def scan_employees_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw employee line with its parsed values or its quarantine reason."""
    imported = csv_jobs.CsvImport(spark, Scratch(spark).path, EMPLOYEE_LAYOUT)
    imported.load(InputTables(spark, data_dir).employee_lines)
    return imported.verdicts()


def scan_timesheets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timesheet line with its parsed values or its quarantine reason."""
    imported = csv_jobs.CsvImport(spark, Scratch(spark).path, TIMESHEET_LAYOUT)
    imported.load(InputTables(spark, data_dir).timesheet_lines)
    return imported.verdicts()


def timesheets_upsert(
    spark: SparkSession,
    data_dir: str,
    cut_offs: tuple[str, ...] = ("2020-02-01", "2020-03-01"),
) -> DataFrame:
    """Upsert shift records in batches split by arrival time and return their current versions."""
    current = CurrentTimesheets(spark, Scratch(spark).path)
    remaining = InputTables(spark, data_dir).timesheets
    for cut_off in cut_offs:
        current.merge(remaining.filter(received_before(cut_off)))
        remaining = remaining.filter(~received_before(cut_off))
    current.merge(remaining)
    return current.read()


def load_keyed_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed employee table after accepting or rejecting each insert batch atomically."""
    data = InputTables(spark, data_dir)
    employees = personnel.KeyedEmployees(spark, Scratch(spark).path)
    employees.create(data.employees)
    employees.load(data.employee_batches)
    return employees.read()


def employees_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Return the employee table after applying the change log's inserts, updates and deletes."""
    data = InputTables(spark, data_dir)
    employees = personnel.CurrentEmployees(spark, Scratch(spark).path)
    employees.seed(data.employees)
    for batch in personnel.split_change_log(data.employee_changes, num_batches):
        employees.apply(batch)
    return employees.publish()


def employee_salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's branch and salary history as versioned, non-overlapping periods."""
    data = InputTables(spark, data_dir)
    history = personnel.SalaryHistory(spark, Scratch(spark).path)
    history.seed(data.employees)
    history.apply(data.employee_changes)
    return history.publish()


def employee_export_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export by employee ID and count the fact rows each ID's duplicates add."""
    data = InputTables(spark, data_dir)
    deduplicated = personnel.DeduplicatedExport(spark, Scratch(spark).path)
    deduplicated.rebuild(data.employee_export, data.timesheets)
    return deduplicated.keyed.read()
