"""Jobs that read or write CSV files: import, export, and the CSV-to-CSV daily job."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.errors import InputError, MalformedRecordError
from shiftcost.operators.facts import daily_fact
from shiftcost.operators.snapshots import build_snapshot_history
from shiftcost.periods import DateRange, build_date_predicate
from shiftcost.plans.daily import (
    FACT_TABLE,
    SNAPSHOT_TABLES,
    DailyStore,
    union_snapshot_histories,
    load_work_dates,
    to_published_schema,
    restate_snapshots,
)
from shiftcost.session import run_concurrently
from shiftcost.sources.csv_input import (
    EMPLOYEE_LAYOUT,
    QUARANTINE,
    TIMESHEET_LAYOUT,
    CsvLayout,
    parse_and_validate_lines,
    read_lines,
)
from shiftcost.sources.csv_output import CsvExport
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import StoredTable
from shiftcost.sources.tables import read_employee_export


class CsvImport:
    """Imports one CSV layout into a table of typed records and quarantines rejected lines."""

    def __init__(self, spark: SparkSession, root: str, layout: CsvLayout):
        self.spark = spark
        self.layout = layout
        record_schema = schemas.columns(layout.schema, line_id=schemas.BIGINT)
        self.records = StoredTable(
            spark, root, f"imported_{layout.name}", record_schema
        )
        self.quarantine = StoredTable(
            spark, root, f"quarantined_{layout.name}", QUARANTINE
        )

    def load(self, lines: DataFrame, *, strict: bool = False) -> DataFrame:
        """Overwrite both tables and return the records. If ``strict``, raise on a rejected line."""
        validated = parse_and_validate_lines(lines, self.layout)
        rejected = validated.filter(~F.col("accepted"))
        if strict and (line := rejected.first()):
            raise MalformedRecordError(
                f"{line.file_name}, line {line.line_no}: {line.reason}"
            )
        run_concurrently(
            self.spark,
            partial(self.records.overwrite, validated.filter("accepted")),
            partial(self.quarantine.overwrite, rejected),
        )
        return self.records.read()

    def verdicts(self) -> DataFrame:
        """Return each stored line's validation result: its parsed values or rejection reason."""
        rejected = self.quarantine.read().select("line_id", "reason")
        lines = self.records.read().unionByName(rejected, allowMissingColumns=True)
        is_accepted = F.col("reason").isNull().alias("accepted")
        return lines.select("line_id", is_accepted, *self.layout.fields, "reason")


class DailyCsvOutputs:
    """The three outputs of the daily job as dated CSV files, each table in its own folder.

    Files are labelled with the run date, so each fact file contains the previous day's data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.fact = CsvExport(spark, root, FACT_TABLE, schemas.DAILY_FACT)
        self.histories = {
            window: CsvExport(spark, root, name, schema)
            for window, (name, schema) in SNAPSHOT_TABLES.items()
        }

    def export(self, store: DailyStore, run_dates: DateRange) -> None:
        """Export the stored fact rows and snapshots for ``run_dates``."""
        run_concurrently(
            self.spark,
            partial(
                self._write_fact, store.fact.read(run_dates.shifted(-1)), run_dates
            ),
            partial(self._write_snapshots, store.snapshots(run_dates), run_dates),
        )

    def compute(
        self, timesheets: DataFrame, employees: DataFrame, run_dates: DateRange
    ) -> None:
        """Compute and write the outputs for ``run_dates`` without a store or prior history."""
        shifts = timesheets.filter(build_date_predicate("date", run_dates.shifted(-1)))
        with Scratch(self.spark) as scratch:
            fact = scratch.keep(
                daily_fact(shifts, employees).select(*schemas.DAILY_FACT.names)
            )
            run_concurrently(
                self.spark,
                partial(self._write_fact, fact, run_dates),
                lambda: self._write_snapshots(
                    scratch.keep(build_snapshot_history(fact)), run_dates
                ),
            )

    def snapshots(self) -> DataFrame:
        """Read both snapshot histories into one DataFrame, distinguished by ``kind``."""
        return union_snapshot_histories(
            {window: output.read() for window, output in self.histories.items()}
        )

    def _write_fact(self, fact: DataFrame, run_dates: DateRange) -> None:
        self.fact.write(fact, F.date_add("date", 1), run_dates)

    def _write_snapshots(self, snapshots: DataFrame, run_dates: DateRange) -> None:
        run_date = F.col("last_update")
        write_tasks = (
            partial(
                output.write,
                to_published_schema(snapshots, window),
                run_date,
                run_dates,
            )
            for window, output in self.histories.items()
        )
        run_concurrently(self.spark, *write_tasks)


def run_csv_job(
    spark: SparkSession,
    timesheet_folder: str,
    employee_folder: str,
    output: str,
    start: date | str,
    end: date | str,
    *,
    strict: bool = False,
) -> DailyCsvOutputs:
    """Build dated outputs for ``start`` through ``end`` from raw timesheet and employee CSVs."""
    run_dates = DateRange.parse(start, end)
    lines = read_lines(spark, timesheet_folder), read_lines(spark, employee_folder)
    return process_lines(*lines, output, run_dates, strict=strict)


def process_lines(
    timesheet_lines: DataFrame,
    employee_lines: DataFrame,
    output: str,
    run_dates: DateRange,
    *,
    strict: bool = False,
) -> DailyCsvOutputs:
    """Import both inputs under ``output`` and compute the outputs from the accepted records."""
    records = import_lines(timesheet_lines, employee_lines, output, strict=strict)
    outputs = DailyCsvOutputs(timesheet_lines.sparkSession, output)
    outputs.compute(*records, run_dates)
    return outputs


def run_csv_increment(
    spark: SparkSession,
    timesheet_folder: str,
    store: str,
    output: str,
    run_date: date | str,
    *,
    through: date | str = "",
    employee_folder: str = "",
    employee_table: str = "",
    strict: bool = False,
    database: str = "",
) -> DailyCsvOutputs:
    """Load the previous day from raw CSV files into ``store`` and export the run's outputs as CSV.

    Args:
        through: Inclusive end of a range of run dates starting at ``run_date``.
        employee_folder: Folder of raw employee CSV files. Pass either this or ``employee_table``.
        employee_table: Name or path of the employee export table, either imported or keyed.
    """
    run_dates = DateRange.parse(run_date, through or run_date)
    if bool(employee_folder) == bool(employee_table):
        raise InputError("give either a folder of personnel files or a personnel table")
    lines = read_lines(spark, timesheet_folder)
    if employee_table:
        employees = read_employee_export(spark, employee_table)
        shifts = CsvImport(spark, store, TIMESHEET_LAYOUT).load(lines, strict=strict)
    else:
        shifts, employees = import_lines(
            lines, read_lines(spark, employee_folder), store, strict=strict
        )
    daily_store = DailyStore(spark, store)
    outputs = DailyCsvOutputs(spark, output)
    run_and_export(daily_store, outputs, shifts, employees, run_dates)
    daily_store.publish(database)
    return outputs


def run_and_export(
    store: DailyStore,
    outputs: DailyCsvOutputs,
    timesheets: DataFrame,
    employees: DataFrame,
    run_dates: DateRange,
) -> None:
    """Recompute ``run_dates`` in the store using its history, then overwrite their CSV outputs."""
    load_work_dates(store, timesheets, employees, run_dates.shifted(-1))
    restate_snapshots(store, run_dates)
    outputs.export(store, run_dates)


def import_lines(
    timesheet_lines: DataFrame,
    employee_lines: DataFrame,
    root: str,
    *,
    strict: bool = False,
) -> list[DataFrame]:
    """Import both inputs under ``root`` and return the accepted shifts and employees."""
    spark = timesheet_lines.sparkSession
    return run_concurrently(
        spark,
        partial(
            CsvImport(spark, root, TIMESHEET_LAYOUT).load,
            timesheet_lines,
            strict=strict,
        ),
        partial(
            CsvImport(spark, root, EMPLOYEE_LAYOUT).load, employee_lines, strict=strict
        ),
    )
