"""Erase former employees after their retention period, without changing the monthly report.

A former employee's rows are deleted from the employee, timesheet and fact tables. Their salary and
hours are retained only as aggregates by month and branch, with no employee ID.
"""

import json
import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.errors import InputError
from shiftcost.functions.dates import month_of
from shiftcost.operators.facts import full_fact
from shiftcost.operators.joins import join_lookup
from shiftcost.operators.personnel import with_employment_dates
from shiftcost.operators.rates import (
    filter_non_null_branch,
    format_year_month,
    build_monthly_roster,
    totals,
    with_hourly_rate,
)
from shiftcost.periods import date_literal, parse_run_date
from shiftcost.plans.personnel import DEFAULT_BUCKETS
from shiftcost.schemas import BIGINT, DATE, DOUBLE, INT, columns
from shiftcost.session import run_concurrently
from shiftcost.sources.files import Folder
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import (
    HashBuckets,
    MutableTable,
    StoredTable,
    partition_values,
    require_table,
)

log = logging.getLogger(__name__)

_ERASED_TOTALS = columns(
    month_start=DATE,
    branch_id=BIGINT,
    salary=BIGINT,
    work_hours=DOUBLE,
    erased_employees=BIGINT,
    erased_shifts=BIGINT,
    erasure_no=INT,
)
_BUCKETS = HashBuckets("employee_id", DEFAULT_BUCKETS)
_PENDING_ERASURE_FILE = "_erasure/unfinished.json"


class RetentionStore:
    """The three tables containing personal data, plus aggregates for erased employees."""

    def __init__(self, spark: SparkSession, root: str):
        def create_monthly_table(name: str, schema) -> MutableTable:
            return MutableTable(
                spark, root, name, columns(schema, work_month=DATE), ("work_month",)
            )

        self.spark = spark
        self.employees = MutableTable(
            spark,
            root,
            "employees",
            _BUCKETS.extend(schemas.EMPLOYEES),
            (_BUCKETS.column,),
        )
        self.timesheets = create_monthly_table("timesheets", schemas.TIMESHEETS)
        self.fact = create_monthly_table("fact_timesheets_full", schemas.FULL_FACT)
        self.erased = StoredTable(
            spark, root, "erased_totals", _ERASED_TOTALS, ("erasure_no",)
        )
        self._files = Folder(spark, root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "RetentionStore":
        """Open a previously populated store. Fails without creating anything if none exists."""
        require_table(spark, root, "erased_totals")
        return cls(spark, root)

    def fill(self, timesheets: DataFrame, employees: DataFrame) -> None:
        """Write both inputs and their fact table.

        Not allowed after an erasure, because it would restore erased employees.
        """
        if self.erased.partitions():
            raise InputError(
                f"{self._files.path} has had an erasure and cannot be filled again"
            )
        partition_columns = {"work_month": month_of("date")}
        with Scratch(self.spark) as scratch:
            fact = full_fact(timesheets, employees, scratch)
            run_concurrently(
                self.spark,
                partial(self.employees.overwrite, _BUCKETS.assign(employees)),
                partial(
                    self.timesheets.overwrite, timesheets.withColumns(partition_columns)
                ),
                partial(self.fact.overwrite, fact.withColumns(partition_columns)),
            )

    def erase(self, cut_off: date) -> None:
        """Erase employees who resigned before the cut-off and have no shifts on or after it.

        Any interrupted erasure is completed first, using its original cut-off.
        """
        if pending_erasure := self._files.read_text(_PENDING_ERASURE_FILE):
            self._carry_out(*json.loads(pending_erasure))
        erasure = max(self.erased.partitions(), default=0) + 1, cut_off.isoformat()
        self._files.write_text(_PENDING_ERASURE_FILE, json.dumps(erasure))
        self._carry_out(*erasure)
        for folder in self.fact.leftovers():
            log.warning(
                "%s was left by a stopped run and may hold personal rows", folder
            )

    def report(self) -> DataFrame:
        """Build the monthly report, with counts, from the remaining fact rows and erased totals."""
        count_columns = ("erased_employees", "erased_shifts", "kept_shifts")
        retained = build_monthly_roster(
            filter_non_null_branch(self.fact.read()), kept_shifts=F.count("*")
        )
        erased = self.erased.read().withColumnRenamed("salary", "monthly_salary")
        combined = retained.unionByName(erased, allowMissingColumns=True)
        sums = {name: F.zeroifnull(F.sum(name)) for name in count_columns}
        report = format_year_month(
            with_hourly_rate(totals(combined, "month_start", "branch_id", **sums))
        )
        return report.select(*schemas.MONTHLY_REPORT.names, *count_columns)

    def _carry_out(self, erasure_no: int, cut_off: str) -> None:
        """Write the former employees' aggregates, then delete their rows from each table in turn.

        Employee rows are deleted last, so a retry finds the same employees. The fact delete is
        atomic, so a retry computes either the same aggregates or none, and an empty result leaves
        the stored aggregates unchanged.
        """
        with Scratch(self.spark) as scratch:
            ids_to_erase = scratch.keep(self._leavers(parse_run_date(cut_off)))
            shifts_to_erase = _join_erased_employees(
                filter_non_null_branch(self.fact.read()), ids_to_erase, "left_semi"
            )
            erased_totals = totals(
                build_monthly_roster(shifts_to_erase, shifts=F.count("*")),
                "month_start",
                "branch_id",
                erased_employees=F.count("*"),
                erased_shifts=F.sum("shifts"),
            )
            self.erased.replace_partitions(
                erased_totals.withColumn("erasure_no", F.lit(erasure_no))
            )
            for table in (self.fact, self.timesheets, self.employees):
                rows_to_erase = _join_erased_employees(
                    table.read(), ids_to_erase, "left_semi"
                )
                if affected_partitions := partition_values(
                    rows_to_erase, table.partition_by[0]
                ):
                    table.update(
                        _join_erased_employees(
                            table.read(affected_partitions), ids_to_erase, "left_anti"
                        ),
                        affected_partitions,
                    )
        self._files.write_text(_PENDING_ERASURE_FILE, "")

    def _leavers(self, cut_off: date) -> DataFrame:
        cut_off_date = date_literal(cut_off)
        active = (
            self.timesheets.read()
            .filter(F.col("date") >= cut_off_date)
            .select("employee_id")
            .distinct()
        )
        resigned = with_employment_dates(self.employees.read()).filter(
            F.col("left_on") < cut_off_date
        )
        return resigned.select("employee_id").join(active, "employee_id", "left_anti")


def erase_leavers(spark: SparkSession, store: str, cut_off: date | str) -> DataFrame:
    """Erase employees who left before the cut-off from a retention store and return its report."""
    cut_off_date = parse_run_date(cut_off)
    retention_store = RetentionStore.open(spark, store)
    retention_store.erase(cut_off_date)
    return retention_store.report()


def _join_erased_employees(
    df: DataFrame, employee_ids: DataFrame, how: str
) -> DataFrame:
    return join_lookup(df, employee_ids, ["employee_id"], how, spread_by=df.columns[:1])
