"""Full and incremental refresh of the timesheet fact table and monthly report from raw tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shiftcost import schemas
from shiftcost.operators.facts import full_fact
from shiftcost.operators.rates import monthly_report
from shiftcost.operators.shifts import require_valid_punches
from shiftcost.operators.versions import get_changed_rows
from shiftcost.periods import month_label, build_date_predicate, received_before
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import StoredTable, partition_values, require_table
from shiftcost.sources.tables import read_table

FACT_TABLE = "fact_timesheets_full"

_REPORT_KEY = ("year_month", "branch_id")
_REPORT_MEASURES = ("salary", "work_hours", "salary_per_hour")


class ReportStore:
    """Storage for the fact table and the monthly report.

    Args:
        partitioned: Partition the fact table by date and the report by month, as required by
            :func:`refresh_since`. This adds one shuffle of the fact table to a full refresh.
    """

    def __init__(self, spark: SparkSession, root: str, partitioned: bool = False):
        self.spark = spark
        self.partitioned = partitioned
        self.fact = StoredTable(
            spark,
            root,
            FACT_TABLE,
            schemas.FULL_FACT,
            partition_by=("date",) if partitioned else (),
        )
        self.report = StoredTable(
            spark,
            root,
            "hourly_salary_monthly",
            schemas.MONTHLY_REPORT,
            partition_by=("year_month",) if partitioned else (),
            order_by=("branch_id",) if partitioned else _REPORT_KEY,
        )

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, partitioned: bool = False
    ) -> "ReportStore":
        """Open a store written by a full refresh. Fails without creating anything if missing."""
        require_table(spark, root, FACT_TABLE)
        return cls(spark, root, partitioned)

    def publish(self, database: str) -> None:
        """Register the current state of both tables in the catalog, if a database is given."""
        for table in (self.fact, self.report) if database else ():
            table.register(database)


def run_full_refresh(
    spark: SparkSession,
    timesheets: str,
    employees: str,
    output: str,
    *,
    strict: bool = False,
    partitioned: bool = False,
    database: str = "",
) -> ReportStore:
    """Rebuild the fact table, then the report, under ``output`` from input table names or paths.

    If ``database`` is set, both tables are registered there and refreshed on every run.
    """
    timesheets_df = read_table(spark, timesheets, schemas.SHIFT_RECORDS)
    employees_df = read_table(spark, employees, schemas.EMPLOYEES)
    store = ReportStore(spark, output, partitioned)
    rebuild_fact(store, timesheets_df, employees_df, strict=strict)
    rebuild_report(store)
    store.publish(database)
    return store


def rebuild_fact(
    store: ReportStore,
    timesheets: DataFrame,
    employees: DataFrame,
    *,
    strict: bool = False,
) -> None:
    """Overwrite the fact table. With ``strict``, a malformed punch fails the job before writing."""
    if strict:
        require_valid_punches(timesheets)
    with Scratch(store.spark) as scratch:
        store.fact.overwrite(full_fact(timesheets, employees, scratch))


def rebuild_report(store: ReportStore) -> None:
    """Recompute and overwrite the report from the stored fact table."""
    store.report.overwrite(monthly_report(store.fact.read()))


def refresh_since(
    store: ReportStore,
    timesheets: DataFrame,
    employees: DataFrame,
    since: date | datetime | str,
) -> DataFrame:
    """Load rows received at or after ``since`` and return the report rows that changed.

    ``timesheets`` must be the full table. A late-arriving row changes its date's mean, and thus the
    imputed hours of every branch, so each affected date is rebuilt from all of its rows.
    """
    if not store.partitioned:
        raise ValueError("only a partitioned store can be refreshed in part")
    dates = partition_values(timesheets.filter(~received_before(since)), "date")
    with Scratch(store.spark) as scratch:
        rebuilt = full_fact(
            timesheets.filter(build_date_predicate("date", dates)), employees, scratch
        )
        store.fact.replace_partitions(rebuilt, dates)

    months = {month_label(day) for day in dates if day}
    month_dates = {
        day for day in store.fact.partitions() if day and month_label(day) in months
    }
    scratch = Scratch(store.spark)
    report = scratch.keep(monthly_report(store.fact.read(month_dates)))
    published = store.report.read(months)
    changes = scratch.keep(
        get_changed_rows(published, report, _REPORT_KEY, _REPORT_MEASURES)
    )
    store.report.replace_partitions(report, months)
    return changes
