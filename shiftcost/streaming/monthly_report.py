"""Builds the monthly report from a stream in which corrections replace earlier shift versions."""

from pyspark.sql import DataFrame, SparkSession

from shiftcost import schemas
from shiftcost.operators.facts import full_fact
from shiftcost.operators.rates import (
    filter_non_null_branch,
    monthly_report,
    build_roster,
)
from shiftcost.operators.spreading import estimate_partition_count
from shiftcost.periods import month_label
from shiftcost.plans.current_timesheets import CurrentTimesheets
from shiftcost.schemas import BIGINT, DATE, DOUBLE, columns
from shiftcost.sources.stored import COMPRESSED_WRITE_OPTIONS, StoredTable
from shiftcost.streaming.job import StreamJob

_DAILY_AGGREGATES = columns(
    date=DATE,
    branch_id=BIGINT,
    employee_id=BIGINT,
    monthly_salary=BIGINT,
    work_hours=DOUBLE,
)


class MonthlyReport(StreamJob):
    """Upserts each batch into the current shift records and recomputes the affected months.

    Only the dates affected by the batch are reaggregated. The other dates in those months are
    read from stored daily aggregates of each employee's salary and hours.
    """

    name = "monthly_report"

    def __init__(self, spark: SparkSession, root: str, employees: DataFrame):
        super().__init__(spark, root)
        self.employees = employees
        self.current = CurrentTimesheets(spark, root)
        self.tallies = StoredTable(
            spark,
            root,
            "corrected_tallies",
            _DAILY_AGGREGATES,
            ("date",),
            options=COMPRESSED_WRITE_OPTIONS,
        )
        self.report = StoredTable(
            spark,
            root,
            "hourly_salary_corrected",
            schemas.MONTHLY_REPORT,
            partition_by=("year_month",),
            order_by=("branch_id",),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = self.current.merge(batch_df) - {None}
        fact_df = filter_non_null_branch(
            full_fact(self.current.table.read(dates), self.employees)
        )
        # Reuse one shuffle for both the daily aggregation per employee and the partitioned write.
        partitioned_df = fact_df.select(_DAILY_AGGREGATES.names).repartitionByRange(
            estimate_partition_count(fact_df), "date", "employee_id"
        )
        self.tallies.replace_partitions(
            build_roster(partitioned_df, "date"), dates, arranged=True
        )
        months = set(map(month_label, dates))
        dates_in_months = {
            day for day in self.tallies.partitions() if month_label(day) in months
        }
        self.report.replace_partitions(
            monthly_report(self.tallies.read(dates_in_months)), months
        )

    def result(self) -> DataFrame:
        return self.report.read()
