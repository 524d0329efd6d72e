"""Maintain the current timesheets table by upserting redelivered and corrected records."""

from pyspark.sql import DataFrame, SparkSession

from shiftcost import schemas
from shiftcost.operators.versions import TIMESHEET_PRECEDENCE
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import COMPRESSED_WRITE_OPTIONS, StoredTable
from shiftcost.sources.version_log import VersionLog


class CurrentTimesheets:
    """The latest version of each ``timesheet_id``, partitioned by work date."""

    def __init__(self, spark: SparkSession, root: str):
        schema = schemas.TIMESHEETS
        self.table = StoredTable(
            spark,
            root,
            "current_timesheets",
            schema,
            ("date",),
            options=COMPRESSED_WRITE_OPTIONS,
        )
        self.log = VersionLog(
            spark,
            root,
            "timesheet_versions",
            schema,
            "timesheet_id",
            TIMESHEET_PRECEDENCE,
            "date",
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, timesheets: DataFrame) -> set:
        """Upsert timesheets and return the work dates whose partitions were rewritten.

        These include both the current and any previous work dates of the incoming records.
        Merges are idempotent and order-independent.
        """
        affected_dates = self.log.add(timesheets)
        with Scratch(self.table.spark) as scratch:
            self.table.replace_partitions(
                self.log.current(affected_dates, scratch), affected_dates, arranged=True
            )
        return affected_dates
