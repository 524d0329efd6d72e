"""Alerts on shift records whose missing punch was not corrected in time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.functions.punches import has_both_punches
from shiftcost.schemas import BIGINT, BOOLEAN, DATE, TIMESTAMP, columns
from shiftcost.sources.files import Folder
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import StoredTable
from shiftcost.sources.version_log import VersionLog
from shiftcost.streaming.job import LARGE_STATE_SETTINGS, StreamJob

GRACE_HOURS = 72

_ALERTS = columns(
    timesheet_id=BIGINT,
    employee_id=BIGINT,
    first_seen=TIMESTAMP,
    deadline=TIMESTAMP,
    resolved_at=TIMESTAMP,
)
_CASES = columns(_ALERTS, is_alert=BOOLEAN, due_date=DATE)
_VERSIONS = columns(_ALERTS, is_case=BOOLEAN, due_date=DATE, batch_id=BIGINT)
# Stores the max event time as a "yyyy-MM-dd HH:mm:ss" string, which sorts chronologically.
_EVENT_TIME_FILE = "_clock/missing_punches"


class MissingPunchAlerts(StreamJob):
    """Tracks a case for each record that is still incomplete or was completed after its deadline.

    A case becomes an alert when the max event time (the latest ``received_at`` seen) passes its
    deadline, even if the record receives no further updates. A correction after the deadline
    updates the alert, and an on-time correction that is delivered late retracts it.
    """

    name = "missing_punches"
    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str, grace_hours: int = GRACE_HOURS):
        super().__init__(spark, root)
        self.grace_hours = grace_hours
        self.cases = StoredTable(
            spark, root, "missing_punch_cases", _CASES, ("due_date",)
        )
        self.log = VersionLog(
            spark,
            root,
            "missing_punch_log",
            _VERSIONS,
            "timesheet_id",
            ["batch_id"],
            "due_date",
        )
        self._files = Folder(spark, root)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        arrival = F.struct("received_at", F.isnull("employee_id"), "employee_id")
        records = stream_df.groupBy("timesheet_id").agg(
            F.min(arrival).alias("first"),
            F.min(F.when(has_both_punches(), F.col("received_at"))).alias(
                "resolved_at"
            ),
            F.max("received_at").alias("last_seen"),
        )
        deadline = F.timestamp_add("HOUR", F.lit(self.grace_hours), "first.received_at")
        return records.select(
            "timesheet_id",
            "first.employee_id",
            F.col("first.received_at").alias("first_seen"),
            deadline.alias("deadline"),
            "resolved_at",
            "last_seen",
            deadline.cast("date").alias("due_date"),
            F.coalesce(F.col("resolved_at") > deadline, F.lit(True)).alias("is_case"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            records = scratch.keep(batch_df.withColumn("batch_id", F.lit(batch_id)))
            (batch_max_time,) = records.agg(F.max("last_seen").cast("string")).first()
            if batch_max_time is None:
                return
            prev_max_time = self._files.read_text(_EVENT_TIME_FILE)
            max_event_time = max(prev_max_time, batch_max_time)
            dates = self.log.add(records, F.col("is_case")) | self._dates_passed(
                prev_max_time, max_event_time
            )
            is_alert = F.col("deadline") < F.lit(max_event_time).cast("timestamp_ntz")
            cases = self.log.current(dates, scratch).filter("is_case")
            self.cases.replace_partitions(cases.withColumn("is_alert", is_alert), dates)
        if max_event_time != prev_max_time:
            self._files.write_text(_EVENT_TIME_FILE, max_event_time)

    def result(self) -> DataFrame:
        return self.cases.read().filter("is_alert").select(*_ALERTS.names)

    def _dates_passed(self, start_time: str, end_time: str) -> set[date]:
        """Return the partition dates where a deadline may have passed between two event times."""
        partition_dates = self.cases.partitions() if start_time < end_time else ()
        return {
            day
            for day in partition_dates
            if start_time[:10] <= day.isoformat() <= end_time[:10]
        }
