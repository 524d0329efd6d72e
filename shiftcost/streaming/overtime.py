"""Raises an alert as soon as an employee's measured work time exceeds the weekly limit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import hour_of, week_of
from shiftcost.functions.punches import HOUR
from shiftcost.operators.joins import is_small_relative_to, join_lookup, split_by_keys
from shiftcost.operators.shifts import (
    SHIFT_TIME_COLUMNS,
    filter_non_null_employee_and_date,
    get_complete_shifts,
)
from shiftcost.schemas import BIGINT, DATE, TIMESTAMP, columns
from shiftcost.sources.stored import MutableTable
from shiftcost.streaming.job import StreamJob
from shiftcost.streaming.journal import BatchJournal

WEEKLY_LIMIT_SECS = 40 * HOUR

_EMPLOYEE_WEEK_KEY = ["employee_id", "week_start"]
_SHIFTS = columns(
    employee_id=BIGINT,
    date=DATE,
    start_secs=BIGINT,
    measured_secs=BIGINT,
    received_at=TIMESTAMP,
    week_start=DATE,
)
_ALERTS = columns(
    employee_id=BIGINT,
    week_start=DATE,
    alert_at=TIMESTAMP,
    secs_at_alert=BIGINT,
    total_secs=BIGINT,
)


class OvertimeAlerts(StreamJob):
    """Writes an alert in the batch that exceeds the limit and updates it with every later shift.

    The alert timestamp depends on all of the week's shifts. They are stored in a table because
    streaming state would have to hold a full week of a hot key (a shared badge) in one task.
    """

    name = "overtime"

    def __init__(
        self, spark: SparkSession, root: str, limit_secs: int = WEEKLY_LIMIT_SECS
    ):
        super().__init__(spark, root)
        self.limit_secs = limit_secs
        self.shifts = BatchJournal(
            spark, root, "overtime_shifts", _SHIFTS, "week_start"
        )
        self.alerts = MutableTable(
            spark, root, "overtime_alerts", _ALERTS, ("week_start",)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        shifts = get_complete_shifts(
            filter_non_null_employee_and_date(stream_df)
        ).withColumn("week_start", week_of("date"))
        return shifts.select(*_SHIFTS.names)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.shifts.record(batch_df, batch_id)
        weeks = self.shifts.periods_of(batch_id)
        if not weeks:
            return
        stored_shifts = self.shifts.read(weeks)
        batch_keys = self.shifts.entry(batch_id).select(*_EMPLOYEE_WEEK_KEY).distinct()
        if is_small_relative_to(batch_keys, stored_shifts):
            affected_shifts, _ = split_by_keys(stored_shifts, batch_keys)
            _, unchanged_alerts = split_by_keys(self.alerts.read(weeks), batch_keys)
            self.alerts.update(
                unchanged_alerts.unionByName(
                    find_weeks_over_limit(affected_shifts, self.limit_secs)
                ),
                weeks,
            )
        else:
            self.alerts.replace_partitions(
                find_weeks_over_limit(stored_shifts, self.limit_secs), weeks
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


def find_weeks_over_limit(records: DataFrame, limit_secs: int) -> DataFrame:
    """Return the employee weeks over the limit, with the arrival time at which each exceeded it.

    Finds the hour first and then the exact timestamp within that hour, so no window partition
    has to hold a full week of shifts for a hot key (a shared badge).
    """
    shifts = (
        records.groupBy(*_EMPLOYEE_WEEK_KEY, *SHIFT_TIME_COLUMNS)
        .agg(F.min("received_at").alias("arrived_at"))
        .withColumn("hour", hour_of(F.col("arrived_at")))
    )
    crossing_hours = _find_limit_crossing(
        shifts.withColumn("before", F.lit(0)), "hour", limit_secs, carry=[]
    )
    join_keys = [*_EMPLOYEE_WEEK_KEY, "hour"]
    shifts_in_hour = join_lookup(
        shifts,
        crossing_hours.select(*join_keys, "before", F.col("total").alias("total_secs")),
        join_keys,
        spread_by=SHIFT_TIME_COLUMNS,
        sample_from=records.withColumn("hour", hour_of(F.col("received_at"))),
    )
    return _find_limit_crossing(
        shifts_in_hour, "arrived_at", limit_secs, carry=["total_secs"]
    ).select(
        *_EMPLOYEE_WEEK_KEY,
        F.col("arrived_at").alias("alert_at"),
        F.col("after").alias("secs_at_alert"),
        "total_secs",
    )


def _find_limit_crossing(
    shifts: DataFrame, time_col: str, limit_secs: int, carry: list[str]
) -> DataFrame:
    """Find the ``time_col`` value at which each employee week's running total exceeds the limit.

    The running total starts from the input's ``before`` column. The result has the running total
    ``before`` and ``after`` that time, and the ``total`` seconds of the week's input shifts.
    """
    week_window = Window.partitionBy(*_EMPLOYEE_WEEK_KEY)
    running_total = F.col("before") + F.sum("secs").over(week_window.orderBy(time_col))
    return (
        shifts.groupBy(*_EMPLOYEE_WEEK_KEY, *carry, "before", time_col)
        .agg(F.sum("measured_secs").alias("secs"))
        .withColumns({"after": running_total, "total": F.sum("secs").over(week_window)})
        .withColumn("before", F.col("after") - F.col("secs"))
        .filter((F.col("before") <= limit_secs) & (F.col("after") > limit_secs))
    )
