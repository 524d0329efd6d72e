"""Live attendance and measured work time metrics for each branch and work date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.functions.dates import month_of, week_of
from shiftcost.operators.shifts import (
    filter_non_null_employee_and_date,
    get_branch_employees,
    with_measured_duration,
)
from shiftcost.schemas import BIGINT, DATE, TIMESTAMP, columns
from shiftcost.sources.stored import MutableTable
from shiftcost.streaming.job import LARGE_STATE_SETTINGS, StreamJob
from shiftcost.streaming.totals import RunningTotals

_COUNT_COLUMNS = ("shifts", "incomplete_shifts", "employee_count", "measured_secs")
_BOARD = columns(
    branch_id=BIGINT,
    date=DATE,
    **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
    last_received=TIMESTAMP
)
_STORED_BOARD = columns(_BOARD, last_batch=BIGINT, work_month=DATE)


class AttendanceBoard(StreamJob):
    """Computes exact counts of shifts and distinct employees. Missing durations are not imputed.

    The state store holds each employee's running shift count by date. An employee is new for a date
    if the current batch contains all of those shifts. This makes the distinct count additive like
    the other measures, without relying on timestamps.
    """

    name = "attendance_board"
    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str, employees: DataFrame):
        super().__init__(spark, root)
        self.employees = employees
        self.board = RunningTotals(
            MutableTable(
                spark, root, "attendance_board", _STORED_BOARD, ("work_month",)
            ),
            key=["work_month", "branch_id", "date"],
            measures={
                **{name: F.zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS},
                "last_received": F.max("last_received"),
            },
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_rows = filter_non_null_employee_and_date(stream)
        shifts = with_measured_duration(valid_rows).select(
            "employee_id",
            "date",
            F.lit(1).alias("shifts"),
            F.isnull("measured_secs").cast("int").alias("incomplete_shifts"),
            "measured_secs",
            F.col("received_at").alias("last_received"),
        )
        return _compute_running_shift_counts(valid_rows).unionByName(
            shifts, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_first_seen = F.max("shifts_so_far") == F.sum("shifts")
        measures = {
            **self.board.measures,
            "employee_count": is_first_seen.cast("bigint"),
        }
        increments = (
            batch.groupBy("employee_id", "date")
            .agg(*(measure.alias(name) for name, measure in measures.items()))
            .filter(F.col("shifts") > 0)
            .join(get_branch_employees(self.employees), "employee_id")
            .withColumn("work_month", month_of("date"))
        )
        self.board.add(increments, batch_id)

    def result(self) -> DataFrame:
        return self.board.table.read().select(*_BOARD.names)


def _compute_running_shift_counts(stream: DataFrame) -> DataFrame:
    """Return running shift counts by employee and date, using one state row per employee-week."""
    weekday_counts = F.array(
        *(F.count_if(F.weekday("date") == day) for day in range(7))
    )
    return (
        stream.groupBy("employee_id", week_of("date").alias("week_start"))
        .agg(weekday_counts.alias("days"))
        .select(
            "employee_id",
            "week_start",
            F.posexplode("days").alias("weekday", "shifts_so_far"),
        )
        .filter(F.col("shifts_so_far") > 0)
        .select(
            "employee_id",
            F.date_add("week_start", "weekday").alias("date"),
            "shifts_so_far",
        )
    )
