"""Shift duration model that imputes missing punches more accurately than the daily mean."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.functions.punches import DAY, HOUR
from shiftcost.functions.rounding import clamp
from shiftcost.operators.joins import join_calendar, join_lookup
from shiftcost.operators.ranking import build_histogram_with_quantiles
from shiftcost.operators.shifts import (
    filter_non_null_employee_and_date,
    get_complete_shifts,
    with_measured_duration,
)
from shiftcost.schemas import BIGINT, DOUBLE, INT, columns
from shiftcost.sources.stored import StoredTable, require_table

# Fallback prediction when there is no training data.
STANDARD_SHIFT_SECS = 8 * HOUR

_HABITS_SCHEMA = columns(employee_id=BIGINT, habit_secs=BIGINT)
_WEEKDAYS_SCHEMA = columns(weekday=INT, offset_secs=BIGINT)
_DEFAULT_DURATION_SCHEMA = columns(default_secs=DOUBLE)


class DurationModel:
    """Predicts shift duration as the employee's median plus the weekday's median residual.

    Medians minimize absolute error and are robust to forgotten checkouts. The model has one row per
    employee, so it is persisted as tables under ``root`` and can be reloaded without retraining.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.habits = StoredTable(spark, root, "duration_habits", _HABITS_SCHEMA)
        self.weekdays = StoredTable(spark, root, "duration_weekdays", _WEEKDAYS_SCHEMA)
        self.default = StoredTable(
            spark, root, "duration_default", _DEFAULT_DURATION_SCHEMA
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "DurationModel":
        """Load a previously trained model. If none exists, fail without creating any tables."""
        require_table(spark, root, "duration_habits")
        return cls(spark, root)

    def fit(self, timesheets: DataFrame) -> None:
        """Train on shifts with a measured duration and overwrite the stored model."""
        shifts = get_complete_shifts(filter_non_null_employee_and_date(timesheets))
        self.habits.overwrite(
            _median_by_key(shifts, "employee_id", "measured_secs", "habit_secs")
        )
        employee_medians = self.habits.read()
        self.default.overwrite(
            employee_medians.agg(F.avg("habit_secs").alias("default_secs"))
        )
        residuals = join_lookup(
            shifts,
            employee_medians,
            ["employee_id"],
            spread_by=["timesheet_id"],
            sample_from=timesheets,
        ).select(
            F.weekday("date").alias("weekday"),
            (F.col("measured_secs") - F.col("habit_secs")).alias("residual"),
        )
        self.weekdays.overwrite(
            _median_by_key(residuals, "weekday", "residual", "offset_secs")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``predicted_secs`` column. Requires ``employee_id`` and ``date`` columns."""
        base_secs = F.coalesce(
            "habit_secs", self.default.read().scalar(), F.lit(STANDARD_SHIFT_SECS)
        )
        prediction = clamp(base_secs + F.zeroifnull("offset_secs"), 0, DAY - 1)
        joined = join_lookup(
            df, self.habits.read(), ["employee_id"], "left", spread_by=df.columns
        ).withColumn("weekday", F.weekday("date"))
        return join_calendar(joined, self.weekdays.read(), "weekday", "left").select(
            *df.columns, prediction.alias("predicted_secs")
        )


def _median_by_key(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    histogram = build_histogram_with_quantiles(
        df, [key_col], value_col, **{output_col: 0.5}
    )
    return histogram.filter(F.col(value_col) == F.col(output_col)).select(
        key_col, output_col
    )


def evaluate_holdout(
    model: DurationModel, timesheets: DataFrame, cutoff: date
) -> DataFrame:
    """Fit on dates before ``cutoff`` and score the employee-days on or after it.

    ``actual_secs`` is the employee-day's mean duration; ``baseline_secs`` is the overall daily mean.
    """
    model.fit(timesheets.filter(F.col("date") < cutoff))
    holdout = with_measured_duration(timesheets.filter(F.col("date") >= cutoff))
    mean_secs = F.avg("measured_secs")
    actuals = (
        filter_non_null_employee_and_date(holdout)
        .groupBy("employee_id", "date")
        .agg(mean_secs.alias("actual_secs"))
    )
    eval_df = join_calendar(
        actuals, holdout.groupBy("date").agg(mean_secs.alias("baseline_secs")), "date"
    )
    return model.score(
        eval_df.select("employee_id", "date", "actual_secs", "baseline_secs")
    )
