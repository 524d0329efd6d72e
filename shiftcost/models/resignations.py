"""Predict near-term resignation risk from pay, tenure and changes in attendance.

Training data comes from several historical cutoffs with known outcomes. Each cutoff yields one
example per employee, with point-in-time features built only from the rows received by then.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.punches import HOUR
from shiftcost.functions.rounding import clamp
from shiftcost.operators.personnel import (
    hired_by,
    not_left_before,
    with_employment_dates,
)
from shiftcost.operators.shifts import (
    filter_non_null_employee_and_date,
    with_measured_duration,
)
from shiftcost.periods import received_before
from shiftcost.sources.scratch import materialize

TRAINING_DATES = 6
WEEKS_BETWEEN_TRAINING_DATES = 2
# Attendance can drop suddenly or decline over months, so use a short and a long lookback window.
RECENT_WEEKS = (3, 8)

# Shifts outside this range are double punches or forgotten checkouts, not real working patterns.
_PLAUSIBLE_SECS = (2 * HOUR, 14 * HOUR)
_ATTENDANCE_METRICS = ("rows", "unmeasured", "plausible", "plausible_secs")


def predict_resignation_risks(
    timesheets: DataFrame, employees: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Predict ``risk`` for everyone employed on both ``as_of`` and the previous day.

    ``resigned`` is the actual outcome as recorded in ``employees``. It is held out from the model.
    """
    horizon_weeks = math.ceil(horizon_days / 7)
    weeks_back = [
        0,
        *(
            horizon_weeks + n * WEEKS_BETWEEN_TRAINING_DATES
            for n in range(TRAINING_DATES)
        ),
    ]
    features = _feature_columns()
    examples = materialize(
        _employees_at_cutoffs(employees, as_of, weeks_back, horizon_days)
        .join(
            _aggregate_attendance(timesheets, as_of, weeks_back),
            ["employee_id", "weeks_back"],
            "left",
        )
        .withColumns(features)
        .select("employee_id", "weeks_back", "resigned", *features)
    )
    label = F.col("resigned").cast("double")
    train_df = examples.filter(F.col("weeks_back") > 0).withColumn("label", label)
    inference_df = examples.filter(F.col("weeks_back") == 0)

    means = train_df.agg(
        *(F.zeroifnull(F.avg(name)).alias(name) for name in ["label", *features])
    ).first()
    if means.label in (0, 1):
        return inference_df.select(
            "employee_id", "resigned", F.lit(means.label).alias("risk")
        )
    vector = array_to_vector(
        F.array(*(F.coalesce(name, F.lit(means[name])) for name in features))
    )
    model = LogisticRegression(regParam=0.02, tol=1e-4).fit(
        train_df.withColumn("features", vector)
    )
    risk = F.round(vector_to_array("probability")[1], 6).alias("risk")
    scored = model.transform(inference_df.withColumn("features", vector))
    return scored.select("employee_id", "resigned", risk)


def _employees_at_cutoffs(
    employees: DataFrame, as_of: date, weeks_back: Sequence[int], horizon_days: int
) -> DataFrame:
    """Return the active employees at each ``cutoff``, flagging those who left within the horizon."""
    cutoff = F.col("cutoff")
    left_within_horizon = F.col("left_on") < F.date_add(cutoff, horizon_days)
    return (
        with_employment_dates(employees)
        .withColumn("weeks_back", F.explode(F.lit(weeks_back)))
        .withColumn("cutoff", F.date_sub(F.lit(as_of), F.col("weeks_back") * 7))
        .filter(hired_by(F.date_sub(cutoff, 1)) & not_left_before(cutoff))
        .withColumn("resigned", F.coalesce(left_within_horizon, F.lit(False)))
    )


def _aggregate_attendance(
    timesheets: DataFrame, as_of: date, weeks_back: Sequence[int]
) -> DataFrame:
    """Aggregate attendance per employee and cutoff, over each lookback window and all prior weeks."""

    def weeks_ago(date_col: Column) -> Column:
        return F.floor((F.datediff(F.lit(as_of), date_col) - 1) / 7)

    measured_secs = F.col("measured_secs")
    plausible_secs = F.when(measured_secs.between(*_PLAUSIBLE_SECS), measured_secs)
    available_date = F.greatest("date", F.col("received_at").cast("date"))
    weekly_stats = (
        with_measured_duration(
            filter_non_null_employee_and_date(timesheets).filter(
                (F.col("date") < as_of) & received_before(as_of)
            )
        )
        .groupBy(
            "employee_id",
            weeks_ago(F.col("date")).alias("week"),
            weeks_ago(available_date).alias("week_known"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(measured_secs.isNull()).alias("unmeasured"),
            F.count(plausible_secs).alias("plausible"),
            F.sum(plausible_secs).alias("plausible_secs"),
        )
    )
    age_weeks = F.col("week") - F.col("weeks_back")
    period_filters = {"all": F.lit(True)} | {
        f"last_{lookback}": age_weeks < lookback for lookback in RECENT_WEEKS
    }
    agg_exprs = (
        F.zeroifnull(F.sum(F.when(in_period, F.col(metric)))).alias(
            f"{period}_{metric}"
        )
        for period, in_period in period_filters.items()
        for metric in _ATTENDANCE_METRICS
    )
    return (
        weekly_stats.withColumn("weeks_back", F.explode(F.lit(weeks_back)))
        .filter(F.col("week_known") >= F.col("weeks_back"))
        .groupBy("employee_id", "weeks_back")
        .agg((F.max(age_weeks) + 1).alias("weeks_seen"), *agg_exprs)
    )


def _feature_columns() -> dict[str, Column]:
    """Build the feature expressions. Missing values are null and later imputed with training means."""
    features = {
        "pay": F.log("salary"),
        "tenure": F.log(F.datediff("cutoff", "hired_on") + 30),
    }
    for lookback in RECENT_WEEKS:
        features |= {
            f"{name}_{lookback}": expr
            for name, expr in _recent_attendance_features(lookback).items()
        }
    return features


def _recent_attendance_features(lookback: int) -> dict[str, Column]:
    """Build attendance features for the last ``lookback`` weeks and the change from earlier weeks."""
    recent = {
        metric: F.col(f"last_{lookback}_{metric}") for metric in _ATTENDANCE_METRICS
    }
    earlier = {
        metric: F.col(f"all_{metric}") - recent[metric]
        for metric in _ATTENDANCE_METRICS
    }
    weeks_seen = F.col("weeks_seen")
    recent_frequency = recent["rows"] / F.least(weeks_seen, F.lit(lookback))
    earlier_frequency = F.when(
        weeks_seen > lookback, earlier["rows"] / (weeks_seen - lookback)
    )
    recent_duration, earlier_duration = (
        F.try_divide(period["plausible_secs"], period["plausible"])
        for period in (recent, earlier)
    )
    return {
        "shifts_per_week": clamp(recent_frequency, 0, 7),
        "change_in_shifts": clamp(
            F.try_divide(recent_frequency, earlier_frequency), 0.3, 1.3
        ),
        "change_in_length": clamp(recent_duration / earlier_duration, 0.85, 1.1),
        "missed_punches": F.try_divide(recent["unmeasured"], recent["rows"]),
        "missed_punches_before": F.try_divide(earlier["unmeasured"], earlier["rows"]),
    }
