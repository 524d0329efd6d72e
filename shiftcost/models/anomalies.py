"""Multivariate attendance anomaly detection, ranking employee-months for payroll review.

Normal attendance is modelled by the mean and covariance of a few features. The score is a month's
Mahalanobis distance from that mean, so correlated features are not double-counted.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import month_of
from shiftcost.functions.punches import HOUR, clock_angle, second_of_day
from shiftcost.operators import ranking
from shiftcost.operators.personnel import days_employed, with_employment_dates
from shiftcost.operators.rates import format_year_month
from shiftcost.operators.shifts import (
    filter_non_null_employee_and_date,
    first_work_date,
    last_work_date,
    with_measured_duration,
)
from shiftcost.operators.versions import get_latest_timesheets
from shiftcost.sources.scratch import Scratch

ATTENDANCE_FEATURES = (
    "hours",
    "change_in_length",
    "change_in_start",
    "scattered_starts",
    "missing_punches",
    "corrections",
)

# Months beyond this Mahalanobis distance are excluded from the second fit.
_OUTLIER_LIMIT = 5.0
# Smoothing pseudo-count of normal shifts added to each month, so that one error in a two-shift
# month does not outrank a month full of errors.
_PRIOR_SHIFTS = 5
# Minimum standard deviation per feature, so that a constant feature cannot blow up the score.
_MIN_SPREAD = 0.01


@dataclass(frozen=True)
class NormalAttendance:
    """The mean and covariance of the :data:`ATTENDANCE_FEATURES`."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, features_df: DataFrame) -> "NormalAttendance":
        """Fit once, then refit without outliers so that they do not mask one another."""
        initial_model = cls._moments(features_df)
        return cls._moments(
            features_df.filter(initial_model.distance() <= _OUTLIER_LIMIT)
        )

    @classmethod
    def _moments(cls, features_df: DataFrame) -> "NormalAttendance":
        pairs = combinations_with_replacement(ATTENDANCE_FEATURES, 2)
        moments = features_df.agg(
            *map(F.avg, ATTENDANCE_FEATURES), *(F.covar_pop(*pair) for pair in pairs)
        ).first()
        mean, upper_triangle = np.split(
            np.array([value or 0.0 for value in moments]), [len(ATTENDANCE_FEATURES)]
        )
        covariance = np.zeros((len(ATTENDANCE_FEATURES), len(ATTENDANCE_FEATURES)))
        covariance[np.triu_indices(len(ATTENDANCE_FEATURES))] = upper_triangle
        covariance += (
            np.triu(covariance, 1).T + np.eye(len(ATTENDANCE_FEATURES)) * _MIN_SPREAD**2
        )
        return cls(mean, covariance)

    def _deviations(self) -> list[Column]:
        return [
            F.col(feature) - mean
            for feature, mean in zip(ATTENDANCE_FEATURES, self.mean.tolist())
        ]

    def distance(self) -> Column:
        deviations = self._deviations()
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        components = (
            sum(d * weight for d, weight in zip(deviations, row)) for row in whitening
        )
        return F.sqrt(sum(component**2 for component in components))

    def oddest_trait(self) -> Column:
        """Return the name of the feature with the largest absolute z-score."""
        stddevs = np.sqrt(np.diag(self.covariance)).tolist()
        z_scores = (
            F.struct(
                (F.abs(deviation) / stddev).alias("size"), F.lit(feature).alias("trait")
            )
            for feature, deviation, stddev in zip(
                ATTENDANCE_FEATURES, self._deviations(), stddevs
            )
        )
        return F.greatest(*z_scores)["trait"]


def compute_anomaly_scores(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Score each employee-month with a shift, and rank by descending score within the month."""
    scratch = Scratch(timesheets.sparkSession)
    features_df = scratch.keep(build_attendance_features(timesheets, employees))
    model = NormalAttendance.fit(features_df)
    partition_cols = ["month_start"]
    score_col = "anomaly_score"
    score_exprs = {
        score_col: F.round(model.distance(), 4),
        "main_reason": model.oddest_trait(),
    }
    scored = scratch.keep(features_df.withColumns(score_exprs))
    rank_stats = ranking.compute_rank_stats(scored, partition_cols, score_col)
    ranked = ranking.with_descending_rank(
        scored, rank_stats, partition_cols, score_col, row_key="employee_id"
    )
    return format_year_month(ranked).select(
        "year_month",
        "employee_id",
        "branch_id",
        "shifts",
        "measured_hours",
        "incomplete_shifts",
        "corrected_shifts",
        score_col,
        "main_reason",
        F.col("rank").alias("anomaly_rank"),
    )


def build_attendance_features(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute counts and :data:`ATTENDANCE_FEATURES` per employee-month from the latest records.

    Duration and start time are compared with the employee's own median across months, so regular
    night or part-time workers are not flagged. Hours are normalized by days employed and observed.
    """
    content_hash = F.xxhash64("employee_id", "date", "checkin", "checkout")
    latest_records = get_latest_timesheets(
        timesheets, corrected=F.min(content_hash) != F.max(content_hash)
    )
    angle = clock_angle(second_of_day("checkin"))
    monthly_stats = (
        with_measured_duration(filter_non_null_employee_and_date(latest_records))
        .groupBy("employee_id", month_of("date").alias("month_start"))
        .agg(
            F.count("*").alias("shifts"),
            F.count_if(F.col("measured_secs").isNull()).alias("incomplete_shifts"),
            F.count_if("corrected").alias("corrected_shifts"),
            (F.zeroifnull(F.sum("measured_secs")) / HOUR).alias("measured_hours"),
            (F.avg("measured_secs") / HOUR).alias("length"),
            F.avg(F.cos(angle)).alias("start_cos"),
            F.avg(F.sin(angle)).alias("start_sin"),
        )
    )
    employment = with_employment_dates(employees).select(
        "employee_id", "branch_id", "hired_on", "left_on"
    )

    def diff_from_median(col_name: str) -> Column:
        median = F.median(col_name).over(Window.partitionBy("employee_id"))
        return F.zeroifnull(F.col(col_name) - median)

    observed_days = days_employed(
        F.greatest("month_start", first_work_date(timesheets)),
        F.least(F.last_day("month_start"), last_work_date(timesheets)),
    )
    smoothed_shifts = F.col("shifts") + _PRIOR_SHIFTS
    shrinkage = F.col("shifts") / smoothed_shifts
    features = {
        "hours": F.log1p(F.col("measured_hours") / F.greatest(observed_days, F.lit(1))),
        "change_in_length": diff_from_median("length") * shrinkage,
        "change_in_start": F.hypot(
            diff_from_median("start_cos"), diff_from_median("start_sin")
        )
        * shrinkage,
        "scattered_starts": F.zeroifnull(1 - F.hypot("start_cos", "start_sin"))
        * shrinkage,
        "missing_punches": F.col("incomplete_shifts") / smoothed_shifts,
        "corrections": F.col("corrected_shifts") / smoothed_shifts,
    }
    return monthly_stats.join(employment, "employee_id", "left").withColumns(features)
