"""Measure the impact of imputing missing durations with the daily mean, and test alternatives."""

from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import month_of
from shiftcost.functions.punches import HOUR
from shiftcost.functions.rounding import hourly_rate, sum_hours
from shiftcost.operators.joins import join_calendar
from shiftcost.operators.rates import (
    filter_non_null_branch,
    format_year_month,
    build_monthly_roster,
    totals,
    with_hourly_rate,
)
from shiftcost.operators.shifts import (
    get_branch_shifts,
    get_complete_shifts,
    filter_non_null_date,
)
from shiftcost.operators.spreading import aggregate_with_skew_handling
from shiftcost.sources.scratch import Scratch

# Grouping keys for each imputation method. The group mean is the prediction.
BACKTEST_GROUPS = {
    "date": ["date"],
    "branch_date": ["branch_id", "date"],
    "employee_month": ["employee_id", "month_start"],
}

_CLIPPED_MEANS_SCHEMA = """
    date date, shifts bigint, kept_shifts bigint, rounds int,
    raw_mean_secs double, clipped_mean_secs double
"""


def measure_imputation_impact(fact: DataFrame) -> DataFrame:
    """Report measured and imputed shifts and hours, and the measured-only rate, by branch-month."""
    is_measured = F.col("measured_secs").isNotNull()
    hours = F.col("work_hours")
    counts = {
        "measured_shifts": F.count_if(is_measured),
        "imputed_shifts": F.count_if(~is_measured & hours.isNotNull()),
        "unfilled_shifts": F.count_if(hours.isNull()),
    }
    sums = {
        "measured_hours": sum_hours(F.when(is_measured, hours)),
        "imputed_hours": sum_hours(F.when(~is_measured, hours)),
    }
    branch_totals = totals(
        build_monthly_roster(filter_non_null_branch(fact), **counts, **sums),
        "month_start",
        "branch_id",
        **{name: F.sum(name) for name in counts},
        **{name: F.zeroifnull(sum_hours(name)) for name in sums},
    )
    return format_year_month(
        with_hourly_rate(branch_totals)
        .withColumn(
            "measured_only_rate", hourly_rate(F.col("salary"), F.col("measured_hours"))
        )
        .drop("salary", "work_hours")
    )


def estimate_rate_intervals(fact: DataFrame, confidence: float) -> DataFrame:
    """Estimate bias-corrected monthly rates with confidence intervals.

    The bias and variance come from the residuals of a branch's measured shifts against the daily
    mean, and are assumed to hold for its imputed shifts. Every rate in the monthly report gets a
    row. Its bounds are null if it has imputed shifts and fewer than two measured ones.
    """
    residual = (F.col("measured_secs") - F.col("mean_secs")) / HOUR
    aggregates = {
        "measured": F.count(residual),
        "imputed_shifts": F.count("work_hours") - F.count(residual),
        "departures": F.sum(residual),
        "squares": F.sum(residual * residual),
    }
    roster = build_monthly_roster(filter_non_null_branch(fact), **aggregates)
    branch_totals = totals(
        roster, "month_start", "branch_id", **{n: F.sum(n) for n in aggregates}
    )

    n_measured = F.col("measured")
    n_imputed = F.col("imputed_shifts")
    bias = F.zeroifnull(F.try_divide("departures", n_measured))
    variance = F.greatest(F.col("squares") - n_measured * bias * bias, F.lit(0)) / (
        n_measured - 1
    )
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)
    half_width = F.round(
        F.sqrt(variance * n_imputed * (1 + n_imputed / n_measured)) * z_score, 2
    )
    margin = F.when(n_imputed == 0, 0.0).when(n_measured > 1, half_width)
    adjusted_hours = F.col("work_hours") + n_imputed * bias

    def compute_rate(hours: Column) -> Column:
        return F.when(hours >= 0.01, F.col("salary") / hours)

    return format_year_month(
        with_hourly_rate(branch_totals).select(
            "month_start",
            "branch_id",
            n_imputed,
            "salary_per_hour",
            compute_rate(adjusted_hours).alias("adjusted_rate"),
            compute_rate(adjusted_hours + margin).alias("lowest_rate"),
            compute_rate(adjusted_hours - margin).alias("highest_rate"),
        )
    )


def backtest(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute each method's monthly leave-one-out error on shifts with a known duration."""
    measured_shifts = Scratch(timesheets.sparkSession).keep(
        get_branch_shifts(timesheets, employees).drop("start_secs")
    )
    shifts = measured_shifts.withColumn("month_start", month_of("date"))
    duration = F.col("measured_secs")
    count = F.col("count")
    error = F.try_divide(F.col("total") - duration, F.col("members") - 1) - duration

    def evaluate_method(method: str) -> DataFrame:
        return (
            _lengths_with_group_totals(shifts, BACKTEST_GROUPS[method])
            .where(F.col("members") > 1)
            .groupBy("month_start", F.lit(method).alias("method"))
            .agg(
                F.sum(count).alias("shifts"),
                (F.sum(count * F.abs(error)) / F.sum(count)).alias("mae_secs"),
                F.sqrt(F.sum(count * error * error) / F.sum(count)).alias("rmse_secs"),
            )
        )

    return format_year_month(
        reduce(DataFrame.unionByName, map(evaluate_method, BACKTEST_GROUPS))
    )


def _lengths_with_group_totals(shifts: DataFrame, group: list[str]) -> DataFrame:
    """Return durations weighted by ``count``, with their group's ``total`` and ``members``.

    Per-date totals are broadcast. Other groupings use one shuffle of a few columns and a window
    over each group's histogram, which has at most 86,400 rows.
    """
    duration = F.col("measured_secs")
    if group == ["date"]:
        aggregates = F.sum(duration).alias("total"), F.count("*").alias("members")
        daily_totals = shifts.groupBy("date").agg(*aggregates)
        return join_calendar(shifts, daily_totals, "date").withColumn("count", F.lit(1))
    return aggregate_with_skew_handling(
        shifts, group, partial(_build_histograms, group=group)
    )


def _build_histograms(shifts: DataFrame, group: list[str]) -> DataFrame:
    group_window = Window.partitionBy(*group)
    sums = {
        "total": F.sum(F.col("count") * F.col("measured_secs")).over(group_window),
        "members": F.sum("count").over(group_window),
    }
    keys = dict.fromkeys([*group, "month_start", "measured_secs"])
    return shifts.groupBy(*keys).count().withColumns(sums)


def compute_clipped_means(timesheets: DataFrame, num_stddevs: int) -> DataFrame:
    """Compute each date's mean shift duration with iterative sigma clipping.

    The iterations run on the date's histogram, which has at most 86,400 rows, so the shifts are
    scanned only once.
    """

    def sigma_clip(histogram: pd.DataFrame) -> pd.DataFrame:
        # Use Python integers so the comparison is exact for durations right on the threshold.
        durations = histogram["measured_secs"].to_numpy(object)
        counts = histogram["count"].to_numpy(object)
        iterations = []
        while True:
            n = counts.sum()
            total = counts @ durations
            sum_squares = counts @ durations**2
            iterations.append((n, total / n))
            is_inlier = (n * durations - total) ** 2 <= num_stddevs**2 * (
                n * sum_squares - total**2
            )
            if np.all(is_inlier):
                break
            durations = durations[is_inlier]
            counts = counts[is_inlier]
        (raw_count, raw_mean), (inlier_count, clipped_mean) = (
            iterations[0],
            iterations[-1],
        )
        work_date = histogram["date"].iloc[0]
        return pd.DataFrame(
            [
                (
                    work_date,
                    raw_count,
                    inlier_count,
                    len(iterations) - 1,
                    raw_mean,
                    clipped_mean,
                )
            ]
        )

    histograms = (
        get_complete_shifts(filter_non_null_date(timesheets))
        .groupBy("date", "measured_secs")
        .count()
    )
    return histograms.groupBy("date").applyInPandas(sigma_clip, _CLIPPED_MEANS_SCHEMA)
