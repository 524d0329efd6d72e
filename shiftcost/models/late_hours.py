"""Estimate the final hours of a last-30-days snapshot, accounting for late-arriving rows.

Settled dates, those old enough to be complete, give the fraction of a day's rows received at each
lag. This completeness varies by branch with its time clocks and night shifts. Each weekday's
received hours are divided by the mean completeness of its dates (the actuarial Cape Cod method).
A branch with no received hours has nothing to scale, so it falls back to the portion of its
baseline hours that would normally still be outstanding.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.rounding import sum_hours
from shiftcost.models.forecasts import daily_hours
from shiftcost.operators.facts import condensed_daily_fact
from shiftcost.operators.joins import join_calendar
from shiftcost.operators.shifts import (
    arrival_lag_days,
    get_branch_employees,
    with_branch,
)
from shiftcost.operators.snapshots import LAST_30_DAYS, filter_to_window
from shiftcost.periods import add_days, date_literal, received_before
from shiftcost.sources.scratch import materialize

# Work dates at least this many days old are considered complete. All of them are used for training.
SETTLED_AGE_DAYS = 45

# Half-life of the exponential decay used to weight settled dates.
HALF_LIFE_DAYS = 90

# Prior weight, in rows, for shrinking a branch's completeness toward the company-wide value.
_PRIOR_ROWS = 100


def expected_hours(
    timesheets: DataFrame, employee_export: DataFrame, run_date: date
) -> DataFrame:
    """Return hours received before ``run_date`` and expected final hours per branch in the export."""
    received = timesheets.filter(received_before(run_date))
    settled = received.filter(
        F.col("date") <= date_literal(add_days(run_date, -SETTLED_AGE_DAYS))
    )
    arrival_counts = materialize(
        _count_settled_rows(settled, employee_export, run_date)
    )
    company_completeness = arrival_counts.groupBy("date").agg(
        F.try_divide(F.sum("rows_in"), F.sum("rows")).alias("typical")
    )
    branch_days = (
        get_branch_employees(employee_export)
        .select("branch_id")
        .distinct()
        .withColumn("date", _explode_window_dates(run_date))
        .join(
            _window_hours(received, employee_export, run_date),
            ["branch_id", "date"],
            "left",
        )
        .join(arrival_counts, ["branch_id", "date"], "left")
    )
    smoothed_count = (
        F.zeroifnull("rows_in") + F.coalesce("typical", F.lit(1.0)) * _PRIOR_ROWS
    )
    completeness = smoothed_count / (F.zeroifnull("rows") + _PRIOR_ROWS)
    outstanding_days = F.sum(1 - F.try_divide("rows_in", "rows")).alias("days_out")
    scaled_hours = sum_hours(F.coalesce(F.try_divide("hours", "share"), "hours"))
    fallback_hours = sum_hours(F.col("days_out") * F.col("usual_hours"))
    return (
        join_calendar(branch_days, company_completeness, "date", "left")
        .groupBy("branch_id", F.weekday("date"))
        .agg(
            sum_hours("hours").alias("hours"),
            F.avg(completeness).alias("share"),
            outstanding_days,
        )
        .join(_baseline_hours(settled, employee_export, run_date), "branch_id", "left")
        .groupBy("branch_id")
        .agg(
            F.zeroifnull(sum_hours("hours")).alias("received_hours"),
            F.coalesce(scaled_hours, fallback_hours, F.lit(0.0)).alias(
                "expected_hours"
            ),
        )
    )


def backtest(
    timesheets: DataFrame, employee_export: DataFrame, run_date: date
) -> DataFrame:
    """Compare expected hours with the ``final_hours`` computed from all rows, including late ones."""
    actuals_by_branch = _window_hours(timesheets, employee_export, run_date).groupBy(
        "branch_id"
    )
    return (
        expected_hours(timesheets, employee_export, run_date)
        .join(
            actuals_by_branch.agg(sum_hours("hours").alias("final_hours")),
            "branch_id",
            "left",
        )
        .fillna(0, "final_hours")
    )


def _window_hours(
    timesheets: DataFrame, employee_export: DataFrame, run_date: date
) -> DataFrame:
    return daily_hours(
        condensed_daily_fact(
            filter_to_window(timesheets, LAST_30_DAYS, run_date), employee_export
        )
    )


def _explode_window_dates(run_date: date) -> Column:
    window = LAST_30_DAYS.work_dates(run_date)
    return F.explode(F.sequence(F.lit(window.first), F.lit(window.last)))


def _weight(date_col: Column | str, run_date: date) -> Column:
    return F.pow(
        0.5, (F.datediff(F.lit(run_date), date_col) - SETTLED_AGE_DAYS) / HALF_LIFE_DAYS
    )


def _baseline_hours(
    settled: DataFrame, employee_export: DataFrame, run_date: date
) -> DataFrame:
    """Compute each branch's weighted mean hours per calendar day since its first settled date."""
    daily_decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    total_weight = (1 - daily_decay * _weight(F.min("date"), run_date)) / (
        1 - daily_decay
    )
    weighted_mean = F.sum(F.col("hours") * _weight("date", run_date)) / total_weight
    branch_days = daily_hours(condensed_daily_fact(settled, employee_export))
    return branch_days.groupBy("branch_id").agg(weighted_mean.alias("usual_hours"))


def _count_settled_rows(
    settled: DataFrame, employee_export: DataFrame, run_date: date
) -> DataFrame:
    """Compute weighted counts of settled rows per branch and window date.

    ``rows`` is the total, and ``rows_in`` counts those whose arrival lag is below that date's age.
    """
    age_days = F.datediff(F.lit(run_date), "date")
    received_count = F.when(F.col("lag") < age_days, F.col("count")).otherwise(0)
    return (
        with_branch(settled, get_branch_employees(employee_export).distinct())
        .groupBy("branch_id", arrival_lag_days().alias("lag"))
        .agg(F.sum(_weight("date", run_date)).alias("count"))
        .withColumn("date", _explode_window_dates(run_date))
        .groupBy("branch_id", "date")
        .agg(F.sum(received_count).alias("rows_in"), F.sum("count").alias("rows"))
    )
