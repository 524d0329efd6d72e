"""Reconciliation and accuracy checks for the published rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import month_of
from shiftcost.operators import ranking
from shiftcost.operators.facts import condensed_daily_fact
from shiftcost.operators.rates import (
    aggregate_by_branch_month,
    format_year_month,
    with_hourly_rate,
)
from shiftcost.operators.shifts import first_work_date, is_late, last_work_date
from shiftcost.operators.snapshots import (
    LAST_30_DAYS,
    MONTH_TO_DATE,
    build_snapshot_history,
)
from shiftcost.periods import DateRange, build_date_predicate
from shiftcost.sources.scratch import materialize


def _alias_rate_columns(
    rates: DataFrame, prefix: str, keys: list[str], salary_col: str
) -> DataFrame:
    """Select the keys and the salary, hours and rate, prefixed for one side of a comparison."""
    return rates.select(
        *keys,
        F.col(salary_col).alias(f"{prefix}_salary"),
        F.col("work_hours").alias(f"{prefix}_hours"),
        F.col("salary_per_hour").alias(f"{prefix}_rate"),
    )


def compare_full_to_daily(full_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Reconcile the full fact table's monthly report with the daily table's month-end snapshot."""
    join_keys = ["month_start", "branch_id"]
    month_end_rates = with_hourly_rate(
        aggregate_by_branch_month(daily_df).fillna(0, ["salary", "work_hours"])
    )
    same_salary = F.col("full_salary") == F.col("daily_salary")
    same_hours = F.col("full_hours") == F.col("daily_hours")
    status = (
        F.when(F.col("daily_salary").isNull(), "full_only")
        .when(F.col("in_full").isNull(), "daily_only")
        .when(same_salary & same_hours, "equal")
        .otherwise("differs")
    )
    return format_year_month(
        _alias_rate_columns(
            aggregate_by_branch_month(full_df), "full", join_keys, "salary"
        )
        .withColumn("in_full", F.lit(True))
        .join(
            _alias_rate_columns(month_end_rates, "daily", join_keys, "salary"),
            join_keys,
            "full",
        )
        .withColumn("status", status)
        .drop("in_full")
    )


def measure_late_arrival_drift(
    timesheets: DataFrame, employee_export: DataFrame, run_dates: DateRange
) -> DataFrame:
    """Compare published last-30-days rates (on-time rows) with rates restated from all rows."""
    join_keys = ["last_update", "branch_id"]

    def build_rate_history(df: DataFrame, prefix: str) -> DataFrame:
        snapshots = build_snapshot_history(
            condensed_daily_fact(df, employee_export), [LAST_30_DAYS]
        )
        snapshots_in_range = snapshots.filter(
            build_date_predicate("last_update", run_dates)
        )
        return _alias_rate_columns(
            snapshots_in_range, prefix, join_keys, "monthly_salary"
        )

    published = build_rate_history(timesheets.filter(~is_late()), "published")
    return published.join(
        build_rate_history(timesheets, "restated"), join_keys, "right"
    )


def accuracy_by_day(timesheets: DataFrame, employee_export: DataFrame) -> DataFrame:
    """Compute relative error against the month's final rate, by snapshot kind and day of month."""
    end_date = F.col("date_end")
    rate = F.col("salary_per_hour")
    is_final = (F.col("kind") == MONTH_TO_DATE.kind) & (
        end_date == F.last_day(end_date)
    )
    branch_month_window = Window.partitionBy("branch_id", month_of(end_date))
    errors = materialize(
        build_snapshot_history(condensed_daily_fact(timesheets, employee_export))
        .filter(month_of(end_date) >= first_work_date(timesheets))
        .filter(F.last_day(end_date) <= last_work_date(timesheets))
        .withColumn("final", F.max(F.when(is_final, rate)).over(branch_month_window))
        .filter(rate.isNotNull() & (F.col("final") > 0))
        .select(
            "kind",
            F.dayofmonth(end_date).alias("day_of_month"),
            (F.abs(rate - F.col("final")) / F.col("final")).alias("error"),
        )
    )
    group_keys = ["kind", "day_of_month"]
    medians = ranking.compute_medians(
        ranking.compute_rank_stats(errors, group_keys, "error"), group_keys, "error"
    )
    return (
        errors.groupBy(*group_keys)
        .agg(F.count("*").alias("comparisons"), F.avg("error").alias("mean_error"))
        .join(medians.withColumnRenamed("median", "median_error"), group_keys)
    )
