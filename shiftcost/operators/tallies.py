"""Partially aggregate shifts before imputing missing durations, using the full refresh rules.

All unmeasured shifts on a date get the same imputed hours, so a partial aggregate needs only their
count alongside the sums of the measured shifts. Partial aggregates are mergeable, which lets a
report pre-aggregate shifts and decide later which of them contribute to the daily mean.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.rounding import sum_hours
from shiftcost.operators.facts import FULL_ROUNDING
from shiftcost.operators.joins import join_calendar


def partial_shift_aggregates() -> list[Column]:
    """Return the expressions that partially aggregate shifts with a ``measured_secs`` column."""
    seconds = F.col("measured_secs")
    return [
        F.sum(seconds).alias("total_secs"),
        F.count(seconds).alias("measured"),
        F.count_if(seconds.isNull()).alias("unmeasured"),
        sum_hours(FULL_ROUNDING.hours(seconds)).alias("measured_hours"),
    ]


def merge_shift_aggregates() -> list[Column]:
    """Return the expressions that merge several partial aggregates into one."""
    sums = [
        F.sum(name).alias(name) for name in ("total_secs", "measured", "unmeasured")
    ]
    return [*sums, sum_hours("measured_hours").alias("measured_hours")]


def with_imputed_hours(partial_aggs: DataFrame, *version_cols: str) -> DataFrame:
    """Add ``work_hours`` to each partial aggregate, imputing the daily mean for unmeasured shifts.

    Args:
        version_cols: Low-cardinality columns identifying data versions, each with its own means.
    """
    group_keys = [*version_cols, "date"]
    mean_secs = FULL_ROUNDING.mean(F.sum("total_secs"), F.sum("measured"))
    daily_means = partial_aggs.groupBy(*group_keys).agg(
        FULL_ROUNDING.hours(mean_secs).alias("fill_hours")
    )
    # The mean is null only on dates with no measured shift, for which the hours are unknown.
    hours = F.zeroifnull("measured_hours") + F.col("unmeasured") * F.col("fill_hours")
    return (
        join_calendar(partial_aggs, daily_means, group_keys)
        .withColumn("work_hours", hours)
        .drop("fill_hours")
    )
