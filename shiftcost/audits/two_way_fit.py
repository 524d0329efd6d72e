"""Impute missing shift durations with a two-way fixed effects model (date plus employee).

The two effects are fitted alternately. Each employee's days are collected into one row, bounded in
size by the number of dates, so employee effects follow from date effects without a shuffle. Each
iteration scans those rows once and passes only one effect per date to the next iteration.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.punches import DAY
from shiftcost.functions.rounding import clamp
from shiftcost.operators.joins import join_calendar
from shiftcost.operators.shifts import (
    filter_non_null_employee_and_date,
    with_measured_duration,
)
from shiftcost.sources.scratch import materialize


def two_way_estimates(timesheets: DataFrame, num_iterations: int) -> DataFrame:
    """Estimate a duration for every employee and date with an unmeasured shift."""
    employee_days = materialize(_collect_employee_days(timesheets))
    date_effects = _array_literal([])
    employee_effect = F.lit(0.0)
    for _ in range(num_iterations):
        date_effects = _array_literal(_fit_date_effects(employee_days, employee_effect))
        employee_effect = _employee_effect(date_effects)

    date_effect = F.get(date_effects, "position")
    return (
        employee_days.withColumn("offset", employee_effect)
        .select("employee_id", "offset", F.inline("days"))
        .filter("has_gap")
        .select(
            "employee_id",
            "date",
            date_effect.alias("date_level"),
            clamp(date_effect + F.col("offset"), 0, DAY - 1).alias("imputed_secs"),
        )
    )


def _collect_employee_days(timesheets: DataFrame) -> DataFrame:
    """Collect each employee's daily totals into ``days``; ``position`` is the global date index."""
    valid_rows = filter_non_null_employee_and_date(timesheets)
    duration = F.col("measured_secs")
    calendar = valid_rows.agg(
        F.sort_array(F.collect_set("date")).alias("dates")
    ).select(F.posexplode("dates").alias("position", "date"))
    daily_totals = (
        with_measured_duration(valid_rows)
        .groupBy("employee_id", "date")
        .agg(
            F.sum(duration).alias("total"),
            F.count(duration).alias("measured"),
            F.bool_or(duration.isNull()).alias("has_gap"),
        )
    )
    day_struct = F.struct("date", "position", "total", "measured", "has_gap")
    indexed = join_calendar(daily_totals, calendar, "date").repartition("employee_id")
    return indexed.groupBy("employee_id").agg(
        F.collect_list(day_struct).alias("days"), F.sum("measured").alias("shifts")
    )


def _fit_date_effects(
    employee_days: DataFrame, employee_effect: Column
) -> list[float | None]:
    """Return the mean of duration minus employee effect per date, in order; None if unmeasured."""
    residual_sum = F.sum(F.col("total") - F.col("measured") * F.col("offset"))
    date_effects = (
        employee_days.withColumn("offset", employee_effect)
        .select("offset", F.inline("days"))
        .groupBy("position")
        .agg(F.try_divide(residual_sum, F.sum("measured")))
    )
    return [effect for _, effect in sorted(date_effects.collect())]


def _employee_effect(date_effects: Column) -> Column:
    """Return the employee's mean of duration minus date effect; 0 without a measured shift."""

    def add_residual(acc: Column, day: Column) -> Column:
        return acc + F.zeroifnull(
            day.total - day.measured * F.get(date_effects, day.position)
        )

    return F.zeroifnull(
        F.try_divide(F.aggregate("days", F.lit(0.0), add_residual), "shifts")
    )


def _array_literal(values: Sequence[float | None]) -> Column:
    """Build an array literal from one JSON string instead of passing Spark each element."""
    return F.from_json(F.lit(json.dumps(values)), "array<double>")
