"""Point-in-time versions (vintages) of the monthly report, and their later revisions.

The full refresh overwrites its report daily, so earlier figures are lost as late-arriving rows
change them. Instead of running one refresh per vintage, each shift is aggregated once under the
first vintage that includes it, and only the partial aggregates are replicated to later vintages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import month_of
from shiftcost.functions.rounding import sum_hours
from shiftcost.operators.facts import join_employees
from shiftcost.operators.rates import (
    ROSTER_KEY,
    filter_non_null_branch,
    format_year_month,
    with_hourly_rate,
)
from shiftcost.operators.shifts import filter_non_null_date, with_measured_duration
from shiftcost.operators.tallies import partial_shift_aggregates, with_imputed_hours
from shiftcost.sources.scratch import materialize

# Sentinel vintage that includes every row: no two dates are this many days apart.
_LATEST_VINTAGE = 10**8
_VINTAGE_KEYS = ["month_start", "branch_id", "days_after"]


def compute_rate_vintages(
    timesheets: DataFrame, employees: DataFrame, cutoff_days: Sequence[int]
) -> DataFrame:
    """Compute each month's report from the rows received by ``days_after`` days past month end.

    ``revision`` is the relative change from that rate to the latest one. Vintages whose cutoff
    is after the latest received date are excluded.
    """
    vintages = [*sorted(set(cutoff_days)), _LATEST_VINTAGE]
    received_on = F.col("received_at").cast("date")
    delay_days = F.datediff(received_on, F.last_day("date"))
    first_vintage = F.coalesce(
        *(F.when(delay_days <= vintage, vintage) for vintage in vintages)
    )
    with_vintage = with_measured_duration(filter_non_null_date(timesheets)).withColumns(
        {"month_start": month_of("date"), "first_vintage": first_vintage}
    )
    shifts = join_employees(with_vintage, employees)
    rates = with_hourly_rate(
        _payroll_by_vintage(shifts, vintages).join(
            _hours(shifts, vintages), _VINTAGE_KEYS
        )
    )

    rate = F.col("salary_per_hour")
    is_latest = F.col("days_after") == _LATEST_VINTAGE
    latest_rate = F.max(F.when(is_latest, rate)).over(
        Window.partitionBy(*_VINTAGE_KEYS[:2])
    )
    elapsed_days = F.datediff(
        timesheets.agg(F.max(received_on)).scalar(), F.last_day("month_start")
    )
    return format_year_month(
        rates.withColumn("latest_rate", latest_rate)
        .withColumn("revision", F.try_divide("latest_rate", rate) - 1)
        .filter(F.col("days_after") <= elapsed_days)
    )


def _explode_vintages(df: DataFrame, vintages: list[int]) -> DataFrame:
    exploded = df.withColumn("days_after", F.explode(F.lit(vintages)))
    return exploded.filter(F.col("days_after") >= F.col("first_vintage"))


def _payroll_by_vintage(shifts: DataFrame, vintages: list[int]) -> DataFrame:
    roster = (
        filter_non_null_branch(shifts)
        .groupBy("month_start", *ROSTER_KEY)
        .agg(F.min("first_vintage").alias("first_vintage"))
    )
    total_salary = F.sum("monthly_salary").alias("salary")
    return _explode_vintages(roster, vintages).groupBy(*_VINTAGE_KEYS).agg(total_salary)


def _hours(shifts: DataFrame, vintages: list[int]) -> DataFrame:
    daily_totals = shifts.groupBy(
        "month_start", "branch_id", "date", "first_vintage"
    ).agg(*partial_shift_aggregates())
    imputed = with_imputed_hours(
        _explode_vintages(materialize(daily_totals), vintages), "days_after"
    )
    return imputed.groupBy(*_VINTAGE_KEYS).agg(sum_hours().alias("work_hours"))
