"""Time clock feed audits: arrival lag, outages and later corrections."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import month_of
from shiftcost.functions.punches import has_both_punches, second_of_day, seconds_between
from shiftcost.operators.rates import format_year_month
from shiftcost.operators.shifts import (
    arrival_lag_days,
    filter_non_null_date,
    last_work_date,
    with_measured_duration,
    with_branch,
)
from shiftcost.operators.versions import TIMESHEET_PRECEDENCE, get_latest_timesheets

BASELINE_WEEKS = 4

_PUNCH_COLUMNS = ("checkin", "checkout")


def completeness_by_lag(timesheets: DataFrame) -> DataFrame:
    """Compute the cumulative share of each work month's rows by arrival lag in days."""
    month_window = Window.partitionBy("month_start")
    cumulative_rows = F.sum("row_count").over(month_window.orderBy("lag_days"))
    return format_year_month(
        filter_non_null_date(timesheets)
        .groupBy(
            month_of("date").alias("month_start"), arrival_lag_days().alias("lag_days")
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share_arrived", cumulative_rows / F.sum("row_count").over(month_window)
        )
    )


def find_fault_days(
    timesheets: DataFrame, employees: DataFrame, alpha: float
) -> DataFrame:
    """Find dates on which a branch's missing-punch rate far exceeds its rate on other dates.

    ``evidence`` is the log-likelihood ratio of the date's rate against the baseline. By the
    Chernoff bound, independently missed punches reach it with probability at most
    ``exp(-evidence)``. A date is flagged if that bound is below the significance level ``alpha``.
    """
    shifts = F.col("shifts")
    incomplete = F.col("incomplete_shifts")
    baseline_rate = F.col("usual_share")

    def sum_other_dates(count: Column) -> Column:
        return F.sum(count).over(Window.partitionBy("branch_id")) - count

    def llr_term(count: Column, expected_rate: Column) -> Column:
        return F.zeroifnull(count * F.log(count / shifts / expected_rate))

    log_likelihood_ratio = llr_term(incomplete, baseline_rate) + llr_term(
        shifts - incomplete, 1 - baseline_rate
    )
    return (
        with_branch(
            filter_non_null_date(timesheets).withColumn(
                "lacks_punch", ~has_both_punches()
            ),
            employees,
        )
        .groupBy("branch_id", "date")
        .agg(
            F.count("*").alias("shifts"),
            F.count_if("lacks_punch").alias("incomplete_shifts"),
        )
        .withColumn(
            "usual_share",
            (sum_other_dates(incomplete) + 1) / (sum_other_dates(shifts) + 2),
        )
        .withColumn("evidence", log_likelihood_ratio)
        .filter(
            (incomplete > shifts * baseline_rate)
            & (F.col("evidence") > -math.log(alpha))
        )
    )


def find_low_volume_days(
    timesheets: DataFrame, employees: DataFrame, alpha: float
) -> DataFrame:
    """Find dates for which a branch sent far fewer rows than its baseline, or none at all.

    Missing rows remove hours from the rate but not pay. The baseline is the mean count for the same
    weekday over the last few unflagged weeks, so an outage is reported for its full duration.
    ``evidence`` is the Poisson log-likelihood ratio, which random variation reaches with
    probability at most ``exp(-evidence)``. Holidays and closed branches are also flagged.
    """

    def log_likelihood_ratio(row_count: Column, baseline: Column) -> Column:
        return (
            baseline
            - row_count
            + F.zeroifnull(row_count * F.log(F.try_divide(row_count, baseline)))
        )

    def is_low_volume(row_count: Column, baseline: Column) -> Column:
        return (row_count < baseline) & (
            log_likelihood_ratio(row_count, baseline) > -math.log(alpha)
        )

    def array_mean(counts: Column) -> Column:
        return F.try_divide(
            F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x), F.size(counts)
        )

    def update_recent_counts(
        recent_counts: Column, row_count: Column, weeks: Column
    ) -> Column:
        """Add ``weeks`` copies of ``row_count`` to the baseline window, unless it is low volume."""
        extended = F.concat(
            F.array_repeat(row_count, F.least(weeks, F.lit(BASELINE_WEEKS))),
            recent_counts,
        )
        latest = F.slice(extended, 1, BASELINE_WEEKS)
        return F.when(
            is_low_volume(row_count, array_mean(recent_counts)), recent_counts
        ).otherwise(latest)

    def accumulate_baselines(acc: Column, interval: Column) -> Column:
        recent_counts = update_recent_counts(
            acc.recent, interval.row_count, interval.weeks
        ).alias("recent")
        return F.struct(
            recent_counts,
            F.array_append(acc.usual, array_mean(acc.recent)).alias("usual"),
        )

    initial_state = F.struct(F.array(), F.array()).cast(
        "struct<recent array<long>, usual array<double>>"
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    return (
        _build_weekly_intervals(timesheets, employees)
        .groupBy("branch_id", F.weekday("date"))
        .agg(
            F.sort_array(F.collect_list(F.struct("date", "weeks", "row_count"))).alias(
                "stretch"
            )
        )
        .withColumn(
            "usual_rows",
            F.aggregate("stretch", initial_state, accumulate_baselines).usual,
        )
        .select("branch_id", F.inline(F.arrays_zip("stretch", "usual_rows")))
        .select("branch_id", "stretch.*", baseline)
        .filter(is_low_volume(row_count, baseline))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)))
        .withColumn("date", F.date_add("date", F.col("week") * 7))
        .select(
            "branch_id",
            "date",
            row_count,
            baseline,
            log_likelihood_ratio(row_count, baseline).alias("evidence"),
        )
    )


def _build_weekly_intervals(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Build intervals per branch and weekday, from its first row to the overall last work date.

    A date with rows is a one-week interval. The empty ``weeks`` after it are run-length encoded as
    one interval, so a mistyped year adds only one row.
    """
    weekday_window = Window.partitionBy("branch_id", F.weekday("date")).orderBy("date")
    gap_end = F.coalesce(
        F.date_sub(F.lead("date").over(weekday_window), 1), "last_date"
    )
    gap_weeks = F.floor(F.datediff(gap_end, "date") / 7).cast("int")
    return (
        with_branch(filter_non_null_date(timesheets), employees)
        .groupBy("branch_id", "date")
        .count()
        .withColumn("last_date", last_work_date(timesheets))
        .withColumn("silent", gap_weeks)
        .selectExpr(
            "branch_id",
            "stack(2, date, 1, count, date_add(date, 7), silent, 0L) AS (date, weeks, row_count)",
        )
        .filter(F.col("weeks") > 0)
    )


def corrections(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Summarize changes between each shift record's first and latest version, by month and branch.

    A record is attributed to the month and branch of its latest version. Seconds count as added or
    removed only if both versions have a measured duration.
    """

    def has_changed(*columns: str) -> Column:
        return F.struct(*columns) != F.struct(
            *(F.col("first")[name].alias(name) for name in columns)
        )

    first_secs = seconds_between(*(second_of_day(f"first.{p}") for p in _PUNCH_COLUMNS))
    records = get_latest_timesheets(
        timesheets, first=F.min(F.struct(*TIMESHEET_PRECEDENCE))
    )
    compared = with_measured_duration(filter_non_null_date(records)).withColumns(
        {
            "moved": has_changed("employee_id", "date"),
            "repunched": has_changed(*_PUNCH_COLUMNS),
            "first_secs": F.when(has_changed(*_PUNCH_COLUMNS), first_secs).otherwise(
                F.col("measured_secs")
            ),
        }
    )
    became_complete = F.col("first_secs").isNull() & F.col("measured_secs").isNotNull()
    delta_secs = F.col("measured_secs") - F.col("first_secs")
    return format_year_month(
        with_branch(compared, employees, sample_from=timesheets)
        .groupBy(month_of("date").alias("month_start"), "branch_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("moved") | F.col("repunched")).alias("corrected_records"),
            F.count_if("moved").alias("moved_records"),
            F.count_if(became_complete).alias("completed_records"),
            F.sum(F.greatest(delta_secs, F.lit(0))).alias("added_secs"),
            F.sum(F.greatest(-delta_secs, F.lit(0))).alias("removed_secs"),
        )
    )
