"""Variants of the monthly salary-per-hour report with other groupings and pay allocation rules."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import (
    month_of,
    calendar_months_between,
    week_of,
    year_month,
)
from shiftcost.functions.rounding import hourly_rate, hundredths, sum_hours
from shiftcost.operators import ranking
from shiftcost.operators.joins import join_calendar
from shiftcost.operators.personnel import (
    days_employed,
    join_employment_dates,
    join_record_as_of,
)
from shiftcost.operators.rates import (
    aggregate_by_branch_month,
    filter_non_null_branch,
    format_year_month,
    build_monthly_roster,
    build_roster,
    totals,
    with_hourly_rate,
)
from shiftcost.operators.shifts import (
    filter_non_null_employee_and_date,
    filter_non_null_date,
    with_measured_duration,
)
from shiftcost.operators.snapshots import TrailingDays, build_snapshot_history
from shiftcost.operators.tallies import (
    merge_shift_aggregates,
    partial_shift_aggregates,
    with_imputed_hours,
)
from shiftcost.sources.scratch import Scratch, materialize

# Number of days a monthly salary is assumed to cover when scaled to another window length.
DAYS_PER_SALARY = 30
WEEKS_PER_MONTH = 52 / 12

_BRANCH_MONTH = ["month_start", "branch_id"]


def compute_employee_monthly_rates(fact: DataFrame) -> DataFrame:
    """Compute salary, shifts, days, hours and salary per hour for each employee and month worked."""
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("date") - 1)
    days_worked = F.bit_count(F.bit_or(day_bit)).cast("bigint")
    roster = build_monthly_roster(fact, shifts=F.count("*"), days_worked=days_worked)
    return format_year_month(with_hourly_rate(roster, "monthly_salary")).select(
        "year_month",
        "employee_id",
        "branch_id",
        "monthly_salary",
        "shifts",
        "days_worked",
        "work_hours",
        "salary_per_hour",
    )


def compute_effective_dated_rates(
    timesheets: DataFrame, personnel_log: DataFrame
) -> DataFrame:
    """Compute monthly rates using the branch and salary in effect on each work date.

    An employee's salary is allocated evenly across their days worked in the month, so a transfer
    or raise splits it. Shifts are pre-aggregated by employee and date, which also reduces skew
    from shared badges.
    """
    employee_days = (
        with_measured_duration(filter_non_null_employee_and_date(timesheets))
        .groupBy("employee_id", "date")
        .agg(*partial_shift_aggregates())
    )
    days_worked = F.count("*").over(Window.partitionBy("employee_id", "month_start"))
    daily_costs = materialize(
        join_record_as_of(employee_days, personnel_log)
        .withColumn("month_start", month_of("date"))
        .withColumn("charge", F.col("salary") / days_worked)
        .groupBy(*_BRANCH_MONTH, "date")
        .agg(F.sum("charge").alias("charge"), *merge_shift_aggregates())
    )
    branch_totals = (
        filter_non_null_branch(with_imputed_hours(daily_costs))
        .groupBy(*_BRANCH_MONTH)
        .agg(F.sum("charge").alias("salary"), sum_hours().alias("work_hours"))
    )
    return format_year_month(with_hourly_rate(branch_totals))


def compute_rates_with_overtime(
    fact: DataFrame, limit_hours: float, premium: float
) -> DataFrame:
    """Compute monthly rates and the cost per hour if overtime were paid on top of salaries.

    Hours above the weekly limit count as overtime on the date they were worked, so a week that
    spans two months is split between them. Overtime is paid at ``premium`` times the hourly wage
    implied by the salary for a working week of ``limit_hours``.
    """
    hours_hundredths = hundredths(F.zeroifnull("work_hours"))
    week_to_date_window = Window.partitionBy("employee_id", week_of("date")).orderBy(
        "date"
    )
    excess_hundredths = F.sum(hours_hundredths).over(week_to_date_window) - round(
        limit_hours * 100
    )
    employee_days = build_roster(
        filter_non_null_branch(filter_non_null_date(fact)), "date"
    ).withColumn(
        "overtime",
        F.least(hours_hundredths, F.greatest(excess_hundredths, F.lit(0))) / 100,
    )
    hourly_wage = F.col("monthly_salary") / (limit_hours * WEEKS_PER_MONTH)
    branch_totals = totals(
        build_monthly_roster(employee_days, overtime=sum_hours("overtime")),
        *_BRANCH_MONTH,
        overtime_hours=sum_hours("overtime"),
        overtime_pay=F.sum(F.col("overtime") * hourly_wage * premium),
    )
    cost_per_hour = F.try_divide(F.col("salary") + F.col("overtime_pay"), "work_hours")
    return format_year_month(
        with_hourly_rate(branch_totals).withColumn("cost_per_hour", cost_per_hour)
    )


def compute_rates_by_staff_group(**facts: DataFrame) -> DataFrame:
    """Compute the monthly rate per staff group and each branch's blended rate across groups."""
    group_rates = (
        aggregate_by_branch_month(fact).withColumn("staff", F.lit(name))
        for name, fact in facts.items()
    )
    branch_month_window = Window.partitionBy(*_BRANCH_MONTH)
    total_hours = F.sum(hundredths(F.col("work_hours"))).over(branch_month_window) / 100
    return format_year_month(
        reduce(lambda acc, df: acc.unionByName(df), group_rates).select(
            *_BRANCH_MONTH,
            "staff",
            "salary",
            "work_hours",
            "salary_per_hour",
            F.try_divide("work_hours", total_hours).alias("hours_share"),
            hourly_rate(F.sum("salary").over(branch_month_window), total_hours).alias(
                "blended_rate"
            ),
        )
    )


def compute_prorated_rates(
    fact: DataFrame, employees: DataFrame, last_day: Column
) -> DataFrame:
    """Compute monthly rates with salaries prorated by days employed, up to ``last_day``."""
    month_end = F.last_day("month_start")
    employed_days = days_employed(F.col("month_start"), F.least(month_end, "last_day"))
    salary_days = F.col("monthly_salary").cast("double") * employed_days
    branch_totals = (
        join_employment_dates(
            build_monthly_roster(filter_non_null_branch(fact)), employees
        )
        .withColumn("last_day", last_day)
        .groupBy(*_BRANCH_MONTH)
        .agg(
            (F.sum(salary_days) / F.dayofmonth(month_end)).alias("prorated_salary"),
            sum_hours().alias("work_hours"),
        )
    )
    return format_year_month(with_hourly_rate(branch_totals, "prorated_salary"))


def compute_rates_by_tenure(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute company-wide monthly rates by whole years of tenure (-1 if the hire date is null)."""
    years = F.greatest(
        F.floor(calendar_months_between("hired_on", "month_start") / 12), F.lit(0)
    )
    tenure = F.when(F.col("hired_on").isNull(), -1).otherwise(years).cast("int")
    roster = join_employment_dates(build_monthly_roster(fact), employees)
    tenure_totals = totals(
        roster, "month_start", tenure.alias("tenure_years"), employee_count=F.count("*")
    )
    return format_year_month(with_hourly_rate(tenure_totals))


def compute_rate_rollup(fact: DataFrame) -> DataFrame:
    """Roll up branch rates by month, quarter and year; company totals have a null ``branch_id``."""
    year = F.substring_index(year_month("month_start"), "-", 1)
    periods = F.map_from_arrays(
        F.lit(["month", "quarter", "year"]),
        F.array(
            year_month("month_start"),
            F.concat_ws("-Q", year, F.quarter("month_start")),
            year,
        ),
    )
    keys = ["grain", "period", "branch_id"]
    return with_hourly_rate(
        aggregate_by_branch_month(fact)
        .select("*", F.explode(periods).alias("grain", "period"))
        .groupingSets([keys, keys[:2]], *keys)
        .agg(F.sum("salary").alias("salary"), sum_hours().alias("work_hours"))
    )


def compute_trailing_rates(
    fact: DataFrame, lengths: Sequence[int], last_day: Column
) -> DataFrame:
    """Compute daily trailing-window rates up to ``last_day``, scaling pay to the window length."""
    windows = [TrailingDays(days) for days in lengths]
    window_days = F.coalesce(
        *(F.when(F.col("kind") == window.kind, window.days) for window in windows)
    )
    scaled_pay = F.col("monthly_salary").cast("double") * window_days
    return (
        build_snapshot_history(fact, windows)
        .filter(F.col("date_end") <= last_day)
        .select(
            window_days.alias("window_days"),
            "last_update",
            "branch_id",
            "monthly_salary",
            "work_hours",
            hourly_rate(scaled_pay, F.col("work_hours") * DAYS_PER_SALARY).alias(
                "salary_per_hour"
            ),
        )
    )


def _previous_month_value(value: Column | str) -> Column:
    """Return the branch's value for the previous calendar month, or null if that row is missing."""
    branch_window = Window.partitionBy("branch_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(branch_window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag(value).over(branch_window))


def compute_month_over_month_change(fact: DataFrame) -> DataFrame:
    """Decompose each branch's month-over-month rate change into payroll and hours effects."""
    pay, hours = F.col("salary"), F.col("work_hours")
    previous_pay = F.col("before.salary")
    previous_hours = F.col("before.work_hours")
    return format_year_month(
        aggregate_by_branch_month(fact)
        .filter(pay.isNotNull() & (hours > 0))
        .withColumn("before", _previous_month_value(F.struct(pay, hours)))
        .filter(F.col("before").isNotNull())
        .select(
            *_BRANCH_MONTH,
            (pay / hours).alias("rate"),
            (previous_pay / previous_hours).alias("previous_rate"),
            ((pay - previous_pay) / previous_hours).alias("payroll_effect"),
            (pay / hours - pay / previous_hours).alias("hours_effect"),
        )
    )


def rank_branches(fact: DataFrame) -> DataFrame:
    """Rank branches by descending rate per month, with the median rate and previous month's rank."""
    scratch = Scratch(fact.sparkSession)
    group_keys = ["month_start"]
    rate_col = "salary_per_hour"
    rates = scratch.keep(
        aggregate_by_branch_month(fact)
        .select(*_BRANCH_MONTH, rate_col)
        .dropna(subset=rate_col)
    )
    rank_stats = scratch.keep(ranking.compute_rank_stats(rates, group_keys, rate_col))
    ranked = ranking.with_descending_rank(
        rates, rank_stats, group_keys, rate_col, row_key="branch_id"
    )
    return format_year_month(
        join_calendar(
            ranked,
            ranking.compute_medians(rank_stats, group_keys, rate_col),
            "month_start",
        ).select(
            *_BRANCH_MONTH,
            rate_col,
            F.col("rank").alias("cost_rank"),
            F.col("median").alias("median_rate"),
            _previous_month_value("rank").alias("previous_rank"),
        )
    )


def costliest_employees(fact: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` employees by hourly rate per branch and month, with their payroll share.

    Spark applies the limit on ``place`` in each task before the shuffle, so a large branch is
    never sorted in full by a single task.
    """
    salary = F.col("monthly_salary")
    hours = F.col("work_hours")
    candidates = materialize(
        build_monthly_roster(filter_non_null_branch(fact)).filter(
            (salary > 0) & (hours > 0)
        )
    )
    payrolls = candidates.groupBy(*_BRANCH_MONTH).agg(F.sum(salary).alias("payroll"))
    # With integer operands, equal ratios produce identical doubles, so ties are detected exactly.
    rank_window = Window.partitionBy(*_BRANCH_MONTH).orderBy(
        F.try_divide(salary, hundredths(hours)).desc(), "employee_id"
    )
    return format_year_month(
        candidates.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(payrolls, _BRANCH_MONTH)
        .select(
            *_BRANCH_MONTH,
            "place",
            "employee_id",
            hours,
            (salary / hours).alias("salary_per_hour"),
            (salary / F.col("payroll")).alias("payroll_share"),
        )
    )
