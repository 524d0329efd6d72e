"""Workforce reports: headcount, retention, idle payroll, active employees and salary percentiles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.dates import month_of, calendar_months_between, year_month
from shiftcost.operators import ranking
from shiftcost.operators.joins import join_lookup
from shiftcost.operators.personnel import (
    hired_by,
    not_left_before,
    with_employment_dates,
)
from shiftcost.operators.rates import filter_non_null_branch, format_year_month
from shiftcost.operators.shifts import (
    get_active_months,
    filter_non_null_date,
    first_work_date,
    last_work_date,
    with_branch,
)
from shiftcost.operators.snapshots import RateWindow, build_headcount_history
from shiftcost.sources.scratch import materialize


def compute_headcount(
    employees: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute opening and closing headcount, hires, leavers and turnover per branch and month."""
    employment_periods = (
        with_employment_dates(filter_non_null_branch(employees))
        .withColumns({"hired_on": month_of("hired_on"), "left_on": month_of("left_on")})
        .groupBy("branch_id", "hired_on", "left_on")
        .agg(F.count("*").alias("people"))
    )
    bounds = month_of(F.lit(first_month)), month_of(F.lit(last_month))
    months = F.sequence(*bounds, F.expr("INTERVAL 1 MONTH"))
    month = F.col("month_start")
    conditions = {
        "opening": hired_by(F.date_sub(month, 1)) & not_left_before(month),
        "hires": F.col("hired_on") == month,
        "leavers": F.col("left_on") == month,
    }
    count_aggs = (
        F.sum(F.when(condition, F.col("people")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return format_year_month(
        employment_periods.withColumn("month_start", F.explode(months))
        .groupBy("month_start", "branch_id")
        .agg(*count_aggs)
        .withColumn("closing", F.col("opening") + F.col("hires") - F.col("leavers"))
        .withColumn(
            "turnover",
            F.try_divide("leavers", (F.col("opening") + F.col("closing")) / 2),
        )
    )


def compute_cohort_retention(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute the share of each observed month's hires who record shifts, by months since hire."""
    last_month = month_of(last_work_date(timesheets))
    cohort_members = (
        with_employment_dates(employees)
        .select("employee_id", month_of("hired_on").alias("cohort"))
        .filter(
            F.col("cohort").between(month_of(first_work_date(timesheets)), last_month)
        )
    )
    active_counts = (
        cohort_members.join(get_active_months(timesheets), "employee_id")
        .groupBy(
            "cohort",
            calendar_months_between("cohort", "month_start").alias("months_since"),
        )
        .agg(F.count("*").alias("active"))
    )
    return (
        cohort_members.groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("span", calendar_months_between("cohort", last_month))
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), "span")))
        .join(active_counts, ["cohort", "months_since"], "left")
        .select(
            year_month("cohort").alias("cohort_month"),
            "months_since",
            "cohort_size",
            F.zeroifnull("active").alias("active"),
        )
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )


def compute_idle_payroll(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Count employees with no shifts per month and branch, and sum their pay excluded from rates."""
    observed_months = (
        filter_non_null_date(timesheets)
        .select(month_of("date").alias("month_start"))
        .distinct()
    )
    month = F.col("month_start")
    salary = F.zeroifnull("salary")
    is_idle = F.col("worked").isNull()
    return format_year_month(
        with_employment_dates(filter_non_null_branch(employees))
        .withColumn(
            "months", observed_months.agg(F.collect_list("month_start")).scalar()
        )
        .withColumn("month_start", F.explode("months"))
        .filter(hired_by(F.last_day(month)) & not_left_before(month))
        .join(
            get_active_months(timesheets).withColumn("worked", F.lit(True)),
            ["employee_id", "month_start"],
            "left",
        )
        .groupBy("month_start", "branch_id")
        .agg(
            F.count("*").alias("employed"),
            F.sum(salary).alias("employed_salary"),
            F.count_if(is_idle).alias("without_shifts"),
            F.sum(F.when(is_idle, salary).otherwise(0)).alias("salary_left_out"),
        )
    )


def active_employees(
    timesheets: DataFrame, employees: DataFrame, window: RateWindow
) -> DataFrame:
    """Count distinct employees with a shift in ``window``, per branch and run date."""
    return (
        build_headcount_history(
            with_branch(filter_non_null_date(timesheets), employees), window
        )
        .filter(F.date_sub("last_update", 1) <= last_work_date(timesheets))
        .withColumnRenamed("people", "active_employees")
    )


def compute_salary_percentiles(employees: DataFrame) -> DataFrame:
    """Compute each paid employee's salary percentile and ratio to the median within their branch.

    The percentile counts all employees with a lower salary and half of those with the same salary.
    """
    group_keys = ["branch_id"]
    paid_employees = filter_non_null_branch(employees).filter(F.col("salary") > 0)
    rank_stats = materialize(
        ranking.compute_rank_stats(paid_employees, group_keys, "salary")
    )
    medians = ranking.compute_medians(rank_stats, group_keys, "salary")
    ranked = join_lookup(
        paid_employees, rank_stats, [*group_keys, "salary"], spread_by=["employee_id"]
    )
    return join_lookup(
        ranked,
        medians,
        group_keys,
        spread_by=["employee_id"],
        sample_from=paid_employees,
    ).select(
        "employee_id",
        "branch_id",
        "salary",
        F.col("median").alias("branch_median"),
        (F.col("salary") / F.col("median")).alias("ratio_to_median"),
        ((F.col("below") + F.col("ties") / 2) / F.col("total")).alias("percentile"),
    )
