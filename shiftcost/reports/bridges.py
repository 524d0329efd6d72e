"""Bridge reports that decompose changes in rates and payroll, and reconcile recorded hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import month_of
from shiftcost.functions.rounding import sum_hours
from shiftcost.operators.personnel import build_salary_periods, with_employment_dates
from shiftcost.operators.rates import (
    aggregate_by_branch_month,
    filter_non_null_branch,
    format_year_month,
)
from shiftcost.operators.shifts import (
    get_active_months,
    filter_non_null_employee_and_date,
    get_branch_employees,
    first_work_date,
    last_work_date,
    with_measured_duration,
)
from shiftcost.operators.versions import get_latest_timesheets
from shiftcost.reports.working_time import merge_overlapping_shifts


def _expand_to_next_month(df: DataFrame) -> DataFrame:
    """Emit each row for its own month and again for the next month, flagged ``is_previous``."""
    return df.withColumn("is_previous", F.explode(F.lit([False, True]))).withColumn(
        "month_start", F.add_months("month_start", F.col("is_previous").cast("int"))
    )


def build_company_rate_bridge(fact: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in the company rate into three additive effects.

    ``rate_effect`` comes from changes in branch rates, ``mix_effect`` from changes in each branch's
    share of hours, and ``entry_exit_effect`` from branches with a rate in only one of the months.
    """
    valid_rates = aggregate_by_branch_month(fact).filter(
        F.col("salary").isNotNull() & (F.col("work_hours") > 0)
    )
    is_previous = F.col("is_previous")
    period_aggs = (
        F.max(F.when(in_period, F.col(source_col))).alias(prefix + name)
        for prefix, in_period in (("", ~is_previous), ("old_", is_previous))
        for name, source_col in (("pay", "salary"), ("hours", "work_hours"))
    )
    pay, hours, previous_pay, previous_hours = map(
        F.col, ("pay", "hours", "old_pay", "old_hours")
    )

    def continuing_branch_rate(amount: Column, weight: Column) -> Column:
        in_both_months = hours.isNotNull() & previous_hours.isNotNull()
        return F.sum(F.when(in_both_months, amount)) / sum_hours(
            F.when(in_both_months, weight)
        )

    rate = F.sum(pay) / sum_hours(hours)
    previous_rate = F.sum(previous_pay) / sum_hours(previous_hours)
    previous_continuing_rate = continuing_branch_rate(previous_pay, previous_hours)
    rate_at_previous_mix = continuing_branch_rate(
        pay / hours * previous_hours, previous_hours
    )
    continuing_rate = continuing_branch_rate(pay, hours)
    return format_year_month(
        _expand_to_next_month(valid_rates)
        .groupBy("month_start", "branch_id")
        .agg(*period_aggs)
        .groupBy("month_start")
        .agg(
            rate.alias("rate"),
            previous_rate.alias("previous_rate"),
            F.zeroifnull(rate_at_previous_mix - previous_continuing_rate).alias(
                "rate_effect"
            ),
            F.zeroifnull(continuing_rate - rate_at_previous_mix).alias("mix_effect"),
            (
                rate
                - previous_rate
                - F.zeroifnull(continuing_rate - previous_continuing_rate)
            ).alias("entry_exit_effect"),
        )
        .dropna(subset="entry_exit_effect")
    )


def build_branch_payroll_bridge(
    timesheets: DataFrame, employees: DataFrame
) -> DataFrame:
    """Reconcile each branch's reported payroll between consecutive months by employee movement.

    An employee is on a month's payroll if they have a shift in that month. Additions are ``hired``
    if it is their first recorded shift, otherwise ``returned``. Removals are ``resigned`` if they
    left before the month, otherwise ``idle``. The first month is omitted as it has no prior month.
    """
    month = F.col("month_start")
    is_previous = F.col("is_previous")
    was_paid = F.col("was_paid")
    is_paid = F.col("is_paid")
    movement = (
        F.when(was_paid & is_paid, "stayed")
        .when(F.col("first_month") == month, "hired")
        .when(is_paid, "returned")
        .when(F.col("left_on") < month, "resigned")
        .otherwise("idle")
    )

    def sum_salary_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("salary"))))

    return format_year_month(
        _expand_to_next_month(get_active_months(timesheets))
        .filter(month <= last_work_date(timesheets))
        .groupBy("employee_id", month)
        .agg(
            F.bool_or(is_previous).alias("was_paid"),
            F.bool_or(~is_previous).alias("is_paid"),
        )
        .withColumn("first_month", F.min(month).over(Window.partitionBy("employee_id")))
        .filter(month > first_work_date(timesheets))
        .join(with_employment_dates(filter_non_null_branch(employees)), "employee_id")
        .groupBy(month, "branch_id")
        .agg(
            sum_salary_if(was_paid).alias("opening"),
            *(
                sum_salary_if(movement == m).alias(m)
                for m in ("hired", "returned", "resigned", "idle")
            ),
            sum_salary_if(is_paid).alias("closing"),
        )
    )


def build_recorded_time_bridge(
    timesheets: DataFrame, employees: DataFrame
) -> DataFrame:
    """Reconcile recorded seconds to seconds actually worked, per month and branch.

    The monthly report counts every row. This first subtracts records superseded by a resubmission
    or correction, then the overlap between an employee's shifts within the same month.
    """
    month = month_of("date")
    latest_timesheets = get_latest_timesheets(timesheets)

    def select_measured_secs(df: DataFrame, output_col: str) -> DataFrame:
        shifts = with_measured_duration(
            filter_non_null_employee_and_date(df)
        ).withColumn("month_start", month)
        return shifts.select(
            "employee_id", "month_start", F.col("measured_secs").alias(output_col)
        )

    merged_shifts = merge_overlapping_shifts(
        latest_timesheets, sample_from=timesheets, month_start=month
    ).select("employee_id", "month_start", "net_secs")
    duration_cols = ("all_secs", "latest_secs", "net_secs")
    recorded_secs, latest_secs, worked_secs = (
        F.zeroifnull(F.sum(name)) for name in duration_cols
    )
    return format_year_month(
        select_measured_secs(timesheets, "all_secs")
        .unionByName(
            select_measured_secs(latest_timesheets, "latest_secs"),
            allowMissingColumns=True,
        )
        .unionByName(merged_shifts, allowMissingColumns=True)
        .groupBy("employee_id", "month_start")
        .agg(*(F.sum(name).alias(name) for name in duration_cols))
        .join(get_branch_employees(employees), "employee_id")
        .groupBy("month_start", "branch_id")
        .agg(
            recorded_secs.alias("recorded_secs"),
            (recorded_secs - latest_secs).alias("superseded_secs"),
            (latest_secs - worked_secs).alias("overlapping_secs"),
            worked_secs.alias("worked_secs"),
        )
    )


def summarize_personnel_changes(personnel_log: DataFrame) -> DataFrame:
    """Aggregate changes to ongoing employments and their salary impact by month and branch pair.

    Raises and cuts without a transfer have the same ``from_branch_id`` and ``to_branch_id``.
    """
    employee_window = Window.partitionBy("employee_id").orderBy("valid_from")
    previous_period = F.lag(F.struct("branch_id", "salary", "valid_to")).over(
        employee_window
    )
    salary_change = F.col("salary") - F.col("before.salary")
    return format_year_month(
        build_salary_periods(personnel_log)
        .withColumn("before", previous_period)
        .filter(F.col("before.valid_to") == F.col("valid_from"))
        .groupBy(
            month_of("valid_from").alias("month_start"),
            F.col("before.branch_id").alias("from_branch_id"),
            F.col("branch_id").alias("to_branch_id"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_if(salary_change > 0).alias("raises"),
            F.count_if(salary_change < 0).alias("cuts"),
            F.zeroifnull(F.sum(salary_change)).alias("salary_change"),
        )
    )
