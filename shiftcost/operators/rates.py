"""Salary per worked hour: the total salary of a period's active employees divided by their hours.

Salary is counted once per employee and hours once per shift, so the fact table is aggregated in two
stages: first to a roster, then to totals. This takes a single scan and no join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.functions.dates import month_of, year_month
from shiftcost.functions.rounding import hourly_rate, sum_hours
from shiftcost.operators.shifts import filter_non_null_date

# Employees with equal salaries count separately. If an employee has two salaries, both count.
ROSTER_KEY = ("branch_id", "employee_id", "monthly_salary")


def filter_non_null_branch(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``branch_id``."""
    return df.filter(F.col("branch_id").isNotNull())


def build_roster(
    fact: DataFrame, *period_cols: Column | str, **measures: Column
) -> DataFrame:
    """Aggregate ``work_hours`` and any extra ``measures`` by period and ``ROSTER_KEY``."""
    extra_aggs = (measure.alias(name) for name, measure in measures.items())
    return fact.groupBy(*period_cols, *ROSTER_KEY).agg(
        sum_hours().alias("work_hours"), *extra_aggs
    )


def build_monthly_roster(fact: DataFrame, **measures: Column) -> DataFrame:
    """Build the roster for each calendar month, keyed by its first day in ``month_start``."""
    return build_roster(
        filter_non_null_date(fact), month_of("date").alias("month_start"), **measures
    )


def totals(people: DataFrame, *keys: Column | str, **measures: Column) -> DataFrame:
    """Sum a roster into ``salary`` and ``work_hours`` by ``keys``. All-null inputs sum to null."""
    extra_aggs = (measure.alias(name) for name, measure in measures.items())
    return people.groupBy(*keys).agg(
        *extra_aggs,
        F.sum("monthly_salary").alias("salary"),
        sum_hours().alias("work_hours")
    )


def with_hourly_rate(df: DataFrame, salary_col: str = "salary") -> DataFrame:
    """Add ``salary_per_hour``: total salary over total hours, or null unless hours are positive."""
    return df.withColumn(
        "salary_per_hour", hourly_rate(F.col(salary_col), F.col("work_hours"))
    )


def format_year_month(df: DataFrame) -> DataFrame:
    """Replace ``month_start`` with a ``year_month`` label as the first column."""
    return df.select(year_month("month_start").alias("year_month"), "*").drop(
        "month_start"
    )


def aggregate_by_branch_month(fact: DataFrame) -> DataFrame:
    """Compute payroll, hours and hourly rate for each ``month_start`` and branch."""
    return with_hourly_rate(
        totals(
            build_monthly_roster(filter_non_null_branch(fact)),
            "month_start",
            "branch_id",
        )
    )


def monthly_report(fact: DataFrame) -> DataFrame:
    """Build the report of salary cost per worked hour for each month and branch."""
    return format_year_month(aggregate_by_branch_month(fact)).select(
        *schemas.MONTHLY_REPORT.names
    )
