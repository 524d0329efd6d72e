"""Underpayments and overpayments caused by backdated personnel changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import month_of
from shiftcost.operators.personnel import (
    filter_effective_changes,
    days_employed,
    to_opening_records,
    with_employment_dates,
)
from shiftcost.operators.rates import format_year_month
from shiftcost.operators.versions import deduplicate_by_key
from shiftcost.sources.scratch import materialize


def compute_pay_differences(
    employees: DataFrame, changes: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the employee-months where the salary paid differs from the salary due.

    Salary due uses all changes, while salary paid uses only those entered by month end. A change
    with no entry is treated as always known. Monthly salary is prorated by days employed. Only
    months between a change's effective date and its entry can differ, so no others are computed.
    """
    month = F.col("month_start")
    personnel_log = _with_entry_months(filter_effective_changes(changes), entries)
    personnel_log = personnel_log.unionByName(
        to_opening_records(employees), allowMissingColumns=True
    )
    records = materialize(with_employment_dates(personnel_log))
    months_before_entry = F.sequence(
        month_of("effective_date"),
        F.add_months("entry_month", -1),
        F.expr("INTERVAL 1 MONTH"),
    )
    affected_months = (
        records.filter(F.col("effective_date") < F.col("entry_month"))
        .select("employee_id", F.explode(months_before_entry).alias("month_start"))
        .distinct()
    )
    change_window = Window.partitionBy("employee_id", month, "is_due").orderBy(
        "effective_date", "change_id"
    )
    period_end = F.least(
        F.date_sub(F.lead("effective_date").over(change_window), 1), F.last_day(month)
    )
    employed_days = days_employed(F.greatest("effective_date", month), period_end)
    # Salary times days is an integer, so paid and due amounts can be compared exactly.
    salary_days = F.when(
        ~F.col("is_removal"), F.col("salary").cast("decimal(19,0)") * employed_days
    )
    paid, due = F.col("paid"), F.col("due")
    amounts = {"paid_salary": paid, "due_salary": due, "retro_pay": due - paid}
    days_in_month = F.dayofmonth(F.last_day(month))
    return format_year_month(
        affected_months.join(records, "employee_id")
        .withColumn("is_due", F.explode(F.lit([False, True])))
        .filter(
            F.col("is_due") | F.coalesce(F.col("entry_month") <= month, F.lit(True))
        )
        .withColumn("earned", salary_days)
        .groupBy("employee_id", month)
        .agg(
            F.zeroifnull(F.sum(F.when(~F.col("is_due"), F.col("earned")))).alias(
                "paid"
            ),
            F.zeroifnull(F.sum(F.when(F.col("is_due"), F.col("earned")))).alias("due"),
        )
        .filter(paid != due)
        .withColumns(
            {
                name: amount.cast("double") / days_in_month
                for name, amount in amounts.items()
            }
        )
    ).select("employee_id", "year_month", *amounts)


def _with_entry_months(changes: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``entry_month`` and deduplicate changes by employee, effective date and entry month.

    This bounds the rows per employee by the number of distinct date and month pairs.
    """
    first_entry_month = month_of(F.min("entered_at").cast("date")).alias("entry_month")
    entry_months = entries.groupBy("change_id").agg(first_entry_month)
    changes_with_entry_month = changes.distinct().join(
        entry_months, "change_id", "left"
    )
    return deduplicate_by_key(
        changes_with_entry_month,
        ["employee_id", "effective_date", "entry_month"],
        ["change_id"],
    )
