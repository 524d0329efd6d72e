"""Control totals of the tables that the two core jobs publish in a database."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.functions.dates import year_month
from shiftcost.functions.rounding import sum_hours
from shiftcost.sources.tables import existing

# Date, salary and hours columns per table. The monthly report already has a year_month column.
PUBLISHED_TABLES = {
    "fact_timesheets_full": ("date", "monthly_salary", "work_hours"),
    "hourly_salary_monthly": (None, "salary", "work_hours"),
    "fact_timesheets_daily": ("date", "monthly_salary", "work_hours"),
    "hourly_salary_mtd": ("last_update", "monthly_salary", "work_hours"),
    "hourly_salary_l30d": ("last_update", "monthly_salary", "l30d_work_hours"),
}


def control_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return monthly row counts, salary and hours for each published table via the catalog."""

    def compute_table_totals(name: str) -> DataFrame:
        date_col, salary_col, hours_col = PUBLISHED_TABLES[name]
        with existing(f"{database}.{name}"):
            df = spark.table(f"{database}.{name}")
        month = year_month(date_col).alias("year_month") if date_col else "year_month"
        # Pre-aggregate by date so the month label is formatted once per date, not once per row.
        period_totals = df.groupBy(date_col or month).agg(
            F.count("*").alias("row_count"),
            F.sum(salary_col).alias(salary_col),
            sum_hours(hours_col).alias(hours_col),
        )
        return period_totals.groupBy(F.lit(name).alias("table_name"), month).agg(
            F.sum("row_count").alias("row_count"),
            F.zeroifnull(F.sum(salary_col)).alias("salary"),
            F.zeroifnull(sum_hours(hours_col)).alias("work_hours"),
        )

    return reduce(
        lambda acc, df: acc.unionByName(df), map(compute_table_totals, PUBLISHED_TABLES)
    )
