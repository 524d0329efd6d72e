"""Personnel records: employment periods, the change log, and the unkeyed export."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.functions.dates import parse_date
from shiftcost.operators.joins import join_lookup
from shiftcost.operators.versions import deduplicate_by_key

VALUE_COLUMNS = tuple(schemas.PERSONNEL_VALUES.names)

# Deduplication keeps each id's first export row, sorted by these columns ascending, nulls last.
_EXPORT_PRECEDENCE = ("salary", "branch_id", "join_date", "resign_date")


def with_employment_dates(employees: DataFrame) -> DataFrame:
    """Add ``hired_on`` and ``left_on``, the first and last day of employment.

    Null means unbounded: the date is missing or invalid, or the resign date precedes the join date.
    """
    joined = parse_date(F.col("join_date"))
    resigned = parse_date(F.col("resign_date"))
    return employees.withColumns(
        {
            "hired_on": joined,
            "left_on": F.when(resigned < joined, None).otherwise(resigned),
        }
    )


def hired_by(day: Column) -> Column:
    """Return whether employment began on or before ``day``; never null."""
    return F.coalesce(F.col("hired_on") <= day, F.lit(True))


def not_left_before(day: Column) -> Column:
    """Return whether employment lasted at least until ``day``; never null."""
    return F.coalesce(F.col("left_on") >= day, F.lit(True))


def days_employed(start_date: Column, end_date: Column) -> Column:
    """Count the days employed from ``start_date`` to ``end_date``, inclusive."""
    days = (
        F.datediff(F.least(end_date, "left_on"), F.greatest(start_date, "hired_on")) + 1
    )
    return F.greatest(days, F.lit(0))


def join_employment_dates(df: DataFrame, employees: DataFrame) -> DataFrame:
    """Join ``hired_on`` and ``left_on`` to data already aggregated to a few rows per employee."""
    dates = with_employment_dates(employees).select(
        "employee_id", "hired_on", "left_on"
    )
    return df.join(dates, "employee_id")


def to_opening_records(employees: DataFrame) -> DataFrame:
    """Convert employees to change-log entries with null date and id, superseded by any change."""
    entries = employees.withColumns(
        {
            "change_id": F.lit(None).cast("bigint"),
            "effective_date": F.lit(None).cast("date"),
            "is_removal": F.lit(False),
        }
    )
    return entries.select(*schemas.EMPLOYEE_CHANGES.names)


def filter_effective_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with a non-null ``effective_date``."""
    return changes.filter(F.col("effective_date").isNotNull())


def current_records(log: DataFrame) -> DataFrame:
    """Return the latest change-log entry for each employee, which may be a removal."""
    return deduplicate_by_key(log, ["employee_id"], ["effective_date", "change_id"])


def daily_records(log: DataFrame) -> DataFrame:
    """Return the latest entry per employee and date, limiting each employee to one row per day."""
    entries = log.drop("join_date", "resign_date")
    return deduplicate_by_key(entries, ["employee_id", "effective_date"], ["change_id"])


def build_salary_periods(log: DataFrame) -> DataFrame:
    """Build each employee's SCD Type 2 branch and salary history, with versions numbered in order.

    Consecutive entries with the same values form one period. ``valid_from`` is null for a period
    that starts with the opening record. ``valid_to`` is exclusive, and null for an open period.
    """
    employee_window = Window.partitionBy("employee_id").orderBy("effective_date")
    attributes = F.when(~F.col("is_removal"), F.struct("branch_id", "salary"))
    return (
        daily_records(log)
        .withColumn(
            "differs", ~attributes.eqNullSafe(F.lag(attributes).over(employee_window))
        )
        .filter("differs")
        .withColumn("valid_to", F.lead("effective_date").over(employee_window))
        .filter(~F.col("is_removal"))
        .select(
            "employee_id",
            F.row_number().over(employee_window).alias("version"),
            "branch_id",
            "salary",
            F.col("effective_date").alias("valid_from"),
            "valid_to",
        )
    )


def join_record_as_of(employee_days: DataFrame, log: DataFrame) -> DataFrame:
    """Join the ``branch_id`` and ``salary`` in effect on each day, dropping days with no record.

    This is an as-of join: records and days are unioned, ordered by date and forward-filled.
    ``employee_days`` should hold one row per employee and date, which bounds the window size.
    """
    records = daily_records(log).select(
        "employee_id",
        F.col("effective_date").alias("date"),
        F.struct("is_removal", "branch_id", "salary").alias("record"),
    )
    is_day_row = F.col("record").isNull()
    as_of_window = (
        Window.partitionBy("employee_id")
        .orderBy("date", is_day_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        employee_days.unionByName(records, allowMissingColumns=True)
        .withColumn("in_force", F.last("record", ignorenulls=True).over(as_of_window))
        .filter(is_day_row & ~F.col("in_force.is_removal"))
        .select(*employee_days.columns, "in_force.branch_id", "in_force.salary")
    )


def export_variants(export: DataFrame) -> DataFrame:
    """Return the distinct export rows, with their occurrence counts in ``copies``."""
    return export.groupBy("employee_id", *VALUE_COLUMNS).agg(
        F.count("*").alias("copies")
    )


def keyed_export(variants: DataFrame) -> DataFrame:
    """Deduplicate to one row per non-null id, counting its ``source_rows`` and ``variants``."""
    sort_keys = [
        expr for name in _EXPORT_PRECEDENCE for expr in (F.isnull(name), F.col(name))
    ]
    deduplicated = (
        variants.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.min(F.struct(*sort_keys)).alias("kept"),
            F.sum("copies").alias("source_rows"),
            F.count("*").alias("variants"),
        )
    )
    value_cols = (F.col("kept")[name].alias(name) for name in VALUE_COLUMNS)
    return deduplicated.select("employee_id", *value_cols, "source_rows", "variants")


def export_conflicts(variants: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the export rows dropped by deduplication, with the count and reason for each."""
    retained = deduplicated.select(
        "employee_id", F.struct(*VALUE_COLUMNS).alias("kept")
    )
    is_retained = F.col("kept").eqNullSafe(F.struct(*VALUE_COLUMNS))
    reason = (
        F.when(F.col("employee_id").isNull(), "no employee id")
        .when(is_retained, "copy of the kept row")
        .otherwise("differs from the kept row")
    )
    num_dropped = F.col("copies") - is_retained.cast("int")
    return (
        join_lookup(
            variants, retained, ["employee_id"], "left", spread_by=VALUE_COLUMNS
        )
        .select(
            "employee_id",
            *VALUE_COLUMNS,
            num_dropped.alias("lost_rows"),
            reason.alias("reason")
        )
        .filter(F.col("lost_rows") > 0)
    )
