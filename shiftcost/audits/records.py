"""Data quality checks on the timesheet and personnel records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import timestamp_at_second, month_of
from shiftcost.functions.punches import has_invalid_punch, second_of_day
from shiftcost.operators.joins import join_lookup
from shiftcost.operators.personnel import (
    VALUE_COLUMNS,
    export_variants,
    with_employment_dates,
)
from shiftcost.operators.ranking import build_histogram_with_quantiles
from shiftcost.operators.rates import format_year_month
from shiftcost.operators.shifts import (
    filter_non_null_date,
    deduplicate_shifts,
    with_measured_duration,
    with_branch,
)
from shiftcost.operators.spreading import (
    aggregate_with_skew_handling,
    repartition_by_keys,
    estimate_partition_count,
)

# Maps each personnel column to the flag that marks a mismatch between the two sources.
_DIFFERENCE_FLAGS = {
    "branch_id": "branch_differs",
    "salary": "salary_differs",
    "join_date": "join_differs",
    "resign_date": "resign_differs",
}
_QUARTILES = {"q1_secs": 0.25, "q3_secs": 0.75}


def count_daily_faults(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Count the rows that fail each check, per work date. A row may fail several checks."""
    employee_lookup = employees.select(
        "employee_id", F.col("branch_id").isNull().alias("lacks_branch")
    )
    elapsed_secs = second_of_day("checkout") - second_of_day("checkin")
    punch_faults = {
        "null_punch": F.col("checkin").isNull() | F.col("checkout").isNull(),
        "invalid_punch": elapsed_secs.isNull() & has_invalid_punch(),
        "overnight": elapsed_secs < 0,
        "zero_length": elapsed_secs == 0,
    }
    flagged = timesheets.withColumns(punch_faults)
    return (
        join_lookup(
            flagged,
            employee_lookup,
            ["employee_id"],
            "left",
            spread_by=["timesheet_id"],
        )
        .groupBy("date")
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count_distinct("timesheet_id")).alias("repeated_ids"),
            *(F.count_if(fault).alias(fault) for fault in punch_faults),
            F.count_if(F.col("lacks_branch").isNull()).alias("unknown_employee"),
            F.count_if("lacks_branch").alias("no_branch"),
        )
    )


def compare_personnel_sources(employees: DataFrame, export: DataFrame) -> DataFrame:
    """Return the employee ids that are missing from one source or have mismatched values."""
    stored = employees.select("employee_id", F.struct(*VALUE_COLUMNS).alias("stored"))
    variants = export_variants(export.filter(F.col("employee_id").isNotNull()))
    is_stored = F.col("stored").isNotNull()
    difference_flags = (
        F.bool_or(
            F.when(is_stored, ~F.col("stored")[column].eqNullSafe(F.col(column)))
        ).alias(flag)
        for column, flag in _DIFFERENCE_FLAGS.items()
    )
    has_difference = F.greatest(*_DIFFERENCE_FLAGS.values())
    export_mismatches = (
        join_lookup(
            variants,
            stored,
            ["employee_id"],
            "left",
            spread_by=VALUE_COLUMNS,
            sample_from=export,
        )
        .groupBy("employee_id")
        .agg(F.count("*").alias("export_variants"), *difference_flags)
        .withColumn(
            "status",
            F.when(has_difference, "differs").when(
                has_difference.isNull(), "export_only"
            ),
        )
        .dropna(subset="status")
    )
    exported_ids = export.select("employee_id").distinct()
    stored_only = employees.join(exported_ids, "employee_id", "left_anti").select(
        "employee_id",
        F.lit("stored_only").alias("status"),
        F.lit(0).alias("export_variants"),
    )
    return stored_only.unionByName(export_mismatches, allowMissingColumns=True)


def find_unknown_employees(
    timesheets: DataFrame, employees: DataFrame, export: DataFrame
) -> DataFrame:
    """Summarize the shifts of each id missing from ``employees``, flagging ids in the export."""
    rows_with_id = timesheets.filter(F.col("employee_id").isNotNull())
    known_ids = employees.select("employee_id")
    unmatched = join_lookup(
        rows_with_id,
        known_ids,
        ["employee_id"],
        "left_anti",
        spread_by=["timesheet_id"],
    )
    exported_ids = export.select(
        "employee_id", F.lit(True).alias("in_export")
    ).distinct()
    return (
        with_measured_duration(unmatched)
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.zeroifnull(F.sum("measured_secs")).alias("measured_secs"),
        )
        .join(exported_ids, "employee_id", "left")
        .fillna({"in_export": False})
    )


def find_shifts_outside_employment(
    timesheets: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return the shift records dated before the employee joined or after they resigned."""
    employment = with_employment_dates(employees).select(
        "employee_id", "branch_id", "hired_on", "left_on"
    )
    days_early = F.datediff("hired_on", "date")
    days_late = F.datediff("date", "left_on")
    return (
        join_lookup(timesheets, employment, ["employee_id"], spread_by=["timesheet_id"])
        .select(
            "timesheet_id",
            "employee_id",
            "date",
            "branch_id",
            F.when(days_early > 0, "before_join")
            .otherwise("after_resign")
            .alias("reason"),
            F.greatest(days_early, days_late).alias("days_outside"),
        )
        .filter(F.col("days_outside") > 0)
        .distinct()
    )


def find_length_outliers(timesheets: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Return shifts with a duration over ``iqr_multiplier`` IQRs outside the employee's Q1-Q3."""
    shifts = deduplicate_shifts(timesheets)
    duration = F.col("measured_secs")
    q1 = F.col("q1_secs")
    q3 = F.col("q3_secs")
    margin = (q3 - q1) * iqr_multiplier
    outlier_durations = (
        build_histogram_with_quantiles(
            shifts, ["employee_id"], "measured_secs", **_QUARTILES
        )
        .withColumn(
            "side",
            F.when(duration < q1 - margin, "short").when(
                duration > q3 + margin, "long"
            ),
        )
        .dropna(subset="side")
    )
    return shifts.join(outlier_durations, ["employee_id", "measured_secs"]).select(
        "employee_id",
        timestamp_at_second(F.col("date"), F.col("start_secs")).alias("start_ts"),
        duration.alias("duration_secs"),
        q1,
        q3,
        "side",
    )


def sample_records(
    timesheets: DataFrame, employees: DataFrame, draws: int, seed: int
) -> DataFrame:
    """Sample up to ``draws`` shift records uniformly from each branch and month.

    The records with the lowest hashes are selected, so a seed always gives the same sample. Each
    stratum is split into one bucket per task, and only each bucket's top rows are ranked together.
    """
    stratum_keys = ["month_start", "branch_id"]
    bucket_keys = [*stratum_keys, "lot"]
    sample_hash = F.xxhash64(F.lit(seed), *stratum_keys, "timesheet_id")
    records = (
        with_branch(filter_non_null_date(timesheets), employees)
        .select(month_of("date").alias("month_start"), "branch_id", "timesheet_id")
        .withColumn(
            "lot", F.pmod(sample_hash, F.lit(estimate_partition_count(timesheets)))
        )
    )

    def sample_groups(df: DataFrame, keys: list[str], population: Column) -> DataFrame:
        rank_window = Window.partitionBy(*keys).orderBy("ticket", "timesheet_id")
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {
            "draw_no": F.row_number().over(rank_window),
            "population": population.over(full_window),
        }
        ranked = df.withColumn("ticket", sample_hash).withColumns(columns)
        return ranked.filter(F.col("draw_no") <= draws)

    candidates = aggregate_with_skew_handling(
        records,
        bucket_keys,
        lambda df: sample_groups(df.distinct(), bucket_keys, F.count("*")),
    )
    stratum_population = F.sum(F.when(F.col("draw_no") == 1, F.col("population")))
    return format_year_month(
        sample_groups(
            repartition_by_keys(candidates, *stratum_keys),
            stratum_keys,
            stratum_population,
        ).select(*stratum_keys, "draw_no", "population", "timesheet_id")
    )
