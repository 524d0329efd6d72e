"""Reconcile a daily store with its inputs and repair the dates that are out of sync.

Mismatches come from missed runs, late-arriving rows or corrections to the personnel export. Both
sides are aggregated to a row count and checksum per date, which avoids a row-level join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.functions.rounding import sum_hours
from shiftcost.operators.facts import daily_fact
from shiftcost.periods import DateRange, build_date_predicate
from shiftcost.plans.daily import DailyStore, load_work_dates, restate_snapshots
from shiftcost.sources.scratch import materialize
from shiftcost.sources.stored import partition_values


def verify_fact(
    store: DailyStore, timesheets: DataFrame, export: DataFrame, run_dates: DateRange
) -> DataFrame:
    """Compare the stored fact with one recomputed from the inputs, per work date of these runs.

    ``status`` is current, stale, missing, or surplus (the input no longer has rows for the date).
    """
    work_dates = run_dates.shifted(-1)
    stored = _compute_daily_checksums(store.fact.read(work_dates), "stored")
    expected = _compute_daily_checksums(
        daily_fact(timesheets.filter(build_date_predicate("date", work_dates)), export),
        "due",
    )
    status = (
        F.when(F.col("stored_rows").isNull(), "missing")
        .when(F.col("due_rows").isNull(), "surplus")
        .when(F.col("stored_checksum") == F.col("due_checksum"), "current")
        .otherwise("stale")
    )
    comparison = stored.join(expected, "date", "full").withColumn("status", status)
    return comparison.drop("stored_checksum", "due_checksum").fillna(0)


def faulty_dates(
    store: DailyStore, timesheets: DataFrame, export: DataFrame, run_dates: DateRange
) -> DataFrame:
    """Return the rows of :func:`verify_fact` for dates that need repair."""
    return verify_fact(store, timesheets, export, run_dates).filter(
        F.col("status") != "current"
    )


def repair_store(
    store: DailyStore, timesheets: DataFrame, export: DataFrame, run_dates: DateRange
) -> DataFrame:
    """Reload the out-of-sync work dates of these runs and return their status before the repair.

    All snapshots in the range are republished, so a retry completes a repair that failed after
    updating the fact table.
    """
    mismatches = materialize(faulty_dates(store, timesheets, export, run_dates))
    load_work_dates(store, timesheets, export, partition_values(mismatches, "date"))
    restate_snapshots(store, run_dates)
    return mismatches


def _compute_daily_checksums(fact: DataFrame, prefix: str) -> DataFrame:
    """Compute the row count, total hours and an order-independent checksum per date."""
    # xxhash64 skips nulls, so include null flags to detect a punch moving between columns.
    row_hash = F.xxhash64(
        *schemas.DAILY_FACT.names, *map(F.isnull, schemas.DAILY_FACT.names)
    )
    return fact.groupBy("date").agg(
        F.count("*").alias(f"{prefix}_rows"),
        sum_hours().alias(f"{prefix}_hours"),
        F.sum(row_hash.cast("decimal(28, 0)")).alias(f"{prefix}_checksum"),
    )
