"""Deduplication and change detection for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.operators.spreading import aggregate_with_skew_handling

# Keep the latest received_at. The other columns break ties so that the result is deterministic.
TIMESHEET_PRECEDENCE = ("received_at", "employee_id", "date", "checkin", "checkout")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Keep the full row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregation instead of a window function so duplicates are reduced before the shuffle.
    ``measures`` are additional aggregates computed over all rows for the key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    extra_aggs = (measure.alias(name) for name, measure in measures.items())
    deduplicated = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("winner"), *extra_aggs
    )
    return deduplicated.select("*", "winner.*").select(*df.columns, *measures)


def get_latest_timesheets(timesheets: DataFrame, **measures: Column) -> DataFrame:
    """Return the latest version of each ``timesheet_id``."""
    keys = ["timesheet_id"]
    return aggregate_with_skew_handling(
        timesheets,
        keys,
        lambda df: deduplicate_by_key(df, keys, TIMESHEET_PRECEDENCE, **measures),
    )


def get_changed_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the rows inserted or updated in ``new``, with their previous and current values."""
    old_values = old.select(*keys, F.struct(*value_cols).alias("old"))
    return (
        new.join(old_values, list(keys), "left")
        .filter(~F.col("old").eqNullSafe(F.struct(*value_cols)))
        .select(
            *keys,
            F.when(F.col("old").isNull(), "insert")
            .otherwise("update")
            .alias("change_type"),
            *(F.col("old")[name].alias(f"old_{name}") for name in value_cols),
            *value_cols,
        )
    )
