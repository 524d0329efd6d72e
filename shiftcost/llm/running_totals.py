"""Running totals within groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_running_total(
    df: DataFrame, group: Sequence[str], order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the preceding rows in each group.

    Rows are ordered by ``bucket``, then ``order_cols``. Each bucket is sorted separately, and only
    the bucket totals go through a window over the whole group. ``df`` is scanned twice, and its
    group and bucket columns must not be null.
    """
    keys = [*group, "bucket"]
    preceding_frame = Window.unboundedPreceding, -1
    group_window = (
        Window.partitionBy(*group).orderBy("bucket").rowsBetween(*preceding_frame)
    )
    bucket_window = (
        Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(*preceding_frame)
    )
    bucket_offsets = (
        df.groupBy(*keys)
        .agg(F.sum(amount).alias("amount"))
        .select(*keys, F.sum("amount").over(group_window).alias("before"))
    )
    running_total = F.coalesce("before", F.lit(0)) + F.coalesce(
        F.sum(amount).over(bucket_window), F.lit(0)
    )
    return df.join(bucket_offsets, keys).withColumn("before", running_total)
