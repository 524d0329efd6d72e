"""Scale the number of shuffle partitions with input size to keep per-task memory bounded.

Spark partially aggregates each file split before a shuffle and sizes post-shuffle tasks by
compressed bytes. With nearly unique keys, tasks in either stage hold millions of rows at once.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.session import shuffle_partitions

# About half a million shifts.
INPUT_BYTES_PER_TASK = 8 << 20

_FLOOD_ROWS, _SAMPLE_FRACTION = 500_000, 1e-3
_UNKNOWN_SIZE_BYTES = 1 << 62


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count from the size of the largest source table in the query plan.

    Falls back to the session's shuffle partition count if the size is unknown.
    """
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    max_size_bytes = max(
        int(plan_leaves.apply(i).stats().sizeInBytes())
        for i in range(plan_leaves.size())
    )
    if max_size_bytes >= _UNKNOWN_SIZE_BYTES:
        return shuffle_partitions(df.sparkSession)
    return max(
        _default_partition_count(df), math.ceil(max_size_bytes / INPUT_BYTES_PER_TASK)
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for an aggregation or window. Small inputs are returned unchanged."""
    num_partitions = estimate_partition_count(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > _default_partition_count(df)
        else df
    )


def aggregate_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``aggregate`` after :func:`repartition_by_keys`, handling skewed keys separately.

    Hot keys skip the repartition so that partial aggregation reduces them before the shuffle.
    They are detected by sampling, which affects only the query plan and not the result.

    Args:
        aggregate: A transformation that starts by aggregating within ``keys``.
        sample_from: A table that is cheaper to read than ``df`` and has some of the key columns.
    """
    if estimate_partition_count(df) <= _default_partition_count(df):
        return aggregate(df)
    sample_source = df if sample_from is None else sample_from
    key_hash = F.xxhash64(*(name for name in keys if name in sample_source.columns))
    key_counts = (
        sample_source.select(key_hash.alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = key_counts.filter(
        F.col("count") >= _FLOOD_ROWS * _SAMPLE_FRACTION
    ).collect()
    if not hot_keys:
        return aggregate(repartition_by_keys(df, *keys))
    is_hot_key = key_hash.isin([row.key for row in hot_keys])
    return aggregate(repartition_by_keys(df.filter(~is_hot_key), *keys)).unionByName(
        aggregate(df.filter(is_hot_key))
    )


def _default_partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
