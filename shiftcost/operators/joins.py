"""Skew-resistant joins between a large table and a lookup table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.session import shuffle_partitions

_SAMPLE_BYTES = 8 << 20
_MIN_SAMPLE_FRACTION = 1e-4
_SLICES_PER_TASK = 4
_MAX_BROADCAST_ROWS = 2_000_000
_SMALL_SIZE_RATIO = 0.1


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def is_small_relative_to(keys: DataFrame, df: DataFrame) -> bool:
    """Return whether ``keys`` is small enough to broadcast and make filtering ``df`` worthwhile."""
    total_key_bytes = estimated_bytes(df.select(*keys.columns))
    return (
        fits_broadcast(keys)
        and estimated_bytes(keys) <= total_key_bytes * _SMALL_SIZE_RATIO
    )


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows. Check :func:`is_small_relative_to` first."""
    broadcast_keys = F.broadcast(keys)
    on = keys.columns
    return df.join(broadcast_keys, on, "left_semi"), df.join(
        broadcast_keys, on, "left_anti"
    )


def join_calendar(
    df: DataFrame, period_lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a lookup with one row, or a small fixed number, per date or month.

    Broadcasting is safe because there are at most 366 periods a year, regardless of data volume.
    """
    return df.join(F.broadcast(period_lookup), on, how)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join the lookup if it is small enough, otherwise shuffle join with hot keys salted.

    Filter ``df`` beforehand: Spark does not push a later filter down past the salt. If ``df`` comes
    from another join, materialize it before a semi or anti join, because Spark would reorder the
    two joins and hit hot keys that are missing from the sample of ``df``.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: Columns of ``df`` that vary within a hot key. The salt hashes them with the
            partition id, which also spreads exact duplicates. It is independent of row order, so
            rows are routed deterministically across task retries.
        sample_from: A table with the same hot keys as ``df`` that is cheaper to read.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    hot_keys = _detect_hot_keys(df if sample_from is None else sample_from, on)
    return _salted_join(df, lookup, on, how, spread_by, hot_keys)


def join_non_unique_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left join like :func:`join_lookup`, allowing any number of lookup rows per key.

    Duplicates compress to almost nothing, so the lookup's row count is checked before broadcasting.
    In a shuffle join, keys that are hot in the lookup are joined with the two sides swapped.
    """
    if fits_broadcast(lookup) and lookup.count() <= _MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), on, "left")
    lookup = lookup.dropna(subset=on)
    hot_keys = _detect_hot_keys(df if sample_from is None else sample_from, on)
    lookup_hot_keys = _detect_hot_keys(lookup, on)
    is_hot_in_lookup = F.xxhash64(*on).isin(*lookup_hot_keys)
    regular_sides = df.filter(~is_hot_in_lookup), lookup.filter(~is_hot_in_lookup).hint(
        "merge"
    )
    swapped_sides = lookup.filter(is_hot_in_lookup).hint("merge"), df.filter(
        is_hot_in_lookup
    )
    return _salted_join(*regular_sides, on, "left", spread_by, hot_keys).unionByName(
        _salted_join(*swapped_sides, on, "inner", lookup.columns, lookup_hot_keys)
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    spread_by: Sequence[str],
    hot_keys: dict[int, int],
) -> DataFrame:
    """Split each hot key into salt buckets, replicate its lookup rows to every bucket, and join."""
    if not hot_keys:
        return df.join(lookup, on, how)
    num_salts = _slice_count_for_key(hot_keys, on)
    salted = df.withColumn(
        "salt", F.pmod(F.hash(F.spark_partition_id(), *spread_by), num_salts)
    )
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def _detect_hot_keys(df: DataFrame, on: list[str]) -> dict[int, int]:
    """Return salt bucket counts, by key hash, for keys larger than half an average partition.

    There are at most twice as many hot keys as shuffle partitions. Sampling only affects salting.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    keys = df.select(F.xxhash64(*on).alias("key"))
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / (estimated_bytes(keys) + 1))
    )
    counts = keys.sample(fraction, seed=0).groupBy("key").count()
    load = F.col("count") * num_partitions / counts.agg(F.sum("count")).scalar()
    hot_keys = counts.select("key", load.alias("load")).filter(F.col("load") > 0.5)
    return {
        row.key: math.ceil(row.load * _SLICES_PER_TASK) for row in hot_keys.collect()
    }


def _slice_count_for_key(hot_keys: dict[int, int], on: list[str]) -> Column:
    key_hash = F.xxhash64(*on)
    salt_counts = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<bigint>"), F.lit(list(hot_keys.values()))
    )
    return F.when(key_hash.isin(*hot_keys), salt_counts[key_hash]).otherwise(1)
