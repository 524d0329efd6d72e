"""Determine which insert batches a table with a unique key accepts when they are applied in order.

Batches are atomic, and a rejected batch claims no ids. Each result can therefore depend on a chain
of earlier ones: if A shares an id with B, and B another with C, then B is rejected and C accepted.

Most batches are resolved by joins alone. Those with conflicting ids form connected components, and
each component is scanned independently, in batch order. A component too large for one task is split
into steps. Each step is read once and carries forward only the accepted ids that a later step
claims, so the cost is linear in the length of a chain.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.operators.components import connected_components
from shiftcost.operators.joins import join_lookup
from shiftcost.sources.scratch import Scratch

# A batch with more ids than this is "wide": it is resolved by aggregation, never in a single task.
GREEDY_SCAN_LIMIT = 100_000
CLAIMS_PER_RANGE = 500_000


def validate_batches(
    batches: DataFrame,
    existing: DataFrame,
    greedy_scan_limit: int = GREEDY_SCAN_LIMIT,
    claims_per_range: int = CLAIMS_PER_RANGE,
) -> DataFrame:
    """Return one row per ``batch_id`` with its rejection ``reason``, or null if it is accepted."""
    scratch = Scratch(batches.sparkSession)
    prevalidated = scratch.keep(_prevalidate_batches(batches, existing))
    candidates = prevalidated.filter(F.col("reason").isNull()).select(
        "batch_id", (F.col("ids") > greedy_scan_limit).alias("wide")
    )
    claims = scratch.keep(
        _join_batches(batches.select("batch_id", "employee_id"), candidates)
    )
    shared_ids = (
        claims.groupBy("employee_id").count().filter(F.col("count") > 1).drop("count")
    )
    conflicts = scratch.keep(_join_ids(claims, scratch.keep(shared_ids), "left_semi"))

    rejected = conflicts.select("batch_id").distinct()
    if num_ranges := math.ceil(conflicts.count() / claims_per_range):
        accepted = _resolve_conflicts(
            _assign_steps(conflicts, num_ranges, scratch), scratch
        )
        rejected = rejected.join(accepted, "batch_id", "left_anti")

    rejections = rejected.withColumn(
        "lost", F.lit("employee_id stored by an earlier batch")
    )
    return prevalidated.join(rejections, "batch_id", "left").select(
        "batch_id", F.coalesce("reason", "lost").alias("reason")
    )


def with_rejection_reasons(
    batches: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Add each batch's rejection ``reason`` to its rows."""
    return _join_batches(batches, validation_results)


def _join_batches(
    claims: DataFrame, batch_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_lookup(
        claims, batch_lookup, ["batch_id"], how, spread_by=["employee_id"]
    )


def _join_ids(claims: DataFrame, id_lookup: DataFrame, how: str = "inner") -> DataFrame:
    return join_lookup(claims, id_lookup, ["employee_id"], how, spread_by=["batch_id"])


def _prevalidate_batches(batches: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each batch's id count and any rejection reason independent of other batches."""
    claims = batches.groupBy("batch_id", "employee_id").agg(
        F.count("*").alias("copies")
    )
    existing_ids = existing.select("employee_id", F.lit(True).alias("stored"))
    reason = (
        F.when(F.bool_or(F.col("employee_id").isNull()), "null employee_id")
        .when(F.max("copies") > 1, "employee_id repeated within the batch")
        .when(F.bool_or("stored"), "employee_id already stored")
    )
    return (
        _join_ids(claims, existing_ids, "left")
        .groupBy("batch_id")
        .agg(F.count("*").alias("ids"), reason.alias("reason"))
    )


def _assign_steps(conflicts: DataFrame, num_ranges: int, scratch: Scratch) -> DataFrame:
    """Add the batch's ``component`` and ``step``, and the id's ``last_step``, to each claim.

    A component starts a new step at each range partition, and before and after each wide batch.
    """
    first_batches = conflicts.groupBy("employee_id").agg(
        F.min("batch_id").alias("first_batch")
    )
    edges = _join_ids(conflicts, scratch.keep(first_batches))
    components = connected_components(edges, "batch_id", "first_batch")
    ranged = scratch.keep(
        _join_batches(conflicts, components.withColumnRenamed("node", "batch_id"))
        .repartitionByRange(num_ranges, "component", "batch_id")
        .withColumn("range_no", F.spark_partition_id())
    )
    range_window = Window.partitionBy("component", "range_no").orderBy("batch_id")
    part_no = 2 * F.count_if("wide").over(range_window) - F.col("wide").cast("int")
    batches = scratch.keep(
        ranged.drop("employee_id").distinct().withColumn("part_no", part_no)
    )
    step_keys = ["component", "range_no", "part_no"]
    step = F.row_number().over(Window.partitionBy("component").orderBy(*step_keys))
    steps = batches.join(
        batches.select(step_keys).distinct().withColumn("step", step), step_keys
    )
    claims = scratch.keep(
        _join_batches(ranged, steps.select("batch_id", "step")).drop("range_no")
    )
    return _join_ids(
        claims, claims.groupBy("employee_id").agg(F.max("step").alias("last_step"))
    )


def _resolve_conflicts(claims: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the accepted batch ids, processing one step at a time across all components."""
    spark = claims.sparkSession
    accepted_path = f"{scratch.path}/accepted"
    claims.write.partitionBy("step").parquet(f"{scratch.path}/steps")
    used_ids = claims.select("employee_id", "last_step").limit(0)
    for step in range(1, len(scratch.children("steps")) + 1):
        step_df = spark.read.parquet(f"{scratch.path}/steps/step={step}")
        blocked = (
            _join_ids(step_df, used_ids, "left_semi").select("batch_id").distinct()
        )
        accepted = scratch.keep(
            _resolve_step(_join_batches(step_df, blocked, "left_anti"))
        )
        accepted.write.mode("append").parquet(accepted_path)
        used_ids = used_ids.union(
            _join_batches(step_df, accepted, "left_semi").select(used_ids.columns)
        )
        used_ids = scratch.keep(used_ids.filter(F.col("last_step") > step))
    return spark.read.parquet(accepted_path)


def _resolve_step(candidates: DataFrame) -> DataFrame:
    """Return a step's accepted batch ids. A wide batch has its own step, so it cannot conflict."""
    accepted = (
        candidates.filter(~F.col("wide"))
        .select("component", "batch_id", "employee_id")
        .repartition("component")
        .sortWithinPartitions("component", "batch_id")
        .mapInArrow(_accept_greedily, "batch_id bigint")
    )
    return accepted.unionByName(candidates.filter("wide").select("batch_id").distinct())


def _accept_greedily(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan each component in order, accepting batches that share no id with an accepted batch."""
    claims = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
    accepted = []
    for _, component_claims in groupby(claims, key=itemgetter(0)):
        used_ids = set()
        for batch_id, batch_claims in groupby(component_claims, key=itemgetter(1)):
            ids = {employee_id for _, _, employee_id in batch_claims}
            if used_ids.isdisjoint(ids):
                used_ids |= ids
                accepted.append(batch_id)
    yield pa.record_batch({"batch_id": pa.array(accepted, pa.int64())})
