"""Detect buddy punching: employees who repeatedly punch in and out at exactly the same second.

A *slot* is a branch, start time and duration. Two employees are linked if they share a slot on
enough dates. A self-join of shifts on the slot would explode when a faulty clock or a default
value gives thousands of employees the same punches, so candidates are pruned in stages:

1. Keep only shared slots, and only employees who appear in them on enough dates.
2. Collapse employees with identical sets of shared slots into one representative.
3. Enumerate the pairs within each small slot (at most ``crowd_size`` members). This finds every
   link that large slots alone do not establish, since such a link must involve a small slot.
4. Employees with identical sets of large slots, covering enough dates, are all linked and have the
   same large-slot links to others. A branch that shares a week of default punches is therefore one
   *equivalence class*, regardless of size. Classes are compared in tiles (pairs of blocks) of
   bounded size, which emit one row per class rather than one per pair.

The pruning is exact: no stage drops a link.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.operators.components import connected_components, lowest_reachable
from shiftcost.operators.joins import join_lookup, join_non_unique_lookup
from shiftcost.operators.shifts import (
    SHIFT_TIME_COLUMNS,
    filter_non_null_employee_and_date,
    get_complete_shifts,
    with_branch,
)
from shiftcost.session import shuffle_partitions
from shiftcost.sources.scratch import Scratch

LARGE_SLOT_SIZE = 16
BLOCK_SIZE = 1024

_SLOTS_PER_MATMUL = 512
_SLOT_KEYS = ["branch_id", *SHIFT_TIME_COLUMNS]
_PAIR_KEYS = ["one", "other"]
# The employee is in the same component as `neighbour` and has `partners` additional direct links.
_EDGE_SCHEMA = "employee_id bigint, neighbour bigint, partners bigint"


def find_punch_groups(
    timesheets: DataFrame,
    employees: DataFrame,
    min_dates: int,
    crowd_size: int = LARGE_SLOT_SIZE,
    tile_side: int = BLOCK_SIZE,
) -> DataFrame:
    """Return linked employees with group id (lowest member id), size and direct link count."""
    scratch = Scratch(timesheets.sparkSession)
    with Scratch(timesheets.sparkSession) as shifts_scratch:
        shared_punches = scratch.keep(
            _find_shared_punches(timesheets, employees, shifts_scratch)
        )
    candidates = scratch.keep(_find_candidate_employees(shared_punches, min_dates))
    representatives = candidates.where(
        F.col("employee_id") == F.col("stand_in")
    ).select("employee_id", "weight")
    punches = scratch.keep(_get_representative_punches(shared_punches, representatives))
    edges = scratch.keep(
        _build_edges(punches, min_dates, crowd_size, tile_side, scratch)
    )
    groups = scratch.keep(_groups(representatives, edges))

    sizes = groups.groupBy("group_id").agg(F.sum("weight").alias("group_size"))
    members = join_lookup(
        candidates, groups.drop("weight"), ["stand_in"], spread_by=["employee_id"]
    )
    return join_lookup(members, sizes, ["group_id"], spread_by=["employee_id"]).select(
        "employee_id", "branch_id", "group_id", "group_size", "partners"
    )


def _join_punches_to_employees(punches: DataFrame, people: DataFrame) -> DataFrame:
    return join_lookup(punches, people, ["employee_id"], spread_by=SHIFT_TIME_COLUMNS)


def _find_shared_punches(
    timesheets: DataFrame, employees: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return distinct (employee, slot) rows for slots with more than one employee.

    Comparing the min and max id identifies these slots, so deduplication runs only on the few rows
    that pass the filter.
    """
    worked_shifts = get_complete_shifts(
        filter_non_null_employee_and_date(timesheets)
    ).where(F.col("measured_secs") > 0)
    branch_shifts = with_branch(worked_shifts, employees, sample_from=timesheets)
    shifts = scratch.keep(branch_shifts.select("employee_id", *_SLOT_KEYS))
    is_shared = (F.min("employee_id") < F.max("employee_id")).alias("is_shared")
    slots = scratch.keep(
        shifts.groupBy(*_SLOT_KEYS)
        .agg(is_shared)
        .where("is_shared")
        .select(*_SLOT_KEYS)
    )
    return join_lookup(
        shifts, slots, _SLOT_KEYS, "left_semi", spread_by=["employee_id"]
    ).distinct()


def _slot_set_fingerprint() -> Column:
    """Aggregate a set of slots into a 128-bit hash without collecting them into a list."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), *_SLOT_KEYS)) for seed in (1, 2))
    return F.struct(*hashes).alias("fingerprint")


def _find_candidate_employees(shared_punches: DataFrame, min_dates: int) -> DataFrame:
    """Return employees who share slots on at least ``min_dates`` dates.

    ``stand_in`` is the employee's representative, and ``weight`` is how many it represents.
    """
    candidates = (
        shared_punches.groupBy("employee_id", "branch_id")
        .agg(F.count_distinct("date").alias("dates"), _slot_set_fingerprint())
        .where(F.col("dates") >= min_dates)
    )
    representatives = candidates.groupBy("fingerprint").agg(
        F.min("employee_id").alias("stand_in"), F.count("*").alias("weight")
    )
    matched = join_lookup(
        candidates, representatives, ["fingerprint"], spread_by=["employee_id"]
    )
    return matched.drop("fingerprint", "dates")


def _get_representative_punches(
    shared_punches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return representatives' punches in slots with several of them, counted in ``members``."""
    punches = _join_punches_to_employees(shared_punches, representatives)
    slots = (
        punches.groupBy(*_SLOT_KEYS)
        .agg(F.count("*").alias("members"))
        .where(F.col("members") > 1)
    )
    return join_lookup(
        punches,
        slots,
        _SLOT_KEYS,
        spread_by=["employee_id"],
        sample_from=shared_punches,
    )


def _groups(representatives: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the component (``group_id``) and degree (``partners``) of each linked representative.

    Both values also apply to every employee it represents.
    """
    degrees = edges.groupBy("employee_id").agg(F.sum("partners").alias("linked"))
    components = connected_components(edges, "employee_id", "neighbour")
    return (
        representatives.join(degrees, "employee_id", "left")
        .join(
            components.withColumnRenamed("node", "employee_id"), "employee_id", "left"
        )
        .select(
            F.col("employee_id").alias("stand_in"),
            "weight",
            F.coalesce("component", "employee_id").alias("group_id"),
            (F.col("weight") - 1 + F.zeroifnull("linked")).alias("partners"),
        )
        .where(F.col("partners") > 0)
    )


def _build_edges(
    punches: DataFrame,
    min_dates: int,
    crowd_size: int,
    tile_side: int,
    scratch: Scratch,
) -> DataFrame:
    cooccurrences = _small_slot_cooccurrences(
        punches.where(F.col("members") <= crowd_size)
    )
    large_slot_punches = punches.where(F.col("members") > crowd_size).select(
        "employee_id", "weight", *_SLOT_KEYS
    )
    if large_slot_punches.isEmpty():
        return _build_small_slot_edges(cooccurrences, min_dates)
    edges = _build_small_slot_edges(
        cooccurrences.unionByName(
            _large_slot_cooccurrences(cooccurrences, large_slot_punches, scratch)
        ),
        min_dates,
    )
    return edges.unionByName(
        _build_large_slot_edges(large_slot_punches, min_dates, tile_side, scratch)
    )


def _small_slot_cooccurrences(small_slot_punches: DataFrame) -> DataFrame:
    """Return co-occurring employee pairs and their dates from small slots.

    Each punch is paired with the higher ids in its slot, which number fewer than ``crowd_size``.
    """
    slot_members = F.sort_array(F.collect_list(F.struct("employee_id", "weight")))
    higher_id_members = F.slice("people", F.col("position") + 2, F.size("people"))
    return (
        small_slot_punches.groupBy(*_SLOT_KEYS)
        .agg(slot_members.alias("people"))
        .select("date", "people", F.posexplode("people").alias("position", "one"))
        .select(
            "one",
            F.explode(higher_id_members).alias("other"),
            "date",
            F.lit(False).alias("in_crowd"),
        )
    )


def _large_slot_cooccurrences(
    cooccurrences: DataFrame, large_slot_punches: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the dates on which the pairs in ``cooccurrences`` also shared a large slot."""
    slot_counts = scratch.keep(large_slot_punches.groupBy("employee_id").count())
    pairs = cooccurrences.select(*_PAIR_KEYS).distinct()
    for side in _PAIR_KEYS:
        keyed_pairs = scratch.keep(
            pairs.withColumn("employee_id", F.col(side)["employee_id"])
        )
        side_counts = slot_counts.withColumnRenamed("count", f"slots_of_{side}")
        pairs = join_lookup(
            keyed_pairs, side_counts, ["employee_id"], spread_by=_PAIR_KEYS
        )

    # Join on the employee with fewer large slots first, then semi-join against the other's slots.
    left_id = F.col("one.employee_id")
    right_id = F.col("other.employee_id")
    is_left_smaller = F.col("slots_of_one") <= F.col("slots_of_other")
    probe_pairs = scratch.keep(
        pairs.withColumn(
            "employee_id", F.when(is_left_smaller, left_id).otherwise(right_id)
        )
    )
    return (
        join_non_unique_lookup(
            probe_pairs, large_slot_punches, ["employee_id"], spread_by=_PAIR_KEYS
        )
        .withColumn("employee_id", F.when(is_left_smaller, right_id).otherwise(left_id))
        .join(large_slot_punches, ["employee_id", *_SLOT_KEYS], "left_semi")
        .select(*_PAIR_KEYS, "date", F.lit(True).alias("in_crowd"))
    )


def _build_small_slot_edges(cooccurrences: DataFrame, min_dates: int) -> DataFrame:
    """Build edges in both directions for pairs that need small slots to reach ``min_dates``."""
    directed_edges = (
        F.struct(
            F.col(f"{source}.employee_id").alias("employee_id"),
            F.col(f"{target}.employee_id").alias("neighbour"),
            F.col(f"{target}.weight").alias("partners"),
        )
        for source, target in (("one", "other"), ("other", "one"))
    )
    return (
        cooccurrences.groupBy(*_PAIR_KEYS, "date")
        .agg(F.bool_or("in_crowd").alias("in_crowd"))
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("dates"), F.count_if("in_crowd").alias("crowd_dates"))
        .where((F.col("dates") >= min_dates) & (F.col("crowd_dates") < min_dates))
        .select(F.inline(F.array(*directed_edges)))
    )


def _build_large_slot_edges(
    large_slot_punches: DataFrame, min_dates: int, tile_side: int, scratch: Scratch
) -> DataFrame:
    """Build edges from large slots alone. Each equivalence class is keyed by its lowest id."""
    candidates = scratch.keep(
        large_slot_punches.groupBy("employee_id", "branch_id", "weight")
        .agg(F.count_distinct("date").alias("dates"), _slot_set_fingerprint())
        .where(F.col("dates") >= min_dates)
    )
    classes = scratch.keep(
        candidates.groupBy("fingerprint", "branch_id").agg(
            F.min("employee_id").alias("employee_id"), F.sum("weight").alias("weight")
        )
    )
    punches = scratch.keep(
        _join_punches_to_employees(
            large_slot_punches.drop("weight"), classes.select("employee_id", "weight")
        )
    )
    inter_class_edges = scratch.keep(
        _compare_groups_by_block(punches, classes, min_dates, tile_side, scratch)
    )
    external_degrees = inter_class_edges.groupBy("employee_id").agg(
        F.sum("partners").alias("outside")
    )
    neighbourhood_sizes = classes.join(external_degrees, "employee_id", "left").select(
        "fingerprint",
        F.col("employee_id").alias("neighbour"),
        (F.col("weight") + F.zeroifnull("outside")).alias("reach"),
    )
    members = join_lookup(
        candidates,
        scratch.keep(neighbourhood_sizes),
        ["fingerprint"],
        spread_by=["employee_id"],
    )
    intra_class_edges = members.selectExpr(
        "employee_id", "neighbour", "reach - weight AS partners"
    )
    return intra_class_edges.unionByName(
        inter_class_edges.withColumn("partners", F.lit(0))
    )


def _compare_groups_by_block(
    punches: DataFrame,
    classes: DataFrame,
    min_dates: int,
    tile_side: int,
    scratch: Scratch,
) -> DataFrame:
    """Hash each branch's equivalence classes into blocks and compare each block pair separately.

    A punch is replicated only to blocks with another employee in its slot, so even a shared badge
    adds no more punches to a tile than the other block has. Slots are deduplicated by tile, date
    and members, so two shared badges alone add only one slot per day.
    """
    block_counts = classes.groupBy("branch_id").agg(
        F.ceil(F.count("*") / tile_side).alias("blocks")
    )
    block_assignments = join_lookup(
        classes, block_counts, ["branch_id"], spread_by=["employee_id"]
    ).select("employee_id", F.pmod(F.xxhash64("employee_id"), "blocks").alias("block"))
    block_punches = scratch.keep(
        _join_punches_to_employees(punches, scratch.keep(block_assignments))
    )
    slot_blocks = block_punches.groupBy(
        *_SLOT_KEYS, F.col("block").alias("against")
    ).count()
    tile_keys = {
        "low": F.least("block", "against"),
        "high": F.greatest("block", "against"),
    }
    slot_members = F.sort_array(
        F.collect_list(F.struct("employee_id", "weight", "block"))
    )

    def compare(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        return _compare_tile(tile_pdf, min_dates)

    # Tiles are small but compute-heavy, so repartition to stop Spark coalescing them by size.
    return (
        join_lookup(block_punches, slot_blocks, _SLOT_KEYS, spread_by=["employee_id"])
        .where((F.col("against") != F.col("block")) | (F.col("count") > 1))
        .withColumns(tile_keys)
        .groupBy(*tile_keys, *_SLOT_KEYS)
        .agg(slot_members.alias("people"))
        .dropDuplicates(["branch_id", *tile_keys, "date", "people"])
        .select(*tile_keys, *_SLOT_KEYS, F.inline("people"))
        .repartition(shuffle_partitions(punches.sparkSession), "branch_id", *tile_keys)
        .groupBy("branch_id", *tile_keys)
        .applyInPandas(compare, _EDGE_SCHEMA)
    )


def _compare_tile(punches: pd.DataFrame, min_dates: int) -> pd.DataFrame:
    """Compute the edges between the employees in one tile."""
    ids, first_indices = np.unique(punches["employee_id"], return_index=True)
    date_counts = _count_shared_slots(punches, ids)
    # Count each date once per pair, even if the pair shares several slots on that date.
    multi_slot_punches = punches[
        punches.duplicated(["employee_id", "date"], keep=False)
    ]
    for _, day_punches in multi_slot_punches.groupby("date"):
        indices = np.unique(ids.searchsorted(day_punches["employee_id"]))
        date_counts[np.ix_(indices, indices)] -= np.maximum(
            _count_shared_slots(day_punches, ids[indices]) - 1, 0
        )

    # Count each pair only in the tile formed by exactly its two blocks.
    members = punches.iloc[first_indices]
    side = (
        ids
        if members["low"].iloc[0] == members["high"].iloc[0]
        else members["block"].to_numpy()
    )
    adjacency = (date_counts >= min_dates) & (side[:, None] != side)
    return pd.DataFrame(
        {
            "employee_id": ids,
            "neighbour": ids[lowest_reachable(len(ids), *adjacency.nonzero())],
            "partners": adjacency @ members["weight"].to_numpy(),
        }
    )


def _count_shared_slots(punches: pd.DataFrame, ids: np.ndarray) -> np.ndarray:
    """Count the slots shared by each pair of the sorted ``ids`` using batched matrix products."""
    shared_punches = punches[punches.duplicated(_SLOT_KEYS, keep=False)]
    row_indices = ids.searchsorted(shared_punches["employee_id"])
    batch_ids, col_indices = np.divmod(
        shared_punches.groupby(_SLOT_KEYS).ngroup().to_numpy(), _SLOTS_PER_MATMUL
    )
    counts = np.zeros((len(ids), len(ids)), np.int32)
    for batch_id in np.unique(batch_ids):
        incidence = np.zeros((len(ids), _SLOTS_PER_MATMUL), np.float32)
        incidence[
            row_indices[batch_ids == batch_id], col_indices[batch_ids == batch_id]
        ] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts
