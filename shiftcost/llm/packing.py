"""Best-fit packing of document pieces into training sequences, planned from a length histogram.

Best-fit decreasing treats equal-length pieces as interchangeable (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024), so it can run on their counts (Krell et al., 2021). Regardless of
corpus size, the histogram has at most ``capacity`` entries and the plan a few times as many. Each
piece is then assigned a slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.errors import InputError
from shiftcost.llm.columns import restore_columns, stash_columns
from shiftcost.llm.running_totals import with_exclusive_running_total
from shiftcost.llm.workspace import store
from shiftcost.session import shuffle_partitions


class SlotAllocation(NamedTuple):
    """Slots for ``n_pieces`` of one length in consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    The fullest sequence that fits a piece is still the fullest after adding it, so it gets as many
    pieces of that length as fit. Sequences with the same layout are tracked as one range of IDs.
    """
    plan, next_id = [], 0
    ranges: list[tuple[int, int, int]] = (
        []
    )  # sorted (free space, first sequence ID, count)
    for length in sorted(histogram, reverse=True):
        n_assigned = 0
        while n_remaining := histogram[length] - n_assigned:
            best_fit_index = bisect_left(ranges, (length,))
            if best_fit_index < len(ranges):
                free_space, first_id, n_sequences = ranges.pop(best_fit_index)
            else:
                free_space = capacity
                first_id = next_id
                n_sequences = -(-n_remaining // (capacity // length))
                next_id += n_sequences
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(n_sequences, n_remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    n_assigned,
                    n_used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_assigned += n_used * per_sequence
            insort(ranges, (free_space - per_sequence * length, first_id, n_used))
            if n_used < n_sequences:
                insort(ranges, (free_space, first_id + n_used, n_sequences - n_used))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows into sequences by ``length``, adding a zero-based ``sequence_id`` and ``offset``.

    Every row gets its own slot, including duplicates. Assignment among equal-length rows depends on
    input order. Rows with a null or non-positive length get no slot and null outputs, and a length
    above ``capacity`` raises ``InputError``. Input columns are preserved unless an output column
    has the same name. Empty input returns an empty result.
    """
    spark = pieces.sparkSession
    length = F.greatest(F.col("length").cast("bigint"), F.lit(0))
    df = store(
        stash_columns(pieces, length=length, row_no=F.monotonically_increasing_id())
    )
    histogram = dict(
        df.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise InputError(f"{histogram[capacity + 1]} pieces are longer than {capacity}")
    histogram.pop(0, None)
    schema = ", ".join(f"{name} bigint" for name in SlotAllocation._fields)
    slots = spark.createDataFrame(plan_slots(histogram, capacity), schema)
    slots = slots.withColumnRenamed("length", "planned")

    bucket = F.pmod(F.xxhash64("row_no"), F.lit(shuffle_partitions(spark)))
    ranked = with_exclusive_running_total(
        df.withColumn("bucket", bucket), ["length"], ["row_no"], F.lit(1)
    )
    slot_index = F.col("before") - F.col("first_rank")
    join_condition = (
        (F.col("length") == F.col("planned"))
        & (slot_index >= 0)
        & (slot_index < F.col("n_pieces"))
    )
    assigned = ranked.join(F.broadcast(slots), join_condition, "left")
    output_cols = {
        "sequence_id": F.expr(
            "first_sequence + (before - first_rank) DIV per_sequence"
        ),
        "offset": F.col("first_offset")
        + slot_index % F.col("per_sequence") * F.col("length"),
    }
    return restore_columns(assigned.withColumns(output_cols), *output_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``length``, ``token_ids``, ``doc_ids`` and ``offsets``.

    Offsets mark piece boundaries for attention masking. Group size is bounded by the capacity.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.expr("aggregate(pieces.token_ids, X'', (a, b) -> concat(a, b))").alias(
                "token_ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
