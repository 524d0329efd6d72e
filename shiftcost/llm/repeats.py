"""Skew-resistant detection of duplicate hashes in a single shuffle.

Rows whose hash occurs many times within a task are known duplicates before the shuffle. They get a
salt in ``surplus`` that spreads them across all partitions. Only a few representative rows are
partitioned by the hash itself, so even the hottest key collects only about two rows per million.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.llm.arrays import rechunk_batches, run_starts


def salt_surplus_rows(
    batches: Iterable[pa.RecordBatch],
    key_cols: Sequence[str],
    order_cols: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Add ``surplus``: 0 for representative rows that must be shuffled by key, otherwise a salt.

    Within a chunk, a key is represented by up to two rows or, with ``order_cols``, by all rows
    tied for first.
    """
    for chunk in rechunk_batches(batches):
        columns = [chunk[name].to_numpy() for name in (*key_cols, *order_cols)]
        indices = np.argsort(columns[0])
        is_run_start = run_starts(columns[0][indices])
        indices = indices[~(is_run_start & np.append(is_run_start[1:], True))]
        indices = indices[np.lexsort([column[indices] for column in reversed(columns)])]
        columns = [column[indices] for column in columns]
        rank = (
            np.cumsum(run_starts(*columns)) if order_cols else np.arange(len(indices))
        )
        rank -= np.maximum.accumulate(rank * run_starts(*columns[: len(key_cols)]))
        surplus_indices = indices[rank >= (1 if order_cols else 2)]
        salt = np.zeros(len(chunk), np.int64)
        salt[surplus_indices] = surplus_indices + 1
        yield chunk.append_column("surplus", pa.array(salt))


def with_repeat_flag(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_repeat``, which is true when another row has the same key.

    Expects the output of :func:`salt_surplus_rows`. With ``order_cols``, the other row must sort
    strictly earlier.
    """
    is_surplus = F.col("surplus") != 0
    salted_key = F.when(is_surplus, F.xxhash64("text_no", "surplus")).otherwise(
        F.col(key_cols[0])
    )
    key_window = Window.partitionBy("meeting", *key_cols[1:])
    rank_or_count = (
        F.rank().over(key_window.orderBy(*order_cols))
        if order_cols
        else F.count("*").over(key_window)
    )
    return (
        df.withColumns({"meeting": salted_key, "surplus": is_surplus})
        .withColumn("is_repeat", F.col("surplus") | (rank_or_count > 1))
        .drop("meeting", "surplus")
    )


def merge_covered_spans(start_ranges: DataFrame, width: int) -> DataFrame:
    """Merge windows into maximal half-open ``spans`` (start, end) for each ``text_no``.

    Each row represents the windows of size ``width`` starting at ``first`` through ``last``.
    Duplicate windows are allowed only if no row's range crosses a multiple of ``width``.
    """
    runs = F.col("runs")
    start_runs = F.filter(
        runs, lambda run, i: (i == 0) | (run.start > F.get(runs, i - 1).end)
    )
    end_runs = F.filter(
        runs,
        lambda run, i: (i == F.size(runs) - 1) | (run.end < F.get(runs, i + 1).start),
    )
    spans = F.zip_with(
        start_runs,
        end_runs,
        lambda a, b: F.struct(a.start.alias("start"), b.end.alias("end")),
    )
    return (
        start_ranges.repartition("text_no")
        .groupBy("text_no", F.floor(F.col("first") / width))
        .agg(F.min("first").alias("start"), (F.max("last") + width).alias("end"))
        .groupBy("text_no")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
        .select("text_no", spans.alias("spans"))
    )
