"""Word clustering that maximizes the corpus likelihood under a class bigram model.

Implements the distributed form (Uszkoreit and Brants, 2008) of the exchange algorithm (Kneser and
Ney, 1993). In each round, tasks find the best class for each word in a random sample, holding all
other words fixed. The moves are applied together and rolled back if the likelihood decreases.

Words are called units here and are indexed from 0. Unit 0 is the end-of-sequence (EOS) token and
the only member of class 0.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.llm import arrays
from shiftcost.llm.workspace import Workspace

# Convergence threshold for a round's log-likelihood gain, in nats per token.
_MIN_GAIN = 1e-4


def cluster_units(
    bigrams: DataFrame, n_units: int, n_classes: int, max_rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class transition counts.

    ``bigrams`` must have one row per ``left`` and ``right`` unit pair, with its ``count``.
    """
    left, right = F.col("left"), F.col("right")
    context_pairs = F.array(
        F.struct(left.alias("unit"), right.alias("neighbour")),
        F.struct(right.alias("unit"), (left + n_units).alias("neighbour")),
    )
    with Workspace(bigrams.sparkSession) as workspace:
        # The ids of preceding neighbours are offset by n_units.
        contexts = workspace.keep(
            bigrams.select(F.inline(context_pairs), "count")
            .repartition("unit")
            .groupBy("unit")
            .agg(F.collect_list(F.struct("neighbour", "count")).alias("neighbours"))
        )
        classes = np.append(0, np.arange(n_units - 1) % (n_classes - 1) + 1)
        transitions = _count_transitions(contexts, classes, n_classes)
        rng, sample_fraction = np.random.default_rng(0), 0.75
        for _ in range(max_rounds):
            new_classes = _find_best_classes(
                contexts, classes, transitions, rng.random(n_units) < sample_fraction
            )
            new_transitions = _count_transitions(contexts, new_classes, n_classes)
            gain = log_likelihood(new_transitions) - log_likelihood(transitions)
            if gain < 0:
                sample_fraction /= 2
                continue
            classes, transitions = new_classes, new_transitions
            if gain <= _MIN_GAIN * transitions.sum():
                break
    return classes, transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=0)).sum()


def gains_by_class(
    transitions: np.ndarray,
    current_class: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a unit to each class after removing it from its own.

    ``next_counts`` and ``prev_counts`` count its successors and predecessors by class. Both exclude
    self-transitions, which are given by ``self_count``.
    """
    remaining = transitions.copy()
    remaining[current_class, :] -= next_counts
    remaining[:, current_class] -= prev_counts
    remaining[current_class, current_class] -= self_count
    base_terms = _x_log_x(remaining)
    diagonal = remaining.diagonal()
    class_counts = transitions.sum(axis=0)
    row_gains = (_x_log_x(remaining + next_counts) - base_terms).sum(axis=1)
    column_gains = (_x_log_x(remaining + prev_counts[:, None]) - base_terms).sum(axis=0)
    joint_terms = _x_log_x(
        diagonal + next_counts + prev_counts + self_count
    ) + _x_log_x(diagonal)
    diagonal_correction = (
        joint_terms
        - _x_log_x(diagonal + next_counts)
        - _x_log_x(diagonal + prev_counts)
    )
    n_tokens = next_counts.sum() + self_count
    class_counts[current_class] -= n_tokens
    return (
        row_gains
        + column_gains
        + diagonal_correction
        - 2 * (_x_log_x(class_counts + n_tokens) - _x_log_x(class_counts))
    )


def _count_transitions(
    contexts: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_batch_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, next_counts, _, self_counts = _build_context_profiles(
                batch, classes, n_classes
            )
            counts = np.zeros((n_classes, n_classes))
            np.add.at(counts, classes[units], next_counts)
            np.add.at(counts, (classes[units], classes[units]), self_counts)
            cells = np.flatnonzero(counts)
            yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    grouped_counts = contexts.mapInArrow(
        count_batch_transitions, "cell bigint, count double"
    ).groupBy("cell")
    transitions = np.zeros((n_classes, n_classes))
    for cell, count in grouped_counts.sum("count").collect():
        transitions.flat[cell] = count
    return transitions


def _find_best_classes(
    contexts: DataFrame,
    classes: np.ndarray,
    transitions: np.ndarray,
    is_eligible: np.ndarray,
) -> np.ndarray:
    def propose_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moves = [
                (
                    unit,
                    1
                    + gains_by_class(transitions, classes[unit], *profile)[1:].argmax(),
                )
                for unit, *profile in zip(
                    *_build_context_profiles(batch, classes, len(transitions))
                )
                if unit and is_eligible[unit]
            ]
            yield pa.record_batch(
                [*np.array(moves, np.int64).reshape(-1, 2).T], ["unit", "best"]
            )

    moves = contexts.mapInArrow(propose_moves, "unit bigint, best bigint").toArrow()
    new_classes = classes.copy()
    new_classes[moves["unit"].to_numpy()] = moves["best"].to_numpy()
    return new_classes


def _build_context_profiles(
    batch: pa.RecordBatch, classes: np.ndarray, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Return units with their next, previous and self counts for :func:`gains_by_class`."""
    units = batch["unit"].to_numpy()
    row, neighbour, count = arrays.flatten_list_entries(batch["neighbours"])
    cell = row * 2 * n_classes + np.append(classes, classes + n_classes)[neighbour]
    context_counts = np.bincount(cell, count, len(units) * 2 * n_classes).reshape(
        -1, 2, n_classes
    )
    is_self_transition = neighbour == units[row]
    self_counts = np.bincount(
        row[is_self_transition], count[is_self_transition], len(units)
    )
    context_counts[np.arange(len(units)), :, classes[units]] -= self_counts[:, None]
    return units, context_counts[:, 0], context_counts[:, 1], self_counts


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
