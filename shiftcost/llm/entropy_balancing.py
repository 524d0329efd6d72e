"""Entropy balancing of sampling rates under token count constraints (Hainmueller, 2012).

Among all rates that meet the token targets of each source and each document stratum, those with
minimum relative entropy are an exponential tilt: ``exp(source multiplier + stratum multiplier)``,
capped at the maximum rate. The Lagrange multipliers minimize the convex dual of that problem.

The dual is solved with Newton's method. Source multipliers are mutually independent, so each task
solves for its own sources and aggregates the reduced gradient and Hessian. The driver only solves a
system with one equation per stratum, regardless of the number of sources.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.llm import arrays

# Source targets are hard constraints. Stratum targets may then be infeasible, so they are soft: a
# stratum may miss its target by this fraction per unit of its multiplier.
STRATUM_SLACK = 0.05

_MAX_ITERATIONS, _TOLERANCE = 60, 1e-7


def with_balanced_rates(
    sources: DataFrame, stratum_targets: np.ndarray, max_rate: float
) -> DataFrame:
    """Add per-stratum ``rates`` to materialized sources with ``target`` and per-stratum ``tokens``.

    A source's target must not exceed ``max_rate`` times its token count.
    """
    l2_penalty = STRATUM_SLACK * np.maximum(stratum_targets, 1)

    def evaluate_dual(multipliers: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        objective, sampled_tokens, source_hessian = _aggregate_dual_terms(
            sources, multipliers, max_rate
        )
        objective += multipliers @ (l2_penalty * multipliers / 2 - stratum_targets)
        return (
            objective,
            sampled_tokens - stratum_targets + l2_penalty * multipliers,
            source_hessian + np.diag(l2_penalty),
        )

    multipliers, damping = np.zeros(len(stratum_targets)), 1.0
    objective, gradient, hessian = evaluate_dual(multipliers)
    for _ in range(_MAX_ITERATIONS):
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= _TOLERANCE * stratum_targets.sum():
            break
        candidate = multipliers - damping * step / max(1, np.abs(step).max())
        candidate_dual = evaluate_dual(candidate)
        if candidate_dual[0] < objective:
            multipliers, damping, (objective, gradient, hessian) = (
                candidate,
                1.0,
                candidate_dual,
            )
        else:
            damping /= 2
    rates_udf = F.arrow_udf(
        lambda *columns: _compute_rate_lists(multipliers, max_rate, *columns),
        "array<double>",
    )
    return sources.withColumn("rates", rates_udf("tokens", "target"))


def solve_source_scales(
    tokens: np.ndarray, targets: np.ndarray, multipliers: np.ndarray, max_rate: float
) -> np.ndarray:
    """Solve for the scale, ``exp(source multiplier)``, at which each source meets its target.

    A source's sampled token count is concave and piecewise linear in its scale, so Newton's method
    converges from zero in at most one step per stratum.
    """
    scales = np.zeros(len(targets))
    factors = np.exp(multipliers)
    for _ in multipliers:
        rates = np.outer(scales, factors)
        residual = targets - (tokens * np.minimum(rates, max_rate)).sum(axis=1)
        slope = (tokens * factors * (rates < max_rate)).sum(axis=1)
        scales += np.divide(residual, slope, out=np.zeros_like(scales), where=slope > 0)
    return scales


def _aggregate_dual_terms(
    sources: DataFrame, multipliers: np.ndarray, max_rate: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum the per-source dual objective, gradient and Hessian w.r.t. the stratum multipliers."""
    n_strata = len(multipliers)

    def compute_partial_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _to_matrix(batch["tokens"], n_strata)
            targets = batch["target"].to_numpy()
            scales = solve_source_scales(tokens, targets, multipliers, max_rate)
            raw_rates = np.outer(scales, np.exp(multipliers))
            sampled_tokens = tokens * np.minimum(raw_rates, max_rate)
            objective = (
                sampled_tokens * (1 + np.log(np.maximum(raw_rates / max_rate, 1)))
            ).sum()
            uncapped_tokens = sampled_tokens * (raw_rates < max_rate)
            fractions = uncapped_tokens / np.maximum(
                uncapped_tokens.sum(axis=1, keepdims=True), np.finfo(float).tiny
            )
            hessian = (
                np.diag(uncapped_tokens.sum(axis=0)) - uncapped_tokens.T @ fractions
            )
            terms = np.hstack(
                [
                    objective - targets @ np.log(scales),
                    sampled_tokens.sum(axis=0),
                    hessian.ravel(),
                ]
            )
            yield pa.record_batch({"place": np.arange(len(terms)), "part": terms})

    active_sources = sources.filter(F.col("target") > 0).select("tokens", "target")
    grouped_terms = active_sources.mapInArrow(
        compute_partial_terms, "place bigint, part double"
    ).groupBy("place")
    sums = np.zeros(1 + n_strata + n_strata * n_strata)
    for idx, total in grouped_terms.sum("part").collect():
        sums[idx] = total
    return (
        sums[0],
        sums[1 : 1 + n_strata],
        sums[1 + n_strata :].reshape(n_strata, n_strata),
    )


def _compute_rate_lists(
    multipliers: np.ndarray, max_rate: float, tokens: pa.Array, targets: pa.Array
) -> pa.Array:
    """Compute rates, rounded to nine decimals to remove noise from distributed summation order."""
    scales = solve_source_scales(
        _to_matrix(tokens, len(multipliers)), targets.to_numpy(), multipliers, max_rate
    )
    rates = np.minimum(np.outer(scales, np.exp(multipliers)), max_rate).round(9)
    return arrays.to_list_array(np.full(len(scales), len(multipliers)), rates.ravel())


def _to_matrix(tokens: pa.ListArray, n_strata: int) -> np.ndarray:
    return tokens.flatten().to_numpy().reshape(-1, n_strata)
