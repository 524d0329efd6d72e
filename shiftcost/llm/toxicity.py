"""Toxicity scoring with a factorization machine over hashed terms.

A term is a word or a short byte prefix of one, so inflected forms share features. Each term has a
linear weight and a latent vector, and every pair of terms in a text adds the dot product of their
vectors to the score. This captures interactions that a linear model cannot, such as an insult
scoring higher when it co-occurs with the name of a group.

Terms are hashed to 64 bits and counted by label in Spark. The most discriminative become features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.llm import arrays
from shiftcost.llm.columns import text_or_empty
from shiftcost.llm.factorization import FactorizationMachine, fit_factorization_machine
from shiftcost.llm.workspace import Workspace

THRESHOLD = 0.3

_STEM_BYTES = range(4, 9)

# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_MIN_G_STATISTIC = 10.83

# Common terms are few, and may matter in an interaction despite a weak individual signal. Terms in
# at least this fraction of the examples use the looser critical value for p = 0.1.
_COMMON_SHARE, _MIN_EVIDENCE_IF_COMMON = 0.1, 2.71

# Maximum number of texts per in-memory feature matrix.
_MATRIX_ROWS = 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its hashed ``terms``, in feature order."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self) -> Column:
        """Return the probability that a row is toxic, based only on its ``text`` column."""

        def score_texts(texts: pa.Array) -> pa.Array:
            batch_scores = map(
                self.machine.probabilities, _iter_presence_matrices(texts, self.terms)
            )
            return pa.array(np.concatenate([np.zeros(0), *batch_scores]))

        return F.arrow_udf(score_texts, "double")(text_or_empty().cast("binary"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    max_terms: int = 2048,
    rank: int = 8,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids and null labels are ignored. An id with conflicting labels counts as toxic, and duplicate
    ids resolve to the maximum text. With no training examples, every score is near 0.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
        max_terms: Maximum number of features. The model is fitted on the driver, which holds one
            bit per example and feature.
        rank: Dimension of the latent vectors. With 0 the model is a logistic regression.
    """
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.keep(
            docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
            .join(
                F.broadcast(_sample_labels(docs, labels, max_examples, workspace)),
                "doc_id",
            )
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
        )
        terms = _select_discriminative_terms(examples, max_terms)
        bits = F.arrow_udf(lambda texts: _pack_term_presence(texts, terms), "binary")(
            "text"
        )
        table = (
            examples.select("doc_id", "toxic", bits.alias("bits"))
            .toArrow()
            .sort_by("doc_id")
        )
    packed = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8)
    packed = packed.reshape(len(table), (len(terms) + 7) // 8)
    is_toxic = np.array(table["toxic"].to_pylist(), bool)
    return ToxicityModel(
        terms, fit_factorization_machine(packed, is_toxic, len(terms), rank)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 to each row.

    Null and empty texts score the same as a text with no known terms. Texts are never truncated, and
    identical texts get the same score. An existing ``toxicity`` column is replaced and all others are
    preserved. Empty input produces empty output.
    """
    return docs.withColumn("toxicity", model.score())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`with_toxicity` scores below the threshold, unchanged."""
    return docs.where(model.score() < threshold)


def _sample_labels(
    docs: DataFrame, labels: DataFrame, limit: int, workspace: Workspace
) -> DataFrame:
    """Return the labels of the ``limit`` labelled documents with the lowest id hashes."""
    doc_labels = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    matched_labels = workspace.keep(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Pre-filter by hash so the sort scales with the limit rather than the number of labels.
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = matched_labels.where(
        hash_fraction * matched_labels.count() <= 2 * limit + 100
    )
    return workspace.keep(candidates.orderBy(hash_fraction, "doc_id").limit(limit))


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most strongly associated with the label by G-test (Dunning, 1993)."""
    n_examples, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    term_counts = (
        examples.select("toxic", "text")
        .mapInArrow(
            lambda batches: arrays.partial_sums(
                map(_count_terms, arrays.sliced(batches))
            ),
            "term bigint, n bigint, toxic bigint",
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    )
    n, toxic = F.col("n"), F.col("toxic")
    alt_log_likelihood = _log_likelihood(toxic, n) + _log_likelihood(
        n_toxic - toxic, n_examples - n
    )
    g_statistic = 2 * (
        alt_log_likelihood - _log_likelihood(F.lit(n_toxic), F.lit(n_examples))
    )
    critical_value = F.when(
        n >= n_examples * _COMMON_SHARE, _MIN_EVIDENCE_IF_COMMON
    ).otherwise(_MIN_G_STATISTIC)
    significant_terms = term_counts.where((n > 1) & (g_statistic >= critical_value))
    top_terms = significant_terms.orderBy(g_statistic.desc(), "term").limit(max_terms)
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _log_likelihood(successes: Column, trials: Column) -> Column:
    def xlogx(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    return xlogx(successes) + xlogx(trials - successes) - xlogx(trials)


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    return (
        (data >= 0x80)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term hash of every term occurrence."""
    words = arrays.WordBatch(texts, lower=True, is_part=_is_letter_or_digit)
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    index_chunks = [text_idx]
    hash_chunks = [words.hashes()]
    for prefix_len in _STEM_BYTES:
        long_word_idx = np.flatnonzero(words.ends - words.starts > prefix_len)
        starts = words.starts[long_word_idx]
        index_chunks.append(text_idx[long_word_idx])
        hash_chunks.append(arrays.hash_spans(words.data, starts, starts + prefix_len))
    return np.concatenate(index_chunks), np.concatenate(hash_chunks).view(np.int64)


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per distinct (text, term) pair."""
    text_idx, hashes = _extract_terms(batch["text"])
    is_first = ~pd.Index(hashes + text_idx).duplicated()
    toxic = batch["toxic"].cast(pa.int64()).take(text_idx[is_first])
    return pa.record_batch(
        {"term": hashes[is_first], "n": np.ones(len(toxic), np.int64), "toxic": toxic}
    )


def _iter_presence_matrices(texts: pa.Array, terms: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a binary document-term matrix for each batch of texts."""
    vocabulary = pd.Index(terms)
    for batch in arrays.sliced(pa.table({"text": texts}).to_batches(_MATRIX_ROWS)):
        text_idx, hashes = _extract_terms(batch["text"])
        feature_idx = vocabulary.get_indexer(hashes)
        matches = np.flatnonzero(feature_idx >= 0)
        presence = np.zeros((len(batch), len(terms)))
        presence[text_idx[matches], feature_idx[matches]] = 1
        yield presence


def _pack_term_presence(texts: pa.Array, terms: np.ndarray) -> pa.Array:
    packed = (
        np.packbits(presence > 0, axis=1)
        for presence in _iter_presence_matrices(texts, terms)
    )
    return pa.array([row.tobytes() for matrix in packed for row in matrix], pa.binary())
