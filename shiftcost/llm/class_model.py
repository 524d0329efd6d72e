"""Document scoring with a class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Tokens are ASCII-lowercased
words, identified by 64-bit hashes, plus one end-of-sequence (EOS) token per document.

Classes are learned by clustering the most frequent words individually and all other words in hash
buckets by suffix. In a final exchange pass, each bucketed word that meets the minimum count is
reassigned to its best class. Infrequent and unseen words keep the class of their bucket.

Counts are kept for the full vocabulary. The counts and classes of common words are broadcast,
while the long tail stays in lookup tables that rare tokens are joined to.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.llm import arrays
from shiftcost.llm.columns import text_or_empty
from shiftcost.llm.exchange_clustering import cluster_units, gains_by_class
from shiftcost.llm.workspace import Workspace, store
from shiftcost.operators.joins import join_lookup

_ENDING_BYTES, _ENDINGS = 3, 1024

# Minimum number of occurrences needed to assign a word to a class individually.
_MIN_CLUSTERED_COUNT = 20

# Only words with relative frequency above 1 / _MAX_RANKED are ranked, which bounds the sort to
# this many rows.
_MAX_RANKED = 1 << 25

# Absolute discounting within a class: each seen word's discount covers two unseen words.
DISCOUNT, UNSEEN_COUNT = 0.5, 0.25

# Additive smoothing for the unigram baseline. All unseen words share one extra vocabulary entry.
_BASELINE_COUNT = 0.5


@dataclass(frozen=True)
class ClassModel:
    """A trained model. Only ``word_counts`` and ``rare_classes`` grow with the corpus.

    Attributes:
        word_counts: The ``count`` of every ``word``.
        common: Counts of the most frequent words, indexed by word hash, in descending order.
        n_clustered: The number of common words that were clustered individually.
        classes: The class of the EOS token, each suffix bucket and each clustered word.
        transitions: Class-to-class transition counts; class 0 is EOS.
        n_types: The number of distinct tokens.
        common_classes: The class overriding each common word's bucket class, or 0 if none.
        rare_classes: The class override (``own_class``) of each reassigned rare ``word``, if any.
    """

    word_counts: DataFrame
    common: pd.Series
    n_clustered: int
    classes: np.ndarray
    transitions: np.ndarray
    n_types: int
    common_classes: np.ndarray
    rare_classes: DataFrame | None = None

    @property
    def n_tokens(self) -> int:
        return int(self.transitions.sum())

    def transition_probabilities(self) -> np.ndarray:
        """Return transition probabilities with Witten-Bell smoothing towards class frequencies."""
        class_counts = self.transitions.sum(axis=0) + 1
        n_successors = np.count_nonzero(self.transitions, axis=1)[:, None] + 1
        smoothed = self.transitions + n_successors * class_counts / class_counts.sum()
        return smoothed / smoothed.sum(axis=1, keepdims=True)


def train_class_model(
    docs: DataFrame,
    *,
    n_classes: int = 64,
    max_clustered: int = 8192,
    max_broadcast: int = 1 << 19,
    max_rounds: int = 8,
) -> ClassModel:
    """Train a model on ``docs``. Null texts are treated as empty, and duplicate rows all count.

    Args:
        n_classes: Number of classes, including the EOS class; at least 2.
        max_clustered: Maximum number of words clustered individually in the exchange rounds. All
            other words that meet the minimum count are assigned a class in one final pass.
        max_broadcast: Maximum number of words whose counts and classes are broadcast. Does not
            affect scores.
        max_rounds: Maximum number of exchange rounds.
    """
    if n_classes < 2:
        raise ValueError("the model needs a class for the end mark and one for words")
    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    word_counts = store(
        _count_keys(texts, _hash_words).withColumnRenamed("key", "word")
    )
    n_words, n_frequent, n_occurrences = word_counts.agg(
        F.count("*"),
        F.count_if(F.col("count") >= _MIN_CLUSTERED_COUNT),
        F.zeroifnull(F.sum("count")),
    ).first()
    n_common = max(max_broadcast, max_clustered, 1)
    candidates = word_counts.where(
        F.col("count") > max(1, n_occurrences // max(_MAX_RANKED, n_common))
    )
    top_words = candidates.orderBy(F.desc("count"), "word").limit(n_common).toArrow()
    common = pd.Series(top_words["count"].to_numpy(), top_words["word"].to_numpy())
    clustered = common.index[common >= _MIN_CLUSTERED_COUNT][:max_clustered].copy(
        deep=True
    )
    n_units = 1 + _ENDINGS + len(clustered)

    def encode_bigrams(batch_texts: pa.Array) -> np.ndarray:
        units = _Tokens(batch_texts, clustered).units
        return np.roll(units, 1) * n_units + units

    bigrams = _count_keys(texts, encode_bigrams).selectExpr(
        f"CAST(key DIV {n_units} AS INT) AS left",
        f"CAST(key % {n_units} AS INT) AS right",
        "count",
    )
    classes, transitions = cluster_units(bigrams, n_units, n_classes, max_rounds)
    n_types = n_words + int(transitions.any())
    no_overrides = np.zeros(len(common), np.min_scalar_type(n_classes))
    model = ClassModel(
        word_counts, common, len(clustered), classes, transitions, n_types, no_overrides
    )
    return (
        _reassign_bundled_words(texts, model, n_frequent)
        if n_frequent > len(clustered)
        else model
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and three scores per row.

    ``log10_probability`` and ``perplexity`` come from the class model.
    ``unigram_log10_probability`` comes from a baseline that uses only token frequencies.

    A null or blank text consists of the EOS token alone, and texts are never truncated. Each row is
    scored independently, even if its id is null or duplicated. Other columns are ignored. Empty
    input gives an empty result, and a model trained on empty input still gives finite scores.
    """
    class_counts = model.transitions.sum(axis=0)
    n_texts = class_counts[0]
    # Include the emission denominator (the class count) here. EOS has emission probability 1.
    transition_scores = np.log10(
        model.transition_probabilities() / np.append(1, class_counts[1:] + UNSEEN_COUNT)
    )
    common_bc = docs.sparkSession.sparkContext.broadcast(model.common)
    classes = model.classes
    common_classes = model.common_classes
    n_clustered = model.n_clustered

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute partial scores per document, excluding the count terms of ``rare`` words."""
        common = common_bc.value.index
        clustered = common_bc.value.index[:n_clustered]
        counts = common_bc.value.to_numpy()
        emission_scores = np.append(np.log10(counts - DISCOUNT), 0)
        baseline_scores = np.append(np.log10(counts + _BASELINE_COUNT), 0)
        for batch in arrays.sliced(batches):
            tokens = _Tokens(batch["text"], clustered)
            common_idx = common.get_indexer(tokens.hashes)
            class_ids = tokens.chain(
                classes,
                _lookup_class_overrides(batch, tokens, common_idx, common_classes),
            )
            transition_sums = _segment_sums(
                transition_scores[np.roll(class_ids, 1), class_ids], tokens.n_words + 1
            )
            n_rare = _segment_sums(common_idx < 0, tokens.n_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.n_words + 1,
                    "model": transition_sums
                    + _segment_sums(emission_scores[common_idx], tokens.n_words),
                    "baseline": _segment_sums(
                        baseline_scores[common_idx], tokens.n_words
                    ),
                    "rare": arrays.to_list_array(
                        n_rare.astype(np.int64), tokens.hashes[common_idx < 0]
                    ),
                }
            )

    texts = docs.select(
        docs["doc_id"].cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        partial_scores = _with_rare_classes(
            texts, model, common_bc, workspace
        ).mapInArrow(
            score_batches,
            "doc_id bigint, n_tokens bigint, model double, baseline double, rare array<bigint>",
        )
        partial_scores = store(
            partial_scores.withColumn("row_no", F.monotonically_increasing_id())
        )
    scores_df = partial_scores.join(
        _aggregate_rare_words(partial_scores, model.word_counts), "row_no", "left"
    )
    scores_df = scores_df.fillna(0, ["n_unseen", "rare_model", "rare_baseline"])

    log_prob = F.col("model") + F.col("rare_model")
    log_denominator = math.log10(model.n_tokens + _BASELINE_COUNT * (model.n_types + 1))
    log_numerator = (
        F.col("baseline")
        + F.col("rare_baseline")
        + math.log10(n_texts + _BASELINE_COUNT)
    )
    return scores_df.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_unseen") - int(n_texts == 0)).alias("n_known"),
        (log_numerator - F.col("n_tokens") * log_denominator).alias(
            "unigram_log10_probability"
        ),
        log_prob.alias("log10_probability"),
        F.pow(10.0, -log_prob / F.col("n_tokens")).alias("perplexity"),
    )


def _reassign_bundled_words(
    texts: DataFrame, model: ClassModel, n_frequent: int
) -> ClassModel:
    """Return a model with each frequent bucketed word reassigned to its best class."""
    common_bc = texts.sparkSession.sparkContext.broadcast(model.common)
    has_rare = bool(n_frequent > (model.common >= _MIN_CLUSTERED_COUNT).sum())
    moves = store(
        _find_best_moves(
            _count_bundled_neighbours(texts, model, common_bc, has_rare),
            model,
            common_bc,
        )
    )
    common_moves = moves.where("place >= 0").select("place", "own_class").toArrow()
    common_classes = model.common_classes.copy()
    common_classes[common_moves["place"].to_numpy()] = common_moves[
        "own_class"
    ].to_numpy()
    rare_classes = moves.where("place < 0").drop("place") if has_rare else None
    model = replace(model, common_classes=common_classes, rare_classes=rare_classes)
    return replace(model, transitions=_recount_transitions(texts, model, common_bc))


def _count_bundled_neighbours(
    texts: DataFrame, model: ClassModel, common_bc: Broadcast, has_rare: bool
) -> DataFrame:
    """Return each frequent bucketed ``word`` with its ``current`` class and context counts.

    ``cells`` counts the following classes, the preceding classes, and the word itself on either
    side. Both contexts of an occurrence share a row, so the one shuffle has at most a row per token.
    """
    classes = model.classes
    n_clustered = model.n_clustered
    n_classes = len(model.transitions)

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = common_bc.value.index
        clustered = common_bc.value.index[:n_clustered]
        # The last entry (index -1) covers words whose counts are not broadcast.
        is_eligible = np.append(
            common_bc.value.to_numpy() >= _MIN_CLUSTERED_COUNT, has_rare
        )
        is_eligible[:n_clustered] = False
        for batch in arrays.sliced(batches):
            tokens = _Tokens(batch["text"], clustered)
            mask = is_eligible[common.get_indexer(tokens.hashes)]
            words = tokens.hashes[mask]
            positions = np.flatnonzero(tokens.units)[mask]
            class_ids = classes[tokens.units].astype(np.int32)
            after = class_ids[positions + 1]
            before = class_ids[positions - 1] + n_classes
            repeat_idx = np.flatnonzero(
                (np.diff(positions) == 1) & (words[1:] == words[:-1])
            )
            after[repeat_idx], before[repeat_idx + 1] = 2 * n_classes, 2 * n_classes + 1
            yield pa.record_batch(
                {
                    "word": words,
                    "current": class_ids[positions],
                    "after": after,
                    "before": before,
                }
            )

    def count_contexts(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words, current, after, before = (column.to_numpy() for column in chunk.columns)
        words, first_idx, word_idx = np.unique(
            words, return_index=True, return_inverse=True
        )
        shape = len(words), 2 * n_classes + 2, 2 * n_classes + 2
        keys = np.ravel_multi_index((word_idx, after, before), shape)
        keys, counts = np.unique(keys, return_counts=True)
        word_idx, after, before = np.unravel_index(keys, shape)
        columns = [words[word_idx], current[first_idx][word_idx], after, before, counts]
        return pa.record_batch(columns, [*chunk.schema.names, "count"])

    partial_counts = texts.mapInArrow(
        lambda batches: map(
            count_contexts, arrays.rechunk_batches(extract_contexts(batches))
        ),
        "word bigint, current int, after bigint, before bigint, count bigint",
    )
    neighbours = (
        partial_counts.repartition("word")
        .select(
            "word",
            "current",
            F.explode(F.array("after", "before")).alias("cell"),
            "count",
        )
        .groupBy("word", "current", "cell")
        .agg(F.sum("count").alias("count"))
        .groupBy("word", "current")
        .agg(F.collect_list(F.struct("cell", "count")).alias("cells"))
    )
    frequent_words = model.word_counts.where(F.col("count") >= _MIN_CLUSTERED_COUNT)
    return (
        neighbours.join(frequent_words, "word", "left_semi") if has_rare else neighbours
    )


def _find_best_moves(
    neighbours: DataFrame, model: ClassModel, common_bc: Broadcast
) -> DataFrame:
    """Return each ``word``, its common-word index or -1 (``place``), and its best ``own_class``.

    Empty classes are excluded: moves are evaluated independently, so all words would move there.
    """
    transitions = model.transitions
    n_classes = len(model.transitions)
    nonempty_classes = 1 + np.flatnonzero(transitions[1:].any(axis=1))

    def find_best_class(current_class: int, counts: np.ndarray) -> int:
        next_counts, prev_counts = counts[:-2].reshape(2, n_classes)
        gains = gains_by_class(
            transitions, current_class, next_counts, prev_counts, counts[-2]
        )
        return nonempty_classes[gains[nonempty_classes].argmax()]

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell, count = arrays.flatten_list_entries(batch["cells"])
            counts = np.zeros((len(batch), 2 * n_classes + 2))
            counts[row, cell] = count
            best_classes = np.fromiter(
                map(find_best_class, batch["current"].to_numpy(), counts), np.int64
            )
            common_idx = common_bc.value.index.get_indexer(batch["word"].to_numpy())
            yield pa.record_batch(
                {"word": batch["word"], "place": common_idx, "own_class": best_classes}
            )

    return neighbours.mapInArrow(
        assign_classes, "word bigint, place bigint, own_class bigint"
    )


def _recount_transitions(
    texts: DataFrame, model: ClassModel, common_bc: Broadcast
) -> np.ndarray:
    classes = model.classes
    common_classes = model.common_classes
    n_clustered = model.n_clustered
    n_classes = len(model.transitions)

    def count_partition_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common = common_bc.value.index
        clustered = common_bc.value.index[:n_clustered]
        counts = np.zeros(n_classes**2, np.int64)
        for batch in arrays.sliced(batches):
            tokens = _Tokens(batch["text"], clustered)
            common_idx = common.get_indexer(tokens.hashes)
            class_ids = tokens.chain(
                classes,
                _lookup_class_overrides(batch, tokens, common_idx, common_classes),
            )
            counts += np.bincount(
                np.roll(class_ids, 1) * n_classes + class_ids, minlength=len(counts)
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    transitions = np.zeros((n_classes, n_classes))
    with Workspace(texts.sparkSession) as workspace:
        partial_counts = _with_rare_classes(
            texts, model, common_bc, workspace
        ).mapInArrow(count_partition_transitions, "cell bigint, count bigint")
        for cell, count in partial_counts.groupBy("cell").sum("count").collect():
            transitions.flat[cell] = count
    return transitions


def _with_rare_classes(
    texts: DataFrame, model: ClassModel, common_bc: Broadcast, workspace: Workspace
) -> DataFrame:
    """Add each document's rare-word class overrides as ``rare_classes``, if the model has any."""
    if model.rare_classes is None:
        return texts

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.sliced(batches):
            words = arrays.WordBatch(batch["text"], lower=True)
            hashes = words.hashes().view(np.int64)
            text_ids = np.repeat(batch["text_no"].to_numpy(), words.counts)
            is_rare = common_bc.value.index.get_indexer(hashes) < 0
            yield pa.record_batch(
                {"text_no": text_ids[is_rare], "word": hashes[is_rare]}
            )

    texts = workspace.keep(texts.withColumn("text_no", F.monotonically_increasing_id()))
    rare_words = texts.mapInArrow(extract_rare_words, "text_no bigint, word bigint")
    overrides_df = (
        join_lookup(rare_words, model.rare_classes, ["word"], spread_by=["text_no"])
        .groupBy("text_no")
        .agg(F.collect_set(F.struct("word", "own_class")).alias("rare_classes"))
    )
    return workspace.look_up(texts, overrides_df, "text_no", "left")


def _lookup_class_overrides(
    batch: pa.RecordBatch,
    tokens: "_Tokens",
    common_idx: np.ndarray,
    common_classes: np.ndarray,
) -> np.ndarray:
    """Return the class override for each word in the batch, or 0 to use its unit's class."""
    overrides = np.zeros(len(common_idx), np.int64)
    overrides[common_idx >= 0] = common_classes[common_idx[common_idx >= 0]]
    if "rare_classes" in batch.schema.names:
        _, words, classes = arrays.flatten_list_entries(batch["rare_classes"])
        words, first_idx = np.unique(words, return_index=True)
        rare_idx = pd.Index(words).get_indexer(tokens.hashes[common_idx < 0])
        overrides[common_idx < 0] = np.append(classes[first_idx], 0)[rare_idx]
    return overrides


def _aggregate_rare_words(
    partial_scores: DataFrame, word_counts: DataFrame
) -> DataFrame:
    rare_words = partial_scores.select("row_no", F.explode("rare").alias("word"))
    count = F.col("count")
    return (
        join_lookup(rare_words, word_counts, ["word"], "left", spread_by=["row_no"])
        .groupBy("row_no")
        .agg(
            F.count_if(count.isNull()).alias("n_unseen"),
            F.sum(F.log10(F.coalesce(count - DISCOUNT, F.lit(UNSEEN_COUNT)))).alias(
                "rare_model"
            ),
            F.sum(F.log10(F.coalesce(count, F.lit(0)) + _BASELINE_COUNT)).alias(
                "rare_baseline"
            ),
        )
    )


class _Tokens:
    """A tokenized batch: word ``hashes``, and clustering ``units`` with EOS (0) after each text."""

    def __init__(self, texts: pa.Array, clustered: pd.Index):
        words = arrays.WordBatch(texts, lower=True)
        self.n_words = words.counts
        self.hashes = words.hashes().view(np.int64)
        units = clustered.get_indexer(self.hashes)
        bucketed_idx = np.flatnonzero(units < 0)
        ends = words.ends[bucketed_idx]
        starts = np.maximum(words.starts[bucketed_idx], ends - _ENDING_BYTES)
        units += 1 + _ENDINGS
        units[bucketed_idx] = (
            1 + arrays.hash_spans(words.data, starts, ends).view(np.int64) % _ENDINGS
        )
        self.units = np.insert(units, words.bounds[1:], 0)

    def chain(self, classes: np.ndarray, overrides: np.ndarray) -> np.ndarray:
        """Return each token's class: its override if nonzero, otherwise its unit's class."""
        class_ids = classes[self.units]
        class_ids[np.flatnonzero(self.units)[overrides > 0]] = overrides[overrides > 0]
        return class_ids


def _hash_words(texts: pa.Array) -> np.ndarray:
    return arrays.WordBatch(texts, lower=True).hashes().view(np.int64)


def _count_keys(texts: DataFrame, extract_keys) -> DataFrame:
    """Return the ``count`` of each integer ``key`` that ``extract_keys`` finds in ``texts``."""

    def count_batch_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        key_counts = np.unique(extract_keys(batch["text"]), return_counts=True)
        return pa.record_batch(list(key_counts), ["key", "count"])

    partial_counts = texts.mapInArrow(
        lambda batches: arrays.partial_sums(
            map(count_batch_keys, arrays.sliced(batches))
        ),
        "key bigint, count bigint",
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive segments of the given lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(segment_ids, values, len(lengths)).astype(np.float64)
