"""Resample sources to target weights using entropy balancing and integer copy counts.

Sizes are measured in words. Besides meeting each source's target, the mix preserves the corpus's
share of words in each document length band, so upweighting a source of short documents does not
leave long documents underrepresented.

Each document's sampling rate is rounded down to a copy count. Documents then get one extra copy, in
a priority order based on the fractional part of their rate (Rosen, "On sampling with probability
proportional to size", 1997), until their source is within half a document of its target.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.llm.columns import (
    WORD_PATTERN,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from shiftcost.llm.entropy_balancing import with_balanced_rates
from shiftcost.llm.running_totals import with_exclusive_running_total
from shiftcost.llm.workspace import store
from shiftcost.operators.joins import join_lookup

# Inclusive lower bound, in words, of each length band after the first.
LENGTH_BANDS = (64, 256, 1024, 4096)

# Chosen so that a priority bucket holds at most 0.1% of its source.
_BUCKETS_PER_LOGIT = 256


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: document stats in ``measured``, and rates and cutoffs in ``sources``."""

    measured: DataFrame
    sources: DataFrame

    def copies(self) -> DataFrame:
        """Return the sampling plan for each row.

        Columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.
        """
        df = _with_copies(self.measured, self.sources, self.measured)
        return df.select("doc_id", "size", "source_size", "target", "rate", "copies")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Replicate each row by its planned copy count, leaving all columns unchanged."""
        df = _with_copies(
            stash_columns(docs, **_sampling_columns()), self.sources, self.measured
        )
        return restore_columns(
            df.select("*", F.explode(F.array_repeat(F.lit(0), "copies")))
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 3
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, split by each ``source``'s ``weight``.

    No document is sampled more than ``max_copies`` times. Any resulting shortfall is redistributed
    among the other sources by weight. The mix is deterministic for the same input rows.

    Null is treated as a regular source. Sources without a positive weight are excluded, and
    multiple weights for a source are summed. Null or blank text has size 0 and is never sampled.
    Text is never truncated. Rows with the same ID and text tie and get the same copy count. Other
    columns are ignored. Empty input returns an empty mix.
    """
    if share < 0 or max_copies < 1:
        raise ValueError("a mix needs a share of 0 or more, and one copy at least")
    doc_stats = store(
        docs.select(
            "doc_id", *(col.alias(name) for name, col in _sampling_columns().items())
        )
    )
    bands = range(len(LENGTH_BANDS) + 1)
    band_sizes = F.array(
        *(F.sum(F.when(_length_band() == k, F.col("size")).otherwise(0)) for k in bands)
    )
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = store(
        doc_stats.groupBy("key")
        .agg(F.sum("size").alias("source_size"), band_sizes.alias("tokens"))
        .join(source_weights, "key", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    band_totals_df = sources.agg(
        *(F.coalesce(F.sum(F.col("tokens")[k]), F.lit(0)) for k in bands)
    )
    band_totals = np.array(band_totals_df.first(), float)
    sources, total_target = _with_targets(
        sources, share * float(band_totals.sum()), max_copies
    )
    source_rates = store(
        with_balanced_rates(
            sources, band_totals * total_target / max(band_totals.sum(), 1), max_copies
        )
    )
    return MixPlan(
        doc_stats,
        store(
            source_rates.join(_compute_cutoffs(doc_stats, source_rates), "key", "left")
        ),
    )


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source", _source_key().alias("key")).distinct()
    sources = store(
        sources.repartitionByRange("key").withColumn("bucket", F.spark_partition_id())
    )
    weight_index = (F.col("before") % len(cycle)).cast("int")
    ranked = with_exclusive_running_total(sources, [], ["key"], F.lit(1))
    return ranked.select(
        "source", F.get(F.lit(list(cycle)), weight_index).alias("weight")
    )


def _with_targets(
    sources: DataFrame, word_budget: float, max_copies: int
) -> tuple[DataFrame, float]:
    """Add ``target`` and also return its sum, below ``word_budget`` if all sources are capped."""
    weight = F.col("weight")
    cap = F.col("source_size").cast("double") * max_copies
    scale, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * scale < cap)
        n_uncapped, uncapped_weight, capped_total = sources.agg(
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, weight)),
            F.coalesce(F.sum(F.when(~is_uncapped & (weight > 0), cap)), F.lit(0.0)),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            source_targets = sources.withColumn("target", F.least(weight * scale, cap))
            return source_targets, word_budget if n_uncapped else capped_total
        scale = max(scale, (word_budget - capped_total) / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _compute_cutoffs(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the largest ``priority`` value that gets an extra copy in each source."""
    df = _with_rates(doc_stats, sources, doc_stats).filter(
        F.col("priority").isNotNull()
    )
    df = store(df.select("key", "priority", "size", "rate"))
    shortfalls = df.groupBy("key").agg(
        F.sum(F.col("rate") % 1 * F.col("size")).alias("owed")
    )
    priority_sizes = df.groupBy("key", "priority").agg(F.sum("size").alias("size"))
    priority_sizes = priority_sizes.withColumn(
        "bucket", F.floor(F.col("priority") * _BUCKETS_PER_LOGIT)
    )
    cumulative = with_exclusive_running_total(
        priority_sizes, ["key"], ["priority"], F.col("size")
    )
    return (
        join_lookup(
            cumulative,
            store(shortfalls),
            ["key"],
            spread_by=["priority"],
            sample_from=df,
        )
        .filter(F.col("before") + F.col("size") / 2 <= F.round("owed", 2))
        .groupBy("key")
        .agg(F.max("priority").alias("cut_off"))
    )


def _with_rates(df: DataFrame, sources: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Add ``rate`` and, for non-integer rates, the extra-copy ``priority`` (lowest value first)."""
    rate = F.when(F.col("size") > 0, F.get("rates", _length_band())).otherwise(0.0)
    fractional_part = F.col("rate") % 1
    priority = F.when(
        fractional_part > 0, _logit(F.col("draw")) - _logit(fractional_part)
    )
    joined = join_lookup(
        df, sources, ["key"], spread_by=["draw"], sample_from=doc_stats
    )
    return joined.withColumn("rate", rate).withColumn("priority", priority)


def _with_copies(df: DataFrame, sources: DataFrame, doc_stats: DataFrame) -> DataFrame:
    extra_copy = F.when(F.col("priority") <= F.col("cut_off"), 1).otherwise(0)
    copies = (F.floor("rate") + extra_copy).cast("int")
    return _with_rates(df, sources, doc_stats).withColumn("copies", copies)


def _sampling_columns() -> dict[str, Column]:
    """Return the source ``key``, ``size`` in words, and a deterministic ``draw`` in (0, 1)."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("bigint"), text_or_empty()), 12
    )
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    return {"key": _source_key(), "size": size, "draw": (hash_bits + 0.5) / 2.0**52}


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that preserves its sort order, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _length_band() -> Column:
    return sum(
        (F.col("size") >= lower_bound).cast("int") for lower_bound in LENGTH_BANDS
    )


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
