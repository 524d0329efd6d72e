"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass inserts each text's hash into a counting Bloom filter and keeps the bits set more
than once. The second probes those bits for each row. A row with any bit unset is guaranteed unique
and passes through; only the remaining candidates are shuffled and compared by full SHA-256 digest.

Texts are duplicates if they are identical after collapsing each whitespace run to a single space.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.llm.columns import (
    get_stashed_columns,
    digest,
    doc_id_sort_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from shiftcost.llm.workspace import store
from shiftcost.operators.columns import evaluate_once
from shiftcost.operators.joins import join_lookup

# Maximum size of the broadcast filter in 64-bit words, regardless of corpus size.
MAX_FILTER_WORDS = 1 << 22

# Each hash selects one filter word, and one bit in each of that word's lanes.
_LANES, _LANE_BITS = 4, 16

# Matches any whitespace run except a single space, the most common case, which needs no change.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Exactly one row per duplicate group is kept: the one with the smallest id, even if that row is
    itself repeated. Null ids sort last. Null texts are treated as empty, and texts are hashed
    without truncation. Other columns are ignored, and empty input gives an empty result.
    """
    sort_key = F.struct(
        doc_id_sort_key().alias("id"), F.monotonically_increasing_id().alias("row_no")
    )
    hashed_df = store(
        docs.select(
            "doc_id", sort_key.alias("place"), _normalized_text_digest().alias("digest")
        )
    )
    unique_df, candidates_df = split_duplicate_candidates(
        hashed_df, hashed_df.count(), max_filter_words
    )
    groups_df = candidates_df.groupBy("digest").agg(
        F.min_by("doc_id", "place").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.min("place").alias("first"),
    )
    resolved_df = join_lookup(
        candidates_df,
        store(groups_df),
        ["digest"],
        spread_by=["place"],
        sample_from=hashed_df,
    )
    singleton_cols = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1),
        "first": F.col("place"),
    }
    return resolved_df.unionByName(unique_df.withColumns(singleton_cols)).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("place") == F.col("first")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged.

    The text of a unique row is never shuffled, and each task shuffles at most one row per group.
    ``docs`` is read more than once, so materialize it first if it is expensive or nondeterministic.
    """
    df = stash_columns(docs, id=doc_id_sort_key(), text=text_or_empty())
    df = evaluate_once(df, digest=_normalized_text_digest()).drop("text")
    unique_df, candidates_df = split_duplicate_candidates(
        df, docs.count(), max_filter_words
    )
    deduped_df = candidates_df.groupBy("digest").agg(
        F.min_by(F.struct(*get_stashed_columns(df)), "id").alias("row")
    )
    return restore_columns(unique_df).union(restore_columns(deduped_df.select("row.*")))


def split_duplicate_candidates(
    df: DataFrame, n_rows: int, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique ``digest`` and duplicate candidates.

    The counting filter has one word per row and stays distributed. Words that can match a row are
    folded into ``max_filter_words`` for broadcast. Saturating that filter only adds false
    positives, degrading to a full shuffle by digest in the worst case.
    """
    n_words = max(1, n_rows)
    word_idx = F.pmod(F.xxhash64("digest"), F.lit(n_words))
    bit_positions = [
        F.pmod(F.hash("digest", F.lit(lane)), F.lit(_LANE_BITS)) + lane * _LANE_BITS
        for lane in range(_LANES)
    ]
    lanes = (
        F.shiftright("twice", lane * _LANE_BITS) % 2**_LANE_BITS
        for lane in range(_LANES)
    )
    bloom_filter_df = (
        df.select(
            word_idx.alias("word"), F.explode(F.array(*bit_positions)).alias("bit")
        )
        .groupBy("word", "bit")
        .count()
        .filter(F.col("count") > 1)
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("twice"))
        .filter(F.least(*(lane != 0 for lane in lanes)))
        .groupBy((F.col("word") % max_filter_words).alias("folded"))
        .agg(F.bit_or("twice").alias("twice"))
    )
    probed_df = df.withColumn("folded", word_idx % max_filter_words).join(
        F.broadcast(store(bloom_filter_df)), "folded", "left"
    )
    is_candidate = (
        F.least(
            *(F.getbit(F.coalesce("twice", F.lit(0)), bit) for bit in bit_positions)
        )
        == 1
    )
    return probed_df.filter(~is_candidate).select(df.columns), probed_df.filter(
        is_candidate
    ).select(df.columns)


def _normalized_text_digest() -> Column:
    return digest(F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "))
