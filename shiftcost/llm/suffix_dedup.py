"""Removal of all long duplicate byte substrings using distributed prefix doubling.

A full suffix array would shuffle a hundred times the corpus size in every round. This one is
sparse: it holds only the suffixes selected by :mod:`suffix_sample`, about one in 33 for 400-byte
substrings, and still finds every repeat with exact byte boundaries.

1. A suffix's initial rank is the hash of its first block.
2. Each round pairs a suffix's rank with the rank 1, 2, 4 ... blocks ahead, then sorts and re-ranks
   the pairs (Manber and Myers, 1993). A suffix is discarded as soon as its rank is unique
   (Dementiev et al., 2008), and is finished once ranked to the depth equal substrings must share.
3. Suffixes that are still tied are compared on the few bytes before and after their ranked prefix.
   If this context also matches, all their substrings are repeats. If it differs, as it does at the
   boundaries of a repeat, the substrings are compared individually.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shiftcost.llm import arrays
from shiftcost.llm.columns import digest, restore_columns, stash_columns, text_or_empty
from shiftcost.llm.repeats import (
    merge_covered_spans,
    salt_surplus_rows,
    with_repeat_flag,
)
from shiftcost.llm.suffix_sample import MIN_LENGTH, SamplingParams, SuffixSample
from shiftcost.llm.workspace import Workspace, deduplicate_texts, store
from shiftcost.operators.joins import join_lookup

# The low bits of a rank hold the round number, so ranks from different rounds never collide.
_MAX_ROUNDS = 16

_TIE = ("rank", "tail")
_CONTEXT = ("flanks", "rank", "tail")
_STRING = ("hash", "check")


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes`` to each row.

    A byte of the UTF-8 text is removed if it is in a substring of ``length`` bytes that also occurs
    elsewhere in any row, including overlapping occurrences in the same row. All occurrences are
    removed, matched against the original input. Spans are maximal and may split a multibyte
    character, so the remaining text is returned as bytes.

    Null texts are treated as empty, and texts are never truncated. Ids are ignored, so duplicate
    rows match each other like any other copies. Other columns are preserved unless an output column
    has the same name. Empty input gives an empty result.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"strings must have at least {MIN_LENGTH} bytes")
    sampling = SamplingParams(length)
    text = text_or_empty().cast("binary")
    eligible_docs = docs.select(F.lit(0).alias("doc_id"), "text").filter(
        F.length(text) >= length
    )
    with Workspace(docs.sparkSession) as workspace:
        texts = deduplicate_texts(eligible_docs, workspace)
        start_ranges = _find_repeated_starts(
            texts.select("text_no", "text"), sampling, workspace
        )
        affected_texts = store(
            texts.join(merge_covered_spans(start_ranges, length), "text_no", "left")
            .filter(F.col("spans").isNotNull() | (F.col("copies") > 1))
            .select("digest", "copies", "spans")
        )
    n_bytes = F.length("text").cast("bigint")
    full_span = F.array(F.struct(F.lit(0).alias("start"), n_bytes.alias("end")))
    spans = F.coalesce(F.when(F.col("copies") > 1, full_span), "spans", F.array())
    n_removed = F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    output_cols = {
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed_spans": spans,
        "kept_bytes": F.arrow_udf(_remove_byte_spans, "binary")("text", spans),
    }
    df = stash_columns(docs, text=text, digest=digest(text)).join(
        affected_texts, "digest", "left"
    )
    return restore_columns(df.withColumns(output_cols), *output_cols)


def find_tied_suffixes(
    texts: DataFrame, sampling: SamplingParams, workspace: Workspace
) -> DataFrame:
    """Return the ``text_no``, ``position`` and final ``rank`` of suffixes that remain tied."""
    suffixes = texts.mapInArrow(
        lambda batches: salt_surplus_rows(
            _sample_suffixes(batches, sampling), ["rank"]
        ),
        "rank bigint, text_no bigint, position bigint, twins bigint, partners array<int>, "
        "surplus bigint",
    )
    tied = with_repeat_flag(suffixes, ["rank"]).filter(
        F.col("is_repeat") | (F.col("twins") > 1)
    )
    tied = workspace.keep(tied.drop("is_repeat"))
    finished = []
    for round_idx in range(sampling.rounds):
        finished.append(tied.filter(F.size("partners") == round_idx))
        with Workspace(texts.sparkSession) as round_workspace:
            tied = workspace.keep(
                _prefix_doubling_round(tied, round_idx, round_workspace)
            )
    return reduce(DataFrame.unionByName, finished, tied).select(
        "text_no", "position", "rank"
    )


def _prefix_doubling_round(
    tied: DataFrame, round_idx: int, workspace: Workspace
) -> DataFrame:
    """Run one round of prefix doubling and return the suffixes that are still tied.

    A suffix whose partner has become unique is also unique, so the inner join drops it. Equal rank
    pairs are aggregated before sorting, and adaptive query execution splits skewed keys in the
    join that assigns the new ranks.
    """
    partner_ranks = tied.selectExpr(
        "text_no", "position AS partner", "rank AS rank_ahead"
    )
    active = tied.filter(F.size("partners") > round_idx).withColumn(
        "partner", F.get("partners", round_idx)
    )
    pairs = workspace.keep(
        active.join(partner_ranks, ["text_no", "partner"]).drop("partner")
    )
    pair_cols = ["rank", "rank_ahead"]
    new_ranks = (
        pairs.groupBy(pair_cols)
        .agg(F.sum("twins").alias("suffixes"))
        .filter(F.col("suffixes") > 1)
        .orderBy(pair_cols)
        .select(
            *pair_cols,
            (F.monotonically_increasing_id() * _MAX_ROUNDS + round_idx).alias(
                "new_rank"
            ),
        )
    )
    return (
        workspace.look_up(pairs, new_ranks, pair_cols)
        .drop(*pair_cols)
        .withColumnRenamed("new_rank", "rank")
    )


def _find_repeated_starts(
    texts: DataFrame, sampling: SamplingParams, workspace: Workspace
) -> DataFrame:
    """Return the ranges of positions, ``first`` to ``last``, where repeated substrings start.

    A position may be found by both a context match and an individual substring match, so ranges may
    overlap. No range crosses a multiple of the substring length.
    """
    with Workspace(texts.sparkSession) as doubling_workspace:
        tied = find_tied_suffixes(texts, sampling, doubling_workspace)
        contexts = _join_positions_to_texts(texts, tied, "position", "rank").mapInArrow(
            lambda batches: salt_surplus_rows(
                _hash_suffix_contexts(batches, sampling), _CONTEXT
            ),
            "flanks bigint, rank bigint, tail bigint, text_no bigint, first bigint, last bigint, "
            "surplus bigint",
        )
        contexts = workspace.keep(contexts)
    interior_matches = (
        with_repeat_flag(contexts, _CONTEXT)
        .filter("is_repeat")
        .select("text_no", "first", "last")
    )

    tie_groups = contexts.groupBy(*_TIE).agg(
        (F.min("flanks") != F.max("flanks")).alias("differ")
    )
    boundary_keys = workspace.keep(tie_groups.filter("differ").select(*_TIE))
    boundaries = join_lookup(
        contexts, boundary_keys, _TIE, "left_semi", spread_by=["text_no", "first"]
    )
    boundaries = workspace.keep(
        boundaries.dropDuplicates(list(_CONTEXT)).select("text_no", "first", "last")
    )
    substrings = _join_positions_to_texts(
        texts, boundaries, "first", "last"
    ).mapInArrow(
        lambda batches: salt_surplus_rows(
            _hash_substrings(batches, sampling.length), _STRING
        ),
        "hash bigint, check bigint, text_no bigint, first bigint, surplus bigint",
    )
    boundary_matches = with_repeat_flag(substrings, _STRING).filter("is_repeat")
    boundary_matches = boundary_matches.selectExpr("text_no", "first", "first AS last")
    return _split_at_multiples(interior_matches, sampling.length).unionByName(
        boundary_matches
    )


def _split_at_multiples(ranges: DataFrame, width: int) -> DataFrame:
    """Split ranges so that a new range begins at every multiple of ``width``."""
    buckets = F.sequence(
        F.floor(F.col("first") / width), F.floor(F.col("last") / width)
    )
    bucket_start = F.col("bucket") * width
    return ranges.withColumn("bucket", F.explode(buckets)).select(
        "text_no",
        F.greatest("first", bucket_start).alias("first"),
        F.least("last", bucket_start + width - 1).alias("last"),
    )


def _join_positions_to_texts(
    texts: DataFrame, positions: DataFrame, *fields: str
) -> DataFrame:
    """Collect ``positions`` into a ``places`` array per text and inner join it to ``texts``.

    Each array has fewer entries than its text has bytes.
    """
    position_list = F.collect_list(F.struct(*fields)).alias("places")
    return texts.join(
        positions.repartition("text_no").groupBy("text_no").agg(position_list),
        "text_no",
    )


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], sampling: SamplingParams
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes to sort, deduplicated by prefix within each text and counted in ``twins``."""
    for batch in arrays.sliced(batches):
        sample = SuffixSample(batch["text"], sampling)
        suffix_idx, counts = np.unique(sample.twin, return_counts=True)
        yield pa.record_batch(
            {
                "rank": sample.hash(
                    sample.position[suffix_idx], sample.block_end[suffix_idx]
                ),
                "text_no": batch["text_no"].take(sample.text[suffix_idx]),
                "position": sample.position[suffix_idx] - sample.origin[suffix_idx],
                "twins": counts,
                "partners": sample.partners(suffix_idx),
            }
        )


def _hash_suffix_contexts(
    batches: Iterator[pa.RecordBatch], sampling: SamplingParams
) -> Iterator[pa.RecordBatch]:
    """Hash the bytes of each tied suffix's substrings that its rank does not cover.

    ``tail`` hashes bytes shared by all of those substrings, and ``flanks`` bytes in only some.
    """
    for batch in arrays.sliced(batches):
        sample = SuffixSample(batch["text"], sampling)
        text_idx, position, rank = arrays.flatten_list_entries(batch["places"])
        tied_idx = np.searchsorted(
            sample.position, arrays.text_bytes(batch["text"])[1][text_idx] + position
        )
        rank_idx = np.full(len(sample.position), -1)
        rank_idx[tied_idx] = np.arange(len(tied_idx))
        rank_idx = rank_idx[sample.twin]
        suffix_idx = np.flatnonzero((rank_idx >= 0) & (sample.first <= sample.last))
        first = sample.first[suffix_idx]
        last = sample.last[suffix_idx]
        start = sample.position[suffix_idx]
        left_hash = sample.hash(first, start)
        right_hash = sample.hash(start + sampling.depth, last + sampling.length)
        yield pa.record_batch(
            {
                "flanks": arrays.mix64(left_hash.view(np.uint64)).view(np.int64)
                ^ right_hash,
                "rank": rank[rank_idx[suffix_idx]],
                "tail": sample.hash(
                    sample.chain_end[suffix_idx], start + sampling.depth
                ),
                "text_no": batch["text_no"].take(sample.text[suffix_idx]),
                "first": first - sample.origin[suffix_idx],
                "last": last - sample.origin[suffix_idx],
            }
        )


def _hash_substrings(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Compute a 128-bit hash of each substring that starts in one of the given ranges."""
    for batch in arrays.sliced(batches):
        data, text_offsets = arrays.text_bytes(batch["text"])
        text_idx, first, last = arrays.flatten_list_entries(batch["places"])
        range_idx, offset = arrays.expand_counts(last - first + 1)
        text_idx = text_idx[range_idx]
        start = first[range_idx] + offset
        buffer, positions = data.tobytes(), (text_offsets[text_idx] + start).tolist()
        digests = b"".join(
            [xxh3_128_digest(buffer[pos : pos + length]) for pos in positions]
        )
        hash_halves = np.frombuffer(digests, np.int64)
        columns = (
            hash_halves[0::2],
            hash_halves[1::2],
            batch["text_no"].take(text_idx),
            start,
        )
        yield pa.record_batch(list(columns), [*_STRING, "text_no", "first"])


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, text_offsets = arrays.text_bytes(texts)
    text_idx, start, end = arrays.flatten_list_entries(spans)
    split_points = np.stack([start, end], axis=1) + text_offsets[text_idx, None]
    lengths = np.diff(text_offsets)
    np.subtract.at(lengths, text_idx, end - start)
    return arrays.to_binary_array(
        lengths, np.concatenate(np.split(data, split_points.ravel())[0::2])
    )
