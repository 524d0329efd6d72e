"""Passage deduplication using difference-cover anchors, keeping the first occurrence.

A difference cover is a set of residues whose differences give every residue modulo its period. Two
copies of a passage therefore hit cover positions at the same offset within one period, wherever
they start. So it is enough to hash short anchors at the cover positions: 4 in 13 for 20-word
windows. Each repeated anchor is then extended to the full windows containing it, and their 128-bit
hashes are used to find the first occurrence. Occurrences are grouped, never compared pairwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.llm import arrays
from shiftcost.llm.columns import (
    digest,
    doc_id_sort_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from shiftcost.llm.repeats import (
    merge_covered_spans,
    salt_surplus_rows,
    with_repeat_flag,
)
from shiftcost.llm.workspace import Workspace, deduplicate_texts, store

# Singer's perfect difference sets, keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Shorter anchors would repeat by chance in ordinary prose.
_MIN_ANCHOR_WORDS = 8

_WINDOW_KEY = ("hash", "check")
_READING_ORDER = ("id", "position")


@dataclass(frozen=True)
class AnchorLayout:
    """Anchor period and length for a given window size, in words."""

    window: int

    @property
    def period(self) -> int:
        return max(
            (p for p in DIFFERENCE_COVERS if self.window - p + 1 >= _MIN_ANCHOR_WORDS),
            default=1,
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (in words) and ``kept_text`` to each row.

    A word is removed if it is in a run of ``window`` words that also occurs earlier, either under a
    smaller ``doc_id`` or at an earlier position under the same one. Windows are matched against
    the original input. The remaining words are joined by single spaces.

    Null or blank texts have no words, and texts are never truncated. Null ids sort last. Duplicate
    rows tie, so neither is earlier and they get the same result. Other columns are preserved unless
    an output column has the same name. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    with Workspace(docs.sparkSession) as workspace:
        texts = deduplicate_texts(docs, workspace).withColumn("id", doc_id_sort_key())
        affected_texts = store(
            texts.join(
                _find_repeated_spans(texts, AnchorLayout(window), workspace),
                "text_no",
                "left",
            )
            .filter(F.col("spans").isNotNull() | (F.col("copies") > 1))
            .select("digest", F.col("id").alias("first_id"), "spans")
        )
    text = text_or_empty().cast("binary")
    df = stash_columns(docs, id=doc_id_sort_key(), text=text, digest=digest(text))
    is_later_copy = F.coalesce(F.col("id") > F.col("first_id"), F.lit(False))
    remove_spans_udf = F.arrow_udf(
        lambda *columns: _remove_word_spans(window, *columns),
        "n_words bigint, n_removed bigint, kept_text binary",
    )
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.col("cut.n_words").alias("end"))
    )
    is_fully_removed = (F.col("cut.n_removed") == F.col("cut.n_words")) & (
        F.col("cut.n_words") > 0
    )
    output_cols = {
        "n_words": F.col("cut.n_words"),
        "n_removed": F.col("cut.n_removed"),
        "removed_spans": F.coalesce(
            F.when(is_fully_removed, full_span), "spans", F.array()
        ),
        "kept_text": F.col("cut.kept_text").cast("string"),
    }
    df = df.join(affected_texts, "digest", "left")
    df = df.withColumn("cut", remove_spans_udf("text", "spans", is_later_copy))
    return restore_columns(df.withColumns(output_cols), *output_cols)


def _find_repeated_spans(
    texts: DataFrame, layout: AnchorLayout, workspace: Workspace
) -> DataFrame:
    """Return the ``spans`` to remove from the first occurrence of each distinct text."""
    anchors = texts.select("text_no", "text").mapInArrow(
        lambda batches: salt_surplus_rows(_hash_anchors(batches, layout), ["hash"]),
        "hash bigint, text_no bigint, position bigint, surplus bigint",
    )
    repeated_anchors = workspace.keep(
        with_repeat_flag(anchors, ["hash"])
        .filter("is_repeat")
        .repartition("text_no")
        .groupBy("text_no")
        .agg(F.collect_list("position").alias("anchors"))
    )
    windows = texts.select("text_no", "id", "text").join(repeated_anchors, "text_no")
    windows = windows.mapInArrow(
        lambda batches: salt_surplus_rows(
            _hash_anchored_windows(batches, layout), _WINDOW_KEY, _READING_ORDER
        ),
        "hash bigint, check bigint, id bigint, text_no bigint, position bigint, surplus bigint",
    )
    repeated_windows = with_repeat_flag(windows, _WINDOW_KEY, _READING_ORDER).filter(
        "is_repeat"
    )
    start_ranges = repeated_windows.selectExpr(
        "text_no", "position AS first", "position AS last"
    )
    return merge_covered_spans(start_ranges, layout.window)


def _hash_anchors(
    batches: Iterator[pa.RecordBatch], layout: AnchorLayout
) -> Iterator[pa.RecordBatch]:
    """Hash the anchor at every cover position of each text that is long enough for a window."""
    in_cover = np.isin(np.arange(layout.period), DIFFERENCE_COVERS[layout.period])
    for batch in arrays.sliced(batches):
        words = arrays.WordBatch(batch["text"])
        n_positions = (words.counts - layout.anchor_words + 1) * (
            words.counts >= layout.window
        )
        text_idx, position = arrays.expand_counts(n_positions)
        anchor_idx = np.flatnonzero(in_cover[position % layout.period])
        text_idx = text_idx[anchor_idx]
        position = position[anchor_idx]
        starts = words.bounds[text_idx] + position
        yield pa.record_batch(
            {
                "hash": arrays.hash_windows(
                    words.hashes(), starts, layout.anchor_words
                ),
                "text_no": batch["text_no"].take(text_idx),
                "position": position,
            }
        )


def _hash_anchored_windows(
    batches: Iterator[pa.RecordBatch], layout: AnchorLayout
) -> Iterator[pa.RecordBatch]:
    """Hash every window that contains one of its text's repeated ``anchors``."""
    for batch in arrays.sliced(batches):
        words = arrays.WordBatch(batch["text"])
        hashes = words.hashes()
        text_idx, anchor_pos = arrays.flatten_list_entries(batch["anchors"])
        first = words.bounds[text_idx] + np.maximum(anchor_pos - layout.period + 1, 0)
        last = words.bounds[text_idx] + np.minimum(
            anchor_pos, words.counts[text_idx] - layout.window
        )
        starts = np.flatnonzero(arrays.coverage_mask(len(hashes), first, last + 1))
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        yield pa.record_batch(
            {
                "hash": arrays.hash_windows(hashes, starts, layout.window),
                "check": arrays.hash_windows(hashes, starts, layout.window, family=2),
                "id": batch["id"].take(text_idx),
                "text_no": batch["text_no"].take(text_idx),
                "position": starts - words.bounds[text_idx],
            }
        )


def _remove_word_spans(
    window: int, texts: pa.Array, spans: pa.Array, is_later_copy: pa.Array
) -> pa.Array:
    """Remove the spans from each text. Later copies with at least ``window`` words are emptied."""
    chunks = []
    input_batch = pa.record_batch(
        {"text": texts, "spans": spans, "is_copy": is_later_copy}
    )
    for batch in arrays.sliced([input_batch]):
        words = arrays.WordBatch(batch["text"])
        text_idx, start, end = arrays.flatten_list_entries(batch["spans"])
        text_start = words.bounds[text_idx]
        is_fully_removed = batch["is_copy"].to_numpy(zero_copy_only=False) & (
            words.counts >= window
        )
        is_removed = arrays.coverage_mask(
            len(words.starts), text_start + start, text_start + end
        )
        is_removed |= np.repeat(is_fully_removed, words.counts)
        n_removed = np.diff(arrays.counts_to_offsets(is_removed)[words.bounds])
        word_bytes = arrays.to_binary_array(
            words.ends - words.starts, words.data[words.inside]
        )
        remaining_words = arrays.to_list_array(
            words.counts - n_removed, word_bytes.filter(~is_removed)
        )
        columns = words.counts, n_removed, pc.binary_join(remaining_words, b" ")
        chunks.append(
            pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])
        )
    return pa.concat_arrays(chunks)
