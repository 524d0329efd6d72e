"""Word shingle sets, and a lossless prefilter for sets that cannot be similar to any other."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.llm import arrays
from shiftcost.llm.repeats import salt_surplus_rows, with_repeat_flag
from shiftcost.llm.workspace import Workspace

# The prefilter samples this multiple of the fraction of shingles that a similar set may lack.
_SCREEN_MARGIN = 1.4


def build_shingle_sets(
    texts: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return the set ``size`` and the ``shingles``, as 64-bit hashes, for each ``text_no``.

    A ``sample_fraction`` below one keeps only hashes in that lowest fraction of the hash range.
    All sets use the same cutoff, and ``size`` still counts the full set.
    """
    max_hash = min(round(sample_fraction * 2**64), 2**64) - 2**63 - 1

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.sliced(batches):
            text_idx, shingles = _distinct_shingles(batch["text"], width)
            is_sampled = shingles <= max_hash
            counts = np.bincount(text_idx[is_sampled], minlength=len(batch))
            yield pa.record_batch(
                {
                    "text_no": batch["text_no"],
                    "size": np.bincount(text_idx, minlength=len(batch)),
                    "shingles": arrays.to_list_array(counts, shingles[is_sampled]),
                }
            )

    return texts.select("text_no", "text").mapInArrow(
        shingle_batches, "text_no bigint, size bigint, shingles array<bigint>"
    )


def prefilter_texts(
    texts: DataFrame, width: int, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the set ``size`` for each ``text_no`` and flag join candidates with ``may_link``.

    A set cannot match if more than ``1 - threshold`` of its shingles occur nowhere else. For most
    texts a fixed slice of the hash range is enough to prove this, so the remaining shingles are
    never shuffled. Texts that are not ruled out go on to the join, so there are no false negatives.
    """
    sample_fraction = max(float(1 - threshold) * _SCREEN_MARGIN, 0.05)
    with Workspace(texts.sparkSession) as temp_workspace:
        sketches = temp_workspace.keep(
            build_shingle_sets(texts, width, sample_fraction)
        )
        exploded = sketches.select("text_no", "shingles").mapInArrow(
            lambda batches: salt_surplus_rows(_explode_shingles(batches), ["shingle"]),
            "shingle bigint, text_no bigint, surplus bigint",
        )
        shared_counts = (
            with_repeat_flag(exploded, ["shingle"])
            .filter("is_repeat")
            .groupBy("text_no")
            .count()
        )
        sizes = sketches.select("text_no", "size", F.size("shingles").alias("listed"))
        max_overlap = F.col("size") - F.col("listed") + F.coalesce("count", F.lit(0))
        meets_threshold = (
            max_overlap * threshold.denominator >= F.col("size") * threshold.numerator
        )
        may_link = ((F.col("size") > 0) & meets_threshold).alias("may_link")
        return workspace.keep(
            sizes.join(shared_counts, "text_no", "left").select(
                "text_no", "size", may_link
            )
        )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct shingle in each text.

    A non-blank text with fewer than ``width`` words is padded to form one shingle.
    """
    words = arrays.WordBatch(texts, lower=True)
    padding = np.maximum(width - words.counts, 0) * (words.counts > 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(words.counts + padding - width + 1, 0)
    text_idx, position = arrays.expand_counts(counts)
    starts = arrays.counts_to_offsets(words.counts + padding)[text_idx] + position
    shingles = arrays.hash_windows(hashes, starts, width)
    for text_shingles in np.split(shingles, np.cumsum(counts)):
        text_shingles.sort()
    is_first = arrays.run_starts(text_idx, shingles)
    return text_idx[is_first], shingles[is_first]


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_idx, shingles = arrays.flatten_list_entries(batch["shingles"])
        table = pa.table(
            {"shingle": shingles, "text_no": batch["text_no"].take(text_idx)}
        )
        yield from table.to_batches(arrays.CHUNK_ROWS // 4)
