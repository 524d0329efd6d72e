import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftcost.llm.queries import repeated_bytes
from shiftcost.llm.suffix_dedup import remove_repeated_bytes, find_tied_suffixes
from shiftcost.llm.suffix_sample import SamplingParams, SuffixSample
from shiftcost.llm.workspace import Workspace
from tests.llm import brute_force, corpora
from tests.llm.corpora import documents

_BYTES = st.text("ab ", max_size=90).map(str.encode) | st.binary(max_size=90)


def collect_results(df) -> Counter:
    rows = df.collect()
    assert all(row.n_removed == row.n_bytes - len(row.kept_bytes) for row in rows)
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in rows
    )


def generate_random_text(seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=length))


@settings(deadline=None)
@given(_BYTES, _BYTES, _BYTES, _BYTES)
def test_substring_maps_to_same_sampled_suffix_regardless_of_context(
    content, before, after, other
):
    substring = (content + b"." * 48)[:48]
    sample = SuffixSample(
        pa.array([before + substring + after, other, substring]), SamplingParams(48)
    )
    layouts = []
    for start in len(before), len(before + substring + after + other):
        (suffix_index,) = np.flatnonzero(
            (sample.first <= start) & (start <= sample.last)
        )
        boundaries = (
            sample.position[suffix_index],
            sample.block_end[suffix_index],
            sample.chain_end[suffix_index],
        )
        layouts.append(
            (
                sample.n_blocks[suffix_index],
                *(boundary - start for boundary in boundaries),
            )
        )
    assert layouts[0] == layouts[1]


def test_prefix_doubling_distinguishes_suffixes_sharing_only_leading_blocks(spark):
    short_text = generate_random_text(0, 110)
    long_text = generate_random_text(1, 500)
    texts = [
        generate_random_text(k + 2, 300) + shared + generate_random_text(k + 9, 500)
        for k, shared in enumerate([short_text] * 2)
    ]
    texts += [generate_random_text(k + 20, 300) + long_text for k in range(2)]
    rows = [(k, text.encode()) for k, text in enumerate(texts)]
    with Workspace(spark) as workspace:
        texts_df = spark.createDataFrame(rows, "text_no bigint, text binary")
        tied_suffixes = find_tied_suffixes(
            texts_df, SamplingParams(400), workspace
        ).collect()
    assert {row.text_no for row in tied_suffixes} == {2, 3}
    assert set(Counter(row.rank for row in tied_suffixes).values()) == {2}


def test_removes_exact_repeated_bytes_and_keeps_repeats_below_min_length(spark):
    rows = []
    for k in range(120):
        shared = generate_random_text(k, 399 + k % 3)
        rows += [
            (k, f"{generate_random_text(k + 500, k)}<{shared}>"),
            (1000 + k, f"[{shared}]{generate_random_text(k + 900, k)}"),
        ]
    result = remove_repeated_bytes(documents(spark, rows)).collect()
    assert {(row.doc_id % 1000 % 3, row.n_removed) for row in result} == {
        (0, 0),
        (1, 400),
        (2, 401),
    }


def test_query_measures_repeat_length_in_bytes_not_words(spark, tmp_path):
    # Both synthetic passages have 55 words and 384 characters, but the accented one is 439 bytes.
    plain = " ".join(generate_random_text(k, 6) for k in range(55))
    accented = " ".join(f"é{generate_random_text(k, 5)}" for k in range(55))
    rows = [
        (1, f"<{plain}>"),
        (2, f"[{plain}]"),
        (3, f"<{accented}>"),
        (4, f"[{accented}]"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(repeated_bytes(spark, str(tmp_path)).collect()) == [
        (1, 386, 0, 0, sha256(f"<{plain}>".encode()).hexdigest()),
        (2, 386, 0, 0, sha256(f"[{plain}]".encode()).hexdigest()),
        (3, 441, 439, 1, sha256(b"<>").hexdigest()),
        (4, 441, 439, 1, sha256(b"[]").hexdigest()),
    ]


@pytest.mark.parametrize("length", [16, 100, 400])
def test_matches_brute_force_on_overlapping_and_periodic_texts(large_scale, length):
    rows = corpora.generate_overlapping_texts(length, 60, length // 4 + 2)
    rows += [
        (0, "x" * length),
        (0, "y" * (length + 1)),
        (0, "<" + "abc" * length + ">"),
    ]
    rows += [
        (k, "".join(random.Random(k).choices("ab", k=length * 3))) for k in range(20)
    ]
    result = remove_repeated_bytes(documents(large_scale, rows), length)
    assert collect_results(result) == brute_force.remove_repeated_substrings(
        rows, length
    )


def test_match_is_not_truncated_by_shorter_match_in_third_document(spark):
    rows = []
    for k in range(120):
        shared = generate_random_text(k, 520)
        rows += [
            (k, f"{generate_random_text(k + 500, 275 + k // 3)}<{shared}"),
            (1000 + k, f"{generate_random_text(k + 900, 275 + k // 3)}[{shared}"),
            (2000 + k, f"({shared[: -1 - k % 7]})"),
        ]
    result = remove_repeated_bytes(documents(spark, rows))
    assert collect_results(result) == brute_force.remove_repeated_substrings(rows, 400)


def test_matches_do_not_cross_document_boundaries(spark):
    full_text = generate_random_text(0, 600)
    rows = [
        (1, generate_random_text(1, 200) + full_text[:300]),
        (2, full_text[300:] + generate_random_text(2, 200)),
        (3, full_text),
    ]
    assert (
        remove_repeated_bytes(documents(spark, rows, 1))
        .filter("n_removed > 0")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = corpora.make_rows_with_invalid_ids()
    result = remove_repeated_bytes(
        corpora.with_colliding_columns(documents(spark, rows))
    )
    assert collect_results(result) == brute_force.remove_repeated_substrings(rows, 400)
    corpora.assert_extra_columns_preserved(result, "n_removed")
