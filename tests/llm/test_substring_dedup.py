from collections import Counter

import pytest

from shiftcost.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    AnchorLayout,
    remove_repeated_passages,
)
from tests.llm import brute_force, corpora
from tests.llm.corpora import documents, generate_words, text


def collect_results(df) -> Counter:
    rows = df.collect()
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed_spans)
        for row in rows
    )
    return Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.removed_spans)), row.kept_text)
        for row in rows
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_20_word_window_uses_period_13_and_8_word_anchors():
    assert (AnchorLayout(20).period, AnchorLayout(20).anchor_words) == (13, 8)


def test_detects_duplicate_windows_at_every_alignment_and_ignores_shorter_passages(
    spark,
):
    rows = []
    for k in range(2 * 13 * 13):
        passage = [f"p{k}-{i}" for i in range(20 - k // 169)]
        for doc_id, offset in ((k, k % 13), (1000 + k, k // 13 % 13)):
            rows.append((doc_id, " ".join([f"own{doc_id}"] * offset + passage)))
    result = (
        remove_repeated_passages(documents(spark, rows))
        .filter("n_removed > 0")
        .collect()
    )
    assert {row.doc_id: row.n_removed for row in result} == {
        1000 + k: 20 for k in range(169)
    }


def test_detects_duplicate_windows_in_original_text_only(spark):
    a = generate_words(1, 20)
    b = generate_words(2, 20)
    rows = [(1, " ".join(a + b)), (2, " ".join(b[:10] + ["x"] + a + ["y"] + b[10:]))]
    kept_text = (
        remove_repeated_passages(documents(spark, rows))
        .filter("doc_id = 2")
        .first()
        .kept_text
    )
    assert kept_text == " ".join(b[:10] + ["x", "y"] + b[10:])


@pytest.mark.parametrize("window", [1, 10, 20, 50])
def test_matches_brute_force_on_overlapping_texts(large_scale, window):
    rows = corpora.generate_overlapping_texts(window, 60, 2 * window + 5)
    result = remove_repeated_passages(documents(large_scale, rows), window)
    assert collect_results(result) == brute_force.remove_duplicate_windows(rows, window)


def test_keeps_only_first_occurrence_of_frequent_passage(large_scale):
    rows = [(k, f"own{k} {text(0, 25)} end{k}") for k in range(600, 0, -1)]
    result = remove_repeated_passages(documents(large_scale, rows))
    assert [row.doc_id for row in result.filter("n_removed != 25").collect()] == [1]


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = corpora.make_rows_with_invalid_ids()
    result = remove_repeated_passages(
        corpora.with_colliding_columns(documents(spark, rows))
    )
    assert collect_results(result) == brute_force.remove_duplicate_windows(rows, 20)
    corpora.assert_extra_columns_preserved(result, "n_words", "n_removed")
