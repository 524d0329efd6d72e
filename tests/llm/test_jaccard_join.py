import random
from fractions import Fraction
from unittest import mock

import pytest

from shiftcost.llm.jaccard_join import (
    GroupedPrefixJoin,
    drop_near_duplicates,
    with_similarity_components,
)
from tests.llm import brute_force, corpora
from tests.llm.corpora import documents, generate_words
from tests.support import row_multiset

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def make_numbered_text(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{k}" for k in range(start, end))


def generate_near_duplicates(seed: int, n_texts: int) -> list[tuple[int, str]]:
    """Generate texts with a wide range of similarities by editing a few words of earlier ones."""
    rng = random.Random(seed)
    texts = [generate_words(seed + k, size) for k, size in enumerate((6, 30, 60, 120))]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["x", "Y"], k=rng.randint(0, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(9999), n_texts), map(" ".join, texts)))


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    rows = [
        (1, make_numbered_text(0, 104)),
        (2, make_numbered_text(0, 84).upper()),
        (3, make_numbered_text(0, 68)),
        (4, make_numbered_text(0, 104, "v")),
        (5, make_numbered_text(0, 83, "v")),
    ]
    actual = row_multiset(
        with_similarity_components(documents(spark, rows)), *RESULT_COLUMNS
    )
    assert set(actual) == {(1, 100, 1), (2, 80, 1), (3, 64, 1), (4, 100, 4), (5, 79, 5)}


@pytest.mark.parametrize("width, threshold", [(5, "0.8"), (2, "0.85"), (5, "0.5")])
def test_near_duplicate_components_match_brute_force(large_scale, width, threshold):
    rows = generate_near_duplicates(width, 400)
    result = with_similarity_components(
        documents(large_scale, rows), width, float(threshold)
    )
    expected = brute_force.similarity_components(rows, width, Fraction(threshold))
    assert row_multiset(result, *RESULT_COLUMNS) == expected


def test_links_members_of_isolated_group_when_leader_is_dissimilar(spark):
    suffixes = (
        make_numbered_text(0, 7, "a"),
        make_numbered_text(1, 8, "a"),
        make_numbered_text(0, 7, "b"),
    )
    rows = [
        (k, f"{make_numbered_text(0, 3, f'rare{k // 3}-')} {suffixes[k % 3]}")
        for k in range(90)
    ]
    result = with_similarity_components(documents(spark, rows), width=1)
    assert set(row_multiset(result, *RESULT_COLUMNS)) == {
        (k, 10, k - (k % 3 == 1)) for k in range(90)
    }


def test_large_near_duplicate_cluster_needs_few_comparisons(large_scale):
    base_words = generate_words(0, 200)
    rows = [
        (k, " ".join([*base_words[: k % 200], f"x{k}", *base_words[k % 200 + 1 :]]))
        for k in range(1500)
    ]
    original_verify = GroupedPrefixJoin._verified
    pair_counts = []

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_verify(join, pairs)

    with mock.patch.object(GroupedPrefixJoin, "_verified", count_and_verify):
        result = with_similarity_components(documents(large_scale, rows))
    assert row_multiset(result, "component_id") == {(0,): 1500}
    assert sum(pair_counts) < 5 * len(rows)


def test_handles_edge_case_rows_and_colliding_columns(spark):
    rows = corpora.make_rows_with_invalid_ids()
    docs = corpora.with_colliding_columns(documents(spark, rows))
    result = with_similarity_components(docs)
    expected = brute_force.similarity_components(rows)
    assert row_multiset(result, *RESULT_COLUMNS) == expected
    corpora.assert_extra_columns_preserved(result, "component_id")

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id") == row_multiset(
        result.filter("doc_id <=> component_id"), "doc_id"
    )
