import math
import random
from collections import Counter

import numpy as np
import pytest

from shiftcost.llm.class_model import (
    DISCOUNT,
    UNSEEN_COUNT,
    score_documents,
    train_class_model,
)
from shiftcost.llm.exchange_clustering import (
    cluster_units,
    gains_by_class,
    log_likelihood,
)
from tests.llm import brute_force, corpora
from tests.llm.corpora import documents
from tests.support import row_multiset, recording_writes


def generate_sentences(seed: int) -> list[str]:
    """Generate synthetic words that cycle through three parts of speech in a fixed order."""
    rng = random.Random(seed)
    return [
        f"{pos_tag}{rng.randrange(8)}"
        for _ in range(20)
        for pos_tag in ("det", "noun", "verb")
    ]


def test_move_gain_matches_recomputed_log_likelihood():
    rng = np.random.default_rng(0)
    units = rng.integers(0, 9, 400)
    classes = rng.integers(0, 4, 9)
    left, right = np.roll(units, 1), units

    def count_transitions(assignment: np.ndarray) -> np.ndarray:
        return (
            np.bincount(assignment[left] * 4 + assignment[right], minlength=16).reshape(
                4, 4
            )
            * 1.0
        )

    for unit in range(9):
        next_counts = np.bincount(
            classes[right[(left == unit) & (right != unit)]], minlength=4
        )
        prev_counts = np.bincount(
            classes[left[(right == unit) & (left != unit)]], minlength=4
        )
        n_self_loops = np.sum((left == unit) & (right == unit))
        gains = gains_by_class(
            count_transitions(classes),
            classes[unit],
            next_counts,
            prev_counts,
            n_self_loops,
        )
        assignments = (
            np.where(np.arange(9) == unit, target, classes) for target in range(4)
        )
        expected = np.array(
            [
                log_likelihood(count_transitions(assignment))
                for assignment in assignments
            ]
        )
        np.testing.assert_allclose(gains - gains[0], expected - expected[0], atol=1e-8)


def test_exchange_clustering_separates_word_classes(spark):
    true_classes = [0, *random.Random(1).choices([1, 2, 3], k=30)]
    rows = [
        (a, b, 5)
        for a in range(1, 31)
        for b in range(1, 31)
        if true_classes[a] == true_classes[b]
    ]
    bigrams = spark.createDataFrame(rows, "left int, right int, count bigint")
    classes, _ = cluster_units(bigrams, 31, n_classes=8, max_rounds=12)
    assert len(set(zip(classes, true_classes))) == len(set(classes))


def test_held_out_text_scores_better_than_unigram_baseline_and_shuffled_text(
    large_scale,
):
    train_docs = documents(
        large_scale, [(k, " ".join(generate_sentences(k))) for k in range(60)]
    )
    test_words = generate_sentences(100)
    rows = [
        (1, " ".join(test_words)),
        (2, " ".join(random.Random(0).sample(test_words, len(test_words)))),
    ]
    model = train_class_model(train_docs, n_classes=8, max_rounds=4)
    ordered, shuffled = (
        score_documents(documents(large_scale, rows), model).sort("doc_id").collect()
    )
    assert ordered.perplexity < 12 and shuffled.perplexity > 100
    assert ordered.log10_probability > ordered.unigram_log10_probability


def test_classifies_all_frequent_words_with_and_without_broadcast(large_scale):
    def generate_text(seed: int) -> str:
        """Generate text whose words share a suffix, with one very frequent word per class."""
        rng = random.Random(seed)
        pos_tags = ("det", "noun", "verb") * 20
        return " ".join(
            f"{pos_tag}{max(rng.randrange(-6, 8), 0)}ing" for pos_tag in pos_tags
        )

    train_docs = documents(large_scale, [(k, generate_text(k)) for k in range(60)])
    test_docs = documents(large_scale, [(1, generate_text(100))])
    scores = []
    for max_broadcast in 10, 10_000:
        model = train_class_model(
            train_docs,
            n_classes=8,
            max_clustered=3,
            max_broadcast=max_broadcast,
            max_rounds=4,
        )
        assert sorted(model.transitions.sum(axis=0))[-4:] == [60, 1200, 1200, 1200]
        scores.append(score_documents(test_docs, model).first().perplexity)
    assert scores[0] == pytest.approx(scores[1]) and scores[0] < 8


@pytest.mark.parametrize("max_broadcast", [3, 10_000])
def test_edge_case_scores_match_formula_with_and_without_broadcast(
    spark, max_broadcast
):
    rows = corpora.make_rows_with_invalid_ids()
    docs = corpora.with_colliding_columns(documents(spark, rows))
    params = {"n_classes": 2, "max_clustered": 3, "max_broadcast": max_broadcast}
    model = train_class_model(docs.filter("doc_id < 20"), **params)

    train_texts = (row[1] for row in rows if row[0] is not None and row[0] < 20)
    counts = Counter(
        word for text in train_texts for word in brute_force.words(text, lower=True)
    )
    transition_probs = model.transition_probabilities()
    expected = Counter()
    np.testing.assert_allclose(transition_probs.sum(axis=1), 1)
    for doc_id, text, *_ in rows:
        words = brute_force.words(text, lower=True)
        class_ids = [0, *[1] * len(words), 0]
        probs = [transition_probs[a, b] for a, b in zip(class_ids, class_ids[1:])] + [
            max(counts[word] - DISCOUNT, UNSEEN_COUNT) / (counts.total() + UNSEEN_COUNT)
            for word in words
        ]
        n_known = 1 + sum(word in counts for word in words)
        expected[doc_id, n_known, round(sum(map(math.log10, probs)), 5)] += 1
    scores = score_documents(docs, model).selectExpr(
        "doc_id", "n_known", "round(log10_probability, 5)"
    )
    assert row_multiset(scores) == expected


def test_aggregates_neighbours_of_grouped_words_in_one_shuffle(spark):
    train_docs = documents(
        spark, [(k, " ".join(generate_sentences(k))) for k in range(20)]
    )
    with recording_writes() as writes:
        train_class_model(train_docs, n_classes=4, max_clustered=3, max_rounds=1)
    (reassignment_write,) = (write for write in writes if "own_class" in write.plan)
    assert reassignment_write.rows == 24 - 3
    assert reassignment_write.plan.count("Exchange hashpartitioning") == 1


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_class_model(documents(spark, []))
    (row,) = score_documents(documents(spark, [(1, "some words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.unigram_log10_probability) == (
        3,
        0,
        pytest.approx(0),
    )
    assert -math.inf < row.log10_probability < 0
