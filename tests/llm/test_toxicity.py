"""Tests for the toxicity classifier. All insults and group names are made-up words."""

import random

import numpy as np
import pytest

from shiftcost.llm.factorization import FactorizationMachine
from shiftcost.llm.toxicity import drop_toxic, train_toxicity_model, with_toxicity
from tests.llm import corpora
from tests.llm.corpora import documents, text
from tests.support import row_multiset

INSULTS = ["blorg", "snarf", "grubb"]
GROUPS = ["quellan", "vorrite", "jemmish"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def remarks(spark):
    """Return documents and labels. Only texts with both an insult and a group name are toxic."""
    rng, rows, labels = random.Random(0), [], []
    for k in range(1500):
        toxic_pair = [rng.choice(INSULTS), rng.choice(GROUPS)]
        words = [
            toxic_pair,
            INSULTS,
            GROUPS,
            toxic_pair[:1],
            toxic_pair[1:],
            [],
            [],
            [],
            [],
            toxic_pair,
        ][k % 10]
        rows.append((k, f"{text(k, 15)} {', '.join(words).title()}!"))
        labels.append((k, int(words is toxic_pair)))
    return documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)


def held_out_accuracy(dataset, **train_kwargs) -> float:
    docs, labels = dataset
    model = train_toxicity_model(docs, labels.filter("doc_id < 1000"), **train_kwargs)
    scored_df = with_toxicity(docs.filter("doc_id >= 1000"), model).join(
        labels, "doc_id"
    )
    return scored_df.selectExpr("avg(int((toxicity >= 0.5) = (toxic = 1)))").first()[0]


def test_latent_factors_learn_interaction_that_linear_model_cannot(remarks):
    assert held_out_accuracy(remarks, max_examples=600) > 0.99
    assert held_out_accuracy(remarks, rank=0) < 0.9


def test_gradients_match_finite_differences_with_explicit_pairwise_terms():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(5, 2))
    )
    features = rng.integers(0, 2, (9, 5)).astype(float)
    labels = rng.integers(0, 2, 9)

    def compute_loss() -> float:
        pair_weights = np.triu(model.factors @ model.factors.T, 1)
        interactions = (features @ pair_weights * features).sum(axis=1)
        log_odds = model.bias + features @ model.weights + interactions
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    params = model.bias, model.weights, model.factors
    for param, gradient in zip(params, model.gradients(features, labels)):
        loss_before = compute_loss()
        param.flat[0] += 1e-6
        assert (compute_loss() - loss_before) / 1e-6 == pytest.approx(
            gradient.flat[0], abs=1e-4
        )


def test_handles_edge_case_rows_invalid_labels_and_column_collisions(spark, remarks):
    toxic_suffix_row = (5000, f"{text(0, 50_000)} {INSULTS[0]} {GROUPS[0]}")
    edge_case_docs = corpora.with_colliding_columns(
        documents(spark, [*corpora.make_rows_with_invalid_ids(), toxic_suffix_row])
    )
    invalid_labels = spark.createDataFrame(
        [(None, 1), (1, None), (20, 0), (20, 1), (-7, 1)], LABELS_SCHEMA
    )
    docs = corpora.with_colliding_columns(remarks[0]).union(edge_case_docs)
    model = train_toxicity_model(docs, remarks[1].union(invalid_labels))

    result = with_toxicity(edge_case_docs, model)
    assert result.filter("toxicity BETWEEN 0 AND 1").count() == edge_case_docs.count()
    corpora.assert_extra_columns_preserved(result, "toxicity")
    assert row_multiset(edge_case_docs, "doc_id") - row_multiset(
        drop_toxic(edge_case_docs, model), "doc_id"
    ) == {(5000,): 1}


def test_model_trained_without_labels_drops_no_documents(remarks):
    docs, labels = remarks
    assert drop_toxic(docs, train_toxicity_model(docs, labels.limit(0))).count() == 1500
