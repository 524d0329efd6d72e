import random

import numpy as np
import pytest

from shiftcost.llm.entropy_balancing import STRATUM_SLACK, with_balanced_rates
from shiftcost.llm.mixing import plan_mix, assign_cyclic_weights
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import assert_same_rows, row_multiset

WEIGHTS_SCHEMA = "source string, weight double"


def test_balanced_rates_satisfy_optimality_conditions(spark):
    tokens = np.array([[900, 100], [200, 800], [500, 500], [40, 10], [0, 0]])
    source_targets = np.array([2100.0, 300, 500, 150, 0])
    stratum_targets = tokens.sum(axis=0) * 1.0
    rows = list(zip(range(5), tokens.tolist(), source_targets.tolist()))
    sources_df = spark.createDataFrame(
        rows, "n int, tokens array<bigint>, target double"
    ).coalesce(2)
    rates = np.array(
        [
            row.rates
            for row in with_balanced_rates(sources_df, stratum_targets, 3)
            .sort("n")
            .collect()
        ]
    )

    np.testing.assert_allclose((rates * tokens).sum(axis=1), source_targets)
    assert rates[3].tolist() == [3, 3]
    tilt = (1 - (rates * tokens).sum(axis=0) / stratum_targets) / STRATUM_SLACK
    np.testing.assert_allclose(
        rates[1:3, 1] / rates[1:3, 0], np.exp(tilt[1] - tilt[0]), rtol=0.02
    )
    uniform_totals = (source_targets[:4] / tokens[:4].sum(axis=1)) @ tokens[:4]
    assert (
        abs((rates * tokens).sum(axis=0) - stratum_targets).max()
        < abs(uniform_totals - stratum_targets).max() / 2
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a1", "a10", "a2", "é", "￮", "😀", None]
    docs = documents(spark, [(0, "", None, source) for source in sources * 2])
    assert row_multiset(assign_cyclic_weights(docs, (1, 2, 3))) == {
        (s, k % 3 + 1): 1 for k, s in enumerate(sources)
    }


def test_mix_reaches_capped_targets_and_is_deterministic(large_scale):
    rng, rows = random.Random(0), []
    for source, n_pairs in {"tiny": 1, "small": 10, "middle": 29, "hot": 60}.items():
        sizes = [
            size for a in rng.choices(range(1, 100), k=n_pairs) for size in (a, 100 - a)
        ]
        rows += [
            (len(rows) + k, "w " * size, None, source) for k, size in enumerate(sizes)
        ]
    docs = documents(large_scale, rows)
    weights = docs.selectExpr("source", "1 AS weight").distinct()
    mix = plan_mix(docs, weights)

    copies_pdf = (
        mix.copies().join(docs, "doc_id").toPandas().eval("words = size * copies")
    )
    by_source = copies_pdf.groupby("source")
    targets = {"tiny": 300, "small": 3000, "middle": 3350, "hot": 3350}
    assert by_source["target"].first().to_dict() == pytest.approx(targets)
    assert by_source["words"].sum().to_dict() == pytest.approx(targets, abs=50)
    assert (copies_pdf["copies"] - copies_pdf["rate"]).abs().max() < 1 and copies_pdf[
        "copies"
    ].max() == 3
    expected_copies = {
        (row.doc_id,): row.copies for row in copies_pdf.itertuples() if row.copies
    }
    assert row_multiset(mix.apply(docs), "doc_id") == expected_copies
    assert_same_rows(
        plan_mix(documents(large_scale, rows[::-1], 5), weights).copies(), mix.copies()
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = corpora.make_rows_with_invalid_ids()
    docs = corpora.with_colliding_columns(documents(spark, rows))
    weights = spark.createDataFrame(
        [("web", 1.0), (None, 1.0), ("books", None), ("gone", 9.0)], WEIGHTS_SCHEMA
    )
    mix = plan_mix(docs, weights, share=50)

    assert mix.copies().count() == len(rows)
    mixed_df = mix.apply(docs)
    eligible_df = docs.where(
        "(source = 'web' OR source IS NULL) AND text RLIKE '[a-zA-Z]'"
    )
    assert row_multiset(mixed_df) == {
        row: 3 * n for row, n in row_multiset(eligible_df).items()
    }
