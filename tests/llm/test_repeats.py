"""Tests for the shared skew-handling steps that spread hot keys and large groups across tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftcost.llm import arrays
from shiftcost.llm.repeats import salt_surplus_rows, with_repeat_flag
from shiftcost.llm.running_totals import with_exclusive_running_total
from tests.llm import brute_force
from tests.support import row_multiset


@settings(deadline=None)
@given(st.lists(st.text("aAé \t\x00\x1c\x85", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = arrays.WordBatch(pa.array(["sliced off", *texts])[1:], lower=True)
    expected = [brute_force.words(text, lower=True) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(np.unique(words.hashes()))


def test_salting_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id IN (1, 29999) THEN -2 ELSE id END AS hash"
    )
    skewed_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        key_expr, "id AS text_no"
    )
    salted_df = skewed_df.mapInArrow(
        lambda batches: salt_surplus_rows(batches, ["hash"]),
        "hash long, text_no long, surplus long",
    )
    flagged_df = with_repeat_flag(salted_df, ["hash"]).select(
        F.spark_partition_id().alias("task"), "is_repeat"
    )
    flagged_pdf = flagged_df.toPandas()
    assert flagged_pdf["is_repeat"].sum() == 10_002
    assert flagged_pdf["task"].value_counts().max() < 30_000 / 16 * 1.2


def test_running_totals_accumulate_across_buckets(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS side", "id DIV 30 AS bucket")
    totals_df = with_exclusive_running_total(df, ["side"], ["id"], F.col("id"))
    assert set(row_multiset(totals_df, "id", "before")) == {
        (k, sum(range(k % 2, k, 2))) for k in range(200)
    }
