from pyspark.sql import functions as F

from shiftcost.llm.columns import digest
from shiftcost.llm.exact_dedup import (
    MAX_FILTER_WORDS,
    drop_exact_duplicates,
    find_exact_duplicates,
    split_duplicate_candidates,
)
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import assert_same_rows, row_multiset, get_physical_plan


def skewed_docs(spark):
    """Return documents where a third share one text, 200 form pairs and the rest are unique."""
    text_expr = "if(id % 3 = 0, 'hot', string(if(id < 300, id DIV 3, -id)))"
    return spark.range(0, 9000, numPartitions=5).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


def test_whitespace_is_normalized_but_not_trimmed(spark):
    rows = [
        (5, "a b"),
        (3, "a \t\r\nb"),
        (4, "a\x0bb"),
        (6, " a b"),
        (7, "A b"),
        (8, "a b"),
    ]
    rows += [(9, None), (10, ""), (11, "\n\n"), (12, " ")]
    result = find_exact_duplicates(documents(spark, rows))
    assert dict(
        row_multiset(result.filter("NOT kept"), "doc_id", "keep_id").keys()
    ) == {5: 3, 4: 3, 10: 9, 12: 11}


def test_filter_flags_all_duplicates_with_few_false_positives(spark):
    docs = skewed_docs(spark).withColumn("digest", digest("text"))
    unique_df, candidates_df = split_duplicate_candidates(docs, 9000, MAX_FILTER_WORDS)
    assert unique_df.filter("NOT startswith(text, '-')").isEmpty()
    assert 3200 <= candidates_df.count() == 9000 - unique_df.count() < 3230
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)


def test_saturated_filter_returns_same_result(large_scale):
    docs = skewed_docs(large_scale)
    baseline_df = find_exact_duplicates(docs)
    saturated_df = find_exact_duplicates(docs, max_filter_words=1)
    assert_same_rows(saturated_df, baseline_df)
    assert row_multiset(baseline_df.filter("kept"), "group_size") == {
        (3000,): 1,
        (2,): 100,
        (1,): 5800,
    }
    assert row_multiset(drop_exact_duplicates(docs), "doc_id") == row_multiset(
        baseline_df.filter("kept"), "doc_id"
    )


def test_handles_edge_case_rows_and_colliding_columns(spark):
    rows = corpora.make_rows_with_invalid_ids()
    docs = corpora.with_colliding_columns(documents(spark, rows))
    result = find_exact_duplicates(docs)
    assert result.count() == len(rows)
    invalid_id_df = result.filter(F.col("doc_id").isNull() | (F.col("doc_id") >= 20))
    assert row_multiset(invalid_id_df, "doc_id", "keep_id", "group_size", "kept") == {
        (None, 1, 3, False): 1,
        (None, 6, 4, False): 1,
        (None, None, 1, True): 1,
        (20, 20, 3, True): 1,
        (20, 20, 3, False): 2,
        (21, 21, 1, True): 2,
    }
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id") == row_multiset(
        result.filter("kept"), "doc_id"
    )
    corpora.assert_extra_columns_preserved(deduped_df)
