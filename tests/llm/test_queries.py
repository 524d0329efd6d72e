"""End-to-end tests of the corpus queries and pipeline on sample, edge-case and empty tables."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shiftcost.definitions import load_sql_definition
from shiftcost.llm import queries
from shiftcost.llm.workspace import store
from tests.llm import corpora
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    row_multiset,
    get_physical_plan,
    recording_writes,
    run_duckdb_sql,
)

# Reference SQL for each query, covering the full result or only the model-independent columns.
QUERY_DEFINITIONS = {
    "repeated_passages": "repeated_passages",
    "exact_duplicate_groups": "exact_duplicate_groups",
    "near_duplicate_components": "near_duplicate_components",
    "license_notices": "base_license_mentions",
    "quality_verdicts": "base_quality_counts",
    "language_model_scores": "unigram_scores",
}
OTHER_QUERIES = ("toxicity_scores", "packed_pieces", "repeated_bytes", "source_mix")


@pytest.fixture(scope="module")
def folders(sample_data, tmp_path_factory) -> dict[str, str]:
    dataset_paths = {"sample": str(sample_data / "sf0.001")}
    for name, rows in {"awkward": corpora.make_edge_case_rows(), "empty": []}.items():
        folder = dataset_paths[name] = str(tmp_path_factory.mktemp(name))
        pq.write_table(
            make_arrow_table(corpora.DOCUMENTS, rows), f"{folder}/documents.parquet"
        )
        labels = pa.table({"doc_id": [1, 4, 6], "toxic": [None, 0, 0]})
        pq.write_table(labels[: len(rows)], f"{folder}/labels.parquet")
    return dataset_paths


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    """Yield a result lookup by query and dataset. Selected cases are precomputed concurrently."""
    with ThreadPoolExecutor(max_workers=5) as pool:

        @cache
        def submit_query(name: str, tables: str):
            query = getattr(queries, name)
            return pool.submit(
                lambda: query(spark.newSession(), folders[tables]).toArrow()
            )

        for item in request.session.items:
            if item.module is request.module and "tables" in item.fixturenames:
                submit_query(
                    item.callspec.params["name"], item.callspec.params["tables"]
                )
        yield lambda name, tables: submit_query(name, tables).result()


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERY_DEFINITIONS)
def test_query_matches_reference_sql(result_of, folders, name, tables):
    ids = pq.read_table(f"{folders[tables]}/documents.parquet")["doc_id"].to_pylist()
    held_out_ids = [str(k) for k in ids if zlib.crc32(str(k).encode()) % 5 == 1]
    expected = run_duckdb_sql(
        folders[tables],
        f"WITH held_out_documents AS (SELECT unnest({held_out_ids}::BIGINT[])) "
        f"FROM ({load_sql_definition(QUERY_DEFINITIONS[name])})",
    )
    assert_same_rows(result_of(name, tables).select(expected.column_names), expected)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", OTHER_QUERIES)
def test_query_returns_non_null_results_for_every_document(
    result_of, folders, name, tables
):
    result = result_of(name, tables)
    ids = pq.read_table(f"{folders[tables]}/documents.parquet")["doc_id"]
    assert set(result["doc_id"].to_pylist()) == set(ids.to_pylist())
    assert not any(column.null_count for column in result.columns)


@pytest.mark.parametrize(
    "name", ["license_notices", "quality_verdicts", "exact_duplicate_groups"]
)
def test_query_runs_no_python_on_executors(spark, folders, name):
    with recording_writes() as writes:
        result = getattr(queries, name)(spark, folders["sample"])
    plans = " ".join([get_physical_plan(result), *(write.plan for write in writes)])
    assert not re.search(
        "EvalPython|InPandas|InArrow|ExistingRDD|NestedLoop|Cartesian", plans
    )


def test_predictions_match_held_out_labels(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out_df = queries.toxicity_scores(spark, folder).where("held_out")
    flagged_rates = (
        held_out_df.join(labels, "doc_id")
        .toPandas()
        .groupby("toxic")["predicted"]
        .mean()
    )
    assert flagged_rates[1] > 0.8 and flagged_rates[0] < 0.01
    quality_df = queries.quality_verdicts(spark, folder).where("NOT base_failed")
    pass_rates = (
        quality_df.join(labels, "doc_id").toPandas().groupby("quality")["kept"].mean()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_each_stage_processes_previous_stage_output(spark, folders):
    rows = [
        *corpora.make_rows_with_invalid_ids(),
        (30, f"{corpora.text(1, 120)} and a few words more"),
    ]
    docs = corpora.with_colliding_columns(corpora.documents(spark, rows))
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, folders["awkward"]))
        ids_by_stage[name] = row_multiset(docs, "doc_id")
    assert ids_by_stage["toxicity"].total() == len(rows)
    assert ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"] == {
        (2,): 1,
        (7,): 1,
        (8,): 1,
        (20,): 2,
        (None,): 2,
    }
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == {
        (5,): 1,
        (30,): 1,
    }
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["near_dedup"])
        and max(ids_by_stage["mixing"].values()) == 3
    )
    assert row_multiset(docs.where("piece = 0"), "doc_id") == ids_by_stage["mixing"]


def test_pipeline_returns_empty_output_for_empty_input(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).isEmpty()
