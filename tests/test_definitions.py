"""Check that every query with a reference SQL definition returns the same rows as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shiftcost.catalog import discover_all_queries
from shiftcost.definitions import has_sql_definition, load_sql_definition
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recording_writes,
    run_duckdb_sql,
)

QUERIES = {
    name: query
    for name, query in discover_all_queries().items()
    if has_sql_definition(name)
}
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def empty_data(awkward_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for file in Path(awkward_data).glob("*.parquet"):
        pq.write_table(pq.read_table(file)[:0], data_dir / file.name)
    return str(data_dir)


@pytest.fixture(scope="module")
def writes():
    with recording_writes() as recorded_writes:
        yield recorded_writes


@pytest.fixture(scope="module")
def runs(request, spark, large_scale, sample_data, awkward_data, empty_data, writes):
    """Run the selected cases concurrently, as one query on such small tables leaves cores idle."""
    datasets = {
        "sample": (spark, str(sample_data / "sf0.001")),
        "awkward": (large_scale, awkward_data),
        "empty": (spark, empty_data),
    }

    def run_case(name: str, dataset: str):
        session, data_dir = datasets[dataset]
        result_df = QUERIES[name](session, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df), data_dir

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_params = (
        item.callspec.params for item in selected_items if hasattr(item, "callspec")
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(runs, name, tables):
    result, plan, data_dir = runs[name, tables].result()
    assert_same_rows(result, run_duckdb_sql(data_dir, load_sql_definition(name)))
    assert result.num_rows or tables != "awkward"
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)


def test_write_plans_have_no_unscalable_operators(runs, writes):
    wait(runs.values())
    assert [
        write.table
        for write in writes
        if UNSCALABLE_OPERATOR_PATTERN.search(write.plan)
    ] == []
