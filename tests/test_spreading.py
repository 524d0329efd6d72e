"""Tests that the shuffle partition count scales with input size without changing results."""

import re

import pytest

from shiftcost.audits.records import sample_records
from shiftcost.catalog import discover_all_queries
from shiftcost.definitions import load_sql_definition
from shiftcost.operators import spreading
from shiftcost.operators.joins import estimated_bytes
from shiftcost.sources.tables import InputTables
from tests.support import (
    assert_same_rows,
    row_multiset,
    get_physical_plan,
    run_duckdb_sql,
)

NUM_TASKS = 11


@pytest.fixture
def data(spark, awkward_data, monkeypatch) -> InputTables:
    """Return the edge-case tables, with thresholds patched to simulate large, skewed input."""
    tables = InputTables(spark, awkward_data)
    input_bytes = estimated_bytes(spark.read.parquet(tables.path("timesheets")))
    monkeypatch.setattr(spreading, "INPUT_BYTES_PER_TASK", input_bytes // NUM_TASKS + 1)
    monkeypatch.setattr(spreading, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(spreading, "_FLOOD_ROWS", 12)
    return tables


def check_and_get_shuffle_keys(tables: InputTables, query_name: str) -> set[str]:
    """Check a query against its SQL definition and return the keys of its NUM_TASKS-way shuffles."""
    result_df = discover_all_queries()[query_name](tables.spark, tables.folder)
    plan = re.sub(r"#\d+L?", "", get_physical_plan(result_df))
    assert_same_rows(
        result_df, run_duckdb_sql(tables.folder, load_sql_definition(query_name))
    )
    return set(re.findall(rf"hashpartitioning\(([\w, ]+), {NUM_TASKS}\)", plan))


def test_skewed_keys_are_aggregated_separately_with_correct_counts(data):
    def count_by_employee(df):
        return df.groupBy("employee_id").count()

    counts_df = spreading.aggregate_with_skew_handling(
        data.timesheets, ["employee_id"], count_by_employee
    )
    assert "Union" in get_physical_plan(counts_df)
    assert row_multiset(counts_df) == row_multiset(count_by_employee(data.timesheets))


def test_daily_coverage_shuffles_scale_with_input_size(data):
    keys = check_and_get_shuffle_keys(data, "branch_cover_daily")
    assert {"timesheet_id", "employee_id, instant", "employee_id"} <= keys


def test_peak_staffing_shuffles_scale_with_input_size(data):
    keys = check_and_get_shuffle_keys(data, "peak_staff_on_duty")
    assert {"branch_id, calendar_date, second", "branch_id, calendar_date"} <= keys


def test_shifts_are_repartitioned_before_expanding_to_hourly_columns(data):
    assert "branch_id, weekday, employee_id" in check_and_get_shuffle_keys(
        data, "staffing_by_hour"
    )


def test_bucketed_sample_matches_top_rows_of_full_ranking(data):
    sample_df = sample_records(data.timesheets, data.employees, draws=2, seed=7)
    assert re.search(
        rf"hashpartitioning\(.*lot#\d+L, {NUM_TASKS}\)", get_physical_plan(sample_df)
    )
    population_df = sample_records(data.timesheets, data.employees, draws=10**6, seed=7)
    assert row_multiset(sample_df) == row_multiset(population_df.filter("draw_no <= 2"))
    group_sizes = row_multiset(population_df, "year_month", "branch_id", "population")
    assert all(population == size for (*_, population), size in group_sizes.items())
    assert max(group_sizes.values()) > 2 * NUM_TASKS


def test_imputation_backtest_avoids_shuffle_joins(data, large_scale):
    result_df = discover_all_queries()["imputation_backtest"](large_scale, data.folder)
    assert not re.search("SortMergeJoin|ShuffledHashJoin", get_physical_plan(result_df))
    assert_same_rows(
        result_df,
        run_duckdb_sql(data.folder, load_sql_definition("imputation_backtest")),
    )
