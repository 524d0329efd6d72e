"""Tests for the physical plan properties that determine performance on large tables."""

import re
from datetime import date

from shiftcost.audits.queries import approx_shared_badges
from shiftcost.operators.facts import condensed_daily_fact, daily_fact, full_fact
from shiftcost.operators.queries import sort_report
from shiftcost.operators.rates import monthly_report
from shiftcost.operators.snapshots import (
    LAST_30_DAYS,
    filter_to_window,
    build_snapshot_history,
    build_snapshots,
)
from shiftcost.plans.daily import run_backfill
from shiftcost.plans.full_refresh import ReportStore, rebuild_fact
from shiftcost.plans.queries import publish_sql_tables
from shiftcost.sources.scratch import materialize
from shiftcost.sources.tables import InputTables
from tests.support import row_multiset, execute_and_get_plan, recording_writes


def find_parquet_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet.*", plan)


def test_reports_scan_materialized_fact_once_without_joins(example):
    fact_df = materialize(daily_fact(example.timesheets, example.employee_export))
    snapshots_df = build_snapshots(fact_df, date(2020, 2, 2))
    for report_df in (
        monthly_report(fact_df),
        build_snapshot_history(fact_df),
        snapshots_df,
    ):
        plan = execute_and_get_plan(report_df)
        (scan,) = find_parquet_scans(plan)
        assert "checkin" not in scan
        assert not re.search("Join|Python|SinglePartition", plan)


def test_date_filter_is_pushed_down_to_all_timesheet_scans(large_scale, awkward_data):
    tables = InputTables(large_scale, awkward_data)
    last_30_days_df = filter_to_window(
        tables.timesheets, LAST_30_DAYS, date(2020, 2, 11)
    )
    plan = execute_and_get_plan(daily_fact(last_30_days_df, tables.employee_export))
    timesheet_scans = [scan for scan in find_parquet_scans(plan) if "checkin" in scan]
    assert len(timesheet_scans) == 2
    assert all(
        "GreaterThanOrEqual(date,2020-01-12)" in scan for scan in timesheet_scans
    )


def test_employees_are_broadcast_only_when_small(spark, large_scale, awkward_data):
    def get_broadcast_join_keys(tables: InputTables) -> set[str]:
        plan = execute_and_get_plan(
            monthly_report(full_fact(tables.timesheets, tables.employees))
        )
        return set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan))

    assert get_broadcast_join_keys(InputTables(spark, awkward_data)) == {
        "employee_id",
        "date",
    }
    assert get_broadcast_join_keys(InputTables(large_scale, awkward_data)) == {"date"}


def test_imputation_means_and_report_reuse_shift_shuffle(large_scale, awkward_data):
    tables = InputTables(large_scale, awkward_data)
    plan = execute_and_get_plan(
        monthly_report(full_fact(tables.timesheets, tables.employees))
    )
    assert sum("checkin" in scan for scan in find_parquet_scans(plan)) == 1


def test_rebuild_fact_scans_and_shuffles_shifts_once(large_scale, awkward_data, root):
    tables = InputTables(large_scale, awkward_data)
    with recording_writes() as writes:
        rebuild_fact(
            ReportStore(large_scale, root), tables.timesheets, tables.employees
        )
    join_plan, imputation_plan = (write.plan for write in writes)
    assert sum("checkin" in scan for scan in find_parquet_scans(join_plan)) == 1
    assert re.findall(r"Exchange hashpartitioning\((\w+)", imputation_plan) == ["date"]


def test_published_report_is_sorted_by_month_and_branch(large_scale, awkward_data):
    keys = [
        (row.year_month, row.branch_id)
        for row in sort_report(large_scale, awkward_data).collect()
    ]
    assert len(keys) > 10
    assert keys == sorted(keys)


def test_shared_badges_are_counted_in_one_scan_without_python_udfs(spark, awkward_data):
    plan = execute_and_get_plan(approx_shared_badges(spark, awkward_data))
    assert len(find_parquet_scans(plan)) == 1
    assert not re.search("Python|Arrow", plan)


def test_snapshot_lists_only_files_within_its_window(example, root):
    input_paths = example.path("timesheets"), example.path("employee_export")
    store = run_backfill(example.spark, *input_paths, root, "2020-01-31", "2020-02-02")
    files = store.fact_behind({date(2020, 2, 1)}).inputFiles()
    assert {file.split("/")[-2] for file in files} == {
        "date=2020-01-30",
        "date=2020-01-31",
    }


def test_duplicate_export_rows_do_not_fan_out_condensed_fact(example):
    export_df = example.employee_export
    tripled_df = export_df.union(export_df).union(export_df)
    condensed_df = condensed_daily_fact(example.timesheets, tripled_df)
    assert (
        condensed_df.count()
        == condensed_daily_fact(example.timesheets, export_df).count()
    )
    fanned_out_df = daily_fact(example.timesheets, tripled_df)
    assert row_multiset(build_snapshot_history(condensed_df)) == row_multiset(
        build_snapshot_history(fanned_out_df)
    )


def test_multi_round_publish_does_not_copy_timesheets(spark, example):
    with recording_writes() as writes:
        totals_df = publish_sql_tables(
            spark, example.folder, "2020-01-31", "2020-02-01", "2020-02-02"
        )
    tables_from_timesheets = {
        w.table
        for w in writes
        if any("checkin" in scan for scan in find_parquet_scans(w.plan))
    }
    assert tables_from_timesheets == {"fact_timesheets_full", "fact_timesheets_daily"}
    assert len(row_multiset(totals_df, "round_no", "table_name")) == 10
