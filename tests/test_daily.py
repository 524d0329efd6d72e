"""Tests for the daily job, backfills and queued date range requests."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shiftcost import schemas
from shiftcost.errors import MalformedRecordError, RunDateError
from shiftcost.operators.snapshots import LAST_30_DAYS, MONTH_TO_DATE
from shiftcost.periods import DateRange
from shiftcost.plans import daily, requested_ranges, restatement, verification
from shiftcost.plans.daily import (
    DailyStore,
    load_work_dates,
    run_backfill,
    run_daily,
    run_daily_job,
)
from shiftcost.plans.requested_ranges import run_requests
from shiftcost.plans.restatement import restate_since
from shiftcost.plans.verification import faulty_dates, repair_store, verify_fact
from shiftcost.sources.tables import InputTables
from tests.support import (
    row_multiset,
    list_data_files,
    create_dataframe,
    find_rewritten_folders,
    stopping_at,
)
from tests.worked_example import TIMESHEETS, write_example


def get_daily_job_args(example, root):
    return (
        example.spark,
        example.path("timesheets"),
        example.path("employee_export"),
        root,
    )


def assert_same_store(actual: DailyStore, expected: DailyStore) -> None:
    assert row_multiset(actual.fact.read()) == row_multiset(expected.fact.read())
    assert row_multiset(actual.snapshots()) == row_multiset(expected.snapshots())


def test_backfill_matches_hand_calculated_results(example, root):
    store = run_backfill(*get_daily_job_args(example, root), "2020-01-31", "2020-03-01")

    assert row_multiset(
        store.fact.read().filter("month = 1"), "timesheet_id", "work_hours"
    ) == {
        (1, 8.0): 1,
        (2, 7.0): 1,
        (3, 5.33): 2,
        (4, 1.0): 1,
        (5, 8.12): 1,
        (6, 8.12): 1,
    }
    month_end_df = store.histories[MONTH_TO_DATE].read(
        {date(2020, 2, 1), date(2020, 3, 1)}
    )
    assert sorted(row_multiset(month_end_df).elements()) == [
        (2020, 1, 10, 12_000_000, 31.24, 384_122.92, "2020-02-01"),
        (2020, 1, 20, 23_500_000, 10.66, 2_204_502.81, "2020-02-01"),
        (2020, 2, 10, 12_000_000, 17.0, 705_882.35, "2020-03-01"),
        (2020, 2, 30, 5_000_000, 0.0, None, "2020-03-01"),
        (2020, 2, 40, 7_000_000, 0.0, None, "2020-03-01"),
    ]
    assert sorted(
        row_multiset(store.histories[LAST_30_DAYS].read({date(2020, 3, 1)})).elements()
    ) == [
        ("2020-01-31", "2020-02-29", 10, 12_000_000, 33.24, 361_010.83, "2020-03-01"),
        ("2020-01-31", "2020-02-29", 30, 5_000_000, 0.0, None, "2020-03-01"),
        ("2020-01-31", "2020-02-29", 40, 7_000_000, 0.0, None, "2020-03-01"),
    ]


def test_backfills_match_daily_runs_and_write_only_their_range(example, root, tmp_path):
    for run_date in DateRange.parse("2020-02-01", "2020-02-04"):
        expected_store = run_daily(
            *get_daily_job_args(example, str(tmp_path / "day_by_day")), run_date
        )

    run_backfill(*get_daily_job_args(example, root), "2020-02-01", "2020-02-02")
    files_before = list_data_files(root)
    with stopping_at(daily, "store_snapshots"):
        run_backfill(*get_daily_job_args(example, root), "2020-02-03", "2020-02-04")
    store = run_backfill(*get_daily_job_args(example, root), "2020-02-03", "2020-02-04")

    assert_same_store(store, expected_store)
    assert files_before < list_data_files(root)
    # 3 February has no shifts, but the next day's run still publishes a snapshot.
    assert ("mtd", "2020-02-04") in row_multiset(
        store.snapshots(), "kind", "last_update"
    )


def test_rerun_completes_interrupted_run_and_overwrites_only_its_partitions(
    spark, example, root
):
    run_daily(*get_daily_job_args(example, root), "2020-01-31")
    files_before = list_data_files(root)
    with stopping_at(daily, "publish_snapshots"):
        run_daily(*get_daily_job_args(example, root), "2020-02-01")
    store = run_daily(*get_daily_job_args(example, root), "2020-02-01")

    assert store.fact.read().count() == 7
    assert ("mtd", 31.24) in row_multiset(store.snapshots(), "kind", "work_hours")
    assert find_rewritten_folders(root, files_before) == {
        "fact_timesheets_daily/date=2020-01-31",
        "hourly_salary_mtd/last_update=2020-02-01",
        "hourly_salary_l30d/last_update=2020-02-01",
    }

    run_daily_job(
        store,
        create_dataframe(spark, schemas.TIMESHEETS, []),
        example.employee_export,
        date(2020, 1, 31),
    )
    assert row_multiset(store.fact.read(), "date") == {("2020-01-31",): 2}
    assert set(row_multiset(store.snapshots(), "last_update")) == {("2020-02-01",)}


def test_invalid_dates_are_rejected_before_any_write(example, root):
    with pytest.raises(RunDateError):
        run_daily(*get_daily_job_args(example, root), "2020-02-30")
    with pytest.raises(RunDateError):
        run_backfill(*get_daily_job_args(example, root), "2020-02-02", "2020-02-01")
    assert not Path(root).exists()


def test_strict_mode_validates_only_dates_being_loaded(spark, example, root):
    store = DailyStore(spark, root)
    # Synthetic row with a deliberately malformed checkin.
    malformed_df = create_dataframe(
        spark, schemas.TIMESHEETS, [(1, 1, "2020-01-30", "9:00", "17:00:00")]
    )
    load_work_dates(
        store, malformed_df, example.employee_export, {date(2020, 1, 29)}, strict=True
    )
    with pytest.raises(MalformedRecordError):
        load_work_dates(
            store,
            malformed_df,
            example.employee_export,
            {date(2020, 1, 30)},
            strict=True,
        )
    assert not store.fact.partitions()


def test_restarted_queue_matches_sequential_daily_runs(spark, example, root, tmp_path):
    inputs = example.timesheets, example.employee_export
    requests = [
        (1, "2020-02-02", "2020-02-03"),
        (2, "2020-02-03", "2020-02-01"),
        (3, "2020-01-31", "2020-2-2"),
        (4, "soon", None),
    ]
    expected_store = DailyStore(spark, str(tmp_path / "one_by_one"))
    store = DailyStore(spark, root)
    for target_store in (expected_store, store):
        load_work_dates(target_store, *inputs, {date(2020, 1, 30)})
    for _, start, end in (requests[0], requests[2]):
        for run_date in DateRange.parse(start, end):
            run_daily_job(expected_store, *inputs, run_date)

    requests_df = create_dataframe(spark, schemas.RUN_REQUESTS, requests)
    with stopping_at(requested_ranges, "store_snapshots"):
        run_requests(store, requests_df, *inputs)
    rejected_df = run_requests(store, requests_df, *inputs)

    assert_same_store(store, expected_store)
    assert row_multiset(rejected_df, "request_id", "reason") == {
        (2, "end_before_start"): 1,
        (4, "bad_date"): 1,
    }


def test_restatement_matches_fresh_backfill_and_rewrites_only_affected_partitions(
    spark, example, root, tmp_path
):
    date_range = "2020-01-31", "2020-02-03"
    store = run_backfill(*get_daily_job_args(example, root), *date_range)
    files_before = list_data_files(root)
    late_row = (13, 5, "2020-02-01", "09:00:00", "11:00:00", "2020-03-05 00:00")
    updated_inputs = InputTables(
        spark, write_example(tmp_path / "now", [*TIMESHEETS, late_row])
    )
    args = (
        store,
        updated_inputs.timesheets,
        updated_inputs.employee_export,
        DateRange.parse(*date_range),
        "2020-03-01",
    )
    with stopping_at(restatement, "write_snapshots"):
        restate_since(*args)

    assert set(
        row_multiset(restate_since(*args), "last_update", "branch_id", "monthly_salary")
    ) == {
        ("2020-02-02", 10, 15_000_000),
        ("2020-02-03", 10, 15_000_000),
        ("2020-02-02", 10, 21_000_000),
        ("2020-02-03", 10, 21_000_000),
    }
    rewritten = {
        folder.split("/")[1] for folder in find_rewritten_folders(root, files_before)
    }
    assert rewritten == {
        "date=2020-02-01",
        "last_update=2020-02-02",
        "last_update=2020-02-03",
    }
    assert_same_store(
        store,
        run_backfill(
            *get_daily_job_args(updated_inputs, str(tmp_path / "fresh")), *date_range
        ),
    )


def test_very_wide_date_range_scales_with_shift_count(spark, example, root, tmp_path):
    date_range = "1020-01-01", "9020-01-01"
    store = DailyStore(spark, root)
    requests_df = create_dataframe(spark, schemas.RUN_REQUESTS, [(1, *date_range)])
    run_requests(store, requests_df, example.timesheets, example.employee_export)
    assert_same_store(
        store,
        run_backfill(
            *get_daily_job_args(example, str(tmp_path / "filled")), *date_range
        ),
    )
    assert len(store.histories[LAST_30_DAYS].partitions()) == 60


def test_loads_shift_dated_in_gregorian_cutover_gap(spark, root, tmp_path):
    mistyped_row = (1, 1, "1582-10-10", "09:00:00", "17:00:00", "2020-01-30 18:00")
    inputs = InputTables(spark, write_example(tmp_path / "mistyped", [mistyped_row]))
    snapshot_columns = "kind", "last_update", "date_end", "work_hours"
    expected = {(kind, "1582-10-11", "1582-10-10", 8.0): 1 for kind in ("mtd", "l30d")}
    daily_store = run_daily(*get_daily_job_args(inputs, root), "1582-10-11")
    assert row_multiset(daily_store.snapshots(), *snapshot_columns) == expected
    backfill_store = run_backfill(
        *get_daily_job_args(inputs, str(tmp_path / "range")), "1582-10-08", "1582-10-11"
    )
    assert row_multiset(backfill_store.snapshots(), *snapshot_columns) == expected


def test_verify_detects_each_mismatch_type_and_repair_matches_fresh_backfill(
    spark, example, root, tmp_path
):
    date_range = DateRange.parse("2020-01-31", "2020-03-01")
    store = run_backfill(
        *get_daily_job_args(example, root), date_range.first, "2020-02-03"
    )
    files_before = list_data_files(store.fact.path)
    # Swap one shift's checkin and checkout (row count and hours are unchanged) and drop another.
    swapped_row = (3, 3, "2020-01-30", None, "08:00:00", "2020-01-30 18:00")
    rows = [swapped_row, *(row for row in TIMESHEETS if row[0] not in (3, 11))]
    updated_inputs = InputTables(spark, write_example(tmp_path / "now", rows))
    args = store, updated_inputs.timesheets, updated_inputs.employee_export, date_range
    assert dict(row_multiset(verify_fact(*args), "date", "status").keys()) == {
        "2020-01-30": "stale",
        "2020-01-31": "current",
        "2020-02-01": "current",
        "2020-02-02": "surplus",
        "2020-02-29": "missing",
    }

    with stopping_at(verification, "restate_snapshots"):
        repair_store(*args)
    repair_store(*args)
    assert faulty_dates(*args).isEmpty()
    assert len(find_rewritten_folders(store.fact.path, files_before)) == 3
    expected_store = run_backfill(
        *get_daily_job_args(updated_inputs, str(tmp_path / "fresh")),
        date_range.first,
        date_range.last,
    )
    assert_same_store(store, expected_store)


@pytest.mark.parametrize("windows", [[LAST_30_DAYS], [MONTH_TO_DATE, LAST_30_DAYS]])
def test_snapshot_is_written_sorted_by_branch_id(spark, awkward_data, root, windows):
    inputs = InputTables(spark, awkward_data)
    store = DailyStore(spark, root)
    run_date = date(2020, 2, 11)
    load_work_dates(
        store,
        inputs.timesheets,
        inputs.employee_export,
        LAST_30_DAYS.work_dates(run_date),
    )
    daily.publish_snapshots(store, run_date, windows)
    for window in windows:
        files = sorted(Path(store.histories[window].path).rglob("part-*"))
        branch_ids = [
            id_
            for file in files
            for id_ in pq.read_table(file)["branch_id"].to_pylist()
        ]
        assert len(branch_ids) > 5
        assert branch_ids == sorted(branch_ids)
