"""Test full and incremental refreshes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shiftcost import schemas
from shiftcost.errors import MalformedRecordError
from shiftcost.operators.facts import full_fact
from shiftcost.operators.rates import monthly_report
from shiftcost.plans import full_refresh
from shiftcost.plans.full_refresh import ReportStore, refresh_since, run_full_refresh
from tests.support import (
    row_multiset,
    list_data_files,
    create_dataframe,
    find_rewritten_folders,
    stopping_at,
)
from tests.worked_example import TIMESHEETS

EXPECTED_REPORT = [
    ("2020-01", 10, 12_000_000, 31.26, 383_877.16),
    ("2020-01", 20, 10_500_000, 7.5, 1_400_000.0),
    ("2020-02", 10, 12_000_000, 17.0, 705_882.35),
    ("2020-02", 30, 5_000_000, 0.0, None),
    ("2020-02", 40, 7_000_000, None, None),
]


def refresh(example, root, **options) -> ReportStore:
    input_paths = example.path("timesheets"), example.path("employees")
    return run_full_refresh(example.spark, *input_paths, root, **options)


def test_rerun_after_failure_between_writes_matches_worked_example(example, root):
    with stopping_at(full_refresh, "rebuild_report"):
        refresh(example, root)
    store = refresh(example, root)

    expected_hours = {
        1: 8,
        2: 7,
        3: 7.5,
        5: 8.13,
        6: 8.13,
        7: 4,
        8: 4,
        9: 0,
        10: 6,
        11: None,
        12: 9,
    }
    assert row_multiset(
        store.fact.read(), "timesheet_id", "work_hours"
    ) == dict.fromkeys(expected_hours.items(), 1)
    assert row_multiset(store.report.read()) == dict.fromkeys(EXPECTED_REPORT, 1)


@pytest.mark.parametrize("partitioned", [False, True])
def test_report_is_globally_sorted_across_files(example, root, configure, partitioned):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = refresh(example, root, partitioned=partitioned)
    files = sorted(Path(store.report.path).rglob("*.parquet"))
    tables = (pq.ParquetFile(file).read() for file in files)
    branch_ids = [id_ for table in tables for id_ in table["branch_id"].to_pylist()]
    assert len(files) > 1
    assert branch_ids == [row[1] for row in EXPECTED_REPORT]


def test_strict_mode_raises_on_malformed_punch_before_writing(spark, example, root):
    store = refresh(example, root, strict=True)
    files_before = list_data_files(root)
    # The last row is synthetic and has an intentionally malformed checkout.
    invalid_timesheets = create_dataframe(
        spark, schemas.TIMESHEETS, [*TIMESHEETS, (13, 1, "2020-02-03", None, "25:0:0")]
    )
    with pytest.raises(MalformedRecordError, match="timesheet 13"):
        full_refresh.rebuild_fact(
            store, invalid_timesheets, example.employees, strict=True
        )
    assert list_data_files(root) == files_before


def test_late_arriving_shift_rewrites_only_affected_partitions(spark, example, root):
    store = refresh(example, root, partitioned=True)
    files_before = list_data_files(root)
    late_shift = (13, 4, "2020-01-30", "06:00:00", "18:00:00", "2020-03-02 00:00")
    timesheets = create_dataframe(spark, schemas.TIMESHEETS, [*TIMESHEETS, late_shift])

    with stopping_at(store.report, "replace_partitions"):
        refresh_since(store, timesheets, example.employees, "2020-03-01")
    changes = refresh_since(store, timesheets, example.employees, "2020-03-01")

    # Branch 20 has no new shift, but the mean used to impute its missing duration has changed.
    assert row_multiset(
        changes, "branch_id", "change_type", "old_work_hours", "work_hours"
    ) == {
        (20, "update", 7.5, 9.0): 1,
        (30, "insert", None, 12.0): 1,
    }
    assert find_rewritten_folders(root, files_before) == {
        "fact_timesheets_full/date=2020-01-30",
        "hourly_salary_monthly/year_month=2020-01",
    }
    assert refresh_since(store, timesheets, example.employees, "2020-03-01").isEmpty()
    expected_fact = full_fact(timesheets, example.employees)
    assert row_multiset(store.fact.read()) == row_multiset(
        expected_fact, *schemas.FULL_FACT.names
    )
    assert row_multiset(store.report.read()) == row_multiset(
        monthly_report(expected_fact)
    )
