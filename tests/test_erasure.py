"""Test erasure of former employees' data: deletion, retention and crash recovery."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shiftcost import schemas
from shiftcost.errors import InputError
from shiftcost.plans.erasure import RetentionStore
from tests.support import row_multiset, list_data_files, create_dataframe, stopping_at
from tests.worked_example import TIMESHEETS

# The first two employees have resigned, but the second still has a shift after the cutoff date.
EMPLOYEES = [
    (3, 20, 500, None, "2020-01-31"),
    (2, 10, 600, None, "2020-01-31"),
    (1, 10, 700),
]
UNDATED_TIMESHEET = (13, 3, None, "9:0:0", "17:0:0", "2020-02-01 00:00")
CUTOFF_DATE = date(2020, 2, 15)


@pytest.fixture
def store(spark, root) -> RetentionStore:
    retention_store = RetentionStore(spark, root)
    timesheets = create_dataframe(
        spark, schemas.TIMESHEETS, [*TIMESHEETS, UNDATED_TIMESHEET]
    )
    retention_store.fill(
        timesheets, create_dataframe(spark, schemas.EMPLOYEES, EMPLOYEES)
    )
    return retention_store


def read_stored_employee_ids(directory) -> set:
    tables = (
        pq.ParquetFile(file).read() for file in Path(directory).rglob("*.parquet")
    )
    return {row.get("employee_id") for table in tables for row in table.to_pylist()}


def test_erasure_removes_former_employee_from_all_files_and_is_idempotent(store, root):
    report = row_multiset(store.report(), *schemas.MONTHLY_REPORT.names)
    retained_ids = read_stored_employee_ids(root) - {3}
    store.erase(CUTOFF_DATE)
    assert read_stored_employee_ids(root) - {None} == retained_ids
    assert row_multiset(store.report(), *schemas.MONTHLY_REPORT.names) == report

    files_before = list_data_files(root)
    store.erase(CUTOFF_DATE)
    assert list_data_files(root) == files_before
    with pytest.raises(InputError):
        store.fill(store.timesheets.read(), store.employees.read())


@pytest.mark.parametrize(
    "table, step",
    [("fact", "prepare"), ("fact", "replace_partitions"), ("employees", "prepare")],
)
def test_interrupted_erasure_resumes_with_original_cutoff(
    spark, store, root, table, step
):
    with stopping_at(getattr(store, table), step):
        store.erase(CUTOFF_DATE)
    reopened = RetentionStore.open(spark, root)
    reopened.erase(date(2019, 1, 1))

    assert all(
        3 not in read_stored_employee_ids(t.path)
        for t in (store.fact, store.timesheets, store.employees)
    )
    assert row_multiset(reopened.report().filter("branch_id = 20")) == {
        ("2020-01", 20, 500, 7.5, 66.67, 1, 1, 0): 1
    }
