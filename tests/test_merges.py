"""Test merges into the current timesheets table and the personnel tables."""

import random

import pytest
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.definitions import load_sql_definition
from shiftcost.errors import MalformedRecordError
from shiftcost.plans.current_timesheets import CurrentTimesheets
from shiftcost.plans.full_refresh import run_full_refresh
from shiftcost.plans.personnel import (
    DeduplicatedExport,
    CurrentEmployees,
    KeyedEmployees,
    SalaryHistory,
    split_change_log,
)
from shiftcost.sources.scratch import materialize
from shiftcost.sources.tables import InputTables
from tests.support import (
    assert_same_rows,
    row_multiset,
    list_data_files,
    create_dataframe,
    recording_writes,
    find_rewritten_folders,
    run_duckdb_sql,
    stopping_at,
)


def test_date_correction_moves_record_to_new_partition(spark, root):
    initial_rows = [
        (1, 1, "2020-01-31", "9:0:0", "17:0:0", "2020-02-01 00:00"),
        (2, 1, "2020-03-01", "9:0:0", "17:0:0", "2020-03-02 00:00"),
    ]
    correction = (1, 1, "2020-02-01", None, "later", "2020-02-05 00:00:00")
    current = CurrentTimesheets(spark, root)
    current.merge(create_dataframe(spark, schemas.TIMESHEETS, initial_rows))
    files_before = list_data_files(current.table.path)

    with stopping_at(current.table, "replace_partitions"):
        current.merge(create_dataframe(spark, schemas.TIMESHEETS, [correction]))
    current = CurrentTimesheets(spark, root)
    current.merge(
        create_dataframe(spark, schemas.TIMESHEETS, [correction, initial_rows[0]])
    )

    assert row_multiset(current.read().filter("timesheet_id = 1")) == {correction: 1}
    assert find_rewritten_folders(current.table.path, files_before) == {
        "date=2020-01-31",
        "date=2020-02-01",
    }


def test_small_merge_does_not_shuffle_unchanged_records(spark, root):
    ids = random.Random(8).sample(range(10**15), 9000)
    rows = [(id_, 1, "2020-01-31", "9:0:0", None, "2020-02-01 00:00") for id_ in ids]
    newer_version = (ids[0], 1, "2020-01-31", "9:0:0", "17:0:0", "2020-02-02 00:00")
    stale_version = (ids[1], 1, "2020-01-31", "9:0:0", "18:0:0", "2020-01-31 00:00")
    current = CurrentTimesheets(spark, root)
    current.merge(create_dataframe(spark, schemas.TIMESHEETS, rows))

    updates = materialize(
        create_dataframe(
            spark, schemas.TIMESHEETS, [newer_version, stale_version]
        ).coalesce(1)
    )
    with recording_writes() as writes:
        current.merge(updates)
    assert "LeftAnti" in writes[-1].plan
    assert row_multiset(current.read(), "checkout") == {(None,): 8999, ("17:0:0",): 1}


def test_single_row_merge_writes_affected_partition_once(spark, root):
    rows = [
        (n, 1, f"2020-01-{n % 30 + 1:02}", None, None, "2020-02-01 00:00")
        for n in range(300)
    ]
    current = CurrentTimesheets(spark, root)
    current.merge(create_dataframe(spark, schemas.TIMESHEETS, rows))
    with recording_writes() as writes:
        current.merge(
            create_dataframe(
                spark, schemas.TIMESHEETS, [(*rows[0][:5], "2020-02-02 00:00")]
            )
        )
    assert [(w.table, w.rows) for w in writes if w.rows > 1] == [
        ("current_timesheets", 10)
    ]


def test_new_records_are_logged_once_and_copied_to_table_without_shuffle(spark, root):
    rows = [
        (n, None, f"2020-01-0{n % 3 + 1}", None, None, "2020-02-01 00:00")
        for n in range(30)
    ]
    current = CurrentTimesheets(spark, root)
    with recording_writes() as writes:
        current.merge(create_dataframe(spark, schemas.TIMESHEETS, rows))
    assert [w.table for w in writes if w.rows] == [
        "timesheet_versions",
        "current_timesheets",
    ]
    assert "REBALANCE" not in writes[-1].plan

    log_files = list_data_files(current.log.table.path)
    assert len(current.merge(create_dataframe(spark, schemas.TIMESHEETS, rows))) == 3
    assert list_data_files(current.log.table.path) == log_files


@pytest.mark.parametrize("kind", [CurrentEmployees, SalaryHistory])
def test_single_change_writes_only_affected_employee(spark, root, kind):
    table = kind(spark, root, buckets=2)
    table.seed(
        create_dataframe(
            spark, schemas.EMPLOYEES, [(id_, 10, 500) for id_ in range(100)]
        )
    )
    files_before = list_data_files(root)
    with recording_writes() as writes:
        table.apply(
            create_dataframe(
                spark, schemas.EMPLOYEE_CHANGES, [(1, 7, "2020-03-01", False, 10, 600)]
            )
        )
    assert max(write.rows for write in writes) == 1
    assert files_before <= list_data_files(root)
    assert row_multiset(table.publish().filter("salary = 600"), "employee_id") == {
        (7,): 1
    }


def test_refresh_from_current_employees_excludes_deleted_employees(
    spark, example, root
):
    employees = CurrentEmployees(spark, root)
    employees.seed(example.employees)
    employees.apply(
        create_dataframe(
            spark, schemas.EMPLOYEE_CHANGES, [(1, 1, "2020-03-01", True, 10, 1)]
        )
    )
    employees.publish()
    store = run_full_refresh(
        spark, example.path("timesheets"), f"{root}/current_employees", root
    )
    assert set(row_multiset(store.fact.read(), "employee_id")) == {
        (2,),
        (3,),
        (4,),
        (6,),
        (7,),
    }


def test_applying_change_log_is_order_independent_and_idempotent(
    spark, awkward_data, root
):
    data = InputTables(spark, awkward_data)
    employees = CurrentEmployees(spark, root, buckets=3)
    employees.seed(data.employees)
    for batch in [
        *reversed(split_change_log(data.employee_changes, 2)),
        data.employee_changes,
    ]:
        employees.apply(batch)

    assert_same_rows(
        employees.read(),
        run_duckdb_sql(awkward_data, load_sql_definition("employees_upsert")),
    )
    undated = data.employee_changes.filter(F.col("effective_date").isNull())
    assert (
        row_multiset(employees.undated.read())
        == dict.fromkeys(row_multiset(undated), 1)
        != {}
    )


def test_backdated_change_updates_salary_history_periods(spark, root):
    history = SalaryHistory(spark, root, buckets=1)
    history.seed(
        create_dataframe(spark, schemas.EMPLOYEES, [(1, 10, 500), (2, 10, 700)])
    )
    same_salary_update = (1, 1, "2020-03-01", False, 10, 500)
    backdated_raise = (2, 1, "2020-01-01", False, 10, 600)
    for change in (same_salary_update, backdated_raise):
        with stopping_at(history.revisions, "append"):
            history.apply(create_dataframe(spark, schemas.EMPLOYEE_CHANGES, [change]))
        history.apply(create_dataframe(spark, schemas.EMPLOYEE_CHANGES, [change]))

    assert sorted(row_multiset(history.read()).elements()) == [
        (1, 1, 10, 500, None, "2020-01-01"),
        (1, 2, 10, 600, "2020-01-01", "2020-03-01"),
        (1, 3, 10, 500, "2020-03-01", None),
        (2, 1, 10, 700, None, None),
    ]


@pytest.mark.parametrize("step", ["prepare", "replace_partitions"])
def test_batch_load_is_atomic_and_idempotent_and_records_rejection_reasons(
    spark, root, step
):
    batches = {1: [1, 2], 2: [3, None], 3: [4, 4], 4: [2, 5], 5: [5, 6], 6: [6, 7]}
    rows = [(batch, id_) for batch, ids in batches.items() for id_ in ids]
    table = KeyedEmployees(spark, root)
    table.create(create_dataframe(spark, schemas.EMPLOYEES, [(1,)]))
    with stopping_at(table.table, step):
        table.load(create_dataframe(spark, schemas.EMPLOYEE_BATCHES, rows))
    assert table.read().count() == 1

    table = KeyedEmployees(spark, root)
    table.load(create_dataframe(spark, schemas.EMPLOYEE_BATCHES, rows))
    expected = {(1, None): 1, (2, 4): 1, (5, 4): 1, (6, 6): 1, (7, 6): 1}
    assert row_multiset(table.read(), "employee_id", "batch_id") == expected
    assert row_multiset(table.rejected.read(), "batch_id", "reason") == {
        (1, "employee_id already stored"): 2,
        (2, "null employee_id"): 2,
        (3, "employee_id repeated within the batch"): 2,
        (5, "employee_id stored by an earlier batch"): 2,
    }
    files_before = list_data_files(root)
    table.load(create_dataframe(spark, schemas.EMPLOYEE_BATCHES, rows))
    assert list_data_files(root) == files_before


def test_initial_load_rejects_duplicate_keys(spark, root):
    with pytest.raises(MalformedRecordError):
        KeyedEmployees(spark, root).create(
            create_dataframe(spark, schemas.EMPLOYEES, [(1,), (1,)])
        )


def test_deduplication_retains_or_reports_every_export_row(spark, example, root):
    export = [
        (1, 10, None),
        (1, 20, 500),
        (1, 20, 500),
        (1, None, 500),
        (2, 10, 9),
        (None, 10, 1),
    ]
    deduplicated = DeduplicatedExport(spark, root)
    deduplicated.rebuild(
        create_dataframe(spark, schemas.EMPLOYEES, export), example.timesheets
    )

    assert row_multiset(deduplicated.keyed.read().drop("join_date", "resign_date")) == {
        (1, 20, 500, 4, 3, 12): 1,
        (2, 10, 9, 1, 1, 0): 1,
    }
    assert row_multiset(
        deduplicated.conflicts.read().drop("join_date", "resign_date")
    ) == {
        (1, 10, None, 1, "differs from the kept row"): 1,
        (1, None, 500, 1, "differs from the kept row"): 1,
        (1, 20, 500, 1, "copy of the kept row"): 1,
        (None, 10, 1, 1, "no employee id"): 1,
    }
