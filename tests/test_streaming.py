"""Tests for streaming jobs: out-of-order input, restarts and results between micro-batches."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.definitions import load_sql_definition
from shiftcost.errors import RunDateError
from shiftcost.operators.joins import estimated_bytes
from shiftcost.sources.tables import InputTables
from shiftcost.streaming.arrival_lag import ArrivalLag
from shiftcost.streaming.attendance_board import AttendanceBoard
from shiftcost.streaming.csv_ingest import CsvIngest
from shiftcost.streaming.daily_increment import DailyIncrement
from shiftcost.streaming.dedup import TimesheetDedup
from shiftcost.streaming.feeds import read_parquet_stream, read_text_stream
from shiftcost.streaming.missing_punches import MissingPunchAlerts
from shiftcost.streaming.monthly_report import MonthlyReport
from shiftcost.streaming.overtime import OvertimeAlerts
from shiftcost.streaming.salary_history import LiveSalaryHistory
from tests.support import (
    SimulatedFailure,
    make_arrow_table,
    assert_same_rows,
    row_multiset,
    list_data_files,
    recording_writes,
    run_duckdb_sql,
)
from tests.worked_example import TIMESHEETS


def seeded_history(data: InputTables, root: str) -> LiveSalaryHistory:
    job = LiveSalaryHistory(data.spark, root)
    if job.result().isEmpty():
        job.history.seed(data.employees)
    return job


SOURCES = {
    "stream_csv_ingest": "timesheet_lines",
    "stream_salary_history": "employee_changes",
}
JOBS = {
    "stream_salary_history": seeded_history,
    "stream_daily_increment": lambda data, root: DailyIncrement(
        data.spark, root, data.employee_export, "2020-03-16"
    ),
    "stream_hourly_salary_monthly": lambda data, root: MonthlyReport(
        data.spark, root, data.employees
    ),
    "stream_branch_daily_hours": lambda data, root: AttendanceBoard(
        data.spark, root, data.employees
    ),
    "stream_csv_ingest": lambda data, root: CsvIngest(data.spark, root),
    "stream_timesheet_dedup": lambda data, root: TimesheetDedup(data.spark, root),
    "stream_missing_punch_alerts": lambda data, root: MissingPunchAlerts(
        data.spark, root
    ),
    "stream_overtime_alerts": lambda data, root: OvertimeAlerts(data.spark, root),
    "stream_arrival_lag": lambda data, root: ArrivalLag(data.spark, root),
}


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def deliver(landing):
    """Return a helper that writes timesheet rows to a new landing file and runs a job on it."""

    def write_and_process(job, rows) -> None:
        file_path = landing / f"{len(list(landing.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(schemas.TIMESHEETS, rows), file_path)
        job.drain(read_parquet_stream(job.spark, str(landing)))

    return write_and_process


def fail_after_batch(process_batch):
    """Wrap a batch handler to fail after processing, so that Spark replays the batch on restart."""

    def process_and_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise SimulatedFailure("stopped before the commit")

    return process_and_fail


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_out_of_order_rows_and_batch_replay(
    spark, awkward_data, landing, root, name
):
    tables = InputTables(spark, awkward_data)
    source_name = SOURCES.get(name, "timesheets")
    unordered_table = pq.read_table(tables.path(source_name))
    stream_df = read_parquet_stream(
        spark, str(landing), getattr(tables, source_name).schema
    )
    midpoint = unordered_table.num_rows // 2

    pq.write_table(unordered_table[:midpoint], landing / "first.parquet")
    JOBS[name](tables, root).drain(stream_df)
    pq.write_table(unordered_table[midpoint:], landing / "second.parquet")
    failing_job = JOBS[name](tables, root)
    failing_job.process = fail_after_batch(failing_job.process)
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        failing_job.drain(stream_df)

    pq.write_table(unordered_table[:0], landing / "empty.parquet")
    restarted_job = JOBS[name](tables, root)
    restarted_job.drain(stream_df)
    assert_same_rows(
        restarted_job.result(), run_duckdb_sql(awkward_data, load_sql_definition(name))
    )


def test_rows_are_deferred_until_run_date_and_undated_rows_are_quarantined(
    spark, example, root, deliver
):
    job = DailyIncrement(spark, root, example.employee_export, "2020-01-31")
    deliver(job, [*TIMESHEETS, (13, 1, None, None, None, "2020-02-01 00:00")])
    assert job.store.fact.partitions() == {date(2020, 1, 30)}
    assert row_multiset(job.undated.read(), "timesheet_id") == {(13,): 1}

    job = DailyIncrement(spark, root, example.employee_export, "2020-02-01")
    deliver(job, [])
    assert ("mtd", "2020-02-01", 31.24) in row_multiset(
        job.result(), "kind", "last_update", "work_hours"
    )
    with pytest.raises(RunDateError):
        deliver(DailyIncrement(spark, root, example.employee_export, "2020-01-31"), [])


def test_report_row_is_deleted_when_its_only_shift_is_reassigned(
    spark, example, root, deliver
):
    job = MonthlyReport(spark, root, example.employees)
    deliver(job, [(1, 1, "2020-01-31", "9:0:0", "17:0:0", "2020-02-01 00:00")])
    assert row_multiset(job.result(), "year_month", "branch_id") == {("2020-01", 10): 1}
    deliver(job, [(1, 3, "2020-02-01", "9:0:0", "17:0:0", "2020-02-02 00:00")])
    assert row_multiset(job.result(), "year_month", "branch_id") == {("2020-02", 20): 1}


def test_aggregates_are_computed_and_partitioned_by_date_in_one_shuffle(
    spark, example, root, deliver
):
    with recording_writes() as writes:
        deliver(MonthlyReport(spark, root, example.employees), TIMESHEETS)
    (plan,) = (write.plan for write in writes if write.table == "corrected_tallies")
    assert plan.split("Join")[0].count("Exchange") == 1


def test_missing_punch_alerts_fire_as_event_time_advances_and_are_revised(
    spark, root, deliver
):
    job = MissingPunchAlerts(spark, root)

    def make_complete_row(timesheet_id: int, received_at: str) -> tuple:
        return timesheet_id, 7, None, "9:0:0", "17:0:0", received_at

    incomplete_rows = [
        (timesheet_id, 7, None, "9:0:0", None, "2020-01-28 12:00")
        for timesheet_id in (1, 2, 3)
    ]
    deliver(job, [*incomplete_rows, make_complete_row(8, "2020-01-31 12:00")])
    assert job.result().isEmpty()
    deliver(job, [make_complete_row(9, "2020-03-01 00:00")])
    assert job.result().count() == 3
    deliver(
        job,
        [
            make_complete_row(1, "2020-01-31 12:00:00"),
            make_complete_row(2, "2020-01-31 12:00:01"),
        ],
    )
    assert row_multiset(job.result(), "timesheet_id", "resolved_at") == {
        (2, "2020-01-31 12:00:01"): 1,
        (3, None): 1,
    }


def test_overtime_alert_is_written_by_batch_that_exceeds_limit(spark, root, deliver):
    job = OvertimeAlerts(spark, root)
    days = [f"2020-02-0{day}" for day in range(3, 7)]
    deliver(
        job,
        [(n, 7, day, "8:0:0", "18:0:0", f"{day} 19:00") for n, day in enumerate(days)],
    )
    assert job.result().isEmpty()
    deliver(job, [(9, 7, "2020-02-09", "8:0:0", "8:0:1", "2020-02-09 09:00")])
    assert row_multiset(job.result()) == {
        (7, "2020-02-03", "2020-02-09 09:00:00", 144_001, 144_001): 1
    }


def test_small_batch_upserts_only_affected_keys(spark, root, deliver):
    job = OvertimeAlerts(spark, root, limit_secs=3600)
    employee_ids = random.Random(7).sample(range(10**15), 5000)
    deliver(
        job,
        [
            (0, id_, "2020-02-03", "8:0:0", "10:0:0", "2020-02-03 11:00")
            for id_ in employee_ids
        ],
    )
    with mock.patch.object(job.alerts, "update", wraps=job.alerts.update) as update_spy:
        deliver(
            job,
            [(0, employee_ids[0], "2020-02-04", "8:0:0", "9:0:0", "2020-02-04 10:00")],
        )
    assert update_spy.called
    assert row_multiset(job.result(), "total_secs") == {(7200,): 4999, (10_800,): 1}


def test_arrival_lag_lists_dates_to_reload(spark, root, deliver):
    job = ArrivalLag(spark, root)
    received_at = "2020-02-03 00:30"
    deliver(job, [(n, 7, f"2020-02-0{n}", None, None, received_at) for n in (1, 2)])
    assert row_multiset(job.reloads.read()) == {
        ("2020-02-01", "2020-02-03 00:00:00"): 1
    }


def test_csv_ingest_preserves_source_line_numbers(spark, landing, root):
    # Synthetic files; the last line of a.csv is intentionally malformed.
    (landing / "a.csv").write_text(
        "header\n1,7,2020-02-01,9:0:0,\n\n2,7,2020-02-30,,\n"
    )
    (landing / "b.csv").write_text("header\n")
    job = CsvIngest(spark, root)
    job.drain(read_text_stream(spark, str(landing), files_per_batch=1))

    assert row_multiset(job.records.read(), "timesheet_id", "checkin", "line_no") == {
        (1, "9:0:0", 2): 1
    }
    assert row_multiset(job.quarantine.read(), "file_name", "line_no", "line_text") == {
        ("a.csv", 4, "2,7,2020-02-30,,"): 1
    }
    assert row_multiset(job.result()) == {
        ("a.csv", 2, 1, 1, "2020-02-01", "2020-02-01"): 1,
        ("b.csv", 1, 0, 0, None, None): 1,
    }


@pytest.fixture(scope="module")
def replays(spark, awkward_data, tmp_path_factory):
    """Replay a multi-file table through each job in three batches, running jobs concurrently."""
    tables = InputTables(spark, awkward_data)

    def run_replay(name: str, work_dir: Path):
        source_df = getattr(tables, SOURCES.get(name, "timesheets"))
        source_df.repartition(7).write.parquet(str(work_dir / "input"))
        input_bytes = estimated_bytes(spark.read.parquet(str(work_dir / "input")))
        job = JOBS[name](tables, str(work_dir / "store"))
        result_df = job.replay(
            str(work_dir / "input"),
            source_df.schema,
            F.col(source_df.columns[0]),
            input_bytes // 3 + 1,
        )
        return result_df.toArrow(), list_data_files(
            work_dir / "store" / "_checkpoints" / job.name / "commits"
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_replay, name, tmp_path_factory.mktemp(name))
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_multi_file_table_is_replayed_in_size_limited_batches(
    replays, awkward_data, name
):
    result_table, committed_batch_ids = replays[name].result()
    assert committed_batch_ids == {"0", "1", "2"}
    assert_same_rows(
        result_table, run_duckdb_sql(awkward_data, load_sql_definition(name))
    )


@pytest.mark.parametrize(
    "name", ["stream_branch_daily_hours", "stream_timesheet_dedup"]
)
def test_deduplication_does_not_depend_on_processing_time(example, root, name):
    plan = (
        JOBS[name](example, root)
        .transform(example.timesheets)
        ._jdf.queryExecution()
        .analyzed()
    )
    assert "current_" not in plan.toString()


def test_late_row_reads_only_its_own_date_partition(spark, example, root, deliver):
    job = DailyIncrement(spark, root, example.employee_export, "2020-02-03")
    deliver(job, TIMESHEETS)
    with mock.patch.object(job.landed, "read", wraps=job.landed.read) as read_spy:
        deliver(job, [(13, 1, "2020-01-31", "9:0:0", "10:0:0", "2020-02-03 00:00")])
    files = [
        file
        for call in read_spy.call_args_list
        for file in job.landed.read(*call.args).inputFiles()
    ]
    assert {file.split("/")[-3] for file in files} == {"date=2020-01-31"}


def test_running_stream_publishes_next_day_without_restart(
    spark, example, landing, root
):
    job = DailyIncrement(
        spark, root, example.employee_export, "2020-01-30", advance=True
    )
    query = job.start(read_parquet_stream(spark, str(landing)), every="0 seconds")
    published_results = []
    try:
        for index, record in enumerate([TIMESHEETS[0], TIMESHEETS[4], TIMESHEETS[6]]):
            pq.write_table(
                make_arrow_table(schemas.TIMESHEETS, [record]), landing / "_hidden"
            )
            (landing / "_hidden").rename(landing / f"{index}.parquet")
            query.processAllAvailable()
            published_results.append(
                set(row_multiset(job.result(), "last_update", "work_hours"))
            )
    finally:
        query.stop()
    assert published_results == [
        set(),
        {("2020-01-31", 8)},
        {("2020-01-31", 8), ("2020-02-01", 16.12)},
    ]


def test_state_is_restored_with_changelog_checkpointing_disabled(spark, root, deliver):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", False
    )
    job = TimesheetDedup(session, root)
    deliver(job, TIMESHEETS[:2])
    deliver(job, TIMESHEETS[1:3])
    assert row_multiset(job.result(), "timesheet_id") == {(1,): 1, (2,): 1, (3,): 1}


def test_running_attendance_board_counts_each_employee_once_per_day(
    spark, example, landing, root
):
    job = AttendanceBoard(spark, root, example.employees)
    query = job.start(read_parquet_stream(spark, str(landing)), every="0 seconds")
    try:
        for index, day in enumerate(["2020-02-03", "2020-02-09", "2020-02-03"]):
            rows = [(index, 1, day, "9:0:0", "17:0:0", "2020-02-10 00:00")]
            staging_path = landing / f"_{index}"
            pq.write_table(make_arrow_table(schemas.TIMESHEETS, rows), staging_path)
            staging_path.rename(landing / f"{index}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert row_multiset(job.result(), "date", "shifts", "employee_count") == {
        ("2020-02-03", 2, 1): 1,
        ("2020-02-09", 1, 1): 1,
    }
