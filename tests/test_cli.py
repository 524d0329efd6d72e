"""End-to-end tests for every CLI command, from argument parsing to readable Parquet output."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shiftcost.catalog import discover_all_queries
from shiftcost.cli import COMMANDS, main

DAILY_ARGS = (
    "--timesheets {timesheets} --employee-export {employee_export} --output {out}"
)
FULL_REFRESH_ARGS = "--timesheets {timesheets} --employees {employees} --output {out}"
DATE_RANGE_ARGS = "--start 2020-02-02 --end 2020-02-03"
CHANGES_ARGS = "--changes {employee_changes} --initial {employees} --output {out}"
FEED_ARGS = "--feed {timesheets} --output {out}"

# Maps each output table to the commands that must populate it when run in order.
SCENARIOS = {
    "hourly_salary_monthly": [
        f"full-refresh {FULL_REFRESH_ARGS} --partitioned",
        f"refresh {FULL_REFRESH_ARGS} --since 2020-04-01",
    ],
    "hourly_salary_mtd": [
        f"daily {DAILY_ARGS} --run-date 2020-02-02",
        "register --store {out}",
    ],
    "hourly_salary_l30d": [
        f"backfill {DAILY_ARGS} {DATE_RANGE_ARGS}",
        f"restate {DAILY_ARGS} {DATE_RANGE_ARGS} --since 2020-02-03",
        f"verify {DAILY_ARGS} {DATE_RANGE_ARGS} --repair",
        f"export-csv --store {{out}} --output {{out}}/csv {DATE_RANGE_ARGS}",
    ],
    "rejected_requests": [f"run-requests --requests {{run_requests}} {DAILY_ARGS}"],
    "quarantined_timesheets": [
        f"csv-job --timesheet-folder {{csv}} --employee-folder {{csv}} --output {{out}} {DATE_RANGE_ARGS}"
    ],
    "imported_timesheets": ["import-timesheets --folder {csv} --output {out}"],
    "imported_employees": ["import-employees --folder {csv} --output {out}"],
    "current_timesheets": ["merge-timesheets --timesheets {timesheets} --output {out}"],
    "keyed_employees": ["load-employees --batches {employee_batches} --output {out}"],
    "current_employees": [f"merge-employees {CHANGES_ARGS}"],
    "salary_log": [f"salary-history {CHANGES_ARGS}"],
    "keyed_export": [
        f"clean-export {DAILY_ARGS}",
        "daily --timesheets {timesheets} --employee-export {out}/keyed_export --output {out} "
        "--run-date 2020-02-02",
        "csv-daily --timesheet-folder {csv} --employee-table {out}/keyed_export --store {out} "
        "--output {out}/csv --run-date 2020-02-02",
    ],
    "totals": [
        f"full-refresh {FULL_REFRESH_ARGS} --database published",
        f"daily {DAILY_ARGS} --run-date 2020-02-02 --database published",
        "control-totals --database published --save {out}/totals",
    ],
    "fact_timesheets_full": [
        "retain --timesheets {timesheets} --employees {employees} --store {out}",
        "erase-leavers --store {out} --cut-off 2020-04-01",
    ],
    "filled": [
        "train-durations --timesheets {timesheets} --model {out}",
        "fill-durations --timesheets {timesheets} --model {out} --save {out}/filled",
    ],
    "pattern_centres": [
        "find-patterns --timesheets {timesheets} --output {out} --clusters 2"
    ],
    "fact_timesheets_daily": [
        f"stream-daily {FEED_ARGS} --employee-export {{employee_export}} --as-of 2019-08-01"
    ],
    "hourly_salary_corrected": [
        f"stream-monthly {FEED_ARGS} --employees {{employees}}"
    ],
    "attendance_board": [f"stream-board {FEED_ARGS} --employees {{employees}}"],
    "distinct_timesheets": [f"stream-dedup {FEED_ARGS}"],
    "missing_punch_cases": [f"stream-missing-punches {FEED_ARGS}"],
    "overtime_alerts": [f"stream-overtime {FEED_ARGS}"],
    "arrivals_by_hour": [f"stream-arrivals {FEED_ARGS}"],
    "file_ledger": ["stream-csv --feed {csv} --output {out}"],
    "salary_history": [
        "stream-salary-history --feed {employee_changes} --output {out}"
    ],
    "rates": [
        "query hourly_salary_trailing_windows --data-dir {all} --lengths 2 3 --save {out}/rates"
    ],
}


@pytest.fixture(scope="module")
def locations(awkward_data, tmp_path_factory) -> dict[str, Path]:
    """Copy each input table to its own directory so it can also serve as a streaming source."""
    input_dirs = {"all": Path(awkward_data), "csv": tmp_path_factory.mktemp("csv")}
    for file in Path(awkward_data).glob("*.parquet"):
        input_dirs[file.stem] = tmp_path_factory.mktemp(file.stem)
        shutil.copy(file, input_dirs[file.stem])
    # Synthetic file with one timesheet row and one employee row, so each import rejects one.
    (input_dirs["csv"] / "mixed.csv").write_text(
        "header\n1,7,2020-02-01,9:0:0,17:0:0\n7,1,500,,\n"
    )
    return input_dirs


@pytest.fixture(scope="module")
def runs(spark, locations, tmp_path_factory):
    def run_scenario(commands: list[str], output_dir: Path) -> Path:
        for line in commands:
            assert (
                main([arg.format(out=output_dir, **locations) for arg in line.split()])
                == 0
            )
        return output_dir

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            output: pool.submit(run_scenario, commands, tmp_path_factory.mktemp("out"))
            for output, commands in SCENARIOS.items()
        }


@pytest.mark.parametrize("output", SCENARIOS)
def test_commands_write_non_empty_output(spark, runs, output):
    assert not spark.read.parquet(str(runs[output].result() / output)).isEmpty()


def test_every_command_has_a_scenario():
    covered_commands = {
        line.split()[0] for commands in SCENARIOS.values() for line in commands
    }
    assert covered_commands == {*COMMANDS, "query"}


def test_invalid_date_range_reports_error_and_writes_nothing(
    spark, locations, root, capsys
):
    line = f"backfill {DAILY_ARGS} --start 2020-02-03 --end 2020-02-02"
    assert main([arg.format(out=root, **locations) for arg in line.split()]) == 2
    assert "before its start" in capsys.readouterr().err
    assert not Path(root).exists()


@pytest.mark.parametrize(
    "line",
    [
        f"export-csv --store {{out}}/mistyped --output {{out}}/csv {DATE_RANGE_ARGS}",
        "fill-durations --timesheets {timesheets} --model {out}/mistyped",
        f"verify {DAILY_ARGS} {DATE_RANGE_ARGS}",
        f"refresh {FULL_REFRESH_ARGS} --since 2020-04-01",
        "erase-leavers --store {out} --cut-off 2020-01-01",
        "full-refresh --timesheets {out}/mistyped --employees {employees} --output {out}",
        "load-employees --batches mistyped --initial {employees} --output {out}",
        "csv-daily --timesheet-folder {csv} --employee-folder {out}/mistyped --store {out} "
        "--output {out}/csv --run-date 2020-02-02",
    ],
)
def test_missing_input_fails_before_any_write(spark, locations, root, line):
    assert main([arg.format(out=root, **locations) for arg in line.split()]) == 2
    assert not Path(root).exists()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in discover_all_queries() if f"- `{name}`: " not in query_docs
    ] == []
