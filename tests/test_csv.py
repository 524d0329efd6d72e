"""Tests for CSV import and export. All data is synthetic, and some is deliberately malformed."""

import csv
from datetime import date
from pathlib import Path

import pytest
from hypothesis import example as explicit
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftcost.cli import main
from shiftcost.errors import MalformedRecordError
from shiftcost.periods import DateRange
from shiftcost.plans.csv_jobs import CsvImport, DailyCsvOutputs, run_csv_job
from shiftcost.plans.daily import run_backfill
from shiftcost.schemas import BIGINT, DATE, DOUBLE, STRING, columns
from shiftcost.sources.csv_input import TIMESHEET_LAYOUT, read_lines
from shiftcost.sources.csv_output import CsvExport
from shiftcost.sources.scratch import materialize
from tests.support import row_multiset, list_data_files, create_dataframe
from tests.worked_example import EMPLOYEE_EXPORT, TIMESHEETS

NOTES_SCHEMA = columns(id=BIGINT, note=STRING, day=DATE, amount=DOUBLE)
NEW_YEAR_RANGE = DateRange.parse("2020-01-01", "2020-01-02")


def write_csv_file(
    path: Path, header: str, records, num_columns: int = 5, damaged: str = ""
) -> str:
    padded = ([*record, None, None][:num_columns] for record in records)
    lines = (
        ",".join("" if value is None else str(value) for value in row) for row in padded
    )
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\r\n".join([header, *lines, damaged]), encoding="utf-8-sig", newline=""
    )
    return str(path.parent)


def export_notes(spark, root, rows, run_dates=NEW_YEAR_RANGE, **options) -> CsvExport:
    export = CsvExport(spark, str(root), "notes", NOTES_SCHEMA, **options)
    export.write(
        materialize(create_dataframe(spark, NOTES_SCHEMA, rows)),
        F.col("day"),
        run_dates,
    )
    return export


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "300")
    names = "a.csv", "b c.csv", "d+e%41.csv"
    files = {name: [f"{name} {n}" * (n % 3) for n in range(200)] for name in names}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    lines_df = read_lines(spark, str(tmp_path))
    assert row_multiset(lines_df, "file_name", "line_no", "line_text") == {
        (name, line_no, line): 1
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    }


def test_strict_import_reports_malformed_line_and_writes_nothing(spark, tmp_path, root):
    input_dir = write_csv_file(
        tmp_path / "in" / "week.csv", "header", TIMESHEETS[:2], damaged="3,x,,,"
    )
    importer = CsvImport(spark, root, TIMESHEET_LAYOUT)
    with pytest.raises(MalformedRecordError, match="week.csv, line 4: employee_id"):
        importer.load(read_lines(spark, input_dir), strict=True)
    assert not list_data_files(importer.records.path) | list_data_files(
        importer.quarantine.path
    )


def test_export_quotes_only_text_and_writes_header_for_empty_runs(spark, tmp_path):
    export_notes(
        spark, tmp_path, [(1, 'a "b"', "2020-01-01", 8.5), (2, None, "2020-01-03")]
    )
    header = '"id","note","day","amount"\n'
    output_dir = tmp_path / "notes"
    assert {
        name.split("/")[0]: (output_dir / name).read_text()
        for name in list_data_files(output_dir)
    } == {
        "run_key=20200101": header + '1,"a ""b""","2020-01-01",8.5\n',
        "run_key=20200102": header,
    }


def test_rerun_overwrites_only_its_own_partitions(spark, tmp_path):
    export_notes(spark, tmp_path, [(1, "old", "2020-01-01"), (2, "old", "2020-01-02")])
    export = export_notes(
        spark, tmp_path, [], DateRange(date(2020, 1, 2), date(2020, 1, 2))
    )
    assert row_multiset(export.read(), "run_key", "id") == {("20200101", 1): 1}


def test_large_partition_of_duplicates_is_split_evenly_into_files_with_headers(
    spark, tmp_path
):
    export = export_notes(
        spark, tmp_path, [(1, "copy", "2020-01-01")] * 600, rows_per_file=100
    )
    files = (tmp_path / "notes" / "run_key=20200101").glob("part-*")
    rows_by_file = [
        list(csv.DictReader(file.read_text().splitlines())) for file in files
    ]
    assert len(rows_by_file) == 6
    assert all(80 <= len(rows) <= 120 for rows in rows_by_file)
    assert {row["note"] for rows in rows_by_file for row in rows} == {"copy"}
    assert export.read().count() == 600


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(' \t\r\n\0",\\#aé０😀', min_size=1, max_size=6), min_size=150))
@explicit(['"', '""', "\r", "\r\n", "\n\n", " ", "\\", '\\"', "null", "x" * 50_000])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, notes):
    rows = [(n, note, "2020-01-01", 123_456_789.01) for n, note in enumerate(notes)]
    export = export_notes(spark, tmp_path_factory.mktemp("notes"), rows)
    assert row_multiset(export.read(), *NOTES_SCHEMA.names) == dict.fromkeys(rows, 1)


def test_csv_job_matches_exported_backfill(spark, example, tmp_path, root):
    write_csv_file(tmp_path / "shifts" / "a.csv", "header", TIMESHEETS[::2])
    timesheet_dir = write_csv_file(
        tmp_path / "shifts" / "b.csv", "header", TIMESHEETS[1::2], damaged="1;2;3"
    )
    employee_dir = write_csv_file(
        tmp_path / "staff" / "all.csv", '"employe_id"', EMPLOYEE_EXPORT
    )
    date_range = "2020-01-31", "2020-02-04"
    for _ in range(2):
        outputs = run_csv_job(spark, timesheet_dir, employee_dir, root, *date_range)

    input_paths = example.path("timesheets"), example.path("employee_export")
    store = run_backfill(spark, *input_paths, str(tmp_path / "tables"), *date_range)
    exported = DailyCsvOutputs(spark, str(tmp_path / "exported"))
    exported.export(store, DateRange.parse(*date_range))

    assert row_multiset(outputs.fact.read()) == row_multiset(exported.fact.read())
    assert row_multiset(outputs.fact.read().drop("run_key")) == row_multiset(
        store.fact.read()
    )
    assert (
        row_multiset(outputs.snapshots())
        == row_multiset(exported.snapshots())
        == row_multiset(store.snapshots())
    )
    quarantine_df = CsvImport(spark, root, TIMESHEET_LAYOUT).quarantine.read()
    assert row_multiset(quarantine_df, "file_name", "line_no", "line_text") == {
        ("b.csv", 8, "1;2;3"): 1
    }


def test_daily_csv_runs_match_single_job_over_same_range(spark, tmp_path, root):
    timesheet_dir = write_csv_file(tmp_path / "shifts" / "a.csv", "header", TIMESHEETS)
    employee_dir = write_csv_file(
        tmp_path / "staff" / "all.csv", '"employe_id"', EMPLOYEE_EXPORT
    )
    days = "2020-01-31", "2020-02-01", "2020-02-02"
    table_args = f"--timesheets {root}/imported_timesheets --employee-export {root}/imported_employees"
    csv_args = f"--timesheet-folder {timesheet_dir} --employee-folder {employee_dir} --store {root}/carried"
    commands = [
        f"import-timesheets --folder {timesheet_dir} --output {root}",
        f"import-employees --folder {employee_dir} --output {root}",
        *(f"daily {table_args} --output {root} --run-date {day}" for day in days),
        f"export-csv --store {root} --output {root}/exported --start {days[0]} --end {days[-1]}",
        *(
            f"csv-daily {csv_args} --output {root}/delivered --run-date {day}"
            for day in days
        ),
    ]
    assert {main(command.split()) for command in commands} == {0}

    expected = run_csv_job(
        spark, timesheet_dir, employee_dir, f"{root}/whole", days[0], days[-1]
    )
    for subdir in ("exported", "delivered"):
        outputs = DailyCsvOutputs(spark, f"{root}/{subdir}")
        assert row_multiset(outputs.fact.read()) == row_multiset(expected.fact.read())
        assert row_multiset(outputs.snapshots()) == row_multiset(expected.snapshots())
