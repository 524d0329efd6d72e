"""Twelve synthetic, hand-checkable shifts on which the daily and full-refresh jobs differ."""

from pathlib import Path

import pyarrow.parquet as pq

from shiftcost import schemas
from tests.support import make_arrow_table

EMPLOYEES = [
    (1, 10, 6_000_000),
    (2, 10, 6_000_000),  # Same branch and salary as employee 1
    (3, 20, 10_500_000),
    (4, 30, 5_000_000),
    (5, 10, 9_000_000),  # No timesheets
    (6, 40, 7_000_000),
    (7, None, 8_000_000),
]
EMPLOYEE_EXPORT = [*EMPLOYEES, (3, 20, 13_000_000)]

TIMESHEETS = [
    (1, 1, "2020-01-30", "09:00:00", "17:00:00", "2020-01-30 18:00"),
    (2, 2, "2020-01-30", "22:00:00", "05:00:00", "2020-01-31 06:00"),  # Overnight shift
    (3, 3, "2020-01-30", "08:00:00", None, "2020-01-30 18:00"),
    (
        4,
        99,
        "2020-01-30",
        "09:00:00",
        "10:00:00",
        "2020-01-30 18:00",
    ),  # Unknown employee
    (5, 1, "2020-01-31", "09:00:00", "17:07:30", "2020-01-31 18:00"),  # 8.125 hours
    (6, 2, "2020-01-31", None, "18:00:00", "2020-01-31 18:00"),
    (7, 1, "2020-02-01", "09:00:00", "13:00:00", "2020-02-01 18:00"),
    (8, 1, "2020-02-01", "14:00:00", "18:00:00", "2020-02-01 18:00"),
    (9, 4, "2020-02-01", "09:00:00", "09:00:00", "2020-02-01 18:00"),  # Zero duration
    (10, 7, "2020-02-01", "09:00:00", "15:00:00", "2020-02-01 18:00"),
    (11, 6, "2020-02-02", None, None, "2020-02-02 18:00"),  # No data to impute from
    (12, 2, "2020-02-29", "09:00:00", "18:00:00", "2020-02-29 18:00"),
]


def write_example(output_dir: Path, timesheets=TIMESHEETS) -> str:
    """Write the example input tables to a new directory and return its path."""
    output_dir.mkdir()
    pq.write_table(
        make_arrow_table(schemas.TIMESHEETS, timesheets),
        output_dir / "timesheets.parquet",
    )
    pq.write_table(
        make_arrow_table(schemas.EMPLOYEES, EMPLOYEES), output_dir / "employees.parquet"
    )
    pq.write_table(
        make_arrow_table(schemas.EMPLOYEE_EXPORT, EMPLOYEE_EXPORT),
        output_dir / "employee_export.parquet",
    )
    return str(output_dir)
