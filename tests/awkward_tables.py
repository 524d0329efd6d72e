"""Synthetic input tables for a small employer, designed to cover edge cases.

Values are sampled from short lists, so ties, duplicates, overlaps and boundary cases are common.
The malformed punches, dates and CSV lines are intentional.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from shiftcost import schemas
from tests.support import make_arrow_table

SHARED_EMPLOYEE_ID = 1
KNOWN_EMPLOYEE_IDS = range(1, 31)
VALID_PUNCHES = (
    *(
        "00:00:00",
        "0:0:0",
        "2:30:00",
        "05:59:59",
        "06:00:00",
        "9:0:0",
        "09:00:00",
        "09:00:10",
    ),
    *("09:00:40", "09:20:00", "17:00:18", "17:07:30", "22:00:00", "23:59:59"),
)
INVALID_PUNCHES = (
    None,
    None,
    None,
    "",
    "24:00:00",
    "09:00",
    " 09:00:00",
    "09:00:00\n",
    '9,"x"\r\né ',
)
DATE_STRINGS = (
    *(
        None,
        None,
        "",
        "0000-01-01",
        "2019-02-29",
        "2020-1-5",
        "2015-02-28",
        "2019-01-31",
    ),
    *(
        "2019-07-01",
        "2019-12-31",
        "2020-01-01",
        "2020-02-10",
        "2020-02-29",
        "2020-06-01",
    ),
)
# Ranges of work dates covering gaps of exactly 7, 30 and 31 days, two DST changes and a leap day.
WORK_PERIODS = {
    "2019-07-30": 3,
    "2019-08-31": 1,
    "2019-10-01": 1,
    "2019-11-02": 2,
    "2019-12-30": 3,
    "2020-01-08": 1,
    "2020-02-01": 11,
    "2020-02-28": 3,
    "2020-03-07": 2,
    "2020-03-15": 2,
}
WORK_DATES = [
    date.fromisoformat(start_date) + timedelta(offset)
    for start_date, n_days in WORK_PERIODS.items()
    for offset in range(n_days)
]
DELAY_HOURS = (-5, 2.5, 18, 18, 18.5, 47.9, 48, 90, 700)
REQUESTS = [
    ("2020-02-05", "2020-2-9"),
    ("2020-02-02", "2020-02-03"),
    ("2020-02-09", "2020-02-08"),
    ("2020-02-08", "2020-03-02"),
    ("2020-02-30", "2020-03-01"),
    (None, "2020-03-01"),
    ("2020-02-04", "2020-02-06"),
    ("0000-12-31", "0001-01-02"),
    ("2018-01-01", "2018-01-02"),
    ("2020-03-01 ", "2020-03-01"),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all nine input tables."""
    rng = random.Random(seed)
    timesheets = _generate_timesheets(rng)
    export = [
        (rng.choice([None, *range(1, 34)]), *_generate_personnel_values(rng))
        for _ in range(45)
    ]
    export += export[:4]
    tables = {
        "timesheets": (schemas.TIMESHEETS, timesheets),
        "employees": (
            schemas.EMPLOYEES,
            [
                (id_, *_generate_personnel_values(rng, id_))
                for id_ in KNOWN_EMPLOYEE_IDS
            ],
        ),
        "employee_export": (schemas.EMPLOYEE_EXPORT, export),
        "employee_batches": (schemas.EMPLOYEE_BATCHES, _generate_batches(rng)),
        "employee_changes": (schemas.EMPLOYEE_CHANGES, _generate_changes(rng)),
        "timesheet_lines": (
            schemas.FILE_LINES,
            _generate_csv_lines(rng, [row[:5] for row in timesheets]),
        ),
        "employee_lines": (schemas.FILE_LINES, _generate_csv_lines(rng, export)),
        "run_requests": (
            schemas.RUN_REQUESTS,
            [(n, *date_range) for n, date_range in enumerate(REQUESTS)],
        ),
        "change_entries": (schemas.CHANGE_ENTRIES, _entries(rng)),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            make_arrow_table(schema, rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )


def _generate_personnel_values(rng: random.Random, employee_id: int = 0) -> tuple:
    """Return a random branch, salary, join date and resign date. Employees 1-9 share a branch."""
    branch = (
        10
        if 0 < employee_id < 10
        else rng.choice([None, 10, 10, 20, 20, *range(30, 40)])
    )
    salary = rng.choice([None, 0, 6_000_000, 6_000_000, 7_500_000, 3_000_000_000])
    return branch, salary, rng.choice(DATE_STRINGS), rng.choice(DATE_STRINGS)


def _generate_punch(rng: random.Random) -> str | None:
    return rng.choice(VALID_PUNCHES if rng.random() < 0.9 else INVALID_PUNCHES)


def _generate_timesheets(rng: random.Random) -> list[tuple]:
    employee_ids = [
        None,
        *[SHARED_EMPLOYEE_ID] * 25,
        *range(2, 12),
        *range(2, 12),
        *range(2, 36),
    ]
    shifts = [
        (
            rng.choice(employee_ids),
            rng.choice([None, *WORK_DATES]),
            _generate_punch(rng),
            _generate_punch(rng),
        )
        for _ in range(700)
    ]
    # Add chained employee pairs with identical punches, and a date where an outlier skews the mean.
    for first_id in (2, 3, 4, 7):
        shared_dates = rng.sample(WORK_DATES, 7)
        shifts += [
            (first_id + n, day, f"7:{first_id}:0", "15:0:0")
            for day in shared_dates
            for n in (0, 1)
        ]
    shifts += [(9, date(2020, 1, 20), "8:0:0", f"16:0:{n}") for n in range(40)]
    shifts += [
        (9, date(2020, 1, 20), "8:0:0", checkout) for checkout in ("7:0:0", "17:0:0")
    ]

    rows = []
    for index, (employee_id, day, checkin, checkout) in enumerate(shifts):
        checkout = None if day == date(2020, 1, 1) else checkout
        day_start = datetime.combine(day or WORK_DATES[-1], datetime.min.time())
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            received_at = day_start + timedelta(hours=rng.choice(DELAY_HOURS))
            rows.append(
                (2**33 + index, employee_id, day, checkin, checkout, received_at)
            )
            if rng.random() < 0.4 and day != date(2020, 1, 1):
                checkout, day = _generate_punch(rng), rng.choice(
                    [day, day, None, *WORK_DATES[-3:]]
                )
    return rows


def _generate_batches(rng: random.Random) -> list[tuple]:
    employee_ids = [None, KNOWN_EMPLOYEE_IDS[0], *range(100, 170)]
    return [
        (batch_id, rng.choice(employee_ids), *_generate_personnel_values(rng))
        for batch_id in range(60)
        for _ in range(rng.randint(1, 3))
    ]


def _generate_changes(rng: random.Random) -> list[tuple]:
    dates = [None, *WORK_DATES[::3]]
    changes = [
        (
            change_id,
            rng.randint(1, 34),
            rng.choice(dates),
            rng.random() < 0.2,
            *_generate_personnel_values(rng, 1),
        )
        for change_id in range(120)
    ]
    return changes + changes[:10]


def _entries(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        "2019-07-01",
        "2020-01-31 23:59:59",
        "2020-02-01",
        "2020-03-01",
        "2020-06-15",
    ]
    return [(rng.randrange(130), rng.choice(timestamps)) for _ in range(170)]


def _generate_csv_lines(rng: random.Random, records: list[tuple]) -> list[tuple]:
    """Serialize the records as lines of three CSV files, corrupting about one line in five."""
    corruptions = (
        lambda line: None,
        lambda line: "",
        lambda line: line + ",",
        lambda line: line.replace(",", ";"),
        lambda line: line.replace(",", ',"', 1),
        lambda line: line.replace(",", ", ", 1),
        lambda line: line.replace("-", "/"),
        lambda line: "\ufeff" + line,
        lambda line: "1234567890123456789" + line,
        lambda line: ",,,,",
    )
    lines = [
        (file_name, 1, "a,b,c,d,e")
        for file_name in ("one.csv", "One.csv", "header only.csv")
    ]
    for index, record in enumerate(records):
        fields = ("" if value is None else str(value) for value in record)
        line = ",".join(
            f'"{field}"' if rng.random() < 0.2 else field for field in fields
        )
        line = rng.choice(corruptions)(line) if rng.random() < 0.2 else line
        lines.append((lines[index % 2][0], index // 2 + 2, line))
    return [(line_id, *line) for line_id, line in enumerate(lines)]
