"""Test report and audit queries on small synthetic datasets against hand-calculated results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from shiftcost import schemas
from shiftcost.catalog import discover_all_queries
from tests.support import make_arrow_table, row_multiset

SCHEMAS = {
    "timesheets": schemas.TIMESHEETS,
    "employees": schemas.EMPLOYEES,
    "employee_export": schemas.EMPLOYEE_EXPORT,
    "employee_changes": schemas.EMPLOYEE_CHANGES,
    "change_entries": schemas.CHANGE_ENTRIES,
    "timesheet_lines": schemas.FILE_LINES,
    "employee_lines": schemas.FILE_LINES,
    "run_requests": schemas.RUN_REQUESTS,
}
JAN, FEB, MAR = "2020-01", "2020-02", "2020-03"
THURSDAY = "2020-01-30"
FRIDAY = "2020-01-31"
SUNDAY = "2020-02-02"
MONDAY = "2020-02-03"


def later(day: str, days: int) -> str:
    return str(date.fromisoformat(day) + timedelta(days))


def make_timesheet_row(
    timesheet_id, employee_id, day, checkin, checkout, days_late=0
) -> tuple:
    return (
        timesheet_id,
        employee_id,
        day,
        checkin,
        checkout,
        f"{later(day or MONDAY, days_late)} 23:00",
    )


def make_shift_row(timesheet_id, employee_id, day, hours, days_late=0) -> tuple:
    """Build a timesheet row starting at 09:00, with a null checkout if ``hours`` is None."""
    checkout = None if hours is None else f"{(9 + hours) % 24}:0:0"
    return make_timesheet_row(
        timesheet_id, employee_id, day, "9:0:0", checkout, days_late
    )


def shifts(*shift_specs: tuple) -> list[tuple]:
    return [
        make_shift_row(timesheet_id, *spec)
        for timesheet_id, spec in enumerate(shift_specs)
    ]


EMPLOYEES = [
    (1, 10, 3100, "2018-02-15"),
    (2, 10, 6200, "2020-01-17"),
    (3, 20, 1000, "unknown", "2020-01-31"),
    (4, 20, 900, "2020-01-05"),
]
# The third shift is imputed as 6 hours. Rates: 775 and 166.67 in January, and 310 in February.
DEFAULT_TIMESHEETS = shifts(
    (1, THURSDAY, 8), (2, THURSDAY, 4, 6), (3, THURSDAY, None), (1, MONDAY, 10)
)
OVERNIGHT_TIMESHEETS = [
    make_timesheet_row(1, 1, SUNDAY, "21:30:00", "02:00:00"),
    make_timesheet_row(2, 1, MONDAY, "01:00:00", "03:00:00"),
    make_timesheet_row(3, 2, MONDAY, "02:00:00", "02:30:00"),
]


@dataclass
class QueryCase:
    """A query's ``expected`` rows after the ``where`` filter; ``tables`` overrides its inputs."""

    expected: list[tuple]
    tables: dict = field(default_factory=dict)
    where: str = "true"
    arguments: tuple = ()


CASES = {
    "employee_monthly_cost": QueryCase(
        [
            (JAN, 1, 10, 3100, 1, 1, 8, 387.5),
            (JAN, 2, 10, 6200, 1, 1, 4, 1550),
            (JAN, 3, 20, 1000, 1, 1, 6, 166.67),
            (FEB, 1, 10, 3100, 2, 1, 12, 258.33),
        ],
        {"timesheets": [*DEFAULT_TIMESHEETS, make_shift_row(9, 1, MONDAY, 2)]},
    ),
    "hourly_salary_corrected": QueryCase(
        [(JAN, 10, 9300, 10, 930), (JAN, 20, 1000, 5, 200), (FEB, 10, 3100, 10, 310)],
        {
            "timesheets": [
                *DEFAULT_TIMESHEETS,
                make_shift_row(1, 2, THURSDAY, 2, days_late=7),
            ]
        },
    ),
    "hourly_salary_effective_dated": QueryCase(
        [(JAN, 10, 1550, 8, 193.75), (JAN, 20, 2050, 4, 512.5)],
        {
            "timesheets": shifts((1, THURSDAY, 8), (1, FRIDAY, 4), (2, FRIDAY, 4)),
            "employee_changes": [(1, 1, FRIDAY, False, 20, 4100), (2, 2, FRIDAY, True)],
        },
    ),
    "hourly_salary_prorated": QueryCase(
        [
            (JAN, 10, 6100, 12, 508.33),
            (JAN, 20, 1000, 6, 166.67),
            (FEB, 10, 9300 / 29, 10, 32.07),
        ]
    ),
    "hourly_salary_rollup": QueryCase(
        [
            ("month", JAN, None, 10300, 18, 572.22),
            ("month", FEB, None, 3100, 10, 310),
            ("quarter", "2020-Q1", 10, 12400, 22, 563.64),
            ("quarter", "2020-Q1", 20, 1000, 6, 166.67),
            ("quarter", "2020-Q1", None, 13400, 28, 478.57),
            ("year", "2020", None, 13400, 28, 478.57),
        ],
        where="grain = 'quarter' OR branch_id IS NULL",
    ),
    "hourly_salary_trailing_windows": QueryCase(
        [
            (7, "2020-02-07", 10, 3100, 12, 60.28),
            (30, "2020-02-07", 10, 9300, 24, 387.5),
            (90, "2020-02-07", 10, 9300, 24, 1162.5),
            (30, "2020-02-07", 20, 1000, 6, 166.67),
            (90, "2020-02-07", 20, 1000, 6, 500),
        ],
        {"timesheets": [*DEFAULT_TIMESHEETS, make_shift_row(9, 1, "2020-02-06", 2)]},
        where="last_update >= '2020-02-07'",
    ),
    "hourly_salary_change": QueryCase(
        [(FEB, 10, 310, 775, -6200 / 12, 310 - 3100 / 12)]
    ),
    "hourly_salary_by_tenure": QueryCase(
        [
            (JAN, -1, 1, 1000, 6, 166.67),
            (JAN, 0, 1, 6200, 4, 1550),
            (JAN, 1, 1, 3100, 8, 387.5),
            (FEB, 2, 1, 3100, 10, 310),
        ]
    ),
    "hourly_salary_with_seasonal": QueryCase(
        [
            (JAN, 10, "regular", 9300, 12, 775, 0.75, 625),
            (JAN, 10, "seasonal", 700, 4, 175, 0.25, 625),
        ],
        {
            "timesheet_lines": [(1, "a.csv", 2, f"9,50,{THURSDAY},9:0:0,13:0:0")],
            "employee_lines": [(1, "b.csv", 2, "50,10,700,,")],
        },
        where=f"year_month = '{JAN}' AND branch_id = 10",
    ),
    "hourly_salary_intervals": QueryCase(
        [
            (JAN, 10, 0, 775, 775, 775, 775),
            (JAN, 20, 1, 166.67, 1000 / 6, None, None),
            (FEB, 10, 0, 310, 310, 310, 310),
        ]
    ),
    "branch_cost_ranking": QueryCase(
        [
            (JAN, 10, 775, 1, 470.835, None),
            (JAN, 20, 166.67, 2, 470.835, None),
            (FEB, 10, 310, 1, 310, 1),
        ]
    ),
    "costliest_employees": QueryCase(
        [
            (JAN, 10, 1, 4, 1, 400, 0.4),
            (JAN, 10, 2, 1, 1, 100, 0.1),
            (JAN, 10, 3, 2, 2, 100, 0.2),
        ],
        {
            "employees": [(k, 10, 100 * k) for k in (1, 2, 3, 4)],
            "timesheets": shifts(
                (1, FRIDAY, 1), (2, FRIDAY, 2), (3, FRIDAY, 3), (4, FRIDAY, 1)
            ),
        },
    ),
    "headcount_turnover": QueryCase(
        [
            (JAN, 10, 1, 1, 0, 2, 0),
            (JAN, 20, 1, 1, 1, 1, 1),
            (FEB, 10, 2, 0, 0, 2, 0),
            (FEB, 20, 1, 0, 0, 1, 0),
        ],
        where=f"year_month IN ('{JAN}', '{FEB}')",
    ),
    "hire_cohort_retention": QueryCase([(JAN, 0, 2, 1, 0.5), (JAN, 1, 2, 0, 0)]),
    "payroll_without_shifts": QueryCase(
        [
            (JAN, 10, 2, 9300, 0, 0),
            (JAN, 20, 2, 1900, 1, 900),
            (FEB, 10, 2, 9300, 1, 6200),
            (FEB, 20, 1, 900, 1, 900),
        ]
    ),
    "approx_active_employees_l30d": QueryCase(
        [(10, "2020-02-29", 2), (20, "2020-02-29", 1), (10, "2020-03-01", 1)],
        {"timesheets": [*DEFAULT_TIMESHEETS, make_shift_row(9, 1, "2020-02-29", 2)]},
        where="last_update >= '2020-02-29'",
    ),
    "pay_position_in_branch": QueryCase(
        [
            (1, 10, 3100, 4650, 2 / 3, 0.25),
            (2, 10, 6200, 4650, 4 / 3, 0.75),
            (3, 20, 1000, 950, 20 / 19, 0.75),
            (4, 20, 900, 950, 18 / 19, 0.25),
        ]
    ),
    "full_vs_daily_reconciliation": QueryCase(
        [
            (JAN, 10, 9300, 12, 775, 9600, 12, 800, "differs"),
            (JAN, 20, 1000, 6, 166.67, None, None, None, "full_only"),
            (JAN, 30, None, None, None, 1000, 6, 166.67, "daily_only"),
            (FEB, 10, 3100, 10, 310, 3100, 10, 310, "equal"),
        ],
        {"employee_export": [(1, 10, 3100), (2, 10, 6500), (3, 30, 1000)]},
    ),
    "snapshot_late_drift": QueryCase(
        [
            (FRIDAY, 10, 3100, 8, 387.5, 9300, 12, 775),
            (FRIDAY, 20, 1000, 8, 125, 1000, 6, 166.67),
        ],
        where=f"last_update = '{FRIDAY}'",
    ),
    "snapshot_accuracy": QueryCase(
        [
            (kind, day, 1, *[0.25 * (day < 29)] * 2)
            for kind in ("mtd", "l30d")
            for day in range(1, 30)
        ],
        {"timesheets": shifts((1, "2020-02-01", 8), (1, "2020-02-29", 2))},
    ),
    "timesheet_quality_daily": QueryCase(
        [(FRIDAY, 5, 1, 2, 1, 1, 1, 2, 1), (None, 1, 0, 0, 0, 0, 0, 1, 0)],
        {
            "employees": [(1, 10), (7, None)],
            "timesheets": [
                *(make_shift_row(1, 1, FRIDAY, hours) for hours in (0, 20)),
                *(
                    make_shift_row(timesheet_id, 99, FRIDAY, None)
                    for timesheet_id in (2, 3)
                ),
                make_timesheet_row(4, 7, FRIDAY, "", "17:0:0"),
                make_shift_row(5, None, None, 8),
            ],
        },
    ),
    "employee_source_reconciliation": QueryCase(
        [
            (2, "differs", 2, False, True, False, False),
            (4, "stored_only", 0, None, None, None, None),
            (9, "export_only", 1, None, None, None, None),
        ],
        {
            "employee_export": [
                *EMPLOYEES[:3],
                EMPLOYEES[0],
                (2, 10, 6500, "2020-01-17"),
                (9,),
                (None,),
            ]
        },
    ),
    "unknown_employee_shifts": QueryCase(
        [(9, 3, THURSDAY, SUNDAY, 32400, True), (8, 1, None, None, 0, False)],
        {
            "employee_export": [(9,), (9,)],
            "timesheets": DEFAULT_TIMESHEETS
            + shifts(
                (9, THURSDAY, 8), (9, None, 1), (9, SUNDAY, None), (8, None, None)
            ),
        },
    ),
    "shifts_outside_employment": QueryCase(
        [
            (0, 2, "2020-01-16", 10, "before_join", 1),
            (3, 3, MONDAY, 20, "after_resign", 3),
        ],
        {
            "timesheets": 2
            * shifts(
                (2, "2020-01-16", 8),
                (2, "2020-01-17", 8),
                (3, FRIDAY, 8),
                (3, MONDAY, 8),
            )
        },
    ),
    "shift_duration_outliers": QueryCase(
        [
            (1, "2020-02-03 09:00:00", 3600, 28800, 32400, "short"),
            (1, "2020-02-10 09:00:00", 46800, 28800, 32400, "long"),
        ],
        {
            "timesheets": shifts(
                *(
                    (1, later(MONDAY, k), h)
                    for k, h in enumerate((1, 8, 8, 8, 9, 9, 12, 13))
                )
            )
        },
    ),
    "overlap_free_hours": QueryCase(
        [
            (1, f"{SUNDAY} 21:30:00", f"{MONDAY} 03:00:00", 2, 23400, 19800),
            (2, f"{MONDAY} 02:00:00", f"{MONDAY} 02:30:00", 1, 1800, 1800),
        ],
        {"timesheets": OVERNIGHT_TIMESHEETS},
    ),
    "hours_by_calendar_day": QueryCase(
        [(10, SUNDAY, 9000, 0, 7200), (10, MONDAY, 16200, 7200, 16200)],
        {"timesheets": OVERNIGHT_TIMESHEETS},
    ),
    "staffing_by_hour": QueryCase(
        [
            (10, 7, 21, 1800, 1, 1 / 14),
            (10, 7, 22, 3600, 1, 2 / 14),
            (10, 7, 23, 3600, 1, 2 / 14),
            (10, 1, 0, 3600, 1, 2 / 14),
            (10, 1, 1, 7200, 1, 4 / 14),
            (10, 1, 2, 5400, 2, 3 / 14),
        ],
        {"timesheets": OVERNIGHT_TIMESHEETS},
    ),
    "peak_staff_on_duty": QueryCase(
        [(10, SUNDAY, 1, f"{SUNDAY} 21:30:00"), (10, MONDAY, 2, f"{MONDAY} 01:00:00")],
        {"timesheets": OVERNIGHT_TIMESHEETS},
    ),
    "branch_cover_daily": QueryCase(
        [(10, MONDAY, f"{MONDAY} 09:00:00", f"{MONDAY} 17:30:00", 30600, 30600, 0)],
        {
            "timesheets": [
                make_timesheet_row(1, 1, MONDAY, "9:0:0", "17:0:0"),
                make_timesheet_row(1, 1, MONDAY, "9:0:0", "17:30:0", days_late=1),
                make_timesheet_row(2, 1, MONDAY, "10:0:0", "11:0:0"),
            ]
        },
    ),
    "short_rest_periods": QueryCase(
        [(1, MONDAY, SUNDAY, -3600), (3, "2020-02-04", MONDAY, 39599)],
        {
            "timesheets": [
                *OVERNIGHT_TIMESHEETS,
                *shifts((3, SUNDAY, 13), (3, MONDAY, 13)),
                make_timesheet_row(9, 3, "2020-02-04", "8:59:59", "12:0:0"),
            ]
        },
    ),
    "weekly_overtime": QueryCase(
        [(MONDAY, 10, 2, 1, 85, 5), ("2020-02-10", 10, 2, 0, 17, 0)],
        {
            "timesheets": shifts(
                *((e, later(MONDAY, k), 10 - e) for e in (1, 2) for k in range(2, 8))
            )
        },
    ),
    "work_streaks": QueryCase(
        [(1, THURSDAY, "2020-02-05", 7, 2), (1, "2020-02-15", "2020-02-22", 8, None)],
        {
            "timesheets": shifts(
                *((1, later(THURSDAY, k), None) for k in {*range(24)} - {7, 8, 15})
            )
        },
    ),
    "sustained_long_weeks": QueryCase(
        [(1, "2020-05-25", 10, 17, 49)],
        {
            "timesheets": shifts(
                *((1, later(MONDAY, k), 7) for k in range(17 * 7)),
                *((2, later(MONDAY, k), 8) for k in range(17 * 7) if k % 7),
            )
        },
    ),
    "recorded_time_bridge": QueryCase(
        [(FEB, 10, 18 * 3600, 8 * 3600, 3600, 9 * 3600)],
        {
            "timesheets": [
                make_shift_row(1, 1, MONDAY, 8),
                make_shift_row(1, 1, MONDAY, 7, days_late=1),
                make_timesheet_row(2, 1, MONDAY, "15:0:0", "18:0:0"),
            ]
        },
    ),
    "payroll_bridge": QueryCase(
        [
            (FEB, 10, 3100, 6200, 0, 0, 0, 9300),
            (FEB, 20, 1900, 0, 0, 1000, 900, 0),
            (MAR, 10, 9300, 0, 0, 0, 6200, 3100),
            (MAR, 20, 0, 0, 900, 0, 0, 900),
        ],
        {
            "timesheets": shifts(
                *((employee_id, FRIDAY, 8) for employee_id in (1, 3, 4)),
                *((employee_id, MONDAY, 8) for employee_id in (1, 2)),
                *((employee_id, "2020-03-02", 8) for employee_id in (1, 4)),
            )
        },
    ),
    "transfers_and_raises": QueryCase(
        [(FEB, 10, 20, 1, 1, 0, 400), (FEB, 10, 10, 1, 0, 1, -200)],
        {
            "employee_changes": [
                (1, 1, SUNDAY, False, 20, 3500),
                (2, 2, MONDAY, False, 10, 6000),
                (3, 3, MONDAY, False, 20, 1000),
            ]
        },
    ),
    "retroactive_pay": QueryCase(
        [
            (1, JAN, 3100, 4100, 1000),
            (1, FEB, 3100, 6200, 3100),
            (2, JAN, 3000, 2000, -1000),
        ],
        {
            "employee_changes": [
                (1, 1, "2020-01-22", False, 10, 6200),
                (2, 2, "2020-01-27", True),
                (3, 3, "2020-01-02", False, 20, 2000),
                (4, 4, "2020-01-09", False, 10, 900, "2020-01-05"),
            ],
            "change_entries": [
                (1, "2020-03-01 00:00"),
                *((change_id, "2020-02-10 12:00") for change_id in (2, 3, 4)),
                (3, "2020-01-31 23:59"),
            ],
        },
    ),
    "imputation_impact": QueryCase(
        [
            (JAN, 10, 2, 0, 0, 12, 0, 775, 775),
            (JAN, 20, 0, 1, 1, 0, 6, 166.67, None),
            (FEB, 10, 1, 0, 0, 10, 0, 310, 310),
        ],
        {"timesheets": [*DEFAULT_TIMESHEETS, make_shift_row(9, 3, FRIDAY, None)]},
    ),
    "imputation_backtest": QueryCase(
        [
            (JAN, "date", 3, 7200, 3600 * 6**0.5),
            (JAN, "branch_date", 2, 14400, 14400),
            (JAN, "employee_month", 2, 3600, 3600),
        ],
        {
            "timesheets": shifts(
                (1, THURSDAY, 8), (2, THURSDAY, 4), (3, THURSDAY, 6), (1, FRIDAY, 7)
            )
        },
    ),
    "clipped_daily_mean": QueryCase(
        [(FRIDAY, 11, 10, 1, 32400, 28800), (MONDAY, 10, 10, 0, 32400, 32400)],
        {
            "timesheets": shifts(
                *[(1, FRIDAY, 8)] * 10,
                (1, FRIDAY, 19),
                *[(1, MONDAY, 8)] * 9,
                (1, MONDAY, 18),
            )
        },
    ),
    "impute_by_employee_and_date": QueryCase(
        [
            (2, FRIDAY, 28800, 21600),
            (9, THURSDAY, 21600, 21600),
            (1, MONDAY, None, None),
        ],
        {
            "timesheets": shifts(
                (1, THURSDAY, 8), (2, THURSDAY, 4), (1, FRIDAY, 10), (2, FRIDAY, 6)
            )
            + shifts((2, FRIDAY, None), (9, THURSDAY, None), (1, MONDAY, None))
        },
    ),
    "arrival_completeness": QueryCase(
        [(JAN, 0, 2, 2 / 3), (JAN, 6, 1, 1), (FEB, 0, 1, 1)]
    ),
    "missing_feed_days": QueryCase(
        [
            *((10, later(MONDAY, 7 * week), 0, 100, 100) for week in range(4, 12)),
            (20, later(MONDAY, 78), 0, 30, 30),
        ],
        {
            "timesheets": shifts(
                *[(1, later(MONDAY, 7 * week), 8) for week in (0, 1, 2, 3, 12)] * 100,
                *[(3, later(MONDAY, 71), 8)] * 30,
            )
        },
    ),
    "late_hours_nowcast": QueryCase(
        [(10, 0, 0, 0), (20, 0, 240, 240)],
        {
            "timesheets": shifts(
                *((3, later("2020-02-10", -k), 8, 35) for k in range(300))
            )
        },
    ),
    "daily_mean_duration": QueryCase(
        [
            (THURSDAY, 3, 15600, 2, 21600),
            (FRIDAY, 0, None, 0, None),
            (MONDAY, 1, 36000, 1, 36000),
        ],
        {
            "timesheets": DEFAULT_TIMESHEETS
            + shifts((99, THURSDAY, 1), (1, FRIDAY, None))
        },
    ),
    "run_date_spine": QueryCase(
        [
            (
                1,
                1,
                "ok",
                "2020-02-29",
                "2020-02-28",
                "2020-02-01",
                THURSDAY,
                FEB,
                "20200229",
            ),
            (
                1,
                2,
                "ok",
                "2020-03-01",
                "2020-02-29",
                "2020-02-01",
                FRIDAY,
                FEB,
                "20200301",
            ),
            (2, 0, "bad_date", *[None] * 6),
            (3, 0, "end_before_start", *[None] * 6),
        ],
        {
            "run_requests": [
                (1, "2020-2-29", "2020-3-1"),
                (2, "2020-02-30", MONDAY),
                (3, MONDAY, SUNDAY),
            ]
        },
    ),
    "leaver_data_erasure": QueryCase(
        [
            (JAN, 10, 9300, 12, 775, 0, 0, 2),
            (JAN, 20, 1000, 6, 166.67, 1, 1, 0),
            (FEB, 10, 3100, 10, 310, 0, 0, 1),
        ],
        arguments=((FRIDAY, "2020-02-01"),),
    ),
    "publish_sql_tables": QueryCase(
        [
            (1, "fact_timesheets_full", JAN, 2, 4100, 16),
            (1, "fact_timesheets_daily", JAN, 2, 4100, 16),
            (2, "fact_timesheets_full", JAN, 3, 10300, 18),
            (2, "fact_timesheets_full", FEB, 1, 3100, 10),
            (2, "fact_timesheets_daily", JAN, 2, 4100, 16),
            (2, "fact_timesheets_daily", FEB, 1, 3100, 10),
        ],
        where="table_name LIKE 'fact%'",
        arguments=(FRIDAY, SUNDAY, "2020-02-04"),
    ),
}


def round_rows(rows) -> Counter:
    return Counter(
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows
    )


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and return their futures, keyed by query name."""

    def run_case(name: str, data_dir) -> Counter:
        case = CASES[name]
        tables = {
            "timesheets": DEFAULT_TIMESHEETS,
            "employees": EMPLOYEES,
            "employee_export": EMPLOYEES,
        } | case.tables
        for table, rows in tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[table], rows), data_dir / f"{table}.parquet"
            )
        return row_multiset(
            discover_all_queries()[name](spark, str(data_dir), *case.arguments).filter(
                case.where
            )
        )

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    names = [item.callspec.params["name"] for item in selected_items]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_rows(runs, name):
    assert round_rows(runs[name].result().elements()) == round_rows(
        CASES[name].expected
    )
