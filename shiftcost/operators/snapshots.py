"""Rate snapshots: payroll and hours per branch over a window that ends the day before a run.

:func:`build_snapshots` computes one run date directly. :func:`build_snapshot_history` computes many
in one pass. Payroll is a sum over distinct employees, so it cannot be rolled up from daily totals,
and exploding each shift into all of its windows would grow the fact table about 30x. Instead, each
employee's salary is added to a running total on the first run date whose window includes them and
subtracted after the last.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import date_sequence, month_of
from shiftcost.functions.rounding import hundredths, sum_hours
from shiftcost.operators.rates import (
    ROSTER_KEY,
    filter_non_null_branch,
    build_roster,
    totals,
    with_hourly_rate,
)
from shiftcost.periods import (
    DateRange,
    add_days,
    date_literal,
    dates_around,
    build_date_predicate,
)

SNAPSHOT_COLUMNS = (
    "kind",
    "last_update",
    "branch_id",
    "date_start",
    "date_end",
    "monthly_salary",
    "work_hours",
    "salary_per_hour",
)
_MEASURE_COLUMNS = ("people", "monthly_salary", "hour_hundredths")


@dataclass(frozen=True)
class TrailingDays:
    """A rolling window over the ``days`` dates before the run date."""

    days: int

    @property
    def kind(self) -> str:
        return f"l{self.days}d"

    def work_dates(self, run_date: date) -> DateRange:
        return DateRange(add_days(run_date, -self.days), add_days(run_date, -1))

    def first_work_date(self, run_date: Column) -> Column:
        return F.date_sub(run_date, self.days)

    def last_run_date(self, work_date: Column) -> Column:
        return F.date_add(work_date, self.days)


class MonthToDate:
    """A month-to-date window ending the day before the run; on the 1st, the full previous month."""

    kind = "mtd"
    days = 31

    def work_dates(self, run_date: date) -> DateRange:
        yesterday = add_days(run_date, -1)
        return DateRange(yesterday.replace(day=1), yesterday)

    def first_work_date(self, run_date: Column) -> Column:
        return month_of(F.date_sub(run_date, 1))

    def last_run_date(self, work_date: Column) -> Column:
        return F.date_add(F.last_day(work_date), 1)


RateWindow = TrailingDays | MonthToDate

MONTH_TO_DATE = MonthToDate()
LAST_30_DAYS = TrailingDays(30)
PUBLISHED_WINDOWS = (MONTH_TO_DATE, LAST_30_DAYS)
MAX_PUBLISHED_WINDOW_DAYS = max(window.days for window in PUBLISHED_WINDOWS)


def get_affected_run_dates(work_dates: Collection[date]) -> Collection[date]:
    """Return the run dates whose published snapshots may include any of ``work_dates``."""
    return dates_around(work_dates, 1, MAX_PUBLISHED_WINDOW_DAYS)


def filter_to_window(fact: DataFrame, window: RateWindow, run_date: date) -> DataFrame:
    """Return the fact rows that fall within ``window`` as of ``run_date``."""
    return fact.filter(build_date_predicate("date", window.work_dates(run_date)))


def with_snapshot_metadata(
    df: DataFrame, window: RateWindow, run_date: date
) -> DataFrame:
    """Add the window kind, the run date and the window's start and end dates."""
    dates = window.work_dates(run_date)
    return df.withColumns(
        {
            "kind": F.lit(window.kind),
            "last_update": date_literal(run_date),
            "date_start": date_literal(dates.first),
            "date_end": date_literal(dates.last),
        }
    )


def build_snapshots(
    fact: DataFrame, run_date: date, windows: Sequence[RateWindow] = PUBLISHED_WINDOWS
) -> DataFrame:
    """Build one row per window and branch that has shifts. Null salaries and hours count as 0.

    The windows overlap, so they share one roster with an hours column per window. That column is
    null for employees with no shift in the window.
    """
    hours_by_kind, window_structs = {}, []
    for window in windows:
        dates = window.work_dates(run_date)
        hours_by_kind[window.kind] = sum_hours(
            F.when(build_date_predicate("date", dates), F.zeroifnull("work_hours"))
        )
        metadata_cols = F.lit(window.kind).alias("kind"), date_literal(
            dates.first
        ).alias("date_start")
        window_structs.append(
            F.struct(*metadata_cols, F.col(window.kind).alias("work_hours"))
        )
    roster = (
        build_roster(filter_non_null_branch(fact), **hours_by_kind)
        .select(*ROSTER_KEY, F.inline(F.array(*window_structs)))
        .dropna(subset="work_hours")
    )
    branch_totals = totals(roster, "kind", "date_start", "branch_id").withColumns(
        {
            "monthly_salary": F.zeroifnull("salary"),
            "last_update": date_literal(run_date),
            "date_end": date_literal(add_days(run_date, -1)),
        }
    )
    return with_hourly_rate(branch_totals, "monthly_salary").select(*SNAPSHOT_COLUMNS)


def build_snapshot_history(
    fact: DataFrame,
    windows: Sequence[RateWindow] = PUBLISHED_WINDOWS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build snapshots for every run date whose window contains fact rows.

    Filter the result on ``last_update`` to select specific run dates.

    Args:
        by: Grouping columns. Each group gets an independent history.
    """
    run_date = F.col("last_update")
    start_dates = (
        F.when(F.col("kind") == w.kind, w.first_work_date(run_date)) for w in windows
    )
    history = _compute_window_totals(
        filter_non_null_branch(fact), windows, by
    ).withColumns(
        {
            "date_start": F.coalesce(*start_dates),
            "date_end": F.date_sub(run_date, 1),
            "work_hours": F.col("hour_hundredths") / 100,
        }
    )
    return with_hourly_rate(history, "monthly_salary").select(*by, *SNAPSHOT_COLUMNS)


def build_headcount_history(attendance: DataFrame, window: RateWindow) -> DataFrame:
    """Compute the exact headcount (``people``) within ``window`` for each branch and run date.

    ``attendance`` must contain ``branch_id``, ``employee_id`` and ``date``.
    """
    zeroed_fact = attendance.withColumns(
        {"monthly_salary": F.lit(0), "work_hours": F.lit(0)}
    )
    return _compute_window_totals(zeroed_fact, [window], ()).select(
        "branch_id", "last_update", "people"
    )


def _compute_window_totals(
    fact: DataFrame, windows: Sequence[RateWindow], by: Sequence[str]
) -> DataFrame:
    """Sum :data:`_MEASURE_COLUMNS` for each branch, window and run date with a nonzero headcount.

    Deltas are summed per date first, so large branches do not skew the window partitions.
    """
    partition_cols = (*by, "kind", "branch_id")
    net_deltas = (
        _build_activity_intervals(fact, min(window.days for window in windows), by)
        .select(*by, "branch_id", _explode_window_deltas(windows))
        .groupBy(*partition_cols, "step_date")
        .agg(*(F.sum(name).alias(name) for name in _MEASURE_COLUMNS))
    )
    window_spec = Window.partitionBy(*partition_cols).orderBy("step_date")
    running_totals = net_deltas.select(
        *partition_cols,
        "step_date",
        F.lead("step_date").over(window_spec).alias("next_step"),
        *(
            F.zeroifnull(F.sum(name).over(window_spec)).alias(name)
            for name in _MEASURE_COLUMNS
        ),
    )
    run_dates = date_sequence(F.col("step_date"), F.date_sub("next_step", 1))
    return running_totals.filter(F.col("people") > 0).select(
        *partition_cols, F.explode(run_dates).alias("last_update"), *_MEASURE_COLUMNS
    )


def _build_activity_intervals(
    fact: DataFrame, min_window_days: int, by: Sequence[str]
) -> DataFrame:
    """Aggregate the fact table in one pass into intervals from ``first_date`` to ``last_date``.

    Headcount and salary get one interval per employee and date block, which is truncated once the
    employee's ``next_date`` enters the window. Hours get one interval per branch and date.
    """
    # Dates in a block are at most min_window_days apart, so an employee stays in the window from
    # their first date in the block to their last, regardless of any gaps in between.
    block_start = F.date_sub("date", (F.dayofmonth("date") - 1) % (min_window_days + 1))
    employee_keys = (*by, *ROSTER_KEY)
    is_employee_row = F.col("block").isNotNull()
    window_spec = Window.partitionBy(*employee_keys, is_employee_row).orderBy(
        "first_date"
    )
    return (
        fact.withColumn("block", block_start)
        .groupingSets(
            [[*employee_keys, "block"], [*by, "branch_id", "date"]],
            *employee_keys,
            "block",
            "date",
        )
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum(hundredths(F.col("work_hours"))).alias("hour_hundredths"),
        )
        .withColumns(
            {
                "people": is_employee_row.cast("int"),
                "hour_hundredths": F.when(~is_employee_row, F.col("hour_hundredths")),
                "next_date": F.when(
                    is_employee_row, F.lead("first_date").over(window_spec)
                ),
            }
        )
    )


def _explode_window_deltas(windows: Sequence[RateWindow]) -> Column:
    """Explode each interval into a positive entry delta and a negative exit delta per window."""

    def build_delta(window: RateWindow, day_before: Column, sign: int) -> Column:
        signed_measures = (
            (F.col(name) * sign).alias(name) for name in _MEASURE_COLUMNS
        )
        kind = F.lit(window.kind)
        effective_date = F.date_add(day_before, 1)
        return F.struct(
            kind.alias("kind"), effective_date.alias("step_date"), *signed_measures
        )

    entry_deltas = [build_delta(window, F.col("first_date"), 1) for window in windows]
    exit_deltas = [
        build_delta(
            window, F.least(window.last_run_date(F.col("last_date")), "next_date"), -1
        )
        for window in windows
    ]
    return F.inline(F.array(*entry_deltas, *exit_deltas))
