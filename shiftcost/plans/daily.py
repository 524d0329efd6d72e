"""The daily job: load the previous day into the fact table and publish both rate snapshots.

Each run overwrites only its own fact and snapshot partitions. The fact table is written first and
the snapshots are derived from it, so rerunning a date completes an interrupted run.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.operators.facts import daily_fact, with_calendar_parts
from shiftcost.operators.shifts import require_valid_punches
from shiftcost.operators.snapshots import (
    LAST_30_DAYS,
    MAX_PUBLISHED_WINDOW_DAYS,
    MONTH_TO_DATE,
    PUBLISHED_WINDOWS,
    SNAPSHOT_COLUMNS,
    RateWindow,
    build_snapshot_history,
    build_snapshots,
)
from shiftcost.periods import (
    DateRange,
    add_days,
    dates_around,
    build_date_predicate,
    parse_run_date,
)
from shiftcost.session import run_concurrently
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import StoredTable, require_table
from shiftcost.sources.tables import read_employee_export, read_table

FACT_TABLE = "fact_timesheets_daily"
SNAPSHOT_TABLES = {
    MONTH_TO_DATE: ("hourly_salary_mtd", schemas.MONTH_TO_DATE_SNAPSHOTS),
    LAST_30_DAYS: ("hourly_salary_l30d", schemas.LAST_30_DAYS_SNAPSHOTS),
}
_L30D_COLUMN_RENAMES = {
    "work_hours": "l30d_work_hours",
    "salary_per_hour": "l30d_salary_per_hour",
}


class DailyStore:
    """The fact table, partitioned by work date, and snapshot tables, partitioned by run date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.fact = StoredTable(spark, root, FACT_TABLE, schemas.DAILY_FACT, ("date",))
        self.histories = {
            window: StoredTable(
                spark, root, name, schema, ("last_update",), ("branch_id",)
            )
            for window, (name, schema) in SNAPSHOT_TABLES.items()
        }

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "DailyStore":
        """Open an existing store. If it is missing, fail without creating anything."""
        require_table(spark, root, FACT_TABLE)
        return cls(spark, root)

    def publish(self, database: str) -> None:
        """Register the current state of the tables in the catalog, if ``database`` is set."""
        for table in (self.fact, *self.histories.values()) if database else ():
            table.register(database)

    def fact_behind(self, run_dates: Collection[date]) -> DataFrame:
        """Read the fact rows within the maximum snapshot lookback of ``run_dates``."""
        return self.fact.read(dates_around(run_dates, -MAX_PUBLISHED_WINDOW_DAYS, -1))

    def snapshots(self, run_dates: Collection[date] | None = None) -> DataFrame:
        """Union both histories with a ``kind`` column, optionally limited to ``run_dates``."""
        return union_snapshot_histories(
            {w: table.read(run_dates) for w, table in self.histories.items()}
        )


def run_daily(
    spark: SparkSession,
    timesheets: str,
    employee_export: str,
    output: str,
    run_date: date | str,
    *,
    strict: bool = False,
    database: str = "",
) -> DailyStore:
    """Load the day before ``run_date`` into the store at ``output`` and publish its snapshots.

    If ``database`` is set, all three tables are registered there and refreshed after every run.
    """
    run_date = parse_run_date(run_date)
    shifts = read_table(spark, timesheets, schemas.SHIFT_RECORDS)
    employees = read_employee_export(spark, employee_export)
    store = DailyStore(spark, output)
    run_daily_job(store, shifts, employees, run_date, strict=strict)
    store.publish(database)
    return store


def run_backfill(
    spark: SparkSession,
    timesheets: str,
    employee_export: str,
    output: str,
    start: date | str,
    end: date | str,
    *,
    strict: bool = False,
    database: str = "",
) -> DailyStore:
    """Backfill ``start`` through ``end`` in one pass, with the same result as daily runs."""
    run_dates = DateRange.parse(start, end)
    shifts = read_table(spark, timesheets, schemas.SHIFT_RECORDS)
    employees = read_employee_export(spark, employee_export)
    store = DailyStore(spark, output)
    load_work_dates(store, shifts, employees, run_dates.shifted(-1), strict=strict)
    restate_snapshots(store, run_dates)
    store.publish(database)
    return store


def run_daily_job(
    store: DailyStore,
    timesheets: DataFrame,
    employees: DataFrame,
    run_date: date,
    *,
    strict: bool = False,
) -> None:
    """Process one run date. Snapshots are published even for a day with no shifts."""
    load_work_dates(
        store, timesheets, employees, {add_days(run_date, -1)}, strict=strict
    )
    publish_snapshots(store, run_date)


def load_work_dates(
    store: DailyStore,
    timesheets: DataFrame,
    employees: DataFrame,
    work_dates: Collection[date],
    *,
    strict: bool = False,
) -> None:
    """Overwrite the fact partitions for ``work_dates``.

    If ``strict``, raise on a malformed punch before writing anything.
    """
    shifts = timesheets.filter(build_date_predicate("date", work_dates))
    if strict:
        require_valid_punches(shifts)
    store.fact.replace_partitions(daily_fact(shifts, employees), work_dates)


def publish_snapshots(
    store: DailyStore, run_date: date, windows: Sequence[RateWindow] = PUBLISHED_WINDOWS
) -> None:
    """Recompute and overwrite the snapshots for ``run_date`` in one scan of the fact table."""
    fact = store.fact.read(
        {day for window in windows for day in window.work_dates(run_date)}
    )
    store_snapshots(
        store, build_snapshots(fact, run_date, windows), {run_date}, windows
    )


def restate_snapshots(store: DailyStore, run_dates: Collection[date]) -> None:
    """Recompute and overwrite both snapshots for ``run_dates`` from the stored fact table."""
    store_snapshots(
        store, build_snapshot_history(store.fact_behind(run_dates)), run_dates
    )


def store_snapshots(
    store: DailyStore,
    snapshots: DataFrame,
    run_dates: Collection[date],
    windows: Sequence[RateWindow] = PUBLISHED_WINDOWS,
) -> None:
    """Overwrite the snapshot partitions for ``run_dates``, evaluating ``snapshots`` only once."""
    filtered = snapshots.filter(build_date_predicate("last_update", run_dates))
    with Scratch(store.spark) as scratch:
        snapshots_to_write = scratch.keep(filtered) if len(windows) > 1 else filtered
        write_snapshots(store, snapshots_to_write, run_dates, windows)


def write_snapshots(
    store: DailyStore,
    snapshots: DataFrame,
    run_dates: Collection[date],
    windows: Sequence[RateWindow] = PUBLISHED_WINDOWS,
) -> None:
    """Overwrite the snapshot partitions for ``run_dates``.

    ``snapshots`` is evaluated once per window, so it should be cheap to read.
    """

    def write_window(window: RateWindow) -> None:
        store.histories[window].replace_partitions(
            to_published_schema(snapshots, window), run_dates
        )

    run_concurrently(
        store.spark, *(partial(write_window, window) for window in windows)
    )


def to_published_schema(snapshots: DataFrame, window: RateWindow) -> DataFrame:
    """Filter the snapshots to ``window`` and convert them to its published table's schema."""
    df = snapshots.filter(F.col("kind") == window.kind)
    if window is MONTH_TO_DATE:
        df = with_calendar_parts(df, "date_end")
    else:
        df = df.withColumnsRenamed(_L30D_COLUMN_RENAMES)
    _, schema = SNAPSHOT_TABLES[window]
    return df.select(*schema.names)


def union_snapshot_histories(histories: Mapping[RateWindow, DataFrame]) -> DataFrame:
    """Union published histories in a common schema; the inverse of :func:`to_published_schema`."""
    run_date = F.col("last_update")
    inverse_renames = {
        published: internal for internal, published in _L30D_COLUMN_RENAMES.items()
    }

    def to_internal_schema(window: RateWindow) -> DataFrame:
        metadata_cols = {
            "kind": F.lit(window.kind),
            "date_start": window.first_work_date(run_date),
            "date_end": F.date_sub(run_date, 1),
        }
        history = histories[window].withColumnsRenamed(inverse_renames)
        return history.withColumns(metadata_cols).select(*SNAPSHOT_COLUMNS)

    return reduce(
        lambda acc, df: acc.unionByName(df), map(to_internal_schema, histories)
    )
