"""Update a daily store with late-arriving rows that its scheduled runs never load."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from shiftcost.operators.snapshots import get_affected_run_dates, build_snapshot_history
from shiftcost.operators.versions import get_changed_rows
from shiftcost.periods import DateRange, build_date_predicate, received_before
from shiftcost.plans.daily import DailyStore, load_work_dates, write_snapshots
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import partition_values

_SNAPSHOT_KEY = ("kind", "last_update", "branch_id")
_SNAPSHOT_MEASURES = ("monthly_salary", "work_hours", "salary_per_hour")


def restate_since(
    store: DailyStore,
    timesheets: DataFrame,
    export: DataFrame,
    run_dates: DateRange,
    since: date | datetime | str,
) -> DataFrame:
    """Restate past runs for rows received at or after ``since`` and return the changed snapshots.

    ``timesheets`` must be the full table. Only work dates with late-arriving rows, and snapshots
    that depend on those dates, are rebuilt. The resulting store matches a fresh backfill.
    """
    late_rows = timesheets.filter(
        ~received_before(since) & build_date_predicate("date", run_dates.shifted(-1))
    )
    work_dates = partition_values(late_rows, "date")
    load_work_dates(store, timesheets, export, work_dates)

    affected_dates = {
        day for day in get_affected_run_dates(work_dates) if day in run_dates
    }
    is_affected = build_date_predicate("last_update", affected_dates)
    scratch = Scratch(store.spark)
    restated = scratch.keep(
        build_snapshot_history(store.fact_behind(affected_dates)).filter(is_affected)
    )
    changes = scratch.keep(
        get_changed_rows(
            store.snapshots(affected_dates), restated, _SNAPSHOT_KEY, _SNAPSHOT_MEASURES
        )
    )
    write_snapshots(store, restated, affected_dates)
    return changes
