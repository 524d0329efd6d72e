"""Process a queue of requested date ranges against one daily store.

Requests run in order, and each run sees only the work dates stored before it. Rather than running
each date in turn, the job derives the final state: a run date's snapshots come from the last
request that covers it, and a work date is visible from the first request that loads it onwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.operators.run_dates import STATUS_OK, validate_requests, run_date_spine
from shiftcost.operators.shifts import filter_non_null_date
from shiftcost.operators.snapshots import (
    MAX_PUBLISHED_WINDOW_DAYS,
    get_affected_run_dates,
    build_snapshot_history,
)
from shiftcost.periods import dates_around, build_date_predicate
from shiftcost.plans.daily import DailyStore, load_work_dates, store_snapshots
from shiftcost.sources.stored import StoredTable, partition_values

_REJECTED_REQUESTS = schemas.columns(schemas.RUN_REQUESTS, reason=schemas.STRING)
_FIRST_LOADS = schemas.columns(date=schemas.DATE, loaded_by=schemas.BIGINT)


def run_requests(
    store: DailyStore, requests: DataFrame, timesheets: DataFrame, export: DataFrame
) -> DataFrame:
    """Run the valid requests in ``request_id`` order, and store and return the rejected ones."""
    rejected = StoredTable(
        store.spark, store.root, "rejected_requests", _REJECTED_REQUESTS
    )
    invalid_requests = validate_requests(requests).filter(F.col("status") != STATUS_OK)
    rejected.overwrite(invalid_requests.withColumnRenamed("status", "reason"))

    # Runs with no shifts in their window write nothing. Skip them so a mistyped year stays cheap.
    work_dates = (
        partition_values(filter_non_null_date(timesheets), "date")
        | store.fact.partitions()
    )
    runs = run_date_spine(requests).filter(
        build_date_predicate("run_date", get_affected_run_dates(work_dates))
    )
    run_dates = partition_values(runs, "run_date")
    first_loads = _record_first_loads(store, runs)
    load_work_dates(store, timesheets, export, dates_around(run_dates, -1, -1))

    # Both broadcasts are bounded: one row per run date for last_runs, at most 31 for work dates.
    last_runs = runs.groupBy(F.col("run_date").alias("last_update")).agg(
        F.max("request_id").alias("request_id")
    )
    fact_by_request = store.fact_behind(run_dates).join(
        F.broadcast(_get_available_work_dates(last_runs, first_loads)), "date"
    )
    final_snapshots = build_snapshot_history(fact_by_request, by=["request_id"]).join(
        F.broadcast(last_runs), ["request_id", "last_update"], "left_semi"
    )
    store_snapshots(store, final_snapshots, run_dates)
    return rejected.read()


def _record_first_loads(store: DailyStore, runs: DataFrame) -> DataFrame:
    """Record which request first loads each new work date, before loading any of them.

    Otherwise a retry would treat dates loaded by the failed attempt as pre-existing history.
    """
    first_loads = StoredTable(store.spark, store.root, "first_loads", _FIRST_LOADS)
    first_loads.append(
        runs.filter(~build_date_predicate("work_date", store.fact.partitions()))
        .groupBy(F.col("work_date").alias("date"))
        .agg(F.min("request_id").alias("loaded_by"))
    )
    return first_loads.read().groupBy("date").agg(F.min("loaded_by").alias("loaded_by"))


def _get_available_work_dates(
    last_runs: DataFrame, first_loads: DataFrame
) -> DataFrame:
    """Return the work dates that each request needs and that are loaded by the time it runs."""
    lookback_dates = F.sequence(
        F.date_sub("last_update", MAX_PUBLISHED_WINDOW_DAYS),
        F.date_sub("last_update", 1),
    )
    return (
        last_runs.select("request_id", F.explode(lookback_dates).alias("date"))
        .distinct()
        .join(first_loads, "date", "left")
        .filter(
            F.col("loaded_by").isNull() | (F.col("loaded_by") <= F.col("request_id"))
        )
        .drop("loaded_by")
    )
