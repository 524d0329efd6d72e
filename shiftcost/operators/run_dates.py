"""Validate requested date ranges and expand them into individual run dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.dates import (
    compact_date,
    date_sequence,
    parse_date,
    year_month,
)
from shiftcost.operators.snapshots import LAST_30_DAYS, MONTH_TO_DATE
from shiftcost.periods import RUN_DATE_PATTERN

STATUS_OK = "ok"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``first_run``, ``last_run`` and a ``status``: ok, bad_date or end_before_start."""
    first_run = F.col("first_run")
    last_run = F.col("last_run")
    status = (
        F.when(first_run.isNull() | last_run.isNull(), "bad_date")
        .when(last_run < first_run, "end_before_start")
        .otherwise(STATUS_OK)
    )
    return requests.withColumns(
        {
            "first_run": parse_date(F.col("start_date"), RUN_DATE_PATTERN),
            "last_run": parse_date(F.col("end_date"), RUN_DATE_PATTERN),
        }
    ).withColumn("status", status)


def with_window_bounds(runs: DataFrame) -> DataFrame:
    """Add the work date to load, the window start dates and the labels for each ``run_date``."""
    run_date = F.col("run_date")
    work_date = F.date_sub(run_date, 1)
    return runs.withColumns(
        {
            "work_date": work_date,
            "month_start": MONTH_TO_DATE.first_work_date(run_date),
            "l30d_start": LAST_30_DAYS.first_work_date(run_date),
            "year_month": year_month(work_date),
            "run_key": compact_date(run_date),
        }
    )


def run_date_spine(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per run date. Invalid ones get one row with ``run_no`` 0."""
    run_dates = date_sequence(F.col("first_run"), F.col("last_run"))
    runs = validate_requests(requests).select(
        "request_id",
        "status",
        F.posexplode_outer(run_dates).alias("position", "run_date"),
    )
    run_no = F.zeroifnull(F.col("position") + 1).alias("run_no")
    return with_window_bounds(runs.select("request_id", run_no, "status", "run_date"))
