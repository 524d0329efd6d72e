"""Streaming version of the daily job, which also loads late rows that the scheduled job misses."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftcost import schemas
from shiftcost.errors import RunDateError
from shiftcost.operators.facts import daily_fact
from shiftcost.operators.shifts import filter_non_null_date
from shiftcost.operators.snapshots import (
    MAX_PUBLISHED_WINDOW_DAYS,
    get_affected_run_dates,
    build_snapshot_history,
)
from shiftcost.periods import (
    DateRange,
    add_days,
    dates_around,
    build_date_predicate,
    parse_run_date,
)
from shiftcost.plans.daily import DailyStore, store_snapshots
from shiftcost.session import run_concurrently
from shiftcost.sources.files import Folder
from shiftcost.streaming.job import StreamJob
from shiftcost.streaming.journal import BatchJournal


class DailyIncrement(StreamJob):
    """Keeps a daily store current for every run date up to ``as_of``.

    A late row changes the mean for its date, so that fact partition is rebuilt from the landed
    rows, along with every snapshot whose window includes the date. Rows dated ``as_of`` or later
    are deferred until ``as_of`` passes them. Rows with a null date are written to ``undated``.

    Args:
        advance: Advance ``as_of`` to the latest date on which a row was received, so that a running
            stream publishes each new day. Otherwise it only changes on restart with a later value.
    """

    name = "daily_increment"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        employee_export: DataFrame,
        as_of: date | str,
        advance: bool = False,
    ):
        super().__init__(spark, root)
        self.export = employee_export
        self.as_of = parse_run_date(as_of)
        self.advance = advance
        self.store = DailyStore(spark, root)
        self.landed = BatchJournal(
            spark, root, "landed_timesheets", schemas.TIMESHEETS, "date"
        )
        self.undated = BatchJournal(
            spark, root, "undated_timesheets", schemas.TIMESHEETS
        )
        self._reached = Folder(spark, f"{root}/_as_of")

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Publish the dates that have become due since the last run, then start the query."""
        previous_as_of = max(
            map(parse_run_date, self._reached.children()), default=self.as_of
        )
        if self.as_of < previous_as_of and not self.advance:
            raise RunDateError(
                f"the store has reached {previous_as_of} and cannot go back"
            )
        as_of = max(self.as_of, previous_as_of)
        due_dates = _get_newly_due_dates(previous_as_of, as_of)
        self._restate(self.landed.read(due_dates), due_dates, as_of)
        self._reach(as_of)
        return super().start(stream, every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        last_arrival = F.max(F.col("received_at").cast("date"))
        arrivals = dict(batch.groupBy("date").agg(last_arrival).collect())
        as_of = (
            max([self.as_of, *filter(None, arrivals.values())])
            if self.advance
            else self.as_of
        )
        work_dates = {day for day in arrivals if day and day < as_of}
        work_dates |= {*_get_newly_due_dates(self.as_of, as_of)}
        # Only earlier batches are read back, so this one can be written during the recomputation.
        timesheets = (
            self.landed.before(batch_id, work_dates).drop("batch_id").unionByName(batch)
        )
        run_concurrently(
            self.spark,
            partial(self._restate, timesheets, work_dates, as_of),
            partial(
                self.landed.record,
                filter_non_null_date(batch).hint("rebalance", "date"),
                batch_id,
            ),
            partial(
                self.undated.record, batch.filter(F.col("date").isNull()), batch_id
            ),
        )
        self._reach(as_of)

    def result(self) -> DataFrame:
        return self.store.snapshots()

    def _restate(
        self, timesheets: DataFrame, work_dates: Collection[date], as_of: date
    ) -> None:
        """Concurrently rebuild the fact partitions for ``work_dates`` and affected snapshots."""
        if not work_dates:
            return
        run_dates = {day for day in get_affected_run_dates(work_dates) if day <= as_of}
        lookback_dates = dates_around(run_dates, -MAX_PUBLISHED_WINDOW_DAYS, -1)
        unchanged = self.store.fact.read(
            {day for day in lookback_dates if day not in work_dates}
        )
        rebuilt = daily_fact(
            timesheets.filter(build_date_predicate("date", work_dates)), self.export
        )
        snapshots = build_snapshot_history(
            unchanged.unionByName(rebuilt.select(unchanged.columns))
        )
        run_concurrently(
            self.spark,
            partial(store_snapshots, self.store, snapshots, run_dates),
            partial(self.store.fact.replace_partitions, rebuilt, work_dates),
        )

    def _reach(self, as_of: date) -> None:
        self._reached.write_text(as_of.isoformat(), "")
        self.as_of = as_of


def _get_newly_due_dates(previous_as_of: date, as_of: date) -> Collection[date]:
    """Return the work dates that were deferred at ``previous_as_of`` and are due by ``as_of``."""
    return (
        DateRange(previous_as_of, add_days(as_of, -1)) if previous_as_of < as_of else ()
    )
