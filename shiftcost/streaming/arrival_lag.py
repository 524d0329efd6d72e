"""Hourly arrival lag metrics for the time clock feed, and work dates to reload for late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.functions.dates import hour_of
from shiftcost.operators.shifts import arrival_lag_days, is_late
from shiftcost.schemas import BIGINT, DATE, INT, TIMESTAMP, columns
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import StoredTable
from shiftcost.streaming.job import StreamJob

_HOURLY_LAG_STATS = columns(
    hour_start=TIMESTAMP,
    row_count=BIGINT,
    undated_rows=BIGINT,
    late_rows=BIGINT,
    max_lag_days=INT,
    dates_to_reload=BIGINT,
)
_RELOADS = columns(date=DATE, last_late_hour=TIMESTAMP)


class ArrivalLag(StreamJob):
    """Tracks arrival lag. Uses complete mode, as the state is one row per hour at any volume."""

    name = "arrival_lag"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hours = StoredTable(spark, root, "arrivals_by_hour", _HOURLY_LAG_STATS)
        self.reloads = StoredTable(spark, root, "dates_to_reload", _RELOADS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(hour_of(F.col("received_at")).alias("hour_start")).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("date").isNull()).alias("undated_rows"),
            F.count_if(is_late()).alias("late_rows"),
            F.max(arrival_lag_days()).alias("max_lag_days"),
            F.collect_set(F.when(is_late(), F.col("date"))).alias("late_dates"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            hourly_stats = scratch.keep(batch)
            self.hours.overwrite(
                hourly_stats.withColumn("dates_to_reload", F.size("late_dates"))
            )
            late_dates = hourly_stats.select(
                F.explode("late_dates").alias("date"), "hour_start"
            )
            reloads = late_dates.groupBy("date").agg(
                F.max("hour_start").alias("last_late_hour")
            )
            self.reloads.overwrite(reloads)

    def result(self) -> DataFrame:
        return self.hours.read()
