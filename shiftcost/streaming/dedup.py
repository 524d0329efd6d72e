"""Streaming deduplication of shift records, however often or late the time clocks resend them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.streaming.job import LARGE_STATE_SETTINGS, StreamJob
from shiftcost.streaming.journal import BatchJournal


def with_occurrence_counts(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit, per batch, each key's running count plus a count of -1 for each of its new rows.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a key to one task, whereas an
    aggregation combines them map-side first. Requires update output mode.
    """
    return (
        stream.groupBy(*keys)
        .count()
        .unionByName(stream.select(*keys, F.lit(-1).alias("count")))
    )


def get_first_seen_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys in a :func:`with_occurrence_counts` batch not seen in earlier batches."""
    prior_counts = batch.groupBy(*keys).agg(F.sum("count").alias("earlier"))
    return prior_counts.filter(F.col("earlier") == 0).drop("earlier")


class TimesheetDedup(StreamJob):
    """Stores the first occurrence of each record. Corrections are distinct, so they are kept."""

    name = "timesheet_dedup"
    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.records = BatchJournal(
            spark, root, "distinct_timesheets", schemas.SHIFT_RECORDS
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_occurrence_counts(stream, schemas.SHIFT_RECORDS.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.records.record(
            get_first_seen_keys(batch, schemas.SHIFT_RECORDS.names), batch_id
        )

    def result(self) -> DataFrame:
        return self.records.read().drop("batch_id")
