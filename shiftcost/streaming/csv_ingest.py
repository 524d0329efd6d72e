"""Streaming ingestion of raw timesheet CSV, with a quarantine table and a per-file audit ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.schemas import BIGINT, DATE, STRING, columns
from shiftcost.session import run_concurrently
from shiftcost.sources.csv_input import (
    QUARANTINE,
    TIMESHEET_LAYOUT,
    is_record,
    parse_and_validate_lines,
    with_line_numbers,
)
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import HashBuckets, MutableTable
from shiftcost.streaming.job import StreamJob
from shiftcost.streaming.journal import BatchJournal
from shiftcost.streaming.totals import RunningTotals

_BUCKETS = HashBuckets("file_name", 8)
_COUNT_COLUMNS = ("skipped_lines", "accepted_lines", "rejected_lines")
_RECORDS = columns(TIMESHEET_LAYOUT.schema, file_name=STRING, line_no=BIGINT)
_LEDGER = columns(
    file_name=STRING,
    **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
    first_date=DATE,
    last_date=DATE
)
_STORED_LEDGER = _BUCKETS.extend(columns(_LEDGER, last_batch=BIGINT))


class CsvIngest(StreamJob):
    """Ingests a stream of text files, or of lines that already have a file name and line number."""

    name = "csv_ingest"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.records = BatchJournal(spark, root, "ingested_timesheets", _RECORDS)
        self.quarantine = BatchJournal(spark, root, "quarantined_lines", QUARANTINE)
        self.ledger = RunningTotals(
            MutableTable(
                spark, root, "file_ledger", _STORED_LEDGER, (_BUCKETS.column,)
            ),
            key=[_BUCKETS.column, "file_name"],
            measures={
                **{name: F.zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS},
                "first_date": F.min("first_date"),
                "last_date": F.max("last_date"),
            },
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            lines = (
                batch
                if "line_no" in batch.columns
                else with_line_numbers(batch, scratch)
            )
            parsed = scratch.keep(parse_and_validate_lines(lines, TIMESHEET_LAYOUT))
            run_concurrently(
                self.spark,
                partial(self.records.record, parsed.filter("accepted"), batch_id),
                partial(
                    self.quarantine.record, parsed.filter(~F.col("accepted")), batch_id
                ),
                partial(
                    self.ledger.add,
                    _BUCKETS.assign(_build_ledger_entries(lines, parsed)),
                    batch_id,
                ),
            )

    def result(self) -> DataFrame:
        return self.ledger.table.read().select(*_LEDGER.names)


def _build_ledger_entries(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Build one ledger entry per line, counting it as skipped, accepted or rejected."""
    skipped = lines.filter(~is_record()).select(
        "file_name", F.lit(1).alias("skipped_lines")
    )
    return parsed.select(
        "file_name",
        F.col("accepted").cast("int").alias("accepted_lines"),
        (~F.col("accepted")).cast("int").alias("rejected_lines"),
        F.col("date").alias("first_date"),
        F.col("date").alias("last_date"),
    ).unionByName(skipped, allowMissingColumns=True)
