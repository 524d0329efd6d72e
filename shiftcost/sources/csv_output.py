"""CSV exports partitioned by run date: ``<table>/run_key=<yyyyMMdd>``.

Every file starts with a header, and every non-numeric field is quoted. Spark's CSV writer only
supports full or minimal quoting, and writes nothing for a date without rows, so lines are formatted
with column expressions and written as text.
"""

import math
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from shiftcost import schemas
from shiftcost.functions.dates import compact_date
from shiftcost.periods import DateRange, date_literal
from shiftcost.session import shuffle_partitions

ROWS_PER_FILE = 2_000_000

# A doubled quote is the only escape sequence. If unset, charToEscapeQuoteEscaping would be NUL.
_DIALECT = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


class CsvExport:
    """A table's CSV export, partitioned by run date. Large partitions span multiple files."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.rows_per_file = rows_per_file
        self.path = f"{root}/{name}"

    def write(self, df: DataFrame, run_date: Column, run_dates: DateRange) -> None:
        """Overwrite the partition for every run date in the range, including dates with no rows.

        ``df`` must be read from files. Rows are assigned to output files by position, and a file
        scan returns them in the same order when a task is retried.
        """
        first_run_date = date_literal(run_dates.first)
        runs = df.withColumn("run_no", F.datediff(run_date, first_run_date))
        runs = runs.filter(F.col("run_no").between(0, len(run_dates) - 1))
        sizes = dict(runs.groupBy("run_no").count().collect())
        files_per_run = [
            math.ceil(sizes.get(n, 1) / self.rows_per_file)
            for n in range(len(run_dates))
        ]
        file_count = _lookup_by_run(files_per_run)

        all_runs = self.spark.range(len(files_per_run)).select(
            F.col("id").cast("int").alias("run_no")
        )
        headers = all_runs.select(
            "run_no",
            F.explode(F.sequence(F.lit(0), file_count - 1)).alias("file_no"),
            F.lit(False).alias("is_record"),
            F.lit(",".join(f'"{name}"' for name in self.schema.names)).alias("line"),
        )
        records = runs.select(
            "run_no",
            F.pmod(F.monotonically_increasing_id(), file_count).alias("file_no"),
            F.lit(True).alias("is_record"),
            F.concat_ws(",", *map(_format_field, self.schema)).alias("line"),
        )

        # No run date has more files than there are tasks, so a task gets at most one header per date.
        num_tasks = max(
            shuffle_partitions(self.spark),
            sum(sizes.values()) // self.rows_per_file + 1,
        )
        partition_offset = _lookup_by_run(accumulate(files_per_run, initial=0))
        (
            headers.unionByName(records)
            .repartitionById(
                num_tasks, (partition_offset + F.col("file_no")).cast("int")
            )
            .withColumn("run_key", compact_date(F.date_add(first_run_date, "run_no")))
            .sortWithinPartitions("run_key", "is_record")
            .select("run_key", "line")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", 0)
            .partitionBy("run_key")
            .text(self.path, compression="none")
        )

    def read(self) -> DataFrame:
        """Read all rows with their ``run_key``. Lossless, except that empty strings become null."""
        schema = schemas.columns(self.schema, run_key=schemas.STRING)
        df = self.spark.read.options(**_DIALECT).csv(self.path, schema)
        return df.select("run_key", *self.schema.names)


def _lookup_by_run(values: Iterable[int]) -> Column:
    """Return the element at index ``run_no`` of ``values``, which has one entry per run date."""
    return F.expr(f"array({', '.join(map(str, values))})[run_no]")


def _format_field(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    if not isinstance(field.dataType, NumericType):
        text = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
    return F.coalesce(text, F.lit(""))
