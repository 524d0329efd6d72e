"""Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftcost import schemas
from shiftcost.sources.csv_input import with_file_metadata

FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.TIMESHEETS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from the Parquet files that land in a directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from the text files that land in a directory, with file position metadata."""
    return with_file_metadata(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    )
