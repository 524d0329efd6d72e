"""Input tables, read by catalog name or Parquet path and validated against a declared schema."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftcost import schemas
from shiftcost.errors import MissingInputError, SchemaError

# Pairs of (stored type, declared type) that can be cast without loss.
_LOSSLESS_CASTS = {
    ("tinyint", "bigint"),
    ("smallint", "bigint"),
    ("int", "bigint"),
    ("date", "string"),
}

_MISSING_TABLE_ERRORS = {
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
}


def conform_to_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Select and cast columns in schema order, or raise listing all missing or mistyped ones."""
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name} is {actual.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
        and (actual.get(name), dtype) not in _LOSSLESS_CASTS
    ]
    if mismatches:
        raise SchemaError(f"{label}: {'; '.join(mismatches)}")
    return df.selectExpr(
        *(f"CAST(`{n}` AS {dtype}) AS `{n}`" for n, dtype in expected.items())
    )


@contextmanager
def existing(location: str) -> Iterator[None]:
    """Convert Spark's missing-input errors to ``MissingInputError``, a non-retryable user error."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() not in _MISSING_TABLE_ERRORS:
            raise
        raise MissingInputError(f"there is nothing to read at {location}") from None


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table. A location with a slash is a Parquet path; any other is a catalog name.

    The HR system's spelling ``employe_id`` is accepted as an alias for ``employee_id``.
    """
    with existing(location):
        df = spark.read.parquet(location) if "/" in location else spark.table(location)
    if "employee_id" in schema.names and "employee_id" not in df.columns:
        df = df.withColumnRenamed("employe_id", "employee_id")
    return conform_to_schema(df, schema, location)


def read_employee_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the employee export, whether raw, imported from CSV, or already keyed."""
    return read_table(spark, location, schemas.EMPLOYEES)


@dataclass
class InputTables:
    """The input tables in a directory, each stored as ``<name>.parquet`` and loaded lazily."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def timesheets(self) -> DataFrame:
        return read_table(self.spark, self.path("timesheets"), schemas.TIMESHEETS)

    @cached_property
    def employees(self) -> DataFrame:
        return read_table(self.spark, self.path("employees"), schemas.EMPLOYEES)

    @cached_property
    def employee_export(self) -> DataFrame:
        return read_employee_export(self.spark, self.path("employee_export"))

    @cached_property
    def employee_batches(self) -> DataFrame:
        return read_table(
            self.spark, self.path("employee_batches"), schemas.EMPLOYEE_BATCHES
        )

    @cached_property
    def employee_changes(self) -> DataFrame:
        return read_table(
            self.spark, self.path("employee_changes"), schemas.EMPLOYEE_CHANGES
        )

    @cached_property
    def change_entries(self) -> DataFrame:
        return read_table(
            self.spark, self.path("change_entries"), schemas.CHANGE_ENTRIES
        )

    @cached_property
    def timesheet_lines(self) -> DataFrame:
        return read_table(self.spark, self.path("timesheet_lines"), schemas.FILE_LINES)

    @cached_property
    def employee_lines(self) -> DataFrame:
        return read_table(self.spark, self.path("employee_lines"), schemas.FILE_LINES)

    @cached_property
    def run_requests(self) -> DataFrame:
        return read_table(self.spark, self.path("run_requests"), schemas.RUN_REQUESTS)
