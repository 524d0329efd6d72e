"""Table read and write operations, exposed as queries over a directory of input tables.

Write queries create a table in scratch space and read it back, so they also serve as smoke tests
that a cluster can access its inputs and shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from shiftcost import schemas
from shiftcost.periods import received_before
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import StoredTable
from shiftcost.sources.tables import InputTables


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the timesheets and validate them against their declared schema."""
    return InputTables(spark, data_dir).timesheets


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employee export in schema column order, renaming its key to ``employee_id``."""
    return InputTables(spark, data_dir).employee_export


def create_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employees into a new table with an explicit schema and return its contents."""
    table = StoredTable(spark, Scratch(spark).path, "employees", schemas.EMPLOYEES)
    table.append(InputTables(spark, data_dir).employees)
    return table.read()


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a stored copy of the employees with the employee export and return the result."""
    inputs = InputTables(spark, data_dir)
    table = StoredTable(spark, Scratch(spark).path, "employees", schemas.EMPLOYEES)
    table.overwrite(inputs.employees)
    table.overwrite(inputs.employee_export)
    return table.read()


def append_history(
    spark: SparkSession, data_dir: str, since: str = "2020-03-01"
) -> DataFrame:
    """Append timesheets received on or after ``since`` as is to a history table and return it."""
    timesheets = InputTables(spark, data_dir).timesheets
    table = StoredTable(spark, Scratch(spark).path, "timesheets", schemas.TIMESHEETS)
    table.overwrite(timesheets.filter(received_before(since)))
    table.append(timesheets.filter(~received_before(since)))
    return table.read()
