"""Test helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftcost import schemas

_STRING_PARSERS = {
    schemas.DATE: date.fromisoformat,
    schemas.TIMESTAMP: datetime.fromisoformat,
}


class WriteStats(NamedTuple):
    table: str
    plan: str
    rows: int


class SimulatedFailure(Exception):
    """Raised by tests to simulate a failure partway through a job."""


@contextmanager
def stopping_at(owner, name: str) -> Iterator[None]:
    """Patch ``owner.name`` to raise ``SimulatedFailure`` and assert that the block raises it."""
    with mock.patch.object(owner, name, side_effect=SimulatedFailure), pytest.raises(
        SimulatedFailure
    ):
        yield


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples. Dates may be ISO strings; trailing nulls may be omitted."""

    def parse_value(field, value):
        return (
            _STRING_PARSERS.get(field.dataType, str)(value)
            if isinstance(value, str)
            else value
        )

    records = [
        {f.name: parse_value(f, value) for f, value in zip(schema, row)} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(spark: SparkSession, schema: StructType, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, converting dates and timestamps to strings."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in selected_df.collect()
    )


def run_duckdb_sql(folder, statement: str) -> pa.Table:
    """Run a DuckDB statement, loading the Parquet files it references from ``folder`` as tables."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            if file.stem in statement:
                connection.read_parquet(str(file)).create(file.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-7, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_cols = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_cols = {
        name: pc.round(table[name], 4)
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def list_data_files(folder) -> set[str]:
    """Recursively list data files in a folder. File names are unique, so rewrites are detectable."""
    paths = Path(folder).rglob("[!._]*")
    return {str(path.relative_to(folder)) for path in paths if path.is_file()}


def find_rewritten_folders(folder, files_before: set[str]) -> set[str]:
    """Return the subfolders whose data files differ from ``files_before``."""
    return {str(Path(file).parent) for file in list_data_files(folder) ^ files_before}


@contextmanager
def recording_writes() -> Iterator[list[WriteStats]]:
    """Record every Parquet write made within the block, from any thread."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        plan = get_physical_plan(writer._df)
        files_before = set(Path(path).rglob("part-*"))
        original_parquet(writer, path, *args, **kwargs)
        new_files = set(Path(path).rglob("part-*")) - files_before
        writes.append(
            WriteStats(
                Path(path).name,
                plan,
                sum(pq.read_metadata(f).num_rows for f in new_files),
            )
        )

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def execute_and_get_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)


def get_physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )
