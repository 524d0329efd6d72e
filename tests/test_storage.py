"""Tests for input tables, stored tables and scratch space."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shiftcost.errors import SchemaError
from shiftcost.schemas import BIGINT, DATE, STRING, columns
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import MutableTable, StoredTable, list_tables
from shiftcost.sources.tables import read_table
from tests.support import (
    row_multiset,
    list_data_files,
    create_dataframe,
    find_rewritten_folders,
    stopping_at,
)

SCHEMA = columns(day=DATE, amount=BIGINT)
FIRST, SECOND, THIRD = (date(2020, 1, day) for day in (1, 2, 3))


def test_read_table_selects_columns_by_name_and_validates_schema(spark):
    df = spark.sql("SELECT 1 AS amount, 'extra' AS note, DATE '2020-01-01' AS day")
    df.createTempView("sums")
    assert read_table(spark, "sums", SCHEMA).dtypes == [
        ("day", "date"),
        ("amount", "bigint"),
    ]
    with pytest.raises(
        SchemaError, match="note is string, expected date; absent is missing"
    ):
        read_table(spark, "sums", columns(note=DATE, absent=STRING))


def test_new_table_is_empty_and_exposes_schema_to_any_reader(spark, root):
    table = StoredTable(spark, root, "sums", SCHEMA, ("day",))
    for df in (table.read(), spark.read.parquet(table.path)):
        assert df.schema == SCHEMA
        assert df.isEmpty()


def test_reopening_table_with_different_partitioning_raises(spark, root):
    StoredTable(spark, root, "sums", SCHEMA)
    with pytest.raises(SchemaError):
        StoredTable(spark, root, "sums", SCHEMA, ("day",))


def test_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "sums").mkdir()
    (tmp_path / "sums" / "notes.txt").write_text("keep me")
    with pytest.raises(SchemaError):
        StoredTable(spark, str(tmp_path), "sums", SCHEMA)
    assert list_data_files(tmp_path) == {"sums/notes.txt"}


def test_replace_partitions_clears_target_partitions_without_new_rows(spark, root):
    table = StoredTable(spark, root, "sums", SCHEMA, ("day",))
    table.overwrite(
        create_dataframe(
            spark, SCHEMA, [(FIRST, 1), (SECOND, 2), (THIRD, 3), (None, 4)]
        )
    )
    files_before = list_data_files(table.path)
    table.replace_partitions(
        create_dataframe(spark, SCHEMA, [(FIRST, 10)]), {FIRST, SECOND, None}
    )
    assert row_multiset(table.read()) == {("2020-01-01", 10): 1, ("2020-01-03", 3): 1}
    assert "day=2020-01-03" not in find_rewritten_folders(table.path, files_before)
    assert row_multiset(spark.read.parquet(table.path)) == row_multiset(table.read())


def test_reregistering_table_exposes_latest_rows_in_catalog(spark, root):
    unpartitioned_table = StoredTable(spark, root, "plain_sums", SCHEMA)
    partitioned_table = StoredTable(spark, root, "daily_sums", SCHEMA, ("day",))
    for rows in ([(FIRST, 1)], [(SECOND, 2), (None, 3)]):
        unpartitioned_table.overwrite(create_dataframe(spark, SCHEMA, rows))
        partitioned_table.replace_partitions(create_dataframe(spark, SCHEMA, rows))
        for table in list_tables(spark, root):
            table.register("default")
        for table in (unpartitioned_table, partitioned_table):
            assert row_multiset(read_table(spark, table.name, SCHEMA)) == row_multiset(
                table.read()
            )


def test_register_rejects_name_used_by_another_store(spark, root):
    StoredTable(spark, f"{root}/one", "contested_sums", SCHEMA).register("default")
    with pytest.raises(SchemaError, match="already names"):
        StoredTable(spark, f"{root}/other", "contested_sums", SCHEMA).register(
            "default"
        )


def test_update_interrupted_during_partition_swap_completes_on_reopen(spark, root):
    table = MutableTable(spark, root, "sums", SCHEMA, ("day",))
    table.update(
        create_dataframe(spark, SCHEMA, [(FIRST, 1), (SECOND, 2)]), {FIRST, SECOND}
    )
    with stopping_at(table, "replace_partitions"):
        table.update(
            table.read().withColumn("amount", F.col("amount") * 10), {FIRST, SECOND}
        )
    # Simulate the worst-case partial swap: a partition with neither its old nor its new data.
    table.replace_partitions(create_dataframe(spark, SCHEMA, []), {FIRST})

    reopened_table = MutableTable(spark, root, "sums", SCHEMA, ("day",))
    assert row_multiset(reopened_table.read()) == {
        ("2020-01-01", 10): 1,
        ("2020-01-02", 20): 1,
    }


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == checkpoint_dir
    assert not Path(scratch.path).exists()
    assert Path(other_scratch.path).exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(cluster_session)
