"""Typed Parquet tables that jobs write to across repeated runs.

A store is a directory with one subdirectory per table, which any Parquet reader can open. It also
contains ``_schemas``, which records table schemas, and ``_pending``, which holds staged updates.
"""

import io
import json
import logging
import time
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftcost import schemas
from shiftcost.errors import MissingInputError, SchemaError
from shiftcost.session import shuffle_partitions
from shiftcost.sources.files import Folder
from shiftcost.sources.scratch import SCRATCH_WRITE_OPTIONS, ScratchFolder
from shiftcost.sources.tables import conform_to_schema

log = logging.getLogger(__name__)

# For large tables that are written frequently.
COMPRESSED_WRITE_OPTIONS = {"compression": "zstd"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_TYPES = {
    "date": date.fromisoformat,
    "int": int,
    "bigint": int,
    "string": str,
}


def partition_values(df: DataFrame, column: str) -> set:
    """Collect the distinct values of a low-cardinality partition column (periods or buckets)."""
    return {value for (value,) in df.select(column).distinct().collect()}


@dataclass(frozen=True)
class HashBuckets:
    """Hash partitioning on a key, for tables that have no date column to partition by.

    The column name includes the bucket count, so a table cannot be reopened with a different count.
    """

    key: str
    count: int

    @property
    def column(self) -> str:
        return f"bucket_of_{self.count}"

    def extend(self, schema: StructType) -> StructType:
        return schemas.columns(schema, **{self.column: schemas.INT})

    def assign(self, df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.count))
        return df.withColumn(self.column, bucket.cast("int"))


class StoredTable:
    """A Parquet table under ``root``, created empty if it does not exist.

    Args:
        partition_by: Partition columns. "Partitions" below are values of the first one.
        order_by: Columns that each partition is sorted by, across its files.
        options: Options for Spark's Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        partition_by: tuple[str, ...] = (),
        order_by: tuple[str, ...] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.partition_by = partition_by
        self.order_by = order_by
        self.options = options or {}
        self._root = Folder(spark, root)
        self.path = f"{self._root.path}/{name}"
        self._declare()

    def partitions(self, holding: str = "") -> set:
        """List all partitions, including empty ones, or those with the subdirectory ``holding``."""
        prefix = f"{self.partition_by[0]}="
        paths = self._root.glob(f"{self.name}/{prefix}*/{holding}".rstrip("/"))
        return {
            self._parse_partition(path.split("/")[1].removeprefix(prefix))
            for path in paths
        }

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, only their files are listed and read."""
        if partitions is None:
            paths = [self.path] if self._root.children(self.name) else []
        else:
            paths = sorted(
                self._partition_path(p) for p in self.partitions() if p in partitions
            )
        if not paths:
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*nulls).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(self._arrange(df), "overwrite", partitionOverwriteMode="static")
        if self.partition_by:
            self._write_summary()

    def append(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Append rows. A failure can leave a partial write, so callers must make retries safe.

        Set ``arranged`` to skip the shuffle and sort if each task already covers few partitions.
        """
        df = (
            conform_to_schema(df, self.schema, self.name)
            if arranged
            else self._arrange(df)
        )
        self._write(df, "append")

    def replace_partitions(
        self, df: DataFrame, partitions: Collection = (), *, arranged: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate the rest of ``partitions``.

        Dynamic overwrite skips partitions that get no new rows. File names are unique per write,
        so a partition that still has an old file afterwards was skipped and needs truncating.

        Set ``arranged`` to skip the shuffle and sort if each task already covers few partitions.
        """
        existing = (
            [p for p in self.partitions() if p in partitions] if partitions else []
        )
        old_files = {
            p: self._root.any_child(self._partition_folder(p)) for p in existing
        }
        if arranged:
            self._replace(conform_to_schema(df, self.schema, self.name))
        else:
            self._replace(self._arrange(df, len(partitions)))
        for partition, file in old_files.items():
            if file and self._root.exists(file):
                empty_df = self.read(()).drop(*self.partition_by)
                empty_df.write.mode("overwrite").parquet(
                    self._partition_path(partition)
                )

    def register(self, database: str) -> None:
        """Create the database and catalog table if they do not exist, then refresh the table."""
        name = f"{database}.{self.name}"
        location = f"{self._root.full_path()}/{self.name}"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        sql = partial(
            self.spark.sql, args={"database": database, "name": name, "place": location}
        )
        sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)")
        sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION :place"
        )
        details = {
            row[0]: row[1]
            for row in sql("DESCRIBE EXTENDED IDENTIFIER(:name)").collect()
        }
        catalog_location = details.get("Location")
        if (
            not catalog_location
            or Folder(self.spark, catalog_location).full_path() != location
        ):
            raise SchemaError(f"{name} already names something other than {location}")
        if self.partition_by:
            sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS")
        self.spark.catalog.refreshTable(name)

    def _declare(self) -> None:
        """Record the schema. Fail on a schema mismatch or if the directory has unrelated files."""
        schema_file = f"_schemas/{self.name}.json"
        declared = json.dumps(
            {"columns": self.schema.simpleString(), "folders": self.partition_by}
        )
        recorded = self._root.read_text(schema_file)
        if recorded == declared:
            return
        if recorded:
            raise SchemaError(
                f"{self.path} was created as {recorded}, not as {declared}"
            )
        if self._root.children(self.name):
            raise SchemaError(
                f"{self.path} already holds files that are not a table of this store"
            )
        self._write_summary()
        self._root.write_text(schema_file, declared)

    def _write_summary(self) -> None:
        """Write the Parquet summary file so that readers can get the schema of an empty table."""
        buffer = io.BytesIO()
        pq.write_metadata(to_arrow_schema(self.schema), buffer)
        self._root.write_bytes(f"{self.name}/_common_metadata", buffer.getvalue())

    def _arrange(self, df: DataFrame, partition_count: int = 0) -> DataFrame:
        """Repartition for writing so that small partitions get one file and large ones many."""
        df = conform_to_schema(df, self.schema, self.name)
        if self.order_by:
            sort_keys = (*self.partition_by, *self.order_by)
            num_tasks = shuffle_partitions(self.spark)
            if partition_count > num_tasks:
                # Size-based coalescing would leave a single task writing hundreds of small files.
                return df.repartitionByRange(
                    num_tasks, *sort_keys
                ).sortWithinPartitions(*sort_keys)
            return df.orderBy(*sort_keys)
        if self.partition_by and partition_count != 1:
            return df.hint("rebalance", *self.partition_by)
        return df

    def _replace(self, df: DataFrame) -> None:
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        start_time = time.monotonic()
        options = {**self.options, **options}
        df.write.mode(mode).options(**options).partitionBy(*self.partition_by).parquet(
            self.path
        )
        log.info("wrote to %s in %.1f s", self.path, time.monotonic() - start_time)

    def _parse_partition(self, text: str):
        data_type = self.schema[self.partition_by[0]].dataType.simpleString()
        return None if text == _NULL_PARTITION else _PARTITION_TYPES[data_type](text)

    @staticmethod
    def _format_partition(partition) -> str:
        return _NULL_PARTITION if partition is None else str(partition)

    def _partition_folder(self, partition) -> str:
        return f"{self.name}/{self.partition_by[0]}={self._format_partition(partition)}"

    def _partition_path(self, partition) -> str:
        return f"{self._root.path}/{self._partition_folder(partition)}"


def list_tables(spark: SparkSession, root: str) -> list[StoredTable]:
    """Return every table declared in a store."""
    schema_folder = Folder(spark, f"{root}/_schemas")
    tables = []
    for file in schema_folder.children():
        metadata = json.loads(schema_folder.read_text(file))
        name = file.removesuffix(".json")
        schema = StructType.fromDDL(metadata["columns"])
        tables.append(
            StoredTable(spark, root, name, schema, tuple(metadata["folders"]))
        )
    return tables


def require_table(spark: SparkSession, root: str, name: str) -> None:
    """Raise if the table does not exist. Readers call this first to avoid creating it."""
    if f"{name}.json" not in Folder(spark, root).children("_schemas"):
        raise MissingInputError(f"{root} holds no table {name}")


@dataclass(frozen=True)
class PendingUpdate:
    """Replacement data for a set of partitions, fully staged but not yet committed."""

    partitions: Collection
    folder: ScratchFolder


class MutableTable(StoredTable):
    """A partitioned table that supports read-modify-write updates.

    Such a table cannot be rebuilt from its sources, and Spark swaps partitions one at a time. Each
    update is therefore staged first and then recorded in a commit marker. If the job fails after
    the marker is written, reopening the table completes the update. An earlier failure leaves the
    table unchanged.
    """

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self._pending = f"{self._root.path}/_pending"
        self._marker = f"_pending/{self.name}.json"
        self._apply_noted_update()

    def leftovers(self) -> list[str]:
        """List the store's staging directories from interrupted updates, for manual cleanup."""
        names = self._root.children("_pending")
        return [
            f"{self._pending}/{name}" for name in names if not name.endswith(".json")
        ]

    def update(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from this table."""
        if self.partitions().isdisjoint(partitions):
            self.replace_partitions(df, partitions)
        else:
            self.commit(self.prepare(df, partitions))

    def prepare(self, df: DataFrame, partitions: Collection) -> PendingUpdate:
        staging_folder = ScratchFolder(self.spark, self._pending)
        writer = self._arrange(df).write.options(**SCRATCH_WRITE_OPTIONS)
        writer.parquet(staging_folder.path, "append", list(self.partition_by))
        return PendingUpdate(partitions, staging_folder)

    def commit(self, update: PendingUpdate) -> None:
        partitions = [
            self._format_partition(partition) for partition in update.partitions
        ]
        manifest = {"folder": update.folder.name, "partitions": partitions}
        self._root.write_text(self._marker, json.dumps(manifest))
        self._apply_noted_update()
        update.folder.remove()

    def _arrange(self, df: DataFrame, partition_count: int = 0) -> DataFrame:
        """Skip the shuffle: there are few partitions, and the commit compacts small files."""
        return conform_to_schema(df, self.schema, self.name)

    def _read_pending(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self._pending}/{folder}")

    def _apply_noted_update(self) -> None:
        if text := self._root.read_text(self._marker):
            manifest = json.loads(text)
            partitions = {
                self._parse_partition(partition) for partition in manifest["partitions"]
            }
            self.replace_partitions(self._read_pending(manifest["folder"]), partitions)
            self._root.write_text(self._marker, "")
