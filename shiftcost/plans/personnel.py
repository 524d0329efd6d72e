"""Stored personnel tables: batch inserts, change log, salary history and deduplicated export."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shiftcost import schemas
from shiftcost.errors import MalformedRecordError
from shiftcost.operators import personnel
from shiftcost.operators.batches import validate_batches, with_rejection_reasons
from shiftcost.operators.joins import join_lookup
from shiftcost.operators.shifts import filter_non_null_employee_and_date
from shiftcost.schemas import BIGINT, DATE, INT, STRING, columns
from shiftcost.sources.scratch import Scratch, materialize
from shiftcost.sources.stored import (
    HashBuckets,
    MutableTable,
    StoredTable,
    partition_values,
)

DEFAULT_BUCKETS = 16

_LOADED_EMPLOYEES = columns(schemas.EMPLOYEES, batch_id=BIGINT, load_no=INT)
_REJECTED_BATCHES = columns(schemas.EMPLOYEE_BATCHES, reason=STRING, load_no=INT)
_SALARY_LOG = columns(schemas.CHANGE_KEYS, branch_id=BIGINT, salary=BIGINT)
_PERIOD = columns(
    version=INT, branch_id=BIGINT, salary=BIGINT, valid_from=DATE, valid_to=DATE
)
_SALARY_PERIODS = columns(columns(employee_id=BIGINT), _PERIOD)
_SALARY_REVISIONS = columns(
    employee_id=BIGINT, periods=ArrayType(_PERIOD), revision=BIGINT
)
_CURRENT_EMPLOYEES = columns(schemas.EMPLOYEES, change_id=BIGINT)
_KEYED_EXPORT = columns(
    schemas.EMPLOYEES, source_rows=BIGINT, variants=BIGINT, extra_fact_rows=BIGINT
)
_EXPORT_CONFLICTS = columns(schemas.EMPLOYEES, lost_rows=BIGINT, reason=STRING)


class KeyedEmployees:
    """An insert-only employee table with a unique, non-null key, and one partition per load."""

    def __init__(self, spark: SparkSession, root: str):
        partition_by = ("load_no",)
        self.table = MutableTable(
            spark, root, "keyed_employees", _LOADED_EMPLOYEES, partition_by
        )
        self.rejected = StoredTable(
            spark, root, "rejected_batches", _REJECTED_BATCHES, partition_by
        )

    def read(self) -> DataFrame:
        """Return employees with the ``batch_id`` that inserted them (null for initial rows)."""
        return self.table.read().drop("load_no")

    def create(self, employees: DataFrame) -> None:
        """Reset the table to the given rows, which must have unique, non-null keys."""
        id_counts = employees.groupBy("employee_id").count()
        if invalid_row := id_counts.filter(
            F.col("employee_id").isNull() | (F.col("count") > 1)
        ).first():
            raise MalformedRecordError(
                f"employee_id {invalid_row.employee_id} is null or repeated"
            )
        load_metadata = {"batch_id": F.lit(None).cast("bigint"), "load_no": F.lit(0)}
        self.table.overwrite(employees.withColumns(load_metadata))
        if self.rejected.partitions():
            self.rejected.overwrite(self.rejected.read(()))

    def load(self, batches: DataFrame) -> None:
        """Validate the batches in order and commit the accepted ones in a single update.

        Each ``batch_id`` is processed once: later loads skip it, whether accepted or rejected.
        """
        processed_ids = (
            self.read()
            .select("batch_id")
            .union(self.rejected.read().select("batch_id"))
        )
        processed_ids = materialize(processed_ids.dropna().distinct())
        batches = join_lookup(
            batches, processed_ids, ["batch_id"], "left_anti", spread_by=["employee_id"]
        )
        batches = materialize(batches)
        if batches.isEmpty():
            return
        load_no = (
            max(self.table.partitions() | self.rejected.partitions(), default=0) + 1
        )
        rows = with_rejection_reasons(batches, validate_batches(batches, self.read()))
        rows = rows.withColumn("load_no", F.lit(load_no))
        self.rejected.replace_partitions(
            rows.filter(F.col("reason").isNotNull()), {load_no}
        )
        self.table.commit(
            self.table.prepare(rows.filter(F.col("reason").isNull()), {load_no})
        )


class CurrentEmployees:
    """The current employee table, maintained from a change log.

    Merges are append-only, adding one record per changed employee. Deletes are stored as
    tombstones, so a late-arriving, back-dated change cannot override a newer one. :meth:`publish`
    writes the plain ``current_employees`` table, which excludes deleted employees.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.records = _EmployeeChangeLog(
            spark, root, "employee_records", schemas.EMPLOYEE_CHANGES, buckets
        )
        self.table = StoredTable(spark, root, "current_employees", _CURRENT_EMPLOYEES)
        self.undated = StoredTable(
            spark, root, "undated_changes", schemas.EMPLOYEE_CHANGES
        )

    def read(self) -> DataFrame:
        """Return current employees with their source ``change_id`` (null if unchanged)."""
        current = personnel.current_records(self.records.read()).filter(
            ~F.col("is_removal")
        )
        return current.select(*_CURRENT_EMPLOYEES.names)

    def seed(self, employees: DataFrame) -> None:
        """Store the initial records that precede all changes."""
        self.records.add(
            personnel.to_opening_records(employees), personnel.current_records
        )

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes, quarantining those without an effective date."""
        undated = changes.filter(F.col("effective_date").isNull()).distinct()
        self.undated.append(undated.join(self.undated.read(), "change_id", "left_anti"))
        self.records.add(
            personnel.filter_effective_changes(changes), personnel.current_records
        )

    def publish(self) -> DataFrame:
        """Write current employees for downstream readers. Call once after any number of merges."""
        self.table.overwrite(self.read())
        return self.table.read()


class SalaryHistory:
    """SCD Type 2 history of each employee's branch and salary, with its source change log.

    The log is retained because a back-dated change can turn a no-op entry into a real change.
    Revisions are append-only, adding the recomputed periods of the affected employees.
    :meth:`publish` writes the plain ``salary_history`` table.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.log = _EmployeeChangeLog(spark, root, "salary_log", _SALARY_LOG, buckets)
        self.revisions = StoredTable(
            spark, root, "salary_revisions", _SALARY_REVISIONS, ("revision",)
        )
        self.table = StoredTable(spark, root, "salary_history", _SALARY_PERIODS)

    def read(self) -> DataFrame:
        latest_periods = F.max_by("periods", "revision").alias("periods")
        employees = self.revisions.read().groupBy("employee_id").agg(latest_periods)
        return employees.select("employee_id", F.inline("periods"))

    def seed(self, employees: DataFrame) -> None:
        """Store the initial records, whose validity has no lower bound."""
        self._revise(personnel.to_opening_records(employees))

    def apply(self, changes: DataFrame) -> None:
        """Recompute the periods of the employees affected by the changes."""
        self._revise(personnel.filter_effective_changes(changes))

    def publish(self) -> DataFrame:
        """Write all periods for downstream readers. Call once after any number of revisions."""
        self.table.overwrite(self.read())
        return self.table.read()

    def _revise(self, entries: DataFrame) -> None:
        """Log the entries and recompute their employees' periods, so a retry repairs a partial run.

        An employee has at most one period per date, so the number of dates bounds each array.
        """
        self.log.add(entries.select(_SALARY_LOG.names), personnel.daily_records)
        employees = entries.select("employee_id").distinct()
        periods = personnel.build_salary_periods(
            self.log.entries_of(employees)
        ).groupBy("employee_id")
        period_arrays = periods.agg(
            F.collect_list(F.struct(*_PERIOD.names)).alias("periods")
        )
        revision = F.lit(max(self.revisions.partitions(), default=0) + 1)
        revised = employees.join(period_arrays, "employee_id", "left")
        self.revisions.append(revised.withColumn("revision", revision))


class _EmployeeChangeLog(StoredTable):
    """A change log hash-bucketed by employee ID for fast selective lookups."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        buckets: int,
    ):
        self._buckets = HashBuckets("employee_id", buckets)
        super().__init__(
            spark, root, name, self._buckets.extend(schema), (self._buckets.column,)
        )

    def entries_of(self, employees: DataFrame) -> DataFrame:
        buckets = partition_values(
            self._buckets.assign(employees), self._buckets.column
        )
        stored = self.read(buckets).drop(self._buckets.column)
        return stored.join(employees.select("employee_id"), "employee_id", "left_semi")

    def add(
        self, entries: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append the new entries that ``deduplicate`` retains when combined with stored entries."""
        with Scratch(self.spark) as scratch:
            incoming = scratch.keep(deduplicate(entries))
            stored = scratch.keep(self.entries_of(incoming))
            stored_keys = stored.selectExpr(
                "employee_id AS known_id", "change_id AS known_change"
            )
            join_condition = F.expr(
                "employee_id = known_id AND change_id <=> known_change"
            )
            new_entries = deduplicate(stored.unionByName(incoming)).join(
                stored_keys, join_condition, "left_anti"
            )
            self.append(self._buckets.assign(new_entries))


def split_change_log(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a change log into consecutive ``change_id`` ranges to merge one at a time."""
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id + (max_id - min_id + 1) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    return [
        changes.filter(F.col("change_id").between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


class DeduplicatedExport:
    """The employee export deduplicated by ID, with a report of the dropped rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.keyed = StoredTable(spark, root, "keyed_export", _KEYED_EXPORT)
        self.conflicts = StoredTable(spark, root, "export_conflicts", _EXPORT_CONFLICTS)

    def rebuild(self, export: DataFrame, timesheets: DataFrame) -> None:
        """Overwrite both tables.

        ``extra_fact_rows`` counts the daily fact rows that an ID's duplicates add by join fan-out.
        """
        variants = personnel.export_variants(export)
        shift_counts = (
            filter_non_null_employee_and_date(timesheets)
            .groupBy("employee_id")
            .agg(F.count("*").alias("shifts"))
        )
        self.keyed.overwrite(
            personnel.keyed_export(variants)
            .join(shift_counts, "employee_id", "left")
            .withColumn(
                "extra_fact_rows", (F.col("source_rows") - 1) * F.zeroifnull("shifts")
            )
        )
        self.conflicts.overwrite(
            personnel.export_conflicts(variants, self.keyed.read())
        )
