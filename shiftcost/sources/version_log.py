"""A log of record versions, from which the current records for any date can be derived.

A read-modify-write table has to be staged before it is overwritten. A table derived from this log
needs no staging: it is written once, and a rerun recovers from any interruption.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftcost.operators.joins import is_small_relative_to, split_by_keys
from shiftcost.operators.spreading import (
    aggregate_with_skew_handling,
    estimate_partition_count,
)
from shiftcost.operators.versions import deduplicate_by_key
from shiftcost.schemas import BOOLEAN, DATE, columns
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import (
    COMPRESSED_WRITE_OPTIONS,
    StoredTable,
    partition_values,
)


class VersionLog:
    """An append-only table of record versions, partitioned by date.

    A record's latest version is written to the partition of every date the record has ever had.

    Args:
        key: The column that identifies a record.
        precedence: The columns that order a record's versions. The greatest is the latest.
        day: The column that holds a version's date, which may be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        key: str,
        precedence: Sequence[str],
        day: str,
    ):
        self._names = schema.names
        self._key = key
        self._precedence = precedence
        self._day = day
        log_schema = columns(schema, is_revision=BOOLEAN, filed_under=DATE)
        self.table = StoredTable(
            spark,
            root,
            name,
            log_schema,
            ("filed_under",),
            options=COMPRESSED_WRITE_OPTIONS,
        )

    def add(self, versions: DataFrame, insert_condition: Column | None = None) -> set:
        """Append new versions and return their records' dates. A retry returns the same dates.

        Args:
            versions: Incoming versions. Must be cheap to read more than once.
            insert_condition: Whether to log a version whose key is not yet in the log.
        """
        incoming = versions.select(
            *self._names,
            F.col(self._day).alias("filed_under"),
            (F.lit(True) if insert_condition is None else insert_condition).alias(
                "may_open"
            ),
        )
        with Scratch(self.table.spark) as scratch:
            existing = self._versions_of(versions, scratch)
            candidates = existing.unionByName(incoming, allowMissingColumns=True)
            entries, affected = (
                aggregate_with_skew_handling(candidates, [self._key], self._entries),
                candidates,
            )
            if insert_condition is not None:
                entries = affected = scratch.keep(
                    entries.filter("is_revision OR may_open")
                )
            dates = partition_values(affected, "filed_under")
            new_entries = entries.filter("is_new").select(self.table.schema.names)
            new_entries = new_entries.hint("rebalance", "filed_under")
            self.table.append(
                new_entries.sortWithinPartitions("filed_under", self._key),
                arranged=True,
            )
            return dates

    def current(self, dates: Collection, scratch: Scratch) -> DataFrame:
        """Return the records whose latest version falls on one of ``dates``.

        If few records have been revised, only those are shuffled. Either way each task covers few
        dates, so the result can be written partitioned by date without another shuffle.
        """
        entries = self.table.read(dates)
        revised_keys = scratch.keep(
            entries.filter("is_revision").select(self._key).distinct()
        )
        candidates, unrevised = entries, entries.limit(0)
        if is_small_relative_to(revised_keys, entries):
            candidates, unrevised = split_by_keys(entries, revised_keys)
        dedup_keys = ["filed_under", self._key]
        candidates = candidates.repartitionByRange(
            estimate_partition_count(entries), *dedup_keys
        )
        latest = deduplicate_by_key(candidates, dedup_keys, self._precedence)
        date_matches_partition = F.col(self._day).eqNullSafe(F.col("filed_under"))
        return (
            unrevised.unionByName(latest)
            .filter(date_matches_partition)
            .select(self._names)
        )

    def _entries(self, candidates: DataFrame) -> DataFrame:
        """Return each record's latest version once for each of its dates.

        ``is_new`` flags entries not yet logged under that date. In ``candidates``, only rows read
        from the log have a non-null ``is_revision``.
        """
        entry = F.struct(*self._names, "filed_under")
        latest = deduplicate_by_key(
            candidates,
            [self._key],
            self._precedence,
            dates=F.collect_set(F.struct("filed_under")),
            logged=F.collect_list(F.when(F.col("is_revision").isNotNull(), entry)),
        )
        return latest.select(
            *self._names, "may_open", "logged", F.inline("dates")
        ).withColumns(
            {
                "is_revision": F.size("logged") > 0,
                "is_new": ~F.array_contains("logged", entry),
            }
        )

    def _versions_of(self, records: DataFrame, scratch: Scratch) -> DataFrame:
        """Read the logged versions of ``records``, skipping files outside their key range."""
        entries = self.table.read()
        if not self.table.partitions():
            return entries
        min_key, max_key = records.agg(F.min(self._key), F.max(self._key)).first()
        in_key_range = entries.filter(F.col(self._key).between(min_key, max_key))
        return scratch.keep(
            in_key_range.join(
                records.select(self._key).distinct(), self._key, "left_semi"
            )
        )
