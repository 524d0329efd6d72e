"""Persisted running totals, updated idempotently so a redelivered batch is counted only once."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import MutableTable, partition_values


@dataclass(frozen=True)
class RunningTotals:
    """Stores one row of totals per key, with the latest applied batch ID in ``last_batch``.

    Args:
        key: The columns that identify a row, including the table's partition column.
        measures: Maps each measure column to the aggregate that merges its partial values.
    """

    table: MutableTable
    key: list[str]
    measures: Mapping[str, Column]

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Merge one batch's partial aggregates into the affected partitions."""
        with Scratch(self.table.spark) as scratch:
            batch_df = scratch.keep(
                self._merge(increments.withColumn("last_batch", F.lit(batch_id)))
            )
            partitions = partition_values(batch_df, self.table.partition_by[0])
            existing_df = self.table.read(partitions)
            already_applied_df = existing_df.filter(F.col("last_batch") == batch_id)
            pending_df = batch_df.join(already_applied_df, self.key, "left_anti")
            self.table.update(
                self._merge(existing_df.unionByName(pending_df)), partitions
            )

    def _merge(self, df: DataFrame) -> DataFrame:
        agg_exprs = (measure.alias(name) for name, measure in self.measures.items())
        return df.groupBy(*self.key).agg(
            *agg_exprs, F.max("last_batch").alias("last_batch")
        )
