"""Tables with idempotent streaming appends, since Spark may deliver a batch more than once."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftcost import schemas
from shiftcost.sources.stored import StoredTable
from shiftcost.sources.tables import conform_to_schema


class BatchJournal(StoredTable):
    """A table partitioned by batch id, so that a retried batch overwrites its own output.

    Args:
        period_column: Optional top-level partition column, so that reads can prune by period.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        period_column: str = "",
    ):
        partition_by = (period_column, "batch_id") if period_column else ("batch_id",)
        journal_schema = schemas.columns(schema, batch_id=schemas.BIGINT)
        super().__init__(spark, root, name, journal_schema, partition_by)

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch without a shuffle. Rebalance ``df`` first if it spans many periods."""
        batch = df.withColumn("batch_id", F.lit(batch_id))
        self._replace(conform_to_schema(batch, self.schema, self.name))

    def periods_of(self, batch_id: int) -> set:
        return self.partitions(holding=f"batch_id={batch_id}")

    def before(self, batch_id: int, periods: Collection) -> DataFrame:
        """Read ``periods`` from earlier batches, excluding any previous attempt at this batch."""
        return self.read(periods).filter(F.col("batch_id") < batch_id)

    def entry(self, batch_id: int) -> DataFrame:
        """Read one non-empty batch of a journal partitioned by period, listing only its files."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            f"{self.path}/{self.partition_by[0]}=*/batch_id={batch_id}"
        )
