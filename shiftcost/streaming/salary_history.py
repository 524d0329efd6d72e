"""Maintains the salary history from a stream of personnel changes."""

from pyspark.sql import DataFrame, SparkSession

from shiftcost.plans.personnel import SalaryHistory
from shiftcost.streaming.job import StreamJob


class LiveSalaryHistory(StreamJob):
    """Idempotently updates the salary periods of the employees in each batch.

    :meth:`result` is up to date after every batch. The published table is rewritten only once
    every ``publish_every`` batches.
    """

    name = "salary_history"

    def __init__(self, spark: SparkSession, root: str, publish_every: int = 100):
        super().__init__(spark, root)
        self.publish_every = publish_every
        self.history = SalaryHistory(spark, root)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.apply(batch_df)
        if (batch_id + 1) % self.publish_every == 0:
            self.history.publish()

    def result(self) -> DataFrame:
        return self.history.read()
