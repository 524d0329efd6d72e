"""Base class for streaming jobs: starting a query, draining a source, and replaying a table."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shiftcost.operators.joins import estimated_bytes
from shiftcost.sources.scratch import SCRATCH_WRITE_OPTIONS, Scratch
from shiftcost.sources.stored import COMPRESSED_WRITE_OPTIONS
from shiftcost.sources.tables import read_table
from shiftcost.streaming.feeds import read_parquet_stream

# For state that grows with the data: keep it on disk in RocksDB, checkpoint only each batch's
# changes, and disable row count tracking to avoid an extra lookup on every write.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DELIVERY_BYTES = 64 << 30

_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its tables and its checkpoint together under ``root``.

    On restart Spark reprocesses the unfinished batch with the same id, so :meth:`process` must be
    idempotent, even after a partially completed attempt.
    """

    name: str
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operator."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output as currently stored."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "5 minutes") or availableNow."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _use_default_settings(stream.sparkSession, self.settings):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.root}/_checkpoints/{self.name}")
                .foreachBatch(self.process)
                .trigger(**trigger)
                .start()
            )

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()

    def replay(
        self,
        path: str,
        schema: StructType,
        arrival: Column,
        chunk_bytes: int = DELIVERY_BYTES,
    ) -> DataFrame:
        """Replay the Parquet table at ``path`` through the job in arrival order.

        The table is split into chunks that span equal ranges of ``arrival``: at least two, and
        enough to average at most ``chunk_bytes``. After each chunk lands, the job restarts from its
        checkpoint, as under a scheduler. The source limits batch size even if chunks are skewed.
        """
        history = read_table(self.spark, path, schema)
        min_arrival, max_arrival = history.agg(F.min(arrival), F.max(arrival)).first()
        if min_arrival is None:
            return self.result()
        num_chunks = max(2, math.ceil(estimated_bytes(history) / chunk_bytes))
        progress = (arrival.cast("double") - min_arrival) / float(
            max_arrival - min_arrival + 1
        )
        chunk_id = F.least(F.floor(progress * num_chunks), F.lit(num_chunks - 1))
        with Scratch(self.spark) as scratch:
            writer = history.withColumn(
                "delivery", F.format_string("%09d", chunk_id)
            ).write
            writer = writer.options(
                **SCRATCH_WRITE_OPTIONS, **COMPRESSED_WRITE_OPTIONS
            ).partitionBy("delivery")
            writer.parquet(f"{scratch.path}/packed")
            for index, folder in enumerate(scratch.children("packed")):
                scratch.rename(f"packed/{folder}", f"landed-{index}")
                self.drain(
                    read_parquet_stream(
                        self.spark, f"{scratch.path}/landed-*", history.schema
                    )
                )
        return self.result()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A query copies them on start."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
