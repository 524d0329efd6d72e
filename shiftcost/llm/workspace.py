"""Shared storage for the intermediate tables of a corpus job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.llm.columns import digest, text_or_empty
from shiftcost.session import shuffle_partitions
from shiftcost.sources.scratch import SCRATCH_WRITE_OPTIONS, Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_INPUT_BYTES_PER_FILE = 4 << 20


class Workspace(Scratch):
    """Scratch space for corpus-scale tables.

    Shuffle files are cleaned up as soon as a step is materialized, so peak disk usage depends on the
    largest step rather than the whole job. Losing an executor recomputes at most the current step.
    """

    write_options = {**SCRATCH_WRITE_OPTIONS, "compression": "zstd"}

    def keep(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(_compact_partitions(df))
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    def look_up(
        self, df: DataFrame, aggregated_df: DataFrame, on, how: str = "inner"
    ) -> DataFrame:
        """Join a DataFrame to a per-key aggregate, allowing Spark to split skewed partitions.

        AQE only optimizes a skewed join when both sides are plain shuffles. An aggregate on the join
        key does not qualify until it has been materialized.
        """
        return df.join(self.keep(aggregated_df), on, how)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in its own workspace, which lasts until the application ends."""
    return Workspace(df.sparkSession).keep(df)


def deduplicate_texts(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each distinct ``text`` as bytes, with a surrogate key ``text_no`` and its ``digest``.

    ``copies`` is the number of rows with that text and ``doc_id`` is their minimum id. Duplicates are
    combined map-side, so even large duplicate groups cannot skew later steps.
    """
    text = text_or_empty().cast("binary")
    texts = (
        docs.select("doc_id", text.alias("text"), digest(text).alias("digest"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("text").alias("text"),
        )
    )
    return workspace.keep(texts.withColumn("text_no", F.monotonically_increasing_id()))


def semi_join_texts(
    texts: DataFrame, keys_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the texts whose ``text_no`` appears in ``keys_df``.

    The keys are dense, so they compress to a bitmap with one bit per text. This stays small enough
    to broadcast for much larger corpora than the raw keys would, which avoids shuffling the texts.
    """
    block = F.shiftright("text_no", 6)
    bit_mask = F.expr("shiftleft(1L, CAST(text_no & 63 AS INT))")
    bitmap = keys_df.groupBy(block.alias("block")).agg(
        F.bit_or(bit_mask).alias("named")
    )
    joined = workspace.look_up(texts.withColumn("block", block), bitmap, "block")
    return joined.filter(F.col("named").bitwiseAND(bit_mask) != 0).select(texts.columns)


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition a step's output if it would otherwise be written as many small files.

    Shuffle partitions are sized for the full corpus, but later steps often read a small fraction of
    it. Repartitioning preserves the parallelism of the step itself.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, input_bytes // _INPUT_BYTES_PER_FILE
    )
    return (
        df.repartition(num_files) if 10 * num_files <= shuffle_partitions(spark) else df
    )
