"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last return document rows with their schema and values unchanged. Every stage
treats null text as empty, never truncates long text, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shiftcost.llm import queries
from shiftcost.llm.exact_dedup import drop_exact_duplicates
from shiftcost.llm.jaccard_join import drop_near_duplicates
from shiftcost.llm.packing import pack_pieces
from shiftcost.llm.toxicity import drop_toxic
from shiftcost.llm.workspace import Workspace


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``.

    Identical texts get the same prediction.
    """
    return drop_toxic(docs, queries.build_toxicity_model(docs, sf_dir))


def without_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, including identical rows, keeping the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id (nulls last) per near-duplicate cluster, plus all rows with no words."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Drop rows with no words."""
    return queries.plan_training_mix(docs).apply(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including upsampled copies, into training sequences."""
    return pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_duplicates),
    ("near_dedup", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back. It
    is deleted once the next is written, so at most two copies of the corpus exist at a time.
    """
    docs = queries.read_documents(spark, sf_dir)
    previous_workspace = Workspace(spark)
    for _, stage in STAGES:
        with previous_workspace:
            current_workspace = Workspace(spark)
            docs = current_workspace.keep(stage(spark, docs, sf_dir))
        previous_workspace = current_workspace
    return docs
