"""Queries that run each corpus operator on a directory of input tables with production settings.

The queries return counts and digests rather than texts, so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.llm.class_model import score_documents, train_class_model
from shiftcost.llm.exact_dedup import find_exact_duplicates
from shiftcost.llm.jaccard_join import with_similarity_components
from shiftcost.llm.license_scan import read_rules, with_licenses
from shiftcost.llm.mixing import MixPlan, plan_mix, assign_cyclic_weights
from shiftcost.llm.packing import pack_pieces
from shiftcost.llm.quality import fit_references, with_quality
from shiftcost.llm.substring_dedup import remove_repeated_passages
from shiftcost.llm.suffix_dedup import remove_repeated_bytes
from shiftcost.llm.tokenizing import tokenize_into_pieces
from shiftcost.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
    with_toxicity,
)

SEQUENCE_TOKENS = 4096
END_ID = 1
VOCABULARY_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)

# Every mention of these license names is counted, even when it is part of a longer notice.
BASE_LICENSE_NAMES = ("mit license", "apache license", "general public license")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word windows that occurred earlier."""
    return remove_repeated_passages(read_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's licenses and locate explicit mentions of MIT, Apache or the GPL."""
    rules = read_rules()
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(rules)
        if rule.pattern in BASE_LICENSE_NAMES
    ]
    scanned = with_licenses(
        read_documents(spark, sf_dir).select("doc_id", "text"), rules
    )
    base_matches = F.filter("matches", lambda match: match.rule.isin(base_rule_ids))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.array_sort(F.array_union("base.label", "licenses")), ",").alias(
            "labels"
        ),
        F.col("license_score").alias("score"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assess each document's quality against the corpus's prose in the same language."""
    docs = read_documents(spark, sf_dir).select("doc_id", "lang", "text")
    return with_quality(docs, fit_references(docs)).drop("lang", "text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 25% of the labels held out."""
    docs = read_documents(spark, sf_dir)
    return with_toxicity(docs, build_toxicity_model(docs, sf_dir)).select(
        "doc_id",
        _is_in_fold(2, of=4).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document's tokens in packed 4,096-token training sequences."""
    pieces = build_training_pieces(read_documents(spark, sf_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability under a class bigram model trained with a 20% holdout."""
    docs = read_documents(spark, sf_dir)
    is_held_out = _is_in_fold(1, of=5)
    model = train_class_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, sf_dir))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur anywhere else."""
    return remove_repeated_bytes(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents linked by a shingle Jaccard similarity >= 0.8."""
    docs = read_documents(spark, sf_dir)
    return with_similarity_components(docs).select(
        "doc_id", "n_shingles", "component_id"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with cyclic source weights 1, 2 and 3."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copies = plan_training_mix(read_documents(spark, sf_dir)).copies()
    return copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def build_toxicity_model(docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``sf_dir``, holding out 25% for evaluation."""
    labels = docs.sparkSession.read.parquet(f"{sf_dir}/labels.parquet")
    return train_toxicity_model(docs, labels.filter(~_is_in_fold(2, of=4)))


def plan_training_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize into pieces with checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    pieces = tokenize_into_pieces(docs, vocabulary_path, SEQUENCE_TOKENS, END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
