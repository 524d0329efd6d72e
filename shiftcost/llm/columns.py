"""Column expressions for documents, and helpers for avoiding column name collisions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_SENTINEL = 2**63 - 1
_STASH_PREFIX = "aside_"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null numeric sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))


def digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that results are locale-independent."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_array(count: Column) -> Column:
    """Return the array ``0 .. count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def stash_columns(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add ``temp_cols`` and encode the input column names to avoid collisions."""
    stashed_names = (
        f"{_STASH_PREFIX}{i}_{name.encode().hex()}"
        for i, name in enumerate(docs.columns)
    )
    return docs.select("*", *temp_cols.values()).toDF(*stashed_names, *temp_cols)


def get_stashed_columns(df: DataFrame) -> dict[str, str]:
    """Map each column renamed by :func:`stash_columns` to its original name."""
    stashed_names = (name for name in df.columns if name.startswith(_STASH_PREFIX))
    return {
        name: bytes.fromhex(name.rpartition("_")[2]).decode() for name in stashed_names
    }


def restore_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo :func:`stash_columns` and append ``result_cols``, replacing columns of the same name."""
    restored_cols = (
        F.col(stashed).alias(name)
        for stashed, name in get_stashed_columns(df).items()
        if name.lower() not in result_cols
    )
    return df.select(*restored_cols, *result_cols)
