"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_dataframe

DOCUMENTS = (
    StructType()
    .add("doc_id", "long")
    .add("text", "string")
    .add("lang", "string")
    .add("source", "string")
)

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMNS = (
    "row id digest key size length count words spans rank hash bucket before first text_no copies "
    "word rate n_words n_removed kept component_id toxicity matches Sequence_ID a.b"
).split()

_SYLLABLES = "ka lo mi ren tu sha vé ön ba di fe gu 日 po zy".split()
_FUNCTION_WORDS = "the of and to a in is that it for".split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words, about a third of them from a short list of function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5)))
        )
        for _ in range(n_words)
    ]


def text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def generate_overlapping_texts(
    seed: int, n_texts: int, max_segment_words: int
) -> list[tuple[int, str]]:
    """Generate (ID, text) rows that mix shared passages, repeated phrases and unique segments."""
    rng = random.Random(seed)
    shared_texts = [generate_words(seed + k, 3 * max_segment_words) for k in range(4)]

    def generate_segment() -> list[str]:
        size = rng.randint(1, max_segment_words)
        selector = rng.random()
        if selector < 0.6:
            start = rng.randrange(2 * max_segment_words)
            return rng.choice(shared_texts)[start : start + size]
        words = generate_words(rng.getrandbits(32), size)
        return (words[: rng.randint(1, 3)] * size)[:size] if selector < 0.75 else words

    doc_ids = rng.sample(range(-n_texts, 10 * n_texts), n_texts)
    return [
        (
            doc_id,
            " ".join(w for _ in range(rng.randint(1, 4)) for w in generate_segment()),
        )
        for doc_id in doc_ids
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows with unique IDs and null, blank, short, duplicate, oddly spaced or long texts."""
    base_text = text(1, 120)
    return [
        (1, None, None, None),
        (2, "", "en", ""),
        (3, " \t\r\n\x0b\x0c", None, "web"),
        (4, "One", "en", "web"),
        (5, "one", "xx", "Web"),
        (6, base_text, "en", "books"),
        (7, base_text, "en", None),
        (8, base_text.replace(" ", " \n\t"), "en", "é"),
        (9, base_text.upper() + "\nMIT-License, general  public\nlicense", "en", "web"),
        (10, "no break space \x00 nul \x1c \x85 İK 😀 é <|endoftext|>", "en", "😀"),
        (11, "a" * 3000, "en", "￮"),
        (12, "same line\n \nsame line\n \nsame line\r\n" * 9, "en", "web"),
        (-(2**63), text(2, 30_000) + " " + base_text, "en", "books"),
        (2**63 - 1, "One", "en", "web"),
    ]


def make_rows_with_invalid_ids() -> list[tuple]:
    """Return edge-case rows plus rows with null or duplicate IDs."""
    return [
        *make_edge_case_rows()[:-2],
        (None, None, None, None),
        (None, text(1, 120), "en", "web"),
        (None, text(3, 90), "en", "web"),
        *[(20, text(4, 90), "en", "web")] * 3,
        (21, text(5, 90), "en", "web"),
        (21, text(6, 40) + " " + text(5, 90), "en", "web"),
    ]


def documents(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    return create_dataframe(spark, DOCUMENTS, rows).repartition(n_partitions)


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_extra_columns_preserved(result: DataFrame, *replaced_cols: str) -> None:
    """Assert that column names are unique and colliding columns are unchanged unless replaced."""
    names = [name.lower() for name in result.columns]
    assert len(names) == len(set(names))
    first_row = result.first().asDict()
    assert all(
        first_row[name] == name
        for name in COLLIDING_COLUMNS
        if name.lower() not in replaced_cols
    )
