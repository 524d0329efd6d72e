"""Text quality filters based on per-language distributions, using built-in DataFrame functions.

Prose in a given language has a stable distribution of character classes and common words. Menus,
tables, keyword lists, all-caps text and markup do not. Each text is scored by the Jensen-Shannon
distance of both histograms from its language's reference. Short texts are noisy, so each check has
a minimum length and its threshold is relaxed to allow for sampling noise.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.llm.columns import (
    WORD_PATTERN,
    restore_columns,
    stash_columns,
    text_or_empty,
    extract_words,
)
from shiftcost.operators.columns import evaluate_once

# A character belongs to the first matching class, or to an implicit catch-all class.
CHARACTER_CLASSES = {
    "space": " ",
    "lower": r"[a-z]",
    "other_space": r"[\x09-\x0D]",
    "upper": r"[\p{Lu}]",
    "other_letter": r"[\p{L}\p{M}]",
    "digit": r"[\p{N}]",
    "symbol": r"[#*$%&|<>]",
    "pause": r"[.,;:]",
    "other_punctuation": r"[\p{P}]",
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and common word distributions, each with a catch-all bin."""

    lang: str | None
    character_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`with_quality`. Distances range from 0 (identical histograms) to 1."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_character_distance: float = 0.2
    min_characters_to_compare: int = 100
    max_word_distance: float = 0.25
    min_words_to_compare: int = 50


def fit_references(
    docs: DataFrame,
    *,
    n_common: int = 24,
    min_characters: int = 5000,
    max_languages: int = 200,
) -> list[LanguageReference]:
    """Compute reference distributions for each ``lang``, treating null as its own language.

    ``docs`` can be a trusted corpus, or the corpus being filtered if it is mostly clean. Only the
    ``max_languages`` largest languages with at least ``min_characters`` get a reference.
    """
    texts = docs.select(docs["lang"].cast("string"), text_or_empty().alias("text"))
    character_counts = _with_character_counts(texts)
    class_totals = (
        F.sum(F.col("characters")[k]) for k in range(len(CHARACTER_CLASSES) + 1)
    )
    languages = (
        character_counts.groupBy("lang")
        .agg(
            F.array(*class_totals).alias("characters"),
            F.sum("n_characters").alias("total"),
        )
        .filter(F.col("total") >= max(min_characters, 1))
        .orderBy(F.desc("total"), "lang")
        .limit(max_languages)
        .collect()
    )
    if not languages:
        return []
    lang_index = F.coalesce(
        *(
            F.when(F.col("lang").eqNullSafe(row.lang), k)
            for k, row in enumerate(languages)
        )
    )
    word_stats = _count_common_words(
        texts.select(lang_index.alias("language"), "text").dropna(), n_common
    )
    references = []
    for k, row in enumerate(languages):
        total, counts = word_stats.get(k, (1, {}))
        word_shares = [
            count / total for count in (*counts.values(), total - sum(counts.values()))
        ]
        character_shares = [count / row.total for count in row.characters]
        references.append(
            LanguageReference(row.lang, character_shares, [*counts], word_shares)
        )
    return references


def with_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add counts, ``character_distance``, ``word_distance``, ``base_failed`` and ``kept``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words covered by an n-gram repeated within
    the text). ``base_failed`` flags text that is too short or too repetitive. ``kept`` is true if
    that flag is false and neither distance exceeds its threshold. Requires no shuffle.

    Text whose ``lang`` has no reference falls back to the nearest one. A distance is null, and
    passes its check, if the text is too short to compare or there are no references. Null text is
    treated as empty and fails. Text is never truncated. Duplicate rows get the same result. Input
    columns are preserved unless an output column has the same name. Empty input returns an empty
    result.
    """
    df = stash_columns(docs, lang=F.col("lang").cast("string"), text=text_or_empty())
    df = evaluate_once(_with_character_counts(df), words=extract_words("text"))
    df = _with_distances(_with_counts(df, rules.repeat_window), references, rules)

    def exceeds_threshold(
        distance_col: str, threshold: float, n_bins: int, size_col: str
    ) -> Column:
        """Check whether the distance exceeds the threshold, allowing for sampling noise.

        Sampling adds (n_bins - 1) / (8 n ln 2) to the divergence; tolerate three times that.
        """
        tolerance = F.try_divide(
            F.lit(3 * (n_bins - 1) / (8 * math.log(2))), F.col(size_col)
        )
        return F.coalesce(
            F.pow(distance_col, 2) > threshold**2 + tolerance, F.lit(False)
        )

    word_bins = max((len(reference.word_shares) for reference in references), default=1)
    character_bins = len(CHARACTER_CLASSES) + 1
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    failures = (
        (F.col("n_words") < rules.min_words) | is_repetitive,
        exceeds_threshold(
            "character_distance",
            rules.max_character_distance,
            character_bins,
            "n_characters",
        ),
        exceeds_threshold(
            "word_distance", rules.max_word_distance, word_bins, "n_words"
        ),
    )
    df = df.withColumns({"base_failed": failures[0], "kept": ~reduce(or_, failures)})
    return restore_columns(
        df,
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def jensen_shannon_distance(
    counts: Column, total: Column, expected_shares: Column
) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence from ``expected_shares``."""

    def divergence_term(count: Column, expected: Column) -> Column:
        observed = count / total
        mixture = (observed + expected) / 2
        return sum(
            F.when(p > 0, p * F.log2(p / mixture)).otherwise(0.0)
            for p in (observed, expected)
        )

    kl_sum = F.aggregate(
        F.zip_with(counts, expected_shares, divergence_term),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return F.sqrt(F.greatest(kl_sum / 2, F.lit(0.0)))


def _count_common_words(
    texts: DataFrame, n_common: int
) -> dict[int, tuple[int, dict[str, int]]]:
    """Return the total word count and the top ``n_common`` lowercased word counts per ``language``.

    An empty sentinel word is appended to each text and weighted by its word count, so the total is
    computed in the same pass and ranks first. Spark applies a per-task top-k before the window.
    """
    words_with_sentinel = F.concat(extract_words("text"), F.array(F.lit("")))
    words = texts.select(
        "language", F.posexplode(words_with_sentinel).alias("n_before", "word")
    )
    weight = F.when(F.col("word") == "", F.col("n_before")).otherwise(1)
    counts = words.groupBy("language", F.lower("word").alias("word")).agg(
        F.sum(weight).alias("n")
    )
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("n"), "word")
    )
    top_words = (
        counts.filter("n > 0")
        .withColumn("place", rank)
        .filter(F.col("place") <= n_common + 1)
    )
    word_stats = {}
    for row in sorted(top_words.collect(), key=lambda row: row.place):
        _, word_counts = word_stats.setdefault(row.language, (row.n, {}))
        if row.word:
            word_counts[row.word] = row.n
    return word_stats


def _with_character_counts(df: DataFrame) -> DataFrame:
    """Add ``n_characters`` and ``characters``, an array of counts per character class.

    Classes are stripped from the text in order, so only the first two passes scan most of it.
    """
    df = df.withColumns(
        {"rest": F.col("text"), "left_0": F.length("text").cast("bigint")}
    )
    for k, pattern in enumerate(CHARACTER_CLASSES.values(), 1):
        stripped = F.regexp_replace("rest", f"{pattern}+", "")
        df = df.withColumn(
            "rest", F.replace("rest", F.lit(" ")) if pattern == " " else stripped
        )
        df = df.withColumn(f"left_{k}", F.length("rest").cast("bigint"))
    length_cols = [f"left_{k}" for k in range(len(CHARACTER_CLASSES) + 1)]
    class_counts = (
        F.col(before) - F.col(after) for before, after in pairwise(length_cols)
    )
    counts_df = evaluate_once(
        df,
        n_characters=F.col(length_cols[0]),
        characters=F.array(*class_counts, length_cols[-1]),
    )
    return counts_df.drop("rest", *length_cols)


def _window_hashes(words: Column, window_size: int) -> Column:
    """Compute a 64-bit hash of each n-gram of ``window_size`` words by repeated width doubling."""
    widths = [min(2**k, window_size) for k in range((window_size - 1).bit_length() + 1)]
    shifts = F.lit([next_width - width for width, next_width in pairwise(widths)]).cast(
        "array<int>"
    )

    def combine_hashes(hashes: Column, shift: Column) -> Column:
        size = F.greatest(F.size(hashes) - shift, F.lit(0))
        halves = F.slice(hashes, 1, size), F.slice(hashes, shift + 1, size)
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    return F.aggregate(
        shifts, F.transform(words, lambda word: F.xxhash64(word)), combine_hashes
    )


def _with_counts(df: DataFrame, window_size: int) -> DataFrame:
    words = F.col("words")
    ngrams = F.col("windows")
    sorted_ngrams = F.col("ordered")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    df = evaluate_once(df, windows=_window_hashes(words, window_size), lines=lines)
    # Most texts have no repeated n-grams, and checking for that is cheaper than sorting.
    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
    )
    has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
    df = evaluate_once(df, ordered=F.when(has_repeats, F.sort_array(indexed_ngrams)))

    def is_repeated(ngram: Column, k: Column) -> Column:
        prev_ngram = F.get(sorted_ngrams, k - 1)
        next_ngram = F.get(sorted_ngrams, k + 1)
        return (ngram.words == prev_ngram.words) | (ngram.words == next_ngram.words)

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        n_added = start + window_size - F.greatest(start, acc.end)
        return F.struct(
            (acc.n + n_added).alias("n"), (start + window_size).alias("end")
        )

    starts = F.sort_array(F.filter(sorted_ngrams, is_repeated)["start"])
    n_covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        accumulate_coverage,
    ).n
    class_counts = {
        name: F.col("characters")[k] for k, name in enumerate(CHARACTER_CLASSES)
    }
    counts = (
        F.size(words),
        F.col("n_characters") - class_counts["space"] - class_counts["other_space"],
        class_counts["symbol"],
        F.size("lines") - F.size(F.array_distinct("lines")),
        F.coalesce(n_covered, F.lit(0)),
    )
    return evaluate_once(
        df,
        **{name: count.cast("bigint") for name, count in zip(_COUNT_COLUMNS, counts)},
    )


def _with_distances(
    df: DataFrame, references: Sequence[LanguageReference], rules: QualityRules
) -> DataFrame:
    all_refs = F.from_json(
        F.lit(json.dumps([asdict(reference) for reference in references])),
        "array<struct<lang string, character_shares array<double>, words array<string>, "
        "word_shares array<double>>>",
    )
    matching_refs = F.filter(
        all_refs, lambda reference: reference.lang.eqNullSafe(F.col("lang"))
    )
    vocabulary = sorted({word for reference in references for word in reference.words})
    short_words = F.filter(
        "words", lambda w: F.length(w) <= max(map(len, vocabulary), default=0)
    )
    df = evaluate_once(
        df,
        candidates=F.when(F.size(matching_refs) > 0, matching_refs).otherwise(all_refs),
        common=F.filter(
            F.transform(short_words, lambda w: F.lower(w)), lambda w: w.isin(vocabulary)
        ),
    )
    n_words = F.col("n_words")
    n_characters = F.col("n_characters")

    def count_reference_words(reference: Column) -> Column:
        n_common = F.size("common")
        return F.transform(
            reference.words, lambda w: n_common - F.size(F.array_remove("common", w))
        )

    def compute_word_distance(reference: Column, counts: Column) -> Column:
        n_other = F.aggregate(
            counts, n_words.cast("int"), lambda acc, count: acc - count
        )
        return jensen_shannon_distance(
            F.array_append(counts, n_other), n_words, reference.word_shares
        )

    def compute_character_distance(reference: Column) -> Column:
        return jensen_shannon_distance(
            F.col("characters"), n_characters, reference.character_shares
        )

    histograms = F.transform("candidates", count_reference_words)
    return evaluate_once(
        df,
        character_distance=F.when(
            n_characters >= max(rules.min_characters_to_compare, 1),
            F.array_min(F.transform("candidates", compute_character_distance)),
        ),
        word_distance=F.when(
            n_words >= max(rules.min_words_to_compare, 1),
            F.array_min(F.zip_with("candidates", histograms, compute_word_distance)),
        ),
    )
