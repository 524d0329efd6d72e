import random

import pytest
from pyspark.sql import functions as F

from shiftcost.llm.quality import fit_references, jensen_shannon_distance, with_quality
from tests.llm import corpora
from tests.llm.corpora import documents, generate_words, text
from tests.support import row_multiset, get_physical_plan


def generate_foreign_text(seed: int, n_words: int) -> str:
    return " ".join(f"{word}x" for word in generate_words(seed, n_words))


@pytest.fixture(scope="module")
def references(spark):
    rows = [(k, text(k, 200), "en") for k in range(40)] + [
        (k, generate_foreign_text(k, 200), None) for k in range(20)
    ]
    return fit_references(documents(spark, [*rows, (99, "too little", "xx")]))


def test_fits_reference_distributions_for_languages_with_enough_text(references):
    assert [reference.lang for reference in references] == ["en", None]
    assert "the" in references[0].words[:10] and "thex" in references[1].words[:10]
    for reference in references:
        assert (
            sum(reference.word_shares)
            == pytest.approx(1)
            == sum(reference.character_shares)
        )


def test_top_words_have_no_length_or_frequency_threshold(spark):
    # Synthetic languages: one with long words, one with only rare words, and one with no words.
    rare_words = [f"w{k:04}" for k in range(2000)]
    rows = [
        (1, "Kalomiren kalomiren shatudife " * 200, "long"),
        (2, " ".join([*rare_words, rare_words[-1]]), "rare"),
        (3, " " * 5000, "blank"),
    ]
    refs_by_lang = {
        reference.lang: reference
        for reference in fit_references(documents(spark, rows))
    }
    assert refs_by_lang["long"].words == ["kalomiren", "shatudife"]
    assert refs_by_lang["long"].word_shares == pytest.approx([2 / 3, 1 / 3, 0])
    assert refs_by_lang["rare"].words == [rare_words[-1], *rare_words[:23]]
    assert refs_by_lang["rare"].word_shares[0] == pytest.approx(2 / 2001)
    assert (refs_by_lang["blank"].words, refs_by_lang["blank"].word_shares) == ([], [1])
    docs = documents(spark, [rows[0], (4, "gupozyba " * 200, "long")])
    scored_rows = with_quality(docs, [*refs_by_lang.values()]).sort("doc_id").collect()
    assert [row.word_distance for row in scored_rows] == pytest.approx([0, 1], abs=1e-6)


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_histograms(spark):
    cases = ([2, 2], [0.5, 0.5]), ([4, 0], [0.0, 1.0]), ([4, 0], [0.5, 0.5])
    distances = (
        jensen_shannon_distance(F.lit(a), F.lit(4), F.lit(b)) for a, b in cases
    )
    assert list(spark.range(1).select(*distances).first()) == pytest.approx(
        [0, 1, 0.557923], abs=1e-6
    )


def test_rejects_low_quality_text_and_keeps_prose_of_any_length(spark, references):
    rng = random.Random(0)
    prose_words = generate_words(500, 200)
    low_quality_texts = [
        " ".join(prose_words).upper(),
        " | ".join(prose_words),
        " ".join(word for word in generate_words(501, 400) if len(word) > 4),
        " ".join(f"{rng.random():.4f}" for _ in range(200)),
        generate_foreign_text(502, 400),
    ]
    rows = [(-1 - k, doc_text, "en") for k, doc_text in enumerate(low_quality_texts)]
    rows += [(size, text(size, size), "en") for size in (*range(20, 120), 20_000)]
    rows += [
        (1, generate_foreign_text(503, 300), "unheard of"),
        (2, text(504, 300), "unheard of"),
    ]
    docs = documents(spark, rows)
    result = with_quality(docs, references)
    assert set(row_multiset(result.filter("NOT kept"), "doc_id", "base_failed")) == {
        (-1 - k, False) for k in range(len(low_quality_texts))
    }
    assert get_physical_plan(result).count("Exchange") == get_physical_plan(docs).count(
        "Exchange"
    )


def test_counts_match_hand_computed_values(spark):
    eight_words = "a b c d e f g h"
    rows = [
        (1, f"{eight_words}\né# <\n \n{eight_words}\n \n{eight_words[:-1]}z"),
        (2, "x " * 9),
        (3, "x " * 8),
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "kept",
    )
    assert set(row_multiset(with_quality(documents(spark, rows), []), *columns)) == {
        (26, 27, 2, 1, 16, False),
        (9, 9, 0, 0, 9, False),
        (8, 8, 0, 0, 0, False),
    }


def test_handles_edge_case_rows_and_column_collisions(spark, references):
    docs = corpora.with_colliding_columns(
        documents(spark, corpora.make_rows_with_invalid_ids())
    )
    result = with_quality(docs, references)
    assert row_multiset(
        result.filter("text IS NULL"), "n_words", "word_distance", "kept"
    ) == {(0, None, False): 2}
    assert row_multiset(result.filter("doc_id = 20"), "kept") == {(True,): 3}
    assert fit_references(docs)
    corpora.assert_extra_columns_preserved(result, "n_words", "kept")
