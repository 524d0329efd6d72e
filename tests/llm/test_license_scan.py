import random
import re

import pytest

from shiftcost.llm.license_scan import (
    PRIORITIES,
    LicenseRule,
    read_rules,
    with_licenses,
)
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import row_multiset

# Synthetic license notices mapped to their expected licenses.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "submit license applications; the mit licensee": [],
    "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "GNU General\n * Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License v3": ["agpl-3.0"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Some rights reserved": ["cc"],
    "Tous droits réservés. BSD 3-Clause or GPLv2": [
        "all-rights-reserved",
        "bsd-3-clause",
        "gpl-2.0",
    ],
    "Permission is hereby granted, free of\n# charge, to any person obtaining a copy": [
        "mit"
    ],
}


def scan_without_prefilter(text: str, rules: list[LicenseRule]) -> list[tuple]:
    """Try every rule at every word position, then resolve overlapping matches pairwise."""
    words, best_matches = text.split(), {}
    for start in range(len(words)):
        for rule_index, rule in enumerate(rules):
            if match := re.match(
                f"(?:{rule.pattern})(?![^ ])", " ".join(words[start:])
            ):
                candidate = (
                    start + len(match[0].split()),
                    PRIORITIES[rule.kind],
                    -rule_index,
                )
                best_matches[start] = max(best_matches.get(start, candidate), candidate)

    def suppresses(other_start: int, start: int) -> bool:
        (other_end, other_priority, _), (end, priority, _) = (
            best_matches[other_start],
            best_matches[start],
        )
        if (
            other_end <= start
            or end <= other_start
            or (start <= other_start and other_end <= end)
        ):
            return False
        contains = other_start <= start and end <= other_end
        return contains or (other_priority, -other_start) > (priority, -start)

    unsuppressed = (
        start
        for start in best_matches
        if not any(suppresses(other, start) for other in best_matches)
    )
    return [
        (start, best_matches[start][0], -best_matches[start][2])
        for start in unsuppressed
    ]


def test_loads_hundreds_of_unique_rules():
    patterns = [rule.pattern for rule in read_rules()]
    assert len(set(patterns)) == len(patterns) > 250


@pytest.mark.parametrize(
    "pattern", ["(mit|x11) license", "licen[cs]e", "gpl ?v2", "a b|c d"]
)
def test_rejects_rule_incompatible_with_keyword_prefilter(pattern):
    with pytest.raises(ValueError):
        LicenseRule("label", "name", pattern)


def test_detects_most_specific_license(spark):
    result = with_licenses(documents(spark, enumerate(NOTICES))).collect()
    assert {row.text: row.licenses for row in result} == NOTICES
    assert all((0 < row.license_score <= 1) == bool(row.licenses) for row in result)


def test_prefilter_and_overlap_suppression_match_brute_force(spark):
    rng = random.Random(0)

    def generate_phrase(max_words: int) -> str:
        return " ".join(rng.choices("abcd", k=rng.randint(2, max_words)))

    rules = [
        LicenseRule(f"l{k}", rng.choice(["tag", "name", "hint"]), generate_phrase(4))
        for k in range(25)
    ]
    rows = [(k, generate_phrase(200)) for k in range(30)]
    for row in with_licenses(documents(spark, rows), rules).collect():
        actual = [(match.start, match.end, match.rule) for match in row.detections]
        assert actual == scan_without_prefilter(row.text, rules)


def test_detects_every_notice_in_long_repetitive_text(spark):
    result = with_licenses(documents(spark, [(1, "MIT license " * 20_000)]))
    assert result.selectExpr("size(detections)").first()[0] == 20_000


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = corpora.make_rows_with_invalid_ids()
    result = with_licenses(corpora.with_colliding_columns(documents(spark, rows)))
    assert row_multiset(result, "license_score") == {(0,): len(rows) - 1, (0.8,): 1}
    assert row_multiset(result.filter("text IS NULL"), "n_words") == {(0,): 2}
    corpora.assert_extra_columns_preserved(result, "n_words", "matches")
