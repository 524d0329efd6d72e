"""License detection with ordered signature rules, using only built-in DataFrame functions.

Text is tokenized into words, so case, punctuation, comment markers and line breaks are ignored.
Every rule starts with a keyword, and its pattern is evaluated only on a short window of words at
each occurrence of that keyword. Text without keywords costs one set lookup per word, regardless of
the number of rules.

Matches can overlap: "lesser general public license" contains the name of another license. A match
contained in a longer one is suppressed, and partial overlaps are resolved by highest priority.
"""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.llm.columns import (
    index_array,
    lower_ascii,
    restore_columns,
    stash_columns,
    text_or_empty,
    extract_words,
)
from shiftcost.operators.columns import evaluate_once

# Matches digits, a-z and all non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

MAX_MATCH_WORDS = 32

# Priority of each rule kind, also used as its confidence percentage.
PRIORITIES = {"tag": 100, "text": 95, "name": 80, "link": 75, "short": 60, "hint": 30}


@dataclass(frozen=True)
class LicenseRule:
    """A regex over words separated by single spaces. It must start with a whole literal word."""

    label: str
    kind: str
    pattern: str

    def __post_init__(self):
        top_level, n_removed = self.pattern, 1
        while n_removed:
            top_level, n_removed = re.subn(r"\([^()]*\)", "", top_level)
        has_keyword = (
            re.match(r"[a-z0-9]+($| (?![?*{])|\( )", self.pattern)
            and "|" not in top_level
        )
        if self.kind not in PRIORITIES or not has_keyword:
            raise ValueError(f"a rule needs a known kind and a leading keyword: {self}")

    @property
    def keyword(self) -> str:
        return re.match("[a-z0-9]+", self.pattern)[0]


def read_rules(
    path: str | Path = Path(__file__).with_name("license_rules.txt"),
) -> list[LicenseRule]:
    """Read one rule per line as label, kind and pattern. Defaults to the bundled rules."""
    lines = map(str.strip, Path(path).read_text("utf-8").splitlines())
    return [
        LicenseRule(*line.split(maxsplit=2))
        for line in lines
        if line and not line.startswith("#")
    ]


def with_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``detections``, ``licenses`` and ``license_score`` to each row.

    ``matches`` lists every match with its ``start`` and ``end`` word offsets, ``label``,
    ``priority`` and ``rule`` index. ``detections`` are the matches left after overlap suppression;
    ties go to the earlier start, then the earlier rule. ``licenses`` holds their sorted distinct
    labels, and the score is their highest confidence, or 0 if there are none. Requires no shuffle.

    Null text is treated as empty and has no matches. Text is never truncated. Duplicate rows get
    the same result. Input columns are preserved unless an output column has the same name. Empty
    input returns an empty result.
    """
    df = stash_columns(docs, text=text_or_empty())
    df = evaluate_once(
        df, words=extract_words(lower_ascii("text"), LICENSE_WORD_PATTERN)
    )
    df = evaluate_once(
        df, by_start=_matches_by_start(read_rules() if rules is None else rules)
    )
    df = evaluate_once(df, longest=F.transform("by_start", _longest_match))
    df = evaluate_once(df, detections=_suppress_overlaps(F.col("longest")))
    output_cols = {
        "n_words": F.size("words").cast("bigint"),
        "matches": F.flatten("by_start"),
        "detections": F.col("detections"),
        "licenses": F.array_sort(F.array_distinct("detections.label")),
        "license_score": F.coalesce(
            F.array_max("detections.priority") / 100, F.lit(0.0)
        ),
    }
    return restore_columns(df.withColumns(output_cols), *output_cols)


def _matches_by_start(rules: Sequence[LicenseRule]) -> Column:
    """Return an array of matches for each position in ``words`` where any rule matches."""
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        metadata = {
            "label": rule.label,
            "priority": PRIORITIES[rule.kind],
            "number": rule_index,
        }
        rules_by_keyword[rule.keyword].append(
            {"pattern": f"^(?:{rule.pattern})(?![^ ])", **metadata}
        )
    rule_map = F.from_json(
        F.lit(json.dumps(rules_by_keyword)),
        "map<string, array<struct<pattern string, label string, priority int, number int>>>",
    )
    words = F.col("words")

    def build_candidate(start: Column) -> Column:
        passage = F.array_join(_slice_around(words, start, 0, MAX_MATCH_WORDS - 1), " ")
        return F.struct(start.alias("start"), passage.alias("passage"))

    def find_matches(candidate: Column) -> Column:
        def apply_rule(rule: Column) -> Column:
            matched_text = F.regexp_substr(candidate.passage, rule.pattern)
            return F.struct(
                candidate.start.alias("start"),
                (candidate.start + F.array_size(F.split(matched_text, " "))).alias(
                    "end"
                ),
                rule.label.alias("label"),
                rule.priority.alias("priority"),
                rule.number.alias("rule"),
            )

        rule_results = F.transform(rule_map[F.get(words, candidate.start)], apply_rule)
        return F.filter(rule_results, lambda match: match.end.isNotNull())

    keyword_offsets = F.filter(
        index_array(F.size(words)),
        lambda start: F.get(words, start).isin([*rules_by_keyword]),
    )
    candidate_matches = F.transform(
        F.transform(keyword_offsets, build_candidate), find_matches
    )
    return F.filter(candidate_matches, lambda matches: F.size(matches) > 0)


def _longest_match(matches: Column) -> Column:
    """Return the longest of the matches sharing a start offset, breaking ties by priority."""

    def select_best(best: Column, match: Column) -> Column:
        wins_tie = (match.end == best.end) & (match.priority > best.priority)
        return F.when((match.end > best.end) | wins_tie, match).otherwise(best)

    return F.aggregate(matches, F.get(matches, 0), select_best)


def _suppress_overlaps(matches: Column) -> Column:
    """Drop matches that are contained in another or lose a partial overlap on priority.

    Start offsets are strictly increasing, so only a bounded number of neighbors can overlap.
    """

    def should_keep(match: Column, position: Column) -> Column:
        def suppresses(other: Column) -> Column:
            overlaps_left = (other.start < match.start) & (match.start < other.end)
            overlaps_right = (match.start < other.start) & (other.start < match.end)
            return (
                overlaps_left
                & ((other.end >= match.end) | (other.priority >= match.priority))
            ) | (
                overlaps_right
                & (other.end > match.end)
                & (other.priority > match.priority)
            )

        return ~F.exists(
            _slice_around(matches, position, MAX_MATCH_WORDS, MAX_MATCH_WORDS),
            suppresses,
        )

    return F.filter(matches, should_keep)


def _slice_around(items: Column, position: Column, before: int, after: int) -> Column:
    """Return the elements around ``position``.

    Avoids ``slice``, which would copy the whole array on every call inside a lambda.
    """
    bounds = F.greatest(position - before, F.lit(0)), F.least(
        position + after, F.size(items) - 1
    )
    return F.transform(F.sequence(*bounds), lambda index: F.get(items, index))
