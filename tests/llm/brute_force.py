"""Brute-force reference implementations of the operators in plain Python, for small inputs."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def indices_to_spans(removed: list[bool]) -> tuple[tuple[int, int], ...]:
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(removed)), removed.__getitem__)
        if is_removed
    ]
    return tuple((run[0], run[-1] + 1) for run in runs)


def remove_duplicate_windows(rows, window_size: int) -> Counter:
    """Return a multiset of each row's ID, word count, removed spans and remaining text."""
    docs = [(float("inf") if row[0] is None else row[0], words(row[1])) for row in rows]
    first_seen = {}
    for sort_key, tokens in docs:
        for start in range(len(tokens) - window_size + 1):
            ngram = tuple(tokens[start : start + window_size])
            first_seen[ngram] = min(
                first_seen.get(ngram, (sort_key, start)), (sort_key, start)
            )
    results = Counter()
    for row, (sort_key, tokens) in zip(rows, docs):
        removed = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            if first_seen[tuple(tokens[start : start + window_size])] < (
                sort_key,
                start,
            ):
                removed[start : start + window_size] = [True] * window_size
        remaining_text = " ".join(
            word for word, is_removed in zip(tokens, removed) if not is_removed
        )
        results[row[0], len(tokens), indices_to_spans(removed), remaining_text] += 1
    return results


def remove_repeated_substrings(rows, length: int) -> Counter:
    """Return a multiset of each row's ID, byte count, removed spans and remaining bytes."""
    encoded_docs = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        doc[i : i + length]
        for doc in encoded_docs
        for i in range(len(doc) - length + 1)
    )
    results = Counter()
    for row, doc in zip(rows, encoded_docs):
        removed = [False] * len(doc)
        for i in range(len(doc) - length + 1):
            if counts[doc[i : i + length]] > 1:
                removed[i : i + length] = [True] * length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(doc, removed) if not is_removed
        )
        results[row[0], len(doc), indices_to_spans(removed), remaining_bytes] += 1
    return results


def similarity_components(
    rows, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> Counter:
    """Return a multiset of each row's ID, shingle count and connected component ID."""
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        }
        for tokens in (words(row[1], lower=True) for row in rows)
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and shingle_sets[a]:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if overlap >= threshold * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    label_id_pairs = [
        (label, row[0]) for label, row in zip(labels, rows) if row[0] is not None
    ]
    min_id_by_label = dict(sorted(label_id_pairs, reverse=True))
    return Counter(
        (row[0], len(shingles), min_id_by_label.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )


def best_fit_loads(lengths, capacity: int) -> list[int]:
    """Return the sorted load of each sequence after best-fit-decreasing bin packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)
