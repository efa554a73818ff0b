"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(_LOWER))


def sliding_windows(sequence, length: int) -> list:
    sequence = sequence if isinstance(sequence, bytes) else tuple(sequence)
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def covered_positions(starts, length: int) -> set[int]:
    positions, covered_end = set(), 0
    for start in sorted(starts):
        positions.update(range(max(start, covered_end), covered_end := start + length))
    return positions


def remove_repeated_windows(
    corpus: dict[int, str], length: int
) -> dict[int, list[str]]:
    """Return each document's remaining words after removing n-grams already seen earlier in the corpus."""
    first_seen, remaining_words = {}, {}
    for doc_id, text in sorted(corpus.items()):
        indexed_windows = enumerate(sliding_windows(words(text), length))
        duplicate_positions = covered_positions(
            [
                i
                for i, window in indexed_windows
                if first_seen.setdefault(window, (doc_id, i)) != (doc_id, i)
            ],
            length,
        )
        remaining_words[doc_id] = [
            word for i, word in enumerate(words(text)) if i not in duplicate_positions
        ]
    return remaining_words


def find_repeated_bytes(corpus: dict[int, str], length: int) -> dict[int, set[int]]:
    """Return each document's byte offsets covered by a ``length``-byte substring that repeats in the corpus."""
    counts = Counter(
        window
        for text in corpus.values()
        for window in sliding_windows(text.encode(), length)
    )
    return {
        doc_id: covered_positions(
            [
                i
                for i, window in enumerate(sliding_windows(text.encode(), length))
                if counts[window] > 1
            ],
            length,
        )
        for doc_id, text in corpus.items()
    }


def similarity_classes(
    corpus: dict[int, str], threshold: float = 0.8
) -> dict[int, tuple[int, int]]:
    """Return each document's connected component ID and degree in the Jaccard similarity graph."""
    shingles = {
        i: set(sliding_windows(words(text), 5)) or {tuple(words(text))}
        for i, text in corpus.items()
        if words(text)
    }
    degrees = Counter()
    components = {doc_id: {doc_id} for doc_id in corpus}
    for a, b in combinations(shingles, 2):
        intersection_size = len(shingles[a] & shingles[b])
        if (
            intersection_size
            / (len(shingles[a]) + len(shingles[b]) - intersection_size)
            >= threshold
        ):
            degrees.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return {doc_id: (min(components[doc_id]), degrees[doc_id]) for doc_id in corpus}


def find_benchmark_hits(
    corpus: dict[int, str], items: list[tuple], length: int = 13
) -> dict[int, tuple[int, list[int]]]:
    """Return each document's number of matched tokens and the IDs of the matching benchmark items."""
    item_ids_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        if tokens := tokenize(text or ""):
            for window in sliding_windows(tokens, min(length, len(tokens))):
                item_ids_by_window.setdefault(window, set()).add(item_id)
    result = {}
    window_sizes = {len(window) for window in item_ids_by_window}
    for doc_id, text in corpus.items():
        matched_positions, matched_item_ids = set(), set()
        for size in window_sizes:
            for start, window in enumerate(sliding_windows(tokenize(text), size)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_window[window]
        result[doc_id] = len(matched_positions), sorted(matched_item_ids - {None})
    return result


def rule_counts(text: str) -> tuple[int, ...]:
    """Count the words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    doc_words = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    counts = Counter(sliding_windows(doc_words, 8))
    repeated_positions = covered_positions(
        [
            i
            for i, window in enumerate(sliding_windows(doc_words, 8))
            if counts[window] > 1
        ],
        8,
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
