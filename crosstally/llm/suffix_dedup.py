"""Exact substring deduplication using per-shard suffix arrays. Every occurrence of a long duplicate is removed.

Identical substrings have their minimum-hash anchor at the same offset, so only suffixes that start at an anchor need to
be sorted: about one position in 170. A second suffix array sorts the reversed text to the left of the same anchors. A
duplicate is a pair of anchors whose left and right common extensions add up to at least the length threshold.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crosstally.llm import arrays
from crosstally.llm.batches import map_rows
from crosstally.llm.corpus import select_texts
from crosstally.llm.sharding import (
    SHARD_BYTES,
    WindowConfig,
    locate_repeats,
    merge_spans,
    split_around_spans,
)
from crosstally.llm.suffix_sort import Suffixes

_POSITION_MASK = np.uint64((1 << 32) - 1)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "kept": pa.binary(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate substrings from the corpus and return ``doc_id, kept, n_bytes, removed`` for each document.

    A byte of the UTF-8 text is removed if it lies in a window of ``min_bytes`` bytes that also occurs elsewhere in the
    input, including overlapping or same-document matches. No occurrence is kept, so identical texts are all removed.

    ``removed`` lists the maximal removed spans. ``kept`` is binary because a span can end inside a character. Null
    texts become empty, and texts shorter than ``min_bytes`` are unchanged. ``shard_bytes`` limits memory per task and
    does not affect the result. See :mod:`crosstally.llm.corpus` for how irregular rows are handled.
    """
    window_config = WindowConfig(min_bytes, _anchor_bytes(min_bytes), of_words=False)
    docs_with_spans = locate_repeats(
        select_texts(docs),
        window_config,
        partial(all_occurrences, min_bytes=min_bytes),
        shard_bytes,
    )
    return map_rows(docs_with_spans, _remove_spans, _RESULT_SCHEMA)


def all_occurrences(
    data: np.ndarray, bounds: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return byte spans whose union covers exactly the substrings of length ``min_bytes`` that occur more than once."""
    anchor_bytes = _anchor_bytes(min_bytes)
    anchors, starts, stops = _find_anchored_runs(data, bounds, min_bytes)
    # Periodic text has one anchor per period, all with the same context, so sorting two of them is sufficient.
    text = data.tobytes()
    context_counts = Counter()
    should_sort = np.empty(len(anchors), bool)
    for run_idx, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist())):
        context_counts[context := text[start:stop]] += 1
        should_sort[run_idx] = context_counts[context] <= 2

    positions = anchors[should_sort]
    forward_suffixes = Suffixes(data, positions, stops[should_sort] - positions)
    reverse_suffixes = Suffixes(
        data[::-1], len(data) - positions, positions - starts[should_sort]
    )
    left_lengths, right_lengths = _longest_extensions(
        reverse_suffixes, forward_suffixes, anchor_bytes, min_bytes
    )
    return (
        np.concatenate(
            [starts[~should_sort], (positions - left_lengths)[right_lengths > 0]]
        ),
        np.concatenate(
            [stops[~should_sort], (positions + right_lengths)[right_lengths > 0]]
        ),
    )


def _anchor_bytes(min_bytes: int) -> int:
    return max(min_bytes // 6, 1)


def _find_anchored_runs(
    data: np.ndarray, bounds: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor position (a window's leftmost minimizer) and the span of the windows that share it."""
    hashes = arrays.rolling_hashes(data, _anchor_bytes(min_bytes))
    hashes &= ~_POSITION_MASK
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    minimizers = arrays.sliding_minimum(
        hashes, min_bytes - _anchor_bytes(min_bytes) + 1
    )
    _, run_starts, run_stops = arrays.window_runs(minimizers, bounds, min_bytes)
    return (
        (minimizers[run_starts] & _POSITION_MASK).view(np.int64),
        run_starts,
        run_stops + min_bytes - 1,
    )


def _longest_extensions(
    reverse_suffixes: Suffixes,
    forward_suffixes: Suffixes,
    anchor_bytes: int,
    min_bytes: int,
) -> np.ndarray:
    """Return each anchor's longest left and right extensions among matches of at least ``min_bytes``, or 0 if none.

    Suffixes that share a prefix of a given length form a contiguous block of the suffix array. Within a block, the
    longest left match is adjacent in reverse suffix order, so comparing neighbours avoids an all-pairs comparison.
    """
    suffix_array, lcp = forward_suffixes.sort()
    reverse_rank = np.argsort(reverse_suffixes.sort()[0])
    extensions = np.zeros((2, len(suffix_array)), np.int64)
    for right_length in arrays.sorted_distinct(lcp[lcp >= anchor_bytes]):
        block_ids = arrays.counts_to_bounds(lcp < right_length)
        is_active_block = np.zeros(block_ids[-1] + 1, bool)
        is_active_block[block_ids[1:][lcp == right_length]] = True
        indices = np.flatnonzero(is_active_block[block_ids])
        suffix_ids = suffix_array[indices]
        block_ids = block_ids[indices]
        suffix_ids = suffix_ids[np.lexsort((reverse_rank[suffix_ids], block_ids))]
        in_same_block = block_ids[:-1] == block_ids[1:]
        pairs = suffix_ids[:-1][in_same_block], suffix_ids[1:][in_same_block]
        left_lengths = reverse_suffixes.common_length(*pairs)
        is_duplicate = left_lengths + right_length >= min_bytes
        for side in pairs:
            np.maximum.at(extensions[0], side[is_duplicate], left_lengths[is_duplicate])
            extensions[1, side[is_duplicate]] = right_length
    return extensions


def _remove_spans(docs: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, starts, stops in docs:
        spans = merge_spans(starts, stops)
        yield doc_id, b"".join(split_around_spans(text, spans)), len(text), spans
