"""Exact substring deduplication using one FM-index per shard.

A shard's words are indexed, and its excerpts are streamed through the index in corpus order. Backward search gives the
matching statistics: the number of words ending at each position that also occur elsewhere. When a match reaches the
threshold, its suffix array interval identifies the passage, and every occurrence after the first is a repeat.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crosstally.llm import arrays
from crosstally.llm.batches import map_rows
from crosstally.llm.corpus import select_texts
from crosstally.llm.fm_index import FMIndex
from crosstally.llm.sharding import (
    SHARD_BYTES,
    WindowConfig,
    locate_repeats,
    merge_spans,
    split_around_spans,
)

_SEARCH_BATCH_SIZE = 8192
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated passages and return ``doc_id, text, n_words, n_removed, removed`` for every document.

    A word is removed if it is in a window of ``min_words`` words that also starts earlier: in a document with a smaller
    id, or at a lower offset in the same one. Among identical texts, the smallest id therefore keeps its words. Words
    are split on ASCII whitespace and compared exactly, always against the original input.

    ``removed`` lists the removed byte spans of the input. Whitespace after each span is also removed; other formatting
    is preserved. Null texts become empty, and texts under ``min_words`` words are unchanged. ``shard_bytes`` bounds
    task memory and does not affect the result. See :mod:`crosstally.llm.corpus` for input edge cases.
    """
    windows = WindowConfig(min_words, anchor=max(2 * min_words // 5, 1), of_words=True)
    repeats = locate_repeats(
        select_texts(docs),
        windows,
        partial(later_occurrences, min_words=min_words),
        shard_bytes,
    )
    return map_rows(repeats, _remove_spans, _RESULT_SCHEMA)


def later_occurrences(
    data: np.ndarray, bounds: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte spans of ``min_words``-word windows that duplicate an earlier window in these texts."""
    words = arrays.split_words(data, bounds)
    # A zero sentinel after each text prevents matches from crossing text boundaries.
    tokens = np.insert(_assign_word_ids(data, words) + 1, words.bounds[1:], 0)
    index = FMIndex(tokens, min_words)

    n_windows = np.maximum(np.diff(words.bounds) - min_words + 1, 0)
    window_starts = arrays.concat_ranges(words.bounds[:-1], n_windows)
    window_ends = (
        window_starts + np.repeat(np.arange(len(n_windows)), n_windows) + min_words
    )
    batches = np.array_split(window_ends, len(window_ends) // _SEARCH_BATCH_SIZE + 1)
    # Require two occurrences, since each window always matches itself.
    match_lengths, intervals = np.hstack(
        [index.matching_statistics(tokens, batch, occurrences=2) for batch in batches]
    )

    repeated_indices = np.flatnonzero(match_lengths >= min_words)
    _, first_occurrences = np.unique(intervals[repeated_indices], return_index=True)
    duplicate_starts = window_starts[np.delete(repeated_indices, first_occurrences)]
    return words.starts[duplicate_starts], words.stops[duplicate_starts + min_words - 1]


def _assign_word_ids(data: np.ndarray, words: arrays.WordSpans) -> np.ndarray:
    """Dictionary-encode words as zero-based ids. Two words share an id if and only if they are identical."""
    offsets = np.append(np.column_stack([words.starts, words.stops]), len(data))
    words_and_gaps = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    return (
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        .dictionary_encode()
        .indices.to_numpy()
    )


def _remove_spans(docs: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, starts, stops in docs:
        spans = merge_spans(starts, stops)
        head, *rest = split_around_spans(text, spans)
        deduped_text = head + b"".join(segment.lstrip() for segment in rest)
        n_removed = sum(len(text[start:stop].split()) for start, stop in spans)
        yield doc_id, deduped_text.decode(errors="replace"), len(
            deduped_text.split()
        ) + n_removed, n_removed, spans
