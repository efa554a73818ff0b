"""Vectorized tokenization and hashing of text batches using flat NumPy arrays.

The values of all texts are concatenated in one array, where ``offsets[i]:offsets[i + 1]`` selects those of text ``i``.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# Large enough for a typical text slice. Larger tables are not cached because Python workers are reused across tasks.
_POWER_CACHE_SIZE = 1 << 19


class WordSpans(NamedTuple):
    """Byte ranges of words, with per-text offsets into those ranges in ``bounds``."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's bytes, and the per-text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate a list of byte strings into the format returned by :func:`text_bytes`."""
    return np.frombuffer(b"".join(texts), np.uint8), counts_to_bounds(
        [len(text) for text in texts]
    )


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray | None = None
) -> WordSpans:
    """Split texts into runs of bytes selected by ``word_mask``, which defaults to all but ASCII whitespace."""
    if word_mask is None:
        word_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def span_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a position-independent 64-bit hash of each ``values[start:stop]``."""
    sums, inverse_powers = _prefix_sums(values)
    return mix_bits(
        (sums[stops] - sums[starts]) * inverse_powers[starts]
        + (stops - starts).astype(np.uint64)
    )


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit rolling hash of each window of ``window_size`` values. Only the high bits are well mixed."""
    sums, inverse_powers = _prefix_sums(values)
    hashes = sums[window_size:] - sums[:-window_size]
    hashes *= inverse_powers[: len(hashes)]
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * _MIX_MULTIPLIER
    return values ^ (values >> 32)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each window of ``window_size`` values, using a logarithmic number of passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def window_runs(
    labels: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of consecutive windows that have equal ``labels`` and do not cross a text boundary.

    Returns each run's text index, start window and exclusive stop window.
    """
    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate(
            [np.flatnonzero(labels[1:] != labels[:-1]) + 1, offsets[:-1], window_ends]
        )
    )
    starts, stops = boundaries[:-1], boundaries[1:]
    text_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (starts < stops) & (stops <= window_ends[text_indices])
    return text_indices[is_valid], starts[is_valid], stops[is_valid]


def counts_to_bounds(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert per-text value counts to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_text_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_bounds(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster than the hash table in ``np.unique``."""
    values = np.sort(values)
    return values[is_run_start(values)]


def _prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return polynomial prefix sums modulo 2**64, and the inverse powers that shift a range sum to position 0."""
    powers, inverse_powers = (
        _cached_powers()
        if len(values) < _POWER_CACHE_SIZE
        else _powers(len(values) + 1)
    )
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0], sums[1:] = 0, values
    sums[1:] *= powers[1 : len(sums)]
    return np.cumsum(sums, out=sums), inverse_powers


@cache
def _cached_powers() -> tuple[np.ndarray, ...]:
    return _powers(_POWER_CACHE_SIZE)


def _powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
