"""Texts as sets of hashed word n-grams (shingles), in the flat array layout of :mod:`crosstally.llm.arrays`."""

import numpy as np

from crosstally.llm import arrays

_COLUMN_BATCH_SIZE = 2048


def hash_shingles(
    data: np.ndarray, bounds: np.ndarray, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of all ``gram_words``-word shingles and their bounds. A shorter text's words form one shingle."""
    words = arrays.split_words(data, bounds)
    n_words = np.diff(words.bounds)
    n_shingles = np.minimum(np.maximum(n_words - gram_words + 1, 1), n_words)
    starts = arrays.concat_ranges(words.bounds[:-1], n_shingles)
    stops = starts + np.repeat(np.minimum(n_words, gram_words), n_shingles)
    word_hashes = arrays.span_hashes(data, words.starts, words.stops)
    return arrays.span_hashes(word_hashes, starts, stops), arrays.counts_to_bounds(
        n_shingles
    )


def compute_minhashes(
    hashes: np.ndarray, set_starts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return a MinHash signature of length ``n_permutations`` per set. Sets begin at ``set_starts`` and are non-empty."""
    permutations = (
        arrays.mix_bits(np.arange(1, n_permutations + 1, dtype=np.uint64)) | 1
    ).astype(np.uint32)
    hashes = hashes.astype(np.uint32)
    return np.column_stack(
        [np.minimum.reduceat(hashes * factor, set_starts) for factor in permutations]
    ).view(np.int32)


def count_overlaps(
    hashes: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the intersection size of each left/right pair, computed as a matrix product, and the size of each set."""
    n_sets = len(bounds) - 1
    set_id_mask = np.uint64((1 << n_sets.bit_length()) - 1)
    entries = arrays.sorted_distinct(
        hashes & ~set_id_mask | arrays.bounds_to_text_indices(bounds).view(np.uint64)
    )
    set_ids = (entries & set_id_mask).view(np.int64)
    is_new_hash = arrays.is_run_start(entries & ~set_id_mask)
    set_sizes = np.bincount(set_ids, minlength=n_sets)

    is_shared = ~is_new_hash
    is_shared[:-1] |= ~is_new_hash[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_new_hash[is_shared]) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0
    intersection_sizes = np.zeros((len(left), len(right)))
    for batch_start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMN_BATCH_SIZE])
        )
        membership = np.zeros(
            (n_sets, min(_COLUMN_BATCH_SIZE, n_columns - batch_start)), np.float32
        )
        membership[set_ids[batch_slice], columns[batch_slice] - batch_start] = 1
        intersection_sizes += membership[left] @ membership[right].T
    return intersection_sizes, set_sizes
