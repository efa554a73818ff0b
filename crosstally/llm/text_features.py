"""Feature hashing for text: words, stems, and byte-level and word-level ratios."""

import numpy as np
import pyarrow as pa

from crosstally.llm import arrays

FEATURE_BITS = 31
STEM_BYTES = 5

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([bytes([byte]).isalnum() or byte > 127 for byte in range(256)])
# Uppercase letters, lowercase letters, digits and non-ASCII bytes each form a class. Every other byte is its own class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint8)
(
    _BYTE_CLASSES[65:91],
    _BYTE_CLASSES[97:123],
    _BYTE_CLASSES[48:58],
    _BYTE_CLASSES[128:],
) = (ord("A"), ord("a"), ord("0"), 128)
_RATIO_THRESHOLDS = np.array([0.01, 0.03, 0.06, 0.12, 0.25, 0.5, 0.75])


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 31-bit feature hashes in one flat array, along with the per-text bounds.

    Features are binary: a word or stem is present, or a ratio exceeds a threshold. They are not normalized by text
    length, so a few informative words carry the same weight in a long text as in a short one.
    """
    data, bounds = arrays.text_bytes(texts)
    words = arrays.split_words(data, bounds, _IS_WORD_BYTE.take(data))
    text_indices = arrays.bounds_to_text_indices(words.bounds)
    has_stem = words.stops - words.starts > STEM_BYTES
    hashes = arrays.span_hashes(
        _LOWERCASE_TABLE.take(data),
        np.concatenate([words.starts, words.starts[has_stem]]),
        np.concatenate([words.stops, words.starts[has_stem] + STEM_BYTES]),
    )
    word_keys = _pack_feature_keys(text_indices, hashes[: len(text_indices)])
    distinct_word_keys = arrays.sorted_distinct(word_keys)

    n_words = np.diff(words.bounds)
    word_counts = (
        n_words - np.bincount(distinct_word_keys >> FEATURE_BITS, minlength=len(texts)),
        np.bincount(
            text_indices[~arrays.is_run_start(word_keys)], minlength=len(texts)
        ),
        np.bincount(text_indices[has_stem], minlength=len(texts)),
    )
    byte_class_counts = np.bincount(
        arrays.bounds_to_text_indices(bounds) << 8 | _BYTE_CLASSES.take(data),
        minlength=len(texts) << 8,
    )
    ratios = np.column_stack(
        [
            byte_class_counts.reshape(len(texts), 256)
            / np.maximum(np.diff(bounds), 1)[:, None],
            *(count / np.maximum(n_words, 1) for count in word_counts),
        ]
    )
    ratio_text_indices, ratio_feature_ids = np.nonzero(
        (ratios[:, :, None] > _RATIO_THRESHOLDS).reshape(len(texts), -1)
    )

    stem_keys = _pack_feature_keys(text_indices[has_stem], ~hashes[len(text_indices) :])
    ratio_keys = _pack_feature_keys(
        ratio_text_indices, arrays.mix_bits(ratio_feature_ids.astype(np.uint64))
    )
    feature_keys = arrays.sorted_distinct(
        np.concatenate([distinct_word_keys, stem_keys, ratio_keys])
    )
    feature_bounds = np.searchsorted(
        feature_keys, np.arange(len(texts) + 1) << FEATURE_BITS
    )
    return (feature_keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), feature_bounds


def _pack_feature_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return text_indices << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
