"""A word-level FM-index for a single shard, with vectorized backward search."""

import numpy as np

from crosstally.llm.arrays import is_run_start

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A symbol sequence stored as one packed bit vector per level, with a precomputed rank every 64 bits.

    Each level uses the wavelet matrix layout, partitioning on the least significant bit first. This leaves the last
    level sorted by symbol, so traversal needs no table of symbol counts.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            mask = (symbols >> level) & 1 == 1
            bits = np.packbits(
                np.pad(mask, (0, 64 - len(mask) % 64)), bitorder="little"
            ).view("<u8")
            counts = np.bitwise_count(bits)
            self.levels.append(
                (
                    bits,
                    np.cumsum(counts, dtype=np.int32) - counts,
                    len(mask) - np.count_nonzero(mask),
                )
            )
            symbols = np.concatenate([symbols.compress(~mask), symbols.compress(mask)])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the total count of smaller symbols plus the symbol's rank before each position."""
        for level, (bits, block_ranks, num_zeros) in enumerate(self.levels):
            blocks = positions >> 6
            rank1 = block_ranks.take(blocks) + np.bitwise_count(
                bits.take(blocks) & _LOW_BIT_MASKS.take(positions & 63)
            )
            rank0 = positions - rank1
            positions = rank0 + ((symbols >> level) & 1) * (rank1 + num_zeros - rank0)
        return positions


class FMIndex:
    """Counts the occurrences of patterns of up to ``depth`` symbols in a circular text.

    Stores only the Burrows-Wheeler transform in a wavelet tree, using about three bytes per word and no suffix array.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.size, self.depth = len(text), depth
        self.transform = WaveletTree(text[_sorted_rotations(text, depth) - 1])

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``ends``, find the longest suffix of ``query[:end]`` that occurs at least ``occurrences`` times.

        ``query`` must use the indexed text's alphabet. Returns the match lengths, capped at ``depth``, and the first
        row of each match's interval. Matches of the same length are equal if and only if their intervals are equal.
        """
        lengths, first_rows = np.zeros((2, len(ends)), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self.size]], len(ends), axis=1)
        for length in range(1, self.depth + 1):
            positions = ends[active] - length
            intervals = self.transform.descend(
                query.take(positions, mode="clip"), intervals
            )
            is_match = (intervals[1] - intervals[0] >= occurrences) & (positions >= 0)
            active = active[is_match]
            intervals = intervals.compress(is_match, axis=1)
            if not len(active):
                break
            lengths[active], first_rows[active] = length, intervals[0]
        return lengths, first_rows


def _sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the rotation offsets sorted by at least their first ``depth`` symbols, using prefix doubling."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        rank_pairs = ranks << 32 | np.roll(ranks, -prefix_length)
        order = np.argsort(rank_pairs)
        prefix_length *= 2
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(is_run_start(rank_pairs[order]))
