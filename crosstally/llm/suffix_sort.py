"""Sparse suffix array construction using merge sort and polynomial prefix hashes.

Each comparison takes logarithmic time: a binary search on the hashes finds the longest common prefix (LCP) of two
suffixes, and the next byte determines their order. A hash collision can produce a wrong order, so the result is
verified byte by byte and rebuilt with a different hash base if verification fails.
"""

import random
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PRIME = (1 << 31) - 1
_COMPARISON_BATCH_SIZE = 1 << 20


class Suffixes:
    """The suffixes ``data[start:start + length]`` of a shard, each identified by its index in ``starts``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.lengths = starts, lengths
        self.longest = int(lengths.max(initial=0))
        self.data = np.pad(data, (0, self.longest + 1))
        self._from_each_byte = sliding_window_view(self.data, self.longest + 1)

    def sort(self, bases: Iterable[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and the LCP length of each entry with the next."""
        for base in bases or _random_bases():
            order = self._merge_sort(_PrefixHashes(self.data, base))
            lcp = self.common_length(order[:-1], order[1:])
            if not self._is_less(order[1:], order[:-1], lcp).any():
                return order, lcp
        raise RuntimeError("The hashes collided for every base.")

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact LCP length of each pair of suffixes by comparing their bytes."""
        lcp = np.minimum(self.lengths[left], self.lengths[right])
        batch_size = _COMPARISON_BATCH_SIZE // (self.longest + 1) + 1
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ):
            mismatches = (
                self._from_each_byte[self.starts[left[batch]]]
                != self._from_each_byte[self.starts[right[batch]]]
            )
            mismatches[:, -1] = True
            lcp[batch] = np.minimum(lcp[batch], mismatches.argmax(axis=1))
        return lcp

    def _merge_sort(self, hashes: "_PrefixHashes") -> np.ndarray:
        """Run a vectorized bottom-up merge sort, inserting each right-run entry into its left run by binary search."""
        order = indices = np.arange(len(self.starts))
        width = 1
        while width < len(order):
            in_right_run = indices & width > 0
            right_ids = order[in_right_run]
            offset_in_run = indices[in_right_run] % width
            left_end = indices[in_right_run] - offset_in_run
            low, high = left_end - width, left_end
            for _ in range(width.bit_length()):
                middle = np.minimum((low + high) >> 1, left_end - 1)
                middle_ids = order[middle]
                max_lengths = np.minimum(
                    self.lengths[right_ids], self.lengths[middle_ids]
                )
                lcp = hashes.common_extension(
                    self.starts[right_ids], self.starts[middle_ids], max_lengths
                )
                sorts_before = self._is_less(right_ids, middle_ids, lcp)
                low = np.where(sorts_before, low, middle + 1)
                high = np.where(sorts_before, middle, high)
            # The cumulative maximum keeps the result a permutation after a hash collision. Otherwise it is a no-op.
            from_right = np.zeros(len(order), bool)
            from_right[np.maximum.accumulate(low) + offset_in_run] = True
            left_ids = order[~in_right_run]
            order = np.empty_like(order)
            order[from_right], order[~from_right] = right_ids, left_ids
            width *= 2
        return order

    def _is_less(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        has_smaller_byte = (
            self.data[self.starts[left] + lcp] < self.data[self.starts[right] + lcp]
        )
        return (lcp < self.lengths[right]) & (
            (lcp == self.lengths[left]) | has_smaller_byte
        )


class _PrefixHashes:
    """Polynomial prefix hashes. The sums can safely overflow because only differences between nearby sums are used."""

    def __init__(self, data: np.ndarray, base: int):
        self.powers = _powers(base, 1 << len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=self.sums[1:])

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP length for each pair of positions, capped at ``max_lengths``."""
        sums, lcp = self.sums, np.zeros_like(max_lengths)
        left_sum = sums[left]
        right_sum = sums[right]
        left_power = self.powers[left]
        right_power = self.powers[right]
        for bit in reversed(range(int(max_lengths.max()).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lengths)
            left_hash = (
                (sums[left + candidate_lcp] - left_sum) % PRIME * right_power % PRIME
            )
            right_hash = (
                (sums[right + candidate_lcp] - right_sum) % PRIME * left_power % PRIME
            )
            lcp = np.where(left_hash == right_hash, candidate_lcp, lcp)
        return lcp


def _random_bases() -> Iterator[int]:
    rng = random.Random(0)
    return (rng.randrange(256, PRIME) for _ in range(64))


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), PRIME) % PRIME]
        )
    return powers
