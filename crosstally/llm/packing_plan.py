"""Sequence packing plans computed from a histogram of piece lengths.

A plan is a list of patterns, each paired with the number of sequences that use it. Each pattern is repeated as often
as the remaining pieces allow, which at least halves the count of one length and leaves it below the capacity. Plan
size and planning time therefore depend only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import itemgetter

import numpy as np

# Maps each piece length to the number of such pieces in a sequence.
Pattern = Counter[int]


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Build exact-fit patterns, longest piece first, and fall back to best fit for the remaining pieces."""
    inventory = _PieceInventory(counts, capacity)
    plan = []
    residuals = Counter()
    for longest in sorted(counts, reverse=True):
        while inventory.counts[longest]:
            pattern, is_full = inventory.complete(longest)
            n_sequences = inventory.consume(pattern)
            if is_full:
                plan.append((pattern, n_sequences))
            else:
                residuals.update(
                    {
                        length: per_sequence * n_sequences
                        for length, per_sequence in pattern.items()
                    }
                )
    return plan + plan_best_fit(residuals, capacity)


def plan_best_fit(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Pack pieces using best-fit decreasing. Sequences with the same pattern are filled as a batch."""
    by_gap = itemgetter(0)
    sequences = [(capacity, Counter(), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, pattern, n_sequences = sequences.pop(
                bisect_left(sequences, length, key=by_gap)
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                sequences,
                (
                    gap - per_sequence * length,
                    pattern + Counter({length: per_sequence}),
                    n_filled,
                ),
                key=by_gap,
            )
            if n_filled < n_sequences:
                insort(sequences, (gap, pattern, n_sequences - n_filled), key=by_gap)
            remaining -= per_sequence * n_filled
    return [(pattern, n_sequences) for _, pattern, n_sequences in sequences if pattern]


class _PieceInventory:
    """Counts of unassigned pieces, with an index of the sums of one, two and three available lengths.

    The index is addressed directly by sum: ``ways[k, total]`` counts the ordered ``k``-tuples of available lengths that
    sum to ``total``. A length is removed from the index when its last piece is consumed.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = Counter(counts)
        self.ways = np.zeros((4, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length in +self.counts:
            self._index(length, 1)

    def complete(self, first_length: int) -> tuple[Pattern, bool]:
        """Return a pattern starting with ``first_length`` and whether it fills the sequence.

        If the gap has no exact complement, add the longest piece that fits and retry.
        """
        pattern = Counter([first_length])
        gap = self.capacity - first_length
        while True:
            for n_pieces in range(len(self.ways)):
                for complement in self._combinations(n_pieces, gap):
                    if all(
                        self.counts[n] >= pattern[n] + complement.count(n)
                        for n in complement
                    ):
                        return pattern + Counter(complement), True
            candidates = map(int, np.flatnonzero(self.ways[1, : gap + 1])[::-1])
            longest = next(
                (
                    length
                    for length in candidates
                    if self.counts[length] > pattern[length]
                ),
                None,
            )
            if longest is None:
                return pattern, False
            pattern[longest] += 1
            gap -= longest

    def consume(self, pattern: Pattern) -> int:
        """Remove pieces for as many sequences of ``pattern`` as possible and return the number of sequences."""
        n_sequences = min(
            self.counts[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        for length, per_sequence in pattern.items():
            self.counts[length] -= per_sequence * n_sequences
            if not self.counts[length]:
                self._index(length, -1)
        return n_sequences

    def _combinations(
        self, n_pieces: int, total: int, min_length: int = 1
    ) -> Iterator[tuple[int, ...]]:
        """Yield length combinations summing to ``total``, most balanced first to save short pieces for small gaps."""
        if not self.ways[n_pieces, total]:
            return
        if n_pieces <= 1:
            yield (total,) * n_pieces
            return
        shortest = np.arange(total // n_pieces, min_length - 1, -1)
        for length in map(
            int,
            shortest[
                self.ways[1, shortest] * self.ways[n_pieces - 1, total - shortest] > 0
            ],
        ):
            yield from (
                (length, *rest)
                for rest in self._combinations(n_pieces - 1, total - length, length)
            )

    def _index(self, length: int, sign: int) -> None:
        """Add a length to the index (``sign=1``) or remove it (``sign=-1``).

        Row ``k`` holds the coefficients of the k-th power of a polynomial. Adding ``sign * x ** length`` to that
        polynomial updates each row by binomial expansion.
        """
        for n_pieces, binomials in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for power, binomial in enumerate(binomials, 1):
                self.ways[n_pieces, power * length :] += (
                    binomial
                    * sign**power
                    * self.ways[n_pieces - power, : -power * length]
                )
