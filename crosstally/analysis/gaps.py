"""Compute residuals between candidate sums and their totals, aggregated per Arrow batch of observations.

An observation is a row with a sorted ``items`` array and the corresponding ``values``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from crosstally import codes

# Largest residual that is still within tolerance after rounding.
MATCH_TOLERANCE = codes.TOLERANCE + 0.5 * 10**-codes.GAP_DECIMALS

# Total item code -> candidate ID -> component item codes.
Candidates = dict[int, dict[int, list[int]]]

# Maximum observations per dense matrix, which has one row per distinct item in those observations.
_OBSERVATION_BATCH_SIZE = 2000
_GAPS_PER_LOGARITHM = 16


@dataclass(frozen=True)
class _ReportedTotals:
    """Observations in which a given total is nonzero, sign-normalized so that ``reported`` is positive.

    ``values`` has one column per observation and one row per entry in ``items``.
    """

    total: int
    reported: np.ndarray
    items: np.ndarray
    values: np.ndarray

    def gaps(self, parts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return each observation's residual (total minus ``parts``) and a mask of those parts in ``items``."""
        is_part = np.isin(self.items, parts)
        return reduce(np.subtract, self.values[is_part], self.reported), is_part


def tally_moves(
    batches: Iterator[pa.RecordBatch], sums: Candidates
) -> Iterator[pa.RecordBatch]:
    """Yield, per candidate sum, the effect of adding or removing each item other than its total.

    ``closed`` is the reduction in log residual cost, and ``mended`` is the reduction in the number of overshoots.
    """
    for reports in _iter_reported_totals(batches, sums):
        other_indices = np.flatnonzero(reports.items != reports.total)
        for candidate_id, parts in sums[reports.total].items():
            residuals, is_part = reports.gaps(parts)
            new_residuals = residuals - reports.values
            new_residuals[is_part] = residuals + reports.values[is_part]
            overshoots_fixed = np.count_nonzero(
                residuals < -MATCH_TOLERANCE
            ) - np.count_nonzero(new_residuals < -MATCH_TOLERANCE, axis=1)
            yield pa.record_batch(
                {
                    "total": np.full(len(other_indices), reports.total),
                    "number": np.full(len(other_indices), candidate_id),
                    "item": reports.items[other_indices],
                    "closed": _log_gap_cost(residuals)
                    - _log_gap_cost(new_residuals)[other_indices],
                    "mended": overshoots_fixed[other_indices],
                }
            )


def tally_matches(
    batches: Iterator[pa.RecordBatch], sums: Candidates
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of ``observations`` and ``matches`` for each candidate sum."""
    for reports in _iter_reported_totals(batches, sums):
        for candidate_id, parts in sums[reports.total].items():
            residuals, _ = reports.gaps(parts)
            counts = {
                "observations": len(residuals),
                "matches": int((np.abs(residuals) <= MATCH_TOLERANCE).sum()),
            }
            yield pa.RecordBatch.from_pylist(
                [{"total": reports.total, "number": candidate_id} | counts]
            )


def _log_gap_cost(residuals: np.ndarray) -> np.ndarray:
    """Sum the log absolute residuals of each row.

    Multiplication is much cheaper than a logarithm, so residuals are first multiplied in chunks unless that overflows.
    """
    magnitudes = np.abs(residuals)
    magnitudes += MATCH_TOLERANCE
    with np.errstate(over="ignore"):
        products = np.multiply.reduceat(
            magnitudes, np.arange(0, magnitudes.shape[-1], _GAPS_PER_LOGARITHM), axis=-1
        )
    return np.log(products if np.isfinite(products).all() else magnitudes).sum(axis=-1)


def _iter_reported_totals(
    batches: Iterator[pa.RecordBatch], sums: Candidates
) -> Iterator[_ReportedTotals]:
    for items, values, is_present in _iter_observation_matrices(batches):
        for total, reported in zip(items.tolist(), values, strict=True):
            if total in sums and len(
                col_indices := np.flatnonzero(np.abs(reported) > MATCH_TOLERANCE)
            ):
                row_indices = np.flatnonzero(is_present[col_indices].any(axis=0))
                normalized_values = values[row_indices].take(
                    col_indices, axis=1
                ) * np.sign(reported[col_indices])
                yield _ReportedTotals(
                    total,
                    np.abs(reported[col_indices]),
                    items[row_indices],
                    normalized_values,
                )


def _iter_observation_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's distinct items, (item, observation) value matrix and (observation, item) presence mask."""
    for batch in batches:
        for start in range(0, len(batch), _OBSERVATION_BATCH_SIZE):
            chunk = batch.slice(start, _OBSERVATION_BATCH_SIZE)
            items, row_indices = np.unique(
                chunk["items"].flatten().to_numpy(), return_inverse=True
            )
            col_indices = np.repeat(
                np.arange(len(chunk)), chunk["items"].value_lengths().to_numpy()
            )
            values = np.zeros((len(items), len(chunk)))
            is_present = np.zeros((len(chunk), len(items)), bool)
            values[row_indices, col_indices], is_present[col_indices, row_indices] = (
                chunk["values"].flatten().to_numpy(),
                True,
            )
            yield items, values, is_present
