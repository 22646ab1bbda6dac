"""Cutting-stock solver for sequence packing, using column generation (Gilmore and Gomory, 1961).

The input is a histogram of piece lengths, so the cost does not grow with the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 256
TOLERANCE = 1e-4


class Pattern(NamedTuple):
    """A packing pattern used by `count` sequences. `pieces` maps each length to its pieces per sequence."""

    pieces: dict[int, int]
    count: int

    @property
    def n_tokens(self) -> int:
        return sum(length * n_pieces for length, n_pieces in self.pieces.items())


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Compute packing patterns for the histogram. Rounding may leave a few pieces unassigned.

    Lengths are rounded up into `LENGTH_CLASSES` buckets for the linear program. Its solution is
    rounded down, then up where demand remains, and is finally mapped back to exact lengths.
    """
    if not histogram:
        return []
    width = -(-capacity // LENGTH_CLASSES)
    by_size: dict[int, Counter] = {}
    for length in sorted(histogram):
        by_size.setdefault(min(-(-length // width), capacity // width), Counter())[
            length
        ] = histogram[length]
    buckets = list(by_size.values())
    remaining = np.array([bucket.total() for bucket in buckets])
    columns, usage = solve_relaxation(
        np.array(list(by_size)), remaining, capacity // width
    )

    counts = np.zeros(len(usage), np.int64)
    for rounded in (np.floor(usage), np.ceil(usage - TOLERANCE)):
        for row in np.argsort(-(usage % 1), kind="stable"):
            is_used = columns[row] > 0
            n_added = max(
                0,
                min(
                    int(rounded[row]) - counts[row],
                    (remaining[is_used] // columns[row, is_used]).min(),
                ),
            )
            counts[row] += n_added
            remaining = remaining - n_added * columns[row]
    return [
        pattern
        for column, count in zip(columns, counts.tolist())
        for pattern in _assign_exact_lengths(column, count, buckets)
    ]


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the patterns, one per row, with their fractional usage.

    Uses the revised simplex method to meet `demands` with the fewest sequences. The dual prices feed
    a knapsack subproblem, whose patterns enter the basis while their value exceeds the cost of one sequence.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly to keep the simplex method from cycling through degenerate bases.
    usage = inverse @ (
        demands * (1 + 1e-9 * np.random.default_rng(0).random(len(sizes)))
    )
    while usage.sum() > (1 + TOLERANCE) * (sizes @ demands) / capacity:
        columns = best_patterns(sizes, inverse.sum(axis=0), capacity)
        n_pivots = 0
        while (values := columns @ inverse.sum(axis=0)).max() > 1 + TOLERANCE:
            entering = columns[values.argmax()]
            direction = inverse @ entering
            candidate_rows = np.flatnonzero(direction > 1e-7)
            leaving = candidate_rows[
                (usage[candidate_rows] / direction[candidate_rows]).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step_size = usage[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            usage = np.maximum(usage - step_size * direction, 0)
            inverse[leaving], usage[leaving], basis[leaving] = (
                pivot_row,
                step_size,
                entering,
            )
            n_pivots += 1
        if not n_pivots:
            break
    return basis, usage


def best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Find the highest-value pattern containing each size (unbounded knapsack). `sizes` must be ascending."""
    best_values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for budget in range(sizes[0], capacity + 1):
        n_feasible = sizes.searchsorted(budget, "right")
        candidate_values = (
            prices[:n_feasible] + best_values[budget - sizes[:n_feasible]]
        )
        best_idx = candidate_values.argmax()
        if candidate_values[best_idx] > 0:
            best_values[budget], patterns[budget] = (
                candidate_values[best_idx],
                patterns[budget - sizes[best_idx]],
            )
            patterns[budget, best_idx] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _assign_exact_lengths(
    column: np.ndarray, count: int, buckets: list[Counter]
) -> Iterator[Pattern]:
    """Yield exact-length patterns for `count` sequences of a bucketed pattern, decrementing `buckets` in place."""
    while count:
        allocations = []
        for bucket_idx in np.flatnonzero(column):
            n_needed = int(column[bucket_idx])
            for length, n_available in buckets[bucket_idx].items():
                if n_pieces := min(n_needed, n_available):
                    allocations.append((buckets[bucket_idx], length, n_pieces))
                    n_needed -= n_pieces
        n_sequences = min(
            count,
            *(bucket[length] // n_pieces for bucket, length, n_pieces in allocations),
        )
        for bucket, length, n_pieces in allocations:
            bucket[length] -= n_sequences * n_pieces
        count -= n_sequences
        yield Pattern(
            {length: n_pieces for _, length, n_pieces in reversed(allocations)},
            n_sequences,
        )
