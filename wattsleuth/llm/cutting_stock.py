"""Bin packing over a histogram of item sizes, using Gilmore-Gomory column generation.

A pattern specifies how many items of each size go into one bin. Runtime depends on the number of
distinct sizes rather than the number of items.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

EPSILON = 1e-7


class Pattern(NamedTuple):
    counts: dict[int, int]
    bins: int


def plan_patterns(
    histogram: Mapping[int, int],
    capacity: int,
    tolerance: float = 1e-4,
    max_rounds: int = 200,
) -> list[Pattern]:
    """Return patterns that pack exactly the items in `histogram` (size to count) into few bins.

    The LP solution is rounded down, and the few remaining items are packed greedily. Stopping the
    solver early may use more bins but never drops items.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram, reverse=True))
    demand = np.array([histogram[size] for size in sizes], np.int64)
    patterns, bin_counts = solve_relaxation(
        sizes, demand, capacity, tolerance, max_rounds
    )
    selected = []
    for pattern, fractional_bins in zip(patterns, bin_counts):
        num_bins = min(
            int(fractional_bins + EPSILON), _max_pattern_repeats(pattern, demand)
        )
        demand = demand - num_bins * pattern
        selected.append((pattern, num_bins))
    return [
        Pattern(
            {int(sizes[i]): int(pattern[i]) for i in np.flatnonzero(pattern)}, num_bins
        )
        for pattern, num_bins in selected + first_fit(sizes, demand, capacity)
        if num_bins > 0
    ]


def solve_relaxation(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float,
    max_rounds: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (one per row) and their fractional bin counts.

    Each round prices new patterns using the dual values, then pivots improving ones into the basis
    by revised simplex. Stops once within `tolerance`, or half a bin, of a lower bound.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Randomly perturb the demand to break ties that can make the simplex method cycle.
    bin_counts = basis_inv @ (
        demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    )
    greedy_patterns = np.array(
        [pattern for pattern, _ in first_fit(sizes, demand, capacity)]
    )
    lower_bound = sizes @ demand / capacity

    for _ in range(max_rounds):
        duals = basis_inv.sum(axis=0)
        candidates = np.vstack(
            [greedy_patterns, best_patterns(sizes, duals, capacity)]
        ).astype(float)
        lower_bound = max(lower_bound, duals @ demand / (candidates @ duals).max())
        if bin_counts.sum() - lower_bound <= max(tolerance * lower_bound, 0.5):
            break
        norms = np.linalg.norm(candidates, axis=1)
        for _ in sizes:
            gains = candidates @ duals - 1
            entering = np.argmax(gains / norms)
            if gains[entering] < EPSILON:
                break
            nonzero = np.flatnonzero(candidates[entering])
            direction = basis_inv[:, nonzero] @ candidates[entering, nonzero]
            eligible_rows = np.flatnonzero(direction > EPSILON)
            leaving = eligible_rows[
                np.argmin(bin_counts[eligible_rows] / direction[eligible_rows])
            ]
            step = bin_counts[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            basis[leaving], basis_inv[leaving], bin_counts[leaving] = (
                candidates[entering],
                pivot_row,
                step,
            )
            duals = duals - gains[entering] * pivot_row
    return basis, bin_counts


def best_patterns(sizes: np.ndarray, duals: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size by solving one unbounded knapsack."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)), np.int64)
    for limit in range(sizes.min(), capacity + 1):
        feasible = np.flatnonzero(sizes <= limit)
        candidate_values = values[limit - sizes[feasible]] + duals[feasible]
        if candidate_values.max() > 0:
            item = feasible[candidate_values.argmax()]
            values[limit], patterns[limit] = (
                candidate_values.max(),
                patterns[limit - sizes[item]],
            )
            patterns[limit, item] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def first_fit(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs using first-fit decreasing. `sizes` must be descending."""
    patterns = []
    while demand.any():
        pattern = np.zeros_like(demand)
        remaining_capacity = capacity
        while len(
            feasible := np.flatnonzero(
                (sizes <= remaining_capacity) & (demand > pattern)
            )
        ):
            item = feasible[0]
            pattern[item] = min(demand[item], remaining_capacity // sizes[item])
            remaining_capacity -= pattern[item] * sizes[item]
        num_bins = _max_pattern_repeats(pattern, demand)
        demand = demand - num_bins * pattern
        patterns.append((pattern, num_bins))
    return patterns


def _max_pattern_repeats(pattern: np.ndarray, demand: np.ndarray) -> int:
    is_used = pattern > 0
    return int((demand[is_used] // pattern[is_used]).min())
