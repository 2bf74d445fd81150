"""Sequence packing as a cutting-stock problem, solved by column generation.

The input is a histogram of lengths, so the cost depends on the sequence length rather than the corpus size
(Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem", 1961).
"""

from typing import NamedTuple

import numpy as np

_EPSILON = 1e-7
_OPTIMALITY_GAP = 1e-4
_CANDIDATES_PER_ROUND = 256


class Pattern(NamedTuple):
    """A packing pattern: ``repeats`` sequences that each hold ``pieces[length]`` pieces of each length."""

    pieces: dict[int, int]
    repeats: int

    @property
    def tokens(self) -> int:
        return sum(length * count for length, count in self.pieces.items())


def plan_patterns(
    histogram: dict[int, int], capacity: int, rounds: int = 50
) -> list[Pattern]:
    """Return packing patterns that exactly cover a length histogram using few sequences.

    The LP relaxation runs for up to ``rounds`` rounds of column generation, then its solution is rounded down. The
    residual demand, less than one sequence per distinct length, is packed greedily, longest first.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths])
    columns, amounts = solve_relaxation(lengths, demand, capacity, rounds)
    patterns = []

    def add_pattern(column: np.ndarray, max_repeats: int) -> None:
        nonzero = np.flatnonzero(column)
        repeats = min(max_repeats, int((demand[nonzero] // column[nonzero]).min()))
        if repeats > 0:
            demand[nonzero] -= repeats * column[nonzero]
            patterns.append(
                Pattern(
                    dict(zip(lengths[nonzero].tolist(), column[nonzero].tolist())),
                    repeats,
                )
            )

    for column, amount in zip(columns, amounts):
        add_pattern(column, int(amount + 1e-6))
    while demand.any():
        add_pattern(_greedy_pattern(lengths, demand, capacity), int(demand.max()))
    return patterns


def _greedy_pattern(
    lengths: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a pattern by repeatedly taking the longest available piece that fits."""
    column = np.zeros(len(lengths), np.int64)
    candidates = np.flatnonzero(available)
    while len(candidates := candidates[lengths[candidates] <= capacity]):
        longest = candidates[-1]
        candidates = candidates[:-1]
        column[longest] = min(available[longest], capacity // lengths[longest])
        capacity -= column[longest] * lengths[longest]
    return column


def _initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return greedy patterns and their amounts. Each exhausts one length's demand, so they are linearly independent."""
    remaining = demand.astype(float)
    is_active = np.ones(len(lengths), bool)
    columns, amounts = [], []
    while is_active.any():
        column = _greedy_pattern(lengths, is_active * capacity, capacity)
        nonzero = np.flatnonzero(column)
        bottleneck = nonzero[np.argmin(remaining[nonzero] / column[nonzero])]
        columns.append(column)
        amounts.append(remaining[bottleneck] / column[bottleneck])
        remaining = np.maximum(remaining - amounts[-1] * column, 0)
        is_active[bottleneck] = False
    return np.array(columns), np.array(amounts)


def solve_pricing_knapsack(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each length, the highest-priced pattern that includes it."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(lengths)), np.int32)
    num_fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for size in range(lengths[0], capacity + 1):
        totals = (
            best_values[size - lengths[: num_fitting[size]]]
            + dual_prices[: num_fitting[size]]
        )
        best_item = totals.argmax()
        if totals[best_item] > 0:
            best_values[size] = totals[best_item]
            best_patterns[size] = best_patterns[size - lengths[best_item]]
            best_patterns[size, best_item] += 1
    return best_patterns[capacity - lengths] + np.eye(len(lengths), dtype=np.int32)


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and fractional amounts that meet the demand with a near-minimal sequence count.

    Each round, the pricing knapsack generates patterns at the current dual prices and the revised simplex method pivots
    in those with negative reduced cost. Stops early once the total is within ``_OPTIMALITY_GAP`` of a proven lower bound.
    """
    basis, amounts = _initial_basis(lengths, demand, capacity)
    basis_inv = np.linalg.inv(basis.T)
    lower_bound = lengths @ demand / capacity
    for _ in range(rounds):
        dual_prices = basis_inv.sum(axis=0)
        candidates = solve_pricing_knapsack(lengths, dual_prices, capacity)
        values = candidates @ dual_prices
        lower_bound = max(lower_bound, dual_prices @ demand / values.max())
        if amounts.sum() <= (1 + _OPTIMALITY_GAP) * lower_bound:
            break
        _pivot_into_basis(
            candidates[np.argsort(-values)[:_CANDIDATES_PER_ROUND]].astype(float),
            basis,
            amounts,
            basis_inv,
        )
    return basis, amounts


def _pivot_into_basis(
    candidates: np.ndarray,
    basis: np.ndarray,
    amounts: np.ndarray,
    basis_inv: np.ndarray,
) -> None:
    """Pivot candidate columns into the basis, in place, while any has a negative reduced cost.

    Each pivot is a rank-one update of the basis inverse. Updates are stored as factors and applied in one product.
    """
    dual_prices = basis_inv.sum(axis=0)
    left, right = np.zeros((2, *candidates.shape))
    num_pivots = 0
    while (values := candidates @ dual_prices).max() > 1 + _EPSILON:
        entering = values.argmax()
        nonzero = np.flatnonzero(candidates[entering])
        counts = candidates[entering, nonzero]
        direction = (
            basis_inv[:, nonzero] @ counts
            - (right[:num_pivots, nonzero] @ counts) @ left[:num_pivots]
        )
        decreasing = np.flatnonzero(direction > _EPSILON)
        ratios = amounts[decreasing] / direction[decreasing]
        tied = decreasing[ratios <= ratios.min() + _EPSILON]
        leaving = tied[direction[tied].argmax()]

        step = amounts[leaving] / direction[leaving]
        right[num_pivots] = (
            basis_inv[leaving] - left[:num_pivots, leaving] @ right[:num_pivots]
        ) / direction[leaving]
        direction[leaving] -= 1
        left[num_pivots] = direction
        np.maximum(amounts - step * direction, 0, out=amounts)
        dual_prices += (1 - values[entering]) * right[num_pivots]
        basis[leaving] = candidates[entering]
        candidates[entering] = 0
        num_pivots += 1
    basis_inv -= left[:num_pivots].T @ right[:num_pivots]
