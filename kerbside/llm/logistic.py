"""Sparse logistic regression on a bounded sample, with a penalty on logit differences between paired rows."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import sizes_to_offsets, sizes_to_parent_indices

_L2_PENALTY = 0.05
_MAX_SWEEPS = 200
_TOLERANCE = 1e-3
_NEAR_ZERO_PROB_LOGIT = -20.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(
        cls, column_indices: pa.Array | pa.ChunkedArray, num_columns: int
    ) -> "SparseRows":
        """Build a multi-hot matrix from each row's list of column indices."""
        rows = sizes_to_parent_indices(pc.list_value_length(column_indices).to_numpy())
        return cls(
            rows,
            pc.list_flatten(column_indices).to_numpy(),
            np.ones(len(rows), np.int8),
            (len(column_indices), num_columns),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def minus(self, other: "SparseRows") -> "SparseRows":
        flat_indices = np.concatenate(
            [matrix.rows * self.shape[1] + matrix.columns for matrix in (self, other)]
        )
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(
            inverse, np.concatenate([self.values, -other.values]), len(flat_indices)
        )
        return SparseRows(
            *np.divmod(flat_indices[values != 0], self.shape[1]),
            values[values != 0],
            self.shape
        )

    def by_column(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.argsort(self.columns, kind="stable")
        offsets = sizes_to_offsets(np.bincount(self.columns, minlength=self.shape[1]))
        return [
            (self.rows[order[start:end]], self.values[order[start:end]])
            for start, end in zip(offsets, offsets[1:])
        ]


def fit_paired_logistic(
    features: SparseRows,
    labels: np.ndarray,
    counts: np.ndarray,
    differences: SparseRows,
    pairing_penalty: float,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias on binary features, using ``counts`` as frequency weights.

    Coordinate descent with Newton steps minimises the total log loss, plus ``l1_penalty * sum(weights)``, plus
    ``sum(counts) * pairing_penalty * mean((differences @ weights) ** 2) / 2``. Weights are constrained to be
    non-negative so that benign words cannot offset toxic ones.
    """
    weights = np.zeros(features.shape[1])
    num_positives = counts @ labels
    num_examples = counts.sum()
    if not 0 < num_positives < num_examples:
        return weights, (
            -_NEAR_ZERO_PROB_LOGIT if num_positives else _NEAR_ZERO_PROB_LOGIT
        )
    pair_weight = pairing_penalty * num_examples / max(differences.shape[0], 1)
    bias = np.log(num_positives / (num_examples - num_positives))
    logits, logit_diffs = np.full(len(labels), bias), np.zeros(differences.shape[0])
    columns = features.by_column()
    pair_columns = differences.by_column()

    def compute_gradient_and_hessian(rows: np.ndarray | slice) -> tuple[float, float]:
        probs = sigmoid(logits[rows])
        row_counts = counts[rows]
        return (
            row_counts @ (probs - labels[rows]),
            row_counts @ (probs * (1 - probs)) + _L2_PENALTY,
        )

    def update_weight(column: int) -> float:
        (rows, _), (pairs, signs) = columns[column], pair_columns[column]
        gradient, hessian = compute_gradient_and_hessian(rows)
        gradient += (
            l1_penalty
            + _L2_PENALTY * weights[column]
            + pair_weight * (signs @ logit_diffs[pairs])
        )
        step = max(
            min(-gradient / (hessian + pair_weight * len(pairs)), 1),
            -1,
            -weights[column],
        )
        if step:
            weights[column] += step
            logits[rows] += step
            logit_diffs[pairs] += step * signs
        return abs(step)

    for sweep in range(_MAX_SWEEPS):
        # Most weights stay at zero, so most sweeps update only the active set.
        is_full_sweep = sweep % 10 == 0
        max_change = max(
            map(
                update_weight,
                range(len(weights)) if is_full_sweep else np.flatnonzero(weights),
            ),
            default=0,
        )
        gradient, hessian = compute_gradient_and_hessian(slice(None))
        step = np.clip(-gradient / hessian, -1, 1)
        bias += step
        logits += step
        if is_full_sweep and max(max_change, abs(step)) < _TOLERANCE:
            break
    return weights, float(bias)
