"""A second-order factorisation machine binary classifier (Rendle, "Factorization Machines", 2010)."""

from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import (
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    segment_sums,
    sigmoid,
)


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` has the features and values in ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``indices``."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entry_indices = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )


class FactorisationMachine(NamedTuple):
    """Per-feature linear weights and latent factors, whose dot products weight the interactions."""

    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute the log-odds of each row, in time linear in its number of features."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, summing interactions as (square of sum - sum of squares) / 2."""
        scaled_factors = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        factor_sums = segment_sums(scaled_factors, rows.offsets)
        feature_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
        )
        return (
            segment_sums(feature_terms, rows.offsets)
            + (factor_sums**2).sum(axis=1) / 2,
            scaled_factors,
            factor_sums,
        )

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the mean log loss gradient of their weights and factors."""
        logits, scaled_factors, factor_sums = self._forward(rows)
        row_ids = get_segment_ids(rows.offsets)
        weight_grads = (sigmoid(logits) - labels)[row_ids] * rows.values / len(labels)
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        grads = [
            weight_grads,
            *(weight_grads * (factor_sums[row_ids] - scaled_factors).T),
        ]
        return active_features, np.stack(
            [np.bincount(inverse, grad) for grad in grads], axis=1
        )


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    rank: int = 8,
    num_steps: int = 400,
    batch_size: int = 64,
    learning_rate: float = 0.1,
    weight_decay: float = 0.002,
) -> FactorisationMachine:
    """Fit a model with AdaGrad on random mini-batches. With no training rows, all logits are zero."""
    rng = np.random.default_rng(0)
    parameters = np.zeros((num_features, 1 + rank), np.float32)
    model = FactorisationMachine(parameters[:, 0], parameters[:, 1:])
    if len(labels):
        model.factors[:] = rng.normal(0, 0.01, (num_features, rank))
        squared_grad_sums = np.full(parameters.shape, 1e-4, np.float32)
        for _ in range(num_steps):
            batch_indices = rng.integers(len(labels), size=batch_size)
            active_features, grad = model.gradient(
                rows.take(batch_indices), labels[batch_indices]
            )
            grad += weight_decay * parameters[active_features]
            squared_grad_sums[active_features] += grad**2
            parameters[active_features] -= (
                learning_rate * grad / np.sqrt(squared_grad_sums[active_features])
            )
    return FactorisationMachine(model.weights.copy(), model.factors.copy())
