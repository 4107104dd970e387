"""A second-order factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature has a weight and a short vector of latent factors, and pairwise interactions are the inner products of
those vectors. The sum over all pairs equals half of (square of the sum - sum of the squares), so scoring a row is
linear in its number of non-zero features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from titlekit.llm.arrays import enumerate_segments, lengths_to_offsets


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class SparseRows:
    """Rows of ``features`` and their ``values`` in compressed sparse row (CSR) format. Rows must be non-empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        row_idx, positions = enumerate_segments(lengths)
        entry_idx = self.offsets[indices][row_idx] + positions
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_idx],
            self.values[entry_idx],
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum per-entry ``terms`` by row along the last axis."""
        return np.add.reduceat(terms, self.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss."""

    rank: int = 8
    steps: int = 300
    batch_rows: int = 48
    learning_rate: float = 0.3
    factor_learning_rate: float = 0.03
    decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        config: TrainingConfig,
    ) -> FactorisationMachine:
        """Fit the model to labels in [0, 1]. With no training data, it predicts probability 0.5 for every row."""
        rng = np.random.default_rng(config.seed)
        shape = (config.rank, num_features)
        if not len(labels):
            return cls(np.zeros(num_features), np.zeros(shape))
        parameters = np.vstack([np.zeros(num_features), rng.normal(0, 0.01, shape)])
        model = cls(parameters[0], parameters[1:])
        learning_rates = np.array(
            [config.learning_rate, *[config.factor_learning_rate] * config.rank]
        )[:, None]
        # A positive initial accumulator prevents a feature that is seen only once from taking a full step.
        squared_grad_sum = np.full_like(parameters, 1e-3)
        for _ in range(config.steps):
            batch_idx = rng.integers(len(labels), size=config.batch_rows)
            gradient = (
                model.gradient(rows.take(batch_idx), labels[batch_idx])
                + config.decay * parameters
            )
            squared_grad_sum += gradient**2
            parameters -= learning_rates * gradient / np.sqrt(squared_grad_sum)
        return model

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean loss: one row for the weights, then one per factor."""
        margins, terms, sums = self._forward(rows)
        row_idx = np.repeat(np.arange(len(labels)), np.diff(rows.offsets))
        weight_grads = ((sigmoid(margins) - labels) / len(labels))[
            row_idx
        ] * rows.values
        entry_grads = [weight_grads, *(weight_grads * (sums[:, row_idx] - terms))]
        return np.stack(
            [
                np.bincount(rows.features, grad, len(self.weights))
                for grad in entry_grads
            ]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms)
        interactions = 0.5 * (sums**2 - rows.sums(terms**2)).sum(axis=0)
        return (
            rows.sums(self.weights[rows.features] * rows.values) + interactions,
            terms,
            sums,
        )
