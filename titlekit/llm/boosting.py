"""Gradient-boosted trees that are fitted on a bounded sample and applied as a Spark SQL expression.

The trees are oblivious: all nodes at a given depth share one split, so the outcomes form the bits of the leaf index.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, from_json, lit

from titlekit.llm.factorisation import sigmoid

_TREES_SCHEMA = "array<struct<questions: array<struct<feature: int, above: int>>, leaves: array<double>>>"
_L2_PENALTY = 1.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class Split:
    feature: int
    above: int


@dataclass(frozen=True)
class Tree:
    questions: Sequence[Split]
    leaves: Sequence[float]

    def predict(self, features: np.ndarray) -> np.ndarray:
        leaf_idx = np.zeros(len(features), int)
        for split in self.questions:
            leaf_idx = 2 * leaf_idx + (features[:, split.feature] > split.above)
        return np.array(self.leaves)[leaf_idx]


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble over integer features. The probability of label 1 is ``sigmoid(slope * sum of trees + shift)``."""

    trees: Sequence[Tree]
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        count: int = 80,
        depth: int = 4,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit ``count`` trees by Newton boosting on the logistic loss."""
        binned_features = [
            np.unique(column, return_inverse=True) for column in features.T
        ]
        trees, margins = [], np.zeros(len(labels))
        for _ in range(count):
            probs = sigmoid(margins)
            trees.append(
                _fit_tree(
                    binned_features,
                    labels - probs,
                    probs * (1 - probs),
                    depth,
                    learning_rate,
                )
            )
            margins += trees[-1].predict(features)
        return cls(trees)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated by Platt scaling. The rows should be held out from training."""
        num_pos = labels.sum()
        num_neg = len(labels) - labels.sum()
        targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
        inputs = np.column_stack([self._margins(features), np.ones(len(labels))])
        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ coefs)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + _L2_PENALTY * np.eye(
                2
            )
            coefs += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return replace(self, slope=float(coefs[0]), shift=float(coefs[1]))

    def predict(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self._margins(features) + self.shift)

    def probability(self, features: Column) -> Column:
        """Apply ``predict`` to an array column. The column should be cheap to evaluate, as every split reads it."""

        def apply_split(leaf_idx: Column, split: Column) -> Column:
            return 2 * leaf_idx + (features[split.feature] > split.above).cast("int")

        def add_tree_output(margin: Column, tree: Column) -> Column:
            return margin + tree.leaves[aggregate(tree.questions, lit(0), apply_split)]

        trees = from_json(
            lit(json.dumps([asdict(tree) for tree in self.trees])), _TREES_SCHEMA
        )
        return 1 / (
            1
            + exp(
                -self.slope * aggregate(trees, lit(0.0), add_tree_output) - self.shift
            )
        )

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)


def _fit_tree(
    binned_features: Sequence[tuple],
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    eta: float,
) -> Tree:
    """Fit one tree with learning rate ``eta``, given each feature's distinct values and per-row bin indices."""
    leaf_idx = np.zeros(len(residuals), int)
    splits = []
    for level in range(depth):
        best_splits = []
        for values, bin_idx in binned_features:
            hist_idx, hist_size = leaf_idx * len(values) + bin_idx, len(values) << level
            histograms = (
                np.bincount(hist_idx, stat, hist_size).reshape(-1, len(values))
                for stat in (residuals, hessians)
            )
            cum_residual, cum_hessian = (
                histogram.cumsum(axis=1) for histogram in histograms
            )
            left_score = cum_residual**2 / (cum_hessian + _L2_PENALTY)
            right_score = (cum_residual[:, -1:] - cum_residual) ** 2 / (
                cum_hessian[:, -1:] - cum_hessian + _L2_PENALTY
            )
            gains = (left_score + right_score).sum(axis=0)
            best_splits.append((gains.max(), gains.argmax()))
        feature = max(range(len(binned_features)), key=best_splits.__getitem__)
        (values, bin_idx), (_, split_bin) = (
            binned_features[feature],
            best_splits[feature],
        )
        splits.append(Split(feature, int(values[split_bin])))
        leaf_idx = 2 * leaf_idx + (bin_idx > split_bin)
    leaf_values = np.bincount(leaf_idx, residuals, 2**depth) / (
        np.bincount(leaf_idx, hessians, 2**depth) + _L2_PENALTY
    )
    return Tree(splits, (eta * leaf_values).tolist())
