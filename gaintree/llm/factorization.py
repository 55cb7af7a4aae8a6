"""A factorization machine (Rendle, 2010) for binary classification over sparse binary features.

Each feature has a weight and a short vector of latent factors. The log-odds are the sum of a bias, the weights of the
active features, and the pairwise dot products of their factors. This captures interactions between features that are
not predictive individually.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from gaintree.llm.hashing import segment_ids, segment_positions

_N_STEPS = 1500
_BATCH_EXAMPLES = 512
_LEARNING_RATE = 0.5
_FACTOR_LEARNING_RATE = 0.05
_FACTOR_INIT_SCALE = 0.05

# Regularization on the summed loss: L1 on the weights, which keeps them sparse, and L2 on the factors.
_WEIGHT_PENALTY = 0.3
_FACTOR_PENALTY = 2.0


class FactorizationMachine(NamedTuple):
    """Model parameters. Methods take COO-format input: parallel example and feature indexes, with no repeated pairs."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, example_idx: np.ndarray, feature_idx: np.ndarray, n_examples: int
    ) -> np.ndarray:
        """Predict the positive-class probability for each example."""
        return self._forward(example_idx, feature_idx, n_examples)[0]

    def gradient(
        self, example_idx: np.ndarray, feature_idx: np.ndarray, labels: np.ndarray
    ) -> FactorizationMachine:
        """Return the gradient of the mean logistic loss, with the same structure as the model parameters."""
        probabilities, sums = self._forward(example_idx, feature_idx, len(labels))
        errors = (probabilities - labels) / len(labels)
        weight_grad = np.bincount(feature_idx, errors[example_idx], len(self.weights))
        sum_grad = np.array(
            [
                np.bincount(feature_idx, (errors * s)[example_idx], len(self.weights))
                for s in sums
            ]
        )
        factor_grad = sum_grad.reshape(self.factors.shape) - self.factors * weight_grad
        return FactorizationMachine(errors.sum(), weight_grad, factor_grad)

    def _forward(
        self, example_idx: np.ndarray, feature_idx: np.ndarray, n_examples: int
    ) -> tuple[np.ndarray, list]:
        """Return the probabilities and per-factor sums.

        The pairwise interaction term is computed in linear time as (squared sum - sum of squares) / 2.
        """
        sums = [
            np.bincount(example_idx, factor[feature_idx], n_examples)
            for factor in self.factors
        ]
        linear = self.weights - (self.factors**2).sum(axis=0) / 2
        log_odds = (
            self.bias
            + np.bincount(example_idx, linear[feature_idx], n_examples)
            + sum(s**2 for s in sums) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, sums


def fit_factorization_machine(
    features: np.ndarray,
    feature_counts: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    n_factors: int,
    seed: int,
) -> FactorizationMachine:
    """Fit the model with proximal AdaGrad on random mini-batches.

    `features` concatenates the feature indexes of all examples, and `feature_counts` gives the number per example.
    With no features, the model predicts the smoothed positive-class rate.
    """
    rng = np.random.default_rng(seed)
    n_examples = len(labels)
    bias = math.log((labels.sum() + 0.1) / (n_examples - labels.sum() + 1))
    weights = np.zeros(n_features)
    factors = rng.normal(0, _FACTOR_INIT_SCALE, (n_factors, n_features))
    offsets = np.cumsum(feature_counts) - feature_counts
    bias_rate, weight_rate, factor_rate = map(
        _AdaGrad, (_LEARNING_RATE, _LEARNING_RATE, _FACTOR_LEARNING_RATE)
    )

    for _ in range(_N_STEPS if n_features else 0):
        batch = rng.choice(n_examples, min(n_examples, _BATCH_EXAMPLES), replace=False)
        example_idx = segment_ids(feature_counts[batch])
        feature_idx = features[
            offsets[batch][example_idx] + segment_positions(feature_counts[batch])
        ]
        gradient = FactorizationMachine(bias, weights, factors).gradient(
            example_idx, feature_idx, labels[batch]
        )

        bias -= bias_rate(gradient.bias) * gradient.bias
        rates = weight_rate(gradient.weights)
        weights -= rates * gradient.weights
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - rates * _WEIGHT_PENALTY / n_examples, 0
        )
        rates = factor_rate(gradient.factors)
        factors = (factors - rates * gradient.factors) / (
            1 + rates * _FACTOR_PENALTY / n_examples
        )
    return FactorizationMachine(bias, weights, factors)


class _AdaGrad:
    """Per-parameter learning rates that decay with the accumulated squared gradients."""

    def __init__(self, rate: float) -> None:
        self.rate = rate
        self.squares = 1e-8

    def __call__(self, gradient: np.ndarray) -> np.ndarray:
        self.squares = self.squares + gradient**2
        return self.rate / np.sqrt(self.squares)
