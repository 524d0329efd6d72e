"""A second-order factorization machine over binary features (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

_STEPS = 1200
_STEP_ROWS = 256
_LEARNING_RATE = 0.1

# Regularization, in units of one training row's loss: L1 on the weights and L2 on the factors.
_WEIGHT_PENALTY, _FACTOR_PENALTY = 0.5, 4.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier whose logit sums a bias, linear terms and pairwise factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a binary feature matrix."""
        sum_of_squares = np.square(self.factors).sum(axis=1)
        square_of_sum = np.square(features @ self.factors).sum(axis=1)
        log_odds = (
            self.bias
            + features @ (self.weights - sum_of_squares / 2)
            + square_of_sum / 2
        )
        return 0.5 + np.tanh(log_odds / 2) / 2

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""
        error = (self.probabilities(features) - labels) / len(labels)
        weight_grad = error @ features
        factor_grad = features.T @ (error[:, None] * (features @ self.factors))
        return [
            error.sum(keepdims=True),
            weight_grad,
            factor_grad - weight_grad[:, None] * self.factors,
        ]


def fit_factorization_machine(
    packed_features: np.ndarray, labels: np.ndarray, n_features: int, rank: int
) -> FactorizationMachine:
    """Fit a model to bit-packed features using Adam. Training is deterministic for a given input.

    With no features, the model predicts the positive rate, which is 0 if there are also no rows.
    """
    rng = np.random.default_rng(0)
    positive_rate = np.clip(labels.sum() / max(len(labels), 1), 1e-6, 1 - 1e-6)
    linear_init = [np.log([positive_rate / (1 - positive_rate)]), np.zeros(n_features)]
    params = [
        p.astype(np.float32)
        for p in (*linear_init, rng.normal(0, 0.01, (n_features, rank)))
    ]
    model = FactorizationMachine(*params)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1) if n_features else ():
        batch_idx = rng.choice(len(labels), min(len(labels), _STEP_ROWS), replace=False)
        features = np.unpackbits(
            packed_features[batch_idx], axis=1, count=n_features
        ).astype(np.float32)
        gradients = model.gradients(features, labels[batch_idx].astype(np.float32))
        gradients[1] += np.sign(model.weights) * (_WEIGHT_PENALTY / len(labels))
        gradients[2] += model.factors * (_FACTOR_PENALTY / len(labels))
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        # Factor updates are amplified by every active feature pair, so use a lower learning rate.
        step_sizes = lr, lr, lr / 10
        for param, gradient, m, v, step_size in zip(
            params, gradients, first_moments, second_moments, step_sizes
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return FactorizationMachine(*(param.astype(np.float64) for param in params))
