"""A two-layer binary classifier with probabilities calibrated by temperature scaling (Guo et al. 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

STEPS = 800
BATCH_ROWS = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
# Adam decay rates for the first and second moments of the gradient (beta1 and beta2).
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999
CALIBRATION_FOLDS = 4
TEMPERATURES = np.geomspace(0.1, 10.0, 201)
MIN_STD = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * logits))


@dataclass(frozen=True)
class MLPClassifier:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and a temperature-scaled output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_hidden: int, seed: int
    ) -> MLPClassifier:
        """Train on all rows and calibrate the temperature on out-of-fold logits.

        If either class is missing, training is skipped and the model predicts the smoothed positive rate.
        """
        model = cls._trained(features, labels, n_hidden, seed)
        if min(np.bincount(labels, minlength=2)) < CALIBRATION_FOLDS:
            return model
        fold_ids = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
        out_of_fold_logits = np.empty(len(labels))
        for held_out in fold_ids == np.arange(CALIBRATION_FOLDS)[:, None]:
            fold_model = cls._trained(
                features[~held_out], labels[~held_out], n_hidden, seed
            )
            out_of_fold_logits[held_out] = fold_model.logits(features[held_out])
        return replace(model, temperature=fit_temperature(out_of_fold_logits, labels))

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return uncalibrated logits. Uses `einsum` because, unlike BLAS, its results do not depend on batching."""
        hidden = np.einsum(
            "rf,fh->rh", (features - self.centre) / self.spread, self.hidden_weights
        )
        return (
            np.einsum(
                "rh,h->r", np.maximum(hidden + self.hidden_bias, 0), self.output_weights
            )
            + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    @classmethod
    def _trained(
        cls, features: np.ndarray, labels: np.ndarray, n_hidden: int, seed: int
    ) -> MLPClassifier:
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        n_negative, n_positive = np.bincount(labels, minlength=2)
        weights = [
            rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
            np.zeros(n_hidden),
            np.zeros(n_hidden),
            np.log([(n_positive + 1) / (n_negative + 1)]),
        ]
        if not (n_negative and n_positive):
            return cls(np.zeros(n_features), np.ones(n_features), *weights)
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), MIN_STD)
        _train_adam(weights, (features - mean) / std, labels, rng)
        return cls(mean, std, *weights)


def _compute_gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    output_error = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(
        labels
    )
    hidden_error = np.outer(output_error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ output_error + WEIGHT_DECAY * output_weights,
        output_error.sum(keepdims=True),
    ]


def _train_adam(
    weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy using Adam with linear learning rate decay, updating `weights` in place."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * (1 - SQUARE_MOMENTUM**step) ** 0.5
            / (1 - MOMENTUM**step)
        )
        gradients = _compute_gradients(
            weights, inputs[batch_indices], labels[batch_indices]
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += (1 - MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - SQUARE_MOMENTUM) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes cross-entropy.

    Platt's soft targets keep the temperature from collapsing to zero when every row is classified correctly.
    """
    n_negative, n_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    losses = [
        np.sum(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])
