"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 1500
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3

# Prevents standardization from amplifying low-variance features that are mostly noise.
STD_SMOOTHING = 0.1

# Every fifth example is held out from training to select a temperature from this grid.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 8, 101)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardized inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return self._layers(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each trainable parameter."""
        inputs, hidden, logits = self._layers(features)
        logit_grads = (_sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, self.output_weights) * (hidden > 0)
        return {
            "hidden_weights": inputs.T @ hidden_grads,
            "hidden_biases": hidden_grads.sum(axis=0),
            "output_weights": hidden.T @ logit_grads,
            "output_bias": logit_grads.sum(keepdims=True),
        }


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train with Adam and calibrate on a holdout set. The examples must already be shuffled.

    If the training split lacks either class, the network always predicts the smoothed label mean,
    which is 0.5 for empty input.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    is_holdout = np.arange(len(labels)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    x_train = features[~is_holdout].astype(np.float64)
    y_train = labels[~is_holdout]
    network = Network(
        centre=np.zeros(n_features),
        spread=np.ones(n_features),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        hidden_biases=np.zeros(HIDDEN_UNITS),
        output_weights=np.zeros(HIDDEN_UNITS),
        output_bias=np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    )
    if len(np.unique(y_train)) < 2:
        return network
    smoothed_std = x_train.std(axis=0) + STD_SMOOTHING
    network = replace(network, centre=x_train.mean(axis=0), spread=smoothed_std)
    first_moments, second_moments = {}, {}
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(y_train), size=BATCH_SIZE)
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(x_train[batch], y_train[batch]).items():
            weights = getattr(network, name)
            gradient += WEIGHT_DECAY * weights
            first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * gradient
            second_moments[name] = (
                0.999 * second_moments.get(name, 0) + 0.001 * gradient**2
            )
            weights -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 if either class is missing.

    Targets are smoothed as in Platt (1999) to avoid overconfidence on a perfectly classified sample.
    """
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    if not n_pos or not n_neg:
        return 1.0
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    scaled = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )
