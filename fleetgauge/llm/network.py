"""A two-layer network for binary classification, with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from fleetgauge.llm.arrays import sigmoid

_BATCH_ROWS = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
_CALIBRATE_EVERY = 5
# Clip features to this many standard deviations so that outliers don't dominate a training step.
_MAX_Z_SCORE = 8.0


@dataclass(frozen=True)
class Network:
    """A classifier with standardized inputs, one tanh hidden layer and temperature scaling."""

    center: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self.layers(features)[-1] / self.temperature)

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardized inputs, hidden activations and uncalibrated logits."""
        inputs = np.clip(
            (features - self.center) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        hidden = np.tanh(inputs @ self.hidden_weights + self.hidden_biases)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def fit_network(
    features: np.ndarray, labels: np.ndarray, n_hidden: int = 32, n_steps: int = 1500
) -> Network:
    """Train on 80% of the rows and calibrate the temperature on the rest.

    Unless both classes are present, predict the smoothed positive rate (0.5 for empty input).
    """
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    n_positives = labels.sum()
    network = Network(
        center=np.zeros(n_features),
        spread=np.ones(n_features),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        hidden_biases=np.zeros(n_hidden),
        output_weights=np.zeros(n_hidden),
        output_bias=np.log([(n_positives + 1) / (len(labels) - n_positives + 1)]),
    )
    if n_positives in (0, len(labels)):
        return network
    label_order = np.argsort(labels, kind="stable")
    holdout_indices = label_order[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
    network = replace(
        network, center=features.mean(axis=0), spread=features.std(axis=0) + 1e-4
    )
    batches = rng.choice(
        np.setdiff1d(label_order, holdout_indices), (n_steps, _BATCH_ROWS)
    )
    _train(network, features, labels, batches)
    logits = network.layers(features[holdout_indices])[-1]
    return replace(
        network, temperature=fit_temperature(logits, labels[holdout_indices])
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 for empty input.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on small, error-free samples.
    """
    if not len(labels):
        return 1.0
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(np.logaddexp(0, scaled) - targets * scaled)

    return float(min(np.geomspace(0.1, 20, 256), key=log_loss))


def _train(
    network: Network, features: np.ndarray, labels: np.ndarray, batches: np.ndarray
) -> None:
    """Update the weights in place with Adam, taking one step per mini-batch of row indices."""
    params = (
        network.hidden_weights,
        network.hidden_biases,
        network.output_weights,
        network.output_bias,
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step, indices in enumerate(batches, start=1):
        inputs, hidden, logits = network.layers(features[indices])
        errors = (sigmoid(logits) - labels[indices]) / len(indices)
        hidden_errors = np.outer(errors, network.output_weights) * (1 - hidden**2)
        gradients = (
            inputs.T @ hidden_errors + _WEIGHT_DECAY * network.hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + _WEIGHT_DECAY * network.output_weights,
            errors.sum(),
        )
        learning_rate = _LEARNING_RATE * (1 - step / (len(batches) + 1))
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
