"""A two-layer binary classifier, calibrated with temperature scaling (Guo et al.)."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.training import adam, sigmoid

_CALIBRATION_EVERY = 5
_BATCH_ROWS = 256
_WEIGHT_DECAY = 1e-3


class TwoLayerNetwork:
    """A network with standardized inputs, a ReLU hidden layer and one temperature-scaled logit.

    Every fifth row is held out from training to calibrate the temperature. If the training rows
    don't contain both classes, the network predicts the smoothed positive rate.
    """

    def __init__(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_size: int = 32,
        steps: int = 2000,
    ):
        rng = np.random.default_rng(0)
        num_features = inputs.shape[1]
        self.centre = np.zeros(num_features)
        self.scale = np.ones(num_features)
        self.temperature = 1.0
        self.first = rng.normal(0, num_features**-0.5, (num_features, hidden_size))
        self.first_bias = np.zeros(hidden_size)
        self.second = np.zeros(hidden_size)
        self.second_bias = np.log(
            [(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]
        )

        is_held_out = (
            np.arange(len(labels)) % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
        )
        if len(set(labels[~is_held_out])) == 2:
            self._fit(inputs[~is_held_out], labels[~is_held_out], steps, rng)
            if len(set(labels[is_held_out])) == 2:
                self.temperature = best_temperature(
                    self.logits(inputs[is_held_out]), labels[is_held_out]
                )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the logits before temperature scaling."""
        return (
            self._hidden((inputs - self.centre) / self.scale) @ self.second
            + self.second_bias
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return sigmoid(self.logits(inputs) / self.temperature)

    def _hidden(self, standardized: np.ndarray) -> np.ndarray:
        return np.maximum(standardized @ self.first + self.first_bias, 0)

    def _fit(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        self.centre, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        standardized = (inputs - self.centre) / self.scale

        def compute_gradients() -> list[np.ndarray]:
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            hidden = self._hidden(standardized[batch_indices])
            logit_grads = (
                sigmoid(hidden @ self.second + self.second_bias) - labels[batch_indices]
            ) / len(batch_indices)
            hidden_grads = np.outer(logit_grads, self.second) * (hidden > 0)
            return [
                standardized[batch_indices].T @ hidden_grads
                + _WEIGHT_DECAY * self.first,
                hidden_grads.sum(axis=0),
                hidden.T @ logit_grads + _WEIGHT_DECAY * self.second,
                logit_grads.sum(keepdims=True),
            ]

        adam(
            [self.first, self.first_bias, self.second, self.second_bias],
            compute_gradients,
            steps,
            0.005,
        )


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss by grid search.

    Platt's label smoothing prevents overconfidence on a perfectly separable sample.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 20, 200), key=log_loss))
