"""A two-layer MLP for binary classification, with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

from logweir.llm.labels import sigmoid

_TRAINING_STEPS = 800
_BATCH_SIZE = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.003
_NUM_FOLDS = 3
_TEMPERATURE_GRID = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with a ReLU hidden layer and one output logit, which is divided by ``temperature``."""

    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        # Use einsum rather than BLAS so that rounding does not depend on a row's position in the batch.
        hidden = (
            np.einsum("ij,jk->ik", features, self.hidden_weights) + self.hidden_biases
        )
        logits = (np.maximum(hidden, 0) * self.output_weights).sum(
            axis=1
        ) + self.output_bias
        return logits / self.temperature

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(features))


def _compute_gradients(
    params: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
):
    hidden_weights, hidden_biases, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_biases, 0)
    errors = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        errors @ hidden + _WEIGHT_DECAY * output_weights,
        errors.sum(keepdims=True),
    ]


def _train(
    features: np.ndarray, labels: np.ndarray, hidden_units: int
) -> MLPClassifier:
    """Minimize cross-entropy with Adam. If a class is missing, predict the smoothed base rate."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    base_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    params = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        *np.zeros((2, hidden_units)),
        np.log([base_odds]),
    ]
    if len(set(labels)) < 2:
        return MLPClassifier(*params)

    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    inputs = (features - mean) / std
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = _compute_gradients(params, inputs[batch], labels[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    rescaled_weights = params[0] / std[:, None]
    return MLPClassifier(
        rescaled_weights, params[1] - mean @ rescaled_weights, *params[2:]
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes the cross-entropy of ``logits``.

    Labels use add-one smoothing to avoid overconfidence on a small, perfectly classified sample.
    """
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled = logits / _TEMPERATURE_GRID[:, None]
    return float(
        _TEMPERATURE_GRID[
            (np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()
        ]
    )


def fit_calibrated_mlp(
    features: np.ndarray, labels: np.ndarray, hidden_units: int
) -> MLPClassifier:
    """Train on all examples and calibrate the temperature on out-of-fold predictions."""
    model = _train(features, labels, hidden_units)
    if len(set(labels)) < 2:
        return model
    out_of_fold_logits = np.zeros(len(labels))
    for fold in range(_NUM_FOLDS):
        validation_mask = np.arange(len(labels)) % _NUM_FOLDS == fold
        fold_model = _train(
            features[~validation_mask], labels[~validation_mask], hidden_units
        )
        out_of_fold_logits[validation_mask] = fold_model.log_odds(
            features[validation_mask]
        )
    return replace(model, temperature=fit_temperature(out_of_fold_logits, labels))
