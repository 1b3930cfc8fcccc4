"""Temperature scaling (Guo et al., 2017): calibrate probabilities by rescaling the logits."""

import numpy as np

# Every Nth example is held out from training and used to fit the temperature.
CALIBRATION_INTERVAL = 5

_TEMPERATURES = np.geomspace(0.02, 50, 201)


def calibration_mask(labels: np.ndarray) -> np.ndarray:
    """Return a stratified holdout mask. The first example of each label is never held out."""
    mask = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        mask[
            np.flatnonzero(labels == label)[
                CALIBRATION_INTERVAL - 1 :: CALIBRATION_INTERVAL
            ]
        ] = True
    return mask


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest log loss on the holdout set, or 1 if it is empty.

    Label smoothing adds one pseudo-count. Without it, a small holdout set with no
    misclassifications would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    n_classes = logits.shape[1]
    smoothing = 1 / (len(labels) + 1)
    targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
